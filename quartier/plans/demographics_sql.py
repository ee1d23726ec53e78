"""DuckDB SQL equivalents of the jobs in ``quartier.plans.demographics``."""

from quartier.plans import inputs_sql
from quartier.plans.inputs_sql import (
    DECLARED_SEX,
    ESTIMATES,
    LOCATED,
    NAME_SEX,
    CUSTOMERS_WITH_GEOCODES,
    BIRTHS_BY_NAME,
    NORMALIZED_NAME,
    PROFILES,
    birth_year,
    first_row_per_key,
)

AREA_AGES = f"SELECT codgeo, population::DOUBLE AS population, e_age_geo FROM {inputs_sql.AREA_AGES}"

NAME_AGES = f"SELECT * FROM {inputs_sql.NAME_AGES}"

DECLARED_AGES_AND_SEXES = f"""
SELECT id, codgeo, sexe, if(sexe IN ('H', 'F'), sexe, {NAME_SEX}) AS e_sexe, age_declare::DOUBLE AS e_age,
       NULL::DOUBLE AS e_age_geo, NULL::DOUBLE AS e_age_prenom, 1 AS e_top_age_ok,
       2024 - coalesce(age_declare, 0) AS e_annee_naissance, 'Confiance --' AS indice_conf_age, 0.9::DOUBLE AS e_p_5ans
FROM {CUSTOMERS_WITH_GEOCODES}"""


def shrunk_ages_sql(group_expr: str) -> str:
    """Build SQL that adds a ``shrunk`` column to the estimates: the age shrunk halfway toward its group mean."""
    shrunk_age_expr = (
        f"e_age - (e_age - avg(e_age) OVER (PARTITION BY {group_expr})) / 2"
    )
    return f"(SELECT *, if({group_expr} IS NULL, NULL, {shrunk_age_expr}) AS shrunk FROM {ESTIMATES})"


AGES_SHRUNK_BY_TOWN = f"""
SELECT id, ville, e_age AS e_age_raw, shrunk AS e_age, {birth_year("round(shrunk, 10)")} AS e_annee_naissance,
       e_top_age_ok, indice_conf_age
FROM {shrunk_ages_sql("ville")}"""

AGES_SHRUNK_OVERALL = f"""
SELECT id, e_age AS e_age_raw, shrunk AS e_age, {birth_year("round(shrunk, 10)")} AS e_annee_naissance,
       e_top_age_ok, NULL::VARCHAR AS e_sexe
FROM {shrunk_ages_sql("true")}"""

GRADED_CONFIDENCE = f"""
SELECT id, list_count([e_age_geo, e_age_prenom])::INT AS n_sources,
       ['Confiance --', 'Confiance -', indice_conf_age][n_sources + 1] AS conf_graded, indice_conf_age
FROM {ESTIMATES}"""

MEAN_AGE_BY_DECLARED_SEX = f"""
SELECT sexe, count(*) AS n_rows, avg(age) AS age_moyen, avg(age) FILTER (e_top_age_ok = 2) AS age_moyen_connu
FROM {ESTIMATES} WHERE sexe IS NOT NULL GROUP BY sexe"""

WEIGHTED_NAME_AGES = f"""
WITH pooled AS {BIRTHS_BY_NAME},
medians AS (
    SELECT name, min(age)::INT AS median_age
    FROM (SELECT a.name, a.age FROM pooled a JOIN pooled b USING (name) GROUP BY ALL
          HAVING 2 * sum(b.births) FILTER (b.age <= a.age) >= sum(b.births))
    GROUP BY name)
SELECT id, mean_age, median_age, p_5ans
FROM table_entree LEFT JOIN (
    SELECT name, sum(births * age) / sum(births) AS mean_age, median_age,
           sum(births) FILTER (age BETWEEN median_age - 5 AND median_age + 5) / sum(births) AS p_5ans
    FROM pooled JOIN medians USING (name) GROUP BY name, median_age) ON name = {NORMALIZED_NAME}"""

FALLBACK_AREA_AGES = f"""
WITH levels(geo_level, width) AS (VALUES ('area', 9), ('commune', 5), ('dept', 2), ('country', 0)),
places AS (
    SELECT geo_level, width, left(codgeo, width) AS code, weighted_avg(e_age_geo, population) AS e_age_geo,
           count(*) AS n_areas
    FROM ({AREA_AGES}), levels WHERE length(codgeo) = 9 AND population > 0 GROUP BY ALL)
SELECT id, coalesce(geo_level, 'none') AS geo_level, e_age_geo, coalesce(n_areas, 0) AS n_areas
FROM (SELECT id, unnest([codgeo, c_insee, dept, '']) AS code, unnest([9, 5, 2, 0]) AS width FROM {LOCATED})
LEFT JOIN places p USING (code, width)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY p.width DESC NULLS LAST) = 1"""

MOST_LIKELY_AGE_BANDS = f"""
WITH bands(band, low, high) AS (
    VALUES ('age_18_24', 18, 24), ('age_25_39', 25, 39), ('age_40_54', 40, 54), ('age_55_64', 55, 64),
           ('age_65_79', 65, 79), ('age_over_80', 80, 999)),
rates AS (
    SELECT name, band, low, sum(births) / sum(sum(births)) OVER (PARTITION BY band) AS rate
    FROM {BIRTHS_BY_NAME} JOIN bands ON age BETWEEN low AND high GROUP BY name, band, low),
adults AS (
    UNPIVOT (SELECT codgeo, COLUMNS('^age_') FROM {first_row_per_key("tbrefgeo", "codgeo")})
    ON COLUMNS('^age_') INTO NAME band VALUE people)
SELECT id, band, rate * people / sum(rate * people) OVER (PARTITION BY id) AS probability
FROM {LOCATED} JOIN rates ON name = {NORMALIZED_NAME} JOIN adults USING (codgeo, band) WHERE people > 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY rate * people DESC, low) = 1"""

AGE_ERRORS = f"""
SELECT estimator, coalesce(label, 'all') AS indice_conf_age, count(*) AS n_customers, avg(error) AS bias,
       avg(abs(error)) AS mae, sqrt(avg(error ^ 2)) AS rmse, avg((abs(error) <= 5)::INT) AS share_within_5
FROM (SELECT indice_conf_age AS label, unnest(['area', 'name', 'blend']) AS estimator,
             unnest([e_age_geo, e_age_prenom, e_age]) - age_declare AS error
      FROM {PROFILES} WHERE age_declare BETWEEN 1 AND 110)
WHERE error IS NOT NULL GROUP BY GROUPING SETS ((estimator, label), (estimator))"""

SEX_AGREEMENT = f"""
SELECT *, n_customers / sum(n_customers) OVER (PARTITION BY declared) AS share_of_declared
FROM (SELECT coalesce({DECLARED_SEX}, 'unknown') AS declared, left({inputs_sql.TITLE_SEX}, 1) AS by_title,
             coalesce(replace({NAME_SEX}, 'M', 'H'), 'unknown') AS by_name, count(*) AS n_customers
      FROM table_entree GROUP BY ALL)"""
