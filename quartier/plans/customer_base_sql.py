"""DuckDB SQL equivalents of the exact (non-approximate) jobs in ``quartier.plans.customer_base``."""

from quartier.plans.inputs_sql import (
    AGE_BAND_LABELS,
    AREA_AGES,
    COMMUNES,
    INDICATORS,
    LOCATED,
    PROFILES,
    age_band,
    first_row_per_key,
)

CUSTOMER_VIEW = f"""
SELECT id, id_client, c_insee, dept, region, region_9, codgeo, c_qualite_iris, e_age_geo, e_age_prenom, e_age,
       indice_conf_age, age, sex, rev, propr, et_niv2, tx_fammono
FROM {PROFILES}"""

CHILD_PROBABILITIES = f"""
SELECT t.id, sexe_age, p_1enf, p_2enf, p_m5, p_5_10, p_10_15, p_15_20
FROM (SELECT id, replace(sex, 'H', 'M') || age AS sexe_age FROM {PROFILES}) t
LEFT JOIN {first_row_per_key("enfants", "sexe_age")} USING (sexe_age)"""

GEO_ROLLUP = f"""
SELECT geo_level, coalesce(code, 'unknown') AS code, count(*) AS n_customers, count(DISTINCT id_client) AS n_clients,
       avg((sex = 'F')::INT) AS share_female, avg(age) AS mean_age, avg(rev) AS mean_rev,
       median(rev::DOUBLE) AS median_rev
FROM (SELECT *, unnest(['commune', 'dept', 'region', 'zone', 'total']) AS geo_level,
             unnest([c_insee, dept, region, region_9, 'all']) AS code FROM {PROFILES})
GROUP BY 1, 2"""

AGE_PYRAMID = f"""
SELECT region, tranche_age, count(*) FILTER (inside AND sex = 'F') AS femme,
       count(*) FILTER (inside AND sex = 'H') AS homme, count(*) FILTER (inside AND sex IS NULL) AS inconnu,
       avg(inside::INT) AS share_of_region
FROM (SELECT *, tranche_age = coalesce({age_band("age")}, 'unknown') AS inside
      FROM {PROFILES}, unnest({AGE_BAND_LABELS} || ['unknown']) b(tranche_age))
WHERE region IS NOT NULL GROUP BY region, tranche_age"""

COMMUNE_PENETRATION = f"""
WITH communes AS (
    SELECT c_insee, n_customers,
           (SELECT sum(population)::DOUBLE FROM {AREA_AGES}
            WHERE length(codgeo) = 9 AND left(codgeo, 5) = c_insee) AS population
    FROM (SELECT c_insee, count(*) AS n_customers FROM {LOCATED} WHERE c_insee IS NOT NULL GROUP BY c_insee))
SELECT *, if(population > 0, 1000 * n_customers / population, NULL) AS per_1000,
       100 * per_1000 / (SELECT 1000 * sum(n_customers) / sum(population) FROM communes WHERE population > 0)
           AS penetration_index
FROM communes"""

_AREA_CUSTOMERS = f"(SELECT codgeo, count(*) AS n FROM {LOCATED} GROUP BY codgeo)"

PROFILE_INDICATORS = [
    "rev",
    "propr",
    "locat",
    "locat_hlm",
    "h_ind",
    "et_niv0",
    "et_niv1",
    "et_niv2",
    "t_mm",
    "t_m",
    "t_p",
    "t_pp",
    "tx_seul",
    "tx_fammono",
    "tx_coupsenf",
    "tx_coupaenf",
]

CUSTOMERS_VS_POPULATION = f"""
SELECT indicator, coalesce(sum(n) FILTER (value IS NOT NULL), 0)::BIGINT AS n_customers,
       sum(value * n) / n_customers AS customer_mean,
       sum(value * population) / sum(population) FILTER (value IS NOT NULL) AS population_mean,
       100 * customer_mean / nullif(population_mean, 0) AS profile_index
FROM (SELECT codgeo, unnest({PROFILE_INDICATORS}) AS indicator, unnest([{", ".join(PROFILE_INDICATORS)}])::DOUBLE AS value
      FROM (SELECT 1) LEFT JOIN {INDICATORS} ON true)
LEFT JOIN {_AREA_CUSTOMERS} USING (codgeo) LEFT JOIN (FROM {AREA_AGES} WHERE population > 0) USING (codgeo)
GROUP BY indicator"""

INCOME_DECILES = f"""
SELECT decile, count(*) AS n_areas, min(rev) AS min_rev, max(rev) AS max_rev, sum(cents)::DOUBLE / 100 AS population,
       coalesce(sum(n), 0)::BIGINT AS n_customers,
       (coalesce(sum(n), 0) / sum(sum(n)) OVER ()) / (sum(cents) / sum(sum(cents)) OVER ()) AS lift
FROM (SELECT codgeo, rev, (100 * population)::BIGINT AS cents,
             (1 + 10 * (sum(cents) OVER (ORDER BY rev, codgeo) - cents) // sum(cents) OVER ())::INT AS decile
      FROM {INDICATORS} JOIN {AREA_AGES} USING (codgeo) WHERE rev IS NOT NULL AND population > 0)
LEFT JOIN {_AREA_CUSTOMERS} USING (codgeo) GROUP BY decile"""

PROSPECT_AREAS = f"""
SELECT dept, (row_number() OVER (PARTITION BY dept ORDER BY expected - n_customers DESC, codgeo))::INT AS pos,
       codgeo, population::DOUBLE AS population, n_customers, expected
FROM (SELECT left(codgeo, 2) AS dept, codgeo, population, coalesce(n, 0) AS n_customers,
             population::DOUBLE * sum(n) OVER (PARTITION BY dept) / sum(population) OVER (PARTITION BY dept) AS expected
      FROM {AREA_AGES} LEFT JOIN {_AREA_CUSTOMERS} USING (codgeo) WHERE length(codgeo) = 9 AND population > 0)
WHERE expected IS NOT NULL QUALIFY pos <= 5"""


def connected_components_sql(edges: str) -> str:
    """Build SQL mapping each ``node`` to the ``lowest`` node in its component. Edges (a, b) must be symmetric."""
    return f"""(
WITH RECURSIVE edges AS MATERIALIZED ({edges}),
reach(node, other) AS (SELECT a, a FROM edges UNION SELECT b, other FROM reach JOIN edges ON a = node WHERE other < b)
SELECT node, min(other) AS lowest FROM reach GROUP BY node)"""


POSTAL_ZONES = f"""
WITH links AS (SELECT DISTINCT c_insee, code_postal AS cp FROM {COMMUNES} WHERE c_insee IS NOT NULL AND cp IS NOT NULL),
zones AS {connected_components_sql("SELECT DISTINCT x.c_insee AS a, y.c_insee AS b FROM links x JOIN links y USING (cp)")}
SELECT node AS c_insee, lowest AS zone_id, count(*) OVER (PARTITION BY lowest) AS n_communes, n_postcodes, n_customers
FROM zones JOIN (
    SELECT lowest, count(DISTINCT cp) AS n_postcodes, count(id) AS n_customers
    FROM (SELECT DISTINCT lowest, cp FROM zones JOIN links ON c_insee = node) LEFT JOIN table_entree USING (cp)
    GROUP BY lowest) USING (lowest)"""
