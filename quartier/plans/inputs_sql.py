"""DuckDB SQL for the join keys and derived tables shared by the other queries.

The SQL is deliberately simple, using window functions and all-pairs joins, and shares no code with the Spark jobs.
"""


def fold(text: str) -> str:
    folded = f"translate(strip_accents(lower({text})), 'ø‘’–' || chr(160), 'o''''- ')"
    return f"replace(replace(replace({folded}, 'œ', 'oe'), 'æ', 'ae'), 'ß', 'ss')"


def place_key(text: str, default: str = "") -> str:
    without_hyphens = f"replace({text}, '-', ' ')"
    return f"coalesce({fold(without_hyphens)}, '{default}')"


def town_key(text: str) -> str:
    return place_key(text, "none")


def bare_key(text: str) -> str:
    return f"regexp_replace({place_key(text)}, '[^a-z0-9]', '', 'g')"


def first_row_per_key(table: str, key: str) -> str:
    return f"(FROM {table} WHERE {key} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY id) = 1)"


def birth_year(age: str) -> str:
    return f"(2024 - round_even(coalesce({age}, 0), 0))::INT"


def age_band(age: str) -> str:
    return f"CASE WHEN {age} BETWEEN 1 AND 100 THEN {AGE_BAND_LABELS}[({age} + 19) // 20] END"


AGE_BAND_LABELS = "['<20', '20-40', '40-60', '60-80', '80+']"
TITLE_SEX = (
    "CASE WHEN civilite IN ('M.', 'Mr', 'Monsieur') THEN 'Homme' ELSE 'Femme' END"
)
NAME_SEX = "CASE WHEN suffix(prenom, 'a') OR suffix(prenom, 'A') THEN 'F' WHEN prenom <> '' THEN 'M' END"
DECLARED_SEX = (
    "CASE WHEN upper(sexe) IN ('H', 'M') THEN 'H' WHEN upper(sexe) = 'F' THEN 'F' END"
)
NORMALIZED_NAME = f"nullif(trim({fold('prenom')}, ' '), '')"

COMMUNES = f"""(
SELECT *, {town_key("nom_de_la_commune")} AS town_key,
       CASE WHEN length(code_commune_insee) = 4 THEN '0' ELSE '' END || code_commune_insee AS c_insee
FROM refcp)"""


def matches(table: str, id_column: str = "id") -> str:
    """Build a subquery that joins each row to every combination of geocode matches, ranked by ``choice``."""
    return f"""(
SELECT t.*, r.code_postal, r.nom_de_la_commune, r.c_insee, left(r.c_insee, 2) AS dept, i.code_iris,
       coalesce(right(i.code_iris, 4), '0000') AS c_iris,
       CASE WHEN r.c_insee IS NULL THEN 8 WHEN i.code_iris IS NULL THEN 2 ELSE 1 END AS c_qualite_iris,
       coalesce(r.c_insee, '') || c_iris AS codgeo,
       count(*) OVER (PARTITION BY t.{id_column}) AS n_candidates,
       row_number() OVER (PARTITION BY t.{id_column} ORDER BY c_qualite_iris, r.id, i.id) AS choice
FROM (SELECT *, {town_key("ville")} AS town_key, {place_key("lieu_dit")} AS locality_key FROM {table}) t
LEFT JOIN {COMMUNES} r ON t.cp IS NOT DISTINCT FROM r.code_postal AND t.town_key = r.town_key
LEFT JOIN (SELECT *, {place_key("lib_iris")} AS iris_key FROM ref_iris) i
       ON r.c_insee IS NOT DISTINCT FROM i.depcom AND t.locality_key = i.iris_key)"""


GEOCODE_COLUMNS = (
    "code_postal, nom_de_la_commune, c_insee, c_iris, c_qualite_iris, codgeo"
)
MATCHES = matches("table_entree")
LOCATED = f"(SELECT * FROM {MATCHES} WHERE choice = 1)"
LOCATED_MOVEMENTS = f"(SELECT * FROM {matches('(SELECT DISTINCT * FROM mouvements)', 'mvt_id')} WHERE choice = 1)"
INDICATORS = first_row_per_key("maj_references", "codgeo")

CONTACTS_WITH_SPLIT_NAMES = r"""(
SELECT * EXCLUDE (words)
         REPLACE (if(top_tnp = 1, words[2], prenom) AS prenom, if(top_tnp = 1, words[3], nom) AS nom),
       if(top_tnp = 1, words[1], NULL) AS gender, nom AS full_name
FROM (SELECT *, regexp_extract_all(nom, '[^\s\p{Z}\x0b\x{85}]+') AS words FROM fichier_tnp))"""

AREA_AGES = f"""(
SELECT codgeo,
       age_0_5 + age_6_10 + age_11_17 + age_18_24 + age_25_39 + age_40_54 + age_55_64 + age_65_79 + age_over_80
           AS population,
       (2.5 * age_0_5 + 8 * age_6_10 + 14 * age_11_17 + 21 * age_18_24 + 32 * age_25_39 + 47 * age_40_54
           + 60 * age_55_64 + 72 * age_65_79 + 85 * age_over_80)::DOUBLE / nullif(population, 0)::DOUBLE AS e_age_geo
FROM {first_row_per_key("tbrefgeo", "codgeo")})"""

_YEARLY_BIRTHS = """(
SELECT id, prenom, unnest(range(1913, 2015)) AS year, unnest([*COLUMNS('^n[0-9]{4}$')]) AS births FROM table_prenoms)"""

_NAME_ROW_AGES = f"""(
SELECT id, lower(prenom) AS name_key, (count(*) FILTER (births > 0))::INT AS n_years,
       avg(2024 - year) FILTER (births > 0) AS e_age_prenom
FROM {_YEARLY_BIRTHS} GROUP BY id, prenom)"""

NAME_AGES = (
    f"(SELECT * EXCLUDE (id) FROM {first_row_per_key(_NAME_ROW_AGES, 'name_key')})"
)

BIRTHS_BY_NAME = f"""(
SELECT {NORMALIZED_NAME} AS name, 2024 - year AS age, sum(births) AS births
FROM {_YEARLY_BIRTHS} WHERE births > 0 AND name IS NOT NULL GROUP BY ALL)"""


def _with_ages(table: str) -> str:
    return f"""(
SELECT t.*, g.e_age_geo, p.e_age_prenom, list_avg([g.e_age_geo, p.e_age_prenom]) AS e_age,
       if(e_age IS NULL, 3, 2) AS e_top_age_ok, {birth_year("e_age")} AS e_annee_naissance,
       CASE WHEN e_age IS NULL THEN 'Confiance -'
            WHEN abs(g.e_age_geo - p.e_age_prenom) < 5 THEN 'Confiance ++'
            WHEN abs(g.e_age_geo - p.e_age_prenom) < 10 THEN 'Confiance +'
            ELSE 'Confiance' END AS indice_conf_age
FROM {table} t
LEFT JOIN {AREA_AGES} g ON g.codgeo = t.codgeo
LEFT JOIN {NAME_AGES} p ON p.name_key = {fold("t.prenom")})"""


CUSTOMERS_WITH_GEOCODES = f"""(
SELECT t.*, g.c_insee, g.c_iris, g.c_qualite_iris, g.codgeo
FROM table_entree t LEFT JOIN {MATCHES} g ON g.id_client = t.id::VARCHAR)"""

ESTIMATES = f"(SELECT *, 2023 - e_annee_naissance AS age FROM {_with_ages(CUSTOMERS_WITH_GEOCODES)})"

PROFILES = f"""(
SELECT t.*, d.region, d.region_9, m.rev, m.propr, m.et_niv2, m.tx_fammono,
       if(age_declare BETWEEN 1 AND 110, age_declare, round_even(e_age, 0)::INT) AS age,
       coalesce({DECLARED_SEX}, replace({NAME_SEX}, 'M', 'H')) AS sex
FROM {_with_ages(LOCATED)} t
LEFT JOIN {first_row_per_key("dept_region", "dept")} d ON d.dept = t.dept
LEFT JOIN {INDICATORS} m ON m.codgeo = t.codgeo)"""
