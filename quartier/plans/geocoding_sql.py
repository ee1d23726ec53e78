"""DuckDB SQL for the results of ``quartier.plans.geocoding``."""

from quartier.plans.inputs_sql import (
    COMMUNES,
    GEOCODE_COLUMNS,
    LOCATED,
    CONTACTS_WITH_SPLIT_NAMES,
    matches,
    place_key,
    town_key,
)

BEST_GEOCODES = f"""
SELECT id, id_client, nom_de_la_commune, c_insee, dept, c_iris, c_qualite_iris, codgeo, n_candidates FROM {LOCATED}"""

GEOCODED_CONTACTS = f"""
SELECT id, top_tnp, civilite, prenom, nom, complement_nom, adresse, complement_adrs, lieu_dit, num_voie, bis_ter,
       type_voie_court, type_voie_long, lib_voie, cp, ville, id_client, pays, email, tel, gender, {GEOCODE_COLUMNS}
FROM {matches(CONTACTS_WITH_SPLIT_NAMES)}"""

PLACE_SPELLINGS = f"""
SELECT source, raw_value, place_key, count(*) AS n_rows, count(*) OVER (PARTITION BY source, place_key) AS n_spellings
FROM (SELECT 'ville' AS source, ville AS raw_value, {town_key("ville")} AS place_key FROM table_entree
      UNION ALL SELECT 'lieu_dit', lieu_dit, {place_key("lieu_dit")} FROM table_entree
      UNION ALL SELECT 'nom_de_la_commune', nom_de_la_commune, town_key FROM {COMMUNES}
      UNION ALL SELECT 'lib_iris', lib_iris, {place_key("lib_iris")} FROM ref_iris)
GROUP BY source, raw_value, place_key"""


def _loose_key(column: str) -> str:
    tokens = f"(regexp_extract_all({place_key(column)}, '[a-z0-9]+') || ['cedex'])"
    expand_abbreviation = (
        "lambda w: CASE w WHEN 'st' THEN 'saint' WHEN 'ste' THEN 'sainte' ELSE w END"
    )
    tokens_before_cedex = f"{tokens}[:list_position({tokens}, 'cedex') - 1]"
    return f"nullif(array_to_string(list_transform({tokens_before_cedex}, {expand_abbreviation}), ' '), '')"


FALLBACK_COMMUNES = f"""
WITH coded AS (SELECT *, {_loose_key("nom_de_la_commune")} AS loose FROM {COMMUNES} WHERE c_insee IS NOT NULL),
tried AS (
    SELECT id, [c_insee,
        (SELECT arg_min(r.c_insee, r.id) FROM coded r WHERE r.code_postal = t.cp AND r.loose = t.loose),
        (SELECT if(count(DISTINCT r.c_insee) = 1, min(r.c_insee), NULL) FROM coded r WHERE r.loose = t.loose),
        (SELECT if(count(DISTINCT r.c_insee) = 1, min(r.c_insee), NULL) FROM coded r WHERE r.code_postal = t.cp)
    ] AS finds
    FROM (SELECT *, {_loose_key("ville")} AS loose FROM {LOCATED}) t)
SELECT id, coalesce(['strict', 'loose', 'town_only', 'postcode_only'][rule], 'none') AS method, found AS c_insee
FROM (SELECT *, list_any_value(finds) AS found, if(found IS NULL, NULL, list_position(finds, found)) AS rule
      FROM tried)"""

NEAREST_TOWN_NAMES = f"""
SELECT cp, t.town_key, nom_de_la_commune, c_insee, levenshtein(t.town_key, r.town_key)::INT AS distance, n_customers
FROM (SELECT cp, town_key, count(*) AS n_customers FROM {LOCATED}
      WHERE c_qualite_iris = 8 AND ville IS NOT NULL GROUP BY ALL) t
JOIN {COMMUNES} r ON r.code_postal = t.cp
WHERE nom_de_la_commune IS NOT NULL AND c_insee IS NOT NULL AND distance <= 2
QUALIFY row_number() OVER (PARTITION BY cp, t.town_key ORDER BY distance, r.id) = 1"""


def _street_votes_sql(located_table: str) -> str:
    return f"""
WITH residents AS (
    SELECT *, [c_insee, {place_key("type_voie_long")}, {place_key("lib_voie")}] AS street
    FROM {located_table} WHERE lib_voie <> ''),
winners AS (
    SELECT street, c_iris, count(*) AS n_votes, count(*) / sum(count(*)) OVER (PARTITION BY street) AS vote_share
    FROM residents WHERE c_qualite_iris = 1 GROUP BY street, c_iris
    QUALIFY row_number() OVER (PARTITION BY street ORDER BY count(*) DESC, c_iris) = 1)
SELECT id, c_insee, w.c_iris, c_insee || w.c_iris AS codgeo, n_votes, vote_share
FROM residents JOIN winners w USING (street) WHERE c_qualite_iris = 2"""


NEIGHBOURHOODS_BY_STREET = _street_votes_sql(LOCATED)

REPAIRED_GEOCODES = f"""
WITH placed AS (
    SELECT t.id, locality_key, type_voie_long, lib_voie, coalesce(f.c_insee, n.c_insee) AS c_insee,
           if(method = 'none' AND n.c_insee IS NOT NULL, 'nearest_name', method) AS commune_method
    FROM {LOCATED} t JOIN ({FALLBACK_COMMUNES}) f USING (id)
    LEFT JOIN ({NEAREST_TOWN_NAMES}) n ON n.cp = t.cp AND n.town_key = if(ville IS NULL, NULL, t.town_key)),
by_locality AS (
    SELECT p.*, coalesce(right(code_iris, 4), '0000') AS c_iris,
           CASE WHEN c_insee IS NULL THEN 8 WHEN code_iris IS NULL THEN 2 ELSE 1 END AS c_qualite_iris
    FROM placed p LEFT JOIN ref_iris i ON c_insee IS NOT DISTINCT FROM depcom AND locality_key = {place_key("lib_iris")}
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY c_qualite_iris, i.id) = 1)
SELECT id, l.c_insee, commune_method, concat(l.c_insee, coalesce(v.c_iris, l.c_iris)) AS codgeo,
       CASE WHEN c_qualite_iris = 1 THEN 'locality' WHEN v.c_iris IS NULL THEN 'none' ELSE 'street' END AS iris_method
FROM by_locality l LEFT JOIN ({_street_votes_sql("by_locality")}) v USING (id)"""

GRADE_COUNTS = """
       count(*) FILTER (c_qualite_iris = 1) AS n_iris, count(*) FILTER (c_qualite_iris = 2) AS n_commune_only,
       count(*) FILTER (c_qualite_iris = 8) AS n_unmatched"""

MATCH_RATES = f"""
SELECT if(cp BETWEEN 1000 AND 99999, printf('%02d', cp // 1000), 'unknown') AS cp_dept, count(*) AS n_customers,
       {GRADE_COUNTS}, count(*) FILTER (n_candidates > 1) AS n_ambiguous, avg((c_qualite_iris < 8)::INT) AS match_rate
FROM {LOCATED} GROUP BY 1"""

UNMATCHED_TOWNS = f"""
SELECT row_number() OVER ranking AS pos, cp, town_key,
       CASE WHEN cp IS NULL THEN 'no_postcode'
            WHEN town_key IN ('none', '') THEN 'no_town'
            WHEN NOT EXISTS (FROM refcp WHERE code_postal = cp) THEN 'unknown_postcode'
            WHEN town_key NOT IN (SELECT town_key FROM {COMMUNES}) THEN 'unknown_town'
            ELSE 'mismatch' END AS reason,
       n_customers, sum(n_customers) OVER ranking / sum(n_customers) OVER () AS cum_share
FROM (SELECT cp, town_key, count(*) AS n_customers FROM {LOCATED} WHERE c_qualite_iris = 8 GROUP BY ALL)
WINDOW ranking AS (ORDER BY n_customers DESC, cp NULLS LAST, town_key)"""
