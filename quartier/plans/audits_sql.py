"""DuckDB SQL equivalents of the jobs in ``quartier.plans.audits``."""

from quartier.plans.inputs_sql import (
    AREA_AGES,
    INDICATORS,
    LOCATED,
    MATCHES,
    NAME_AGES,
    CUSTOMERS_WITH_GEOCODES,
    fold,
    place_key,
    town_key,
)

_CELLS = """(
FROM (SELECT id, COLUMNS(* EXCLUDE id)::VARCHAR FROM table_entree)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE id))))"""


def _with_row_content(table: str) -> str:
    return (
        f"(SELECT *, [UNPACK(COLUMNS(* EXCLUDE id)::VARCHAR)] AS content FROM {table})"
    )


RULE_VIOLATIONS = f"""
SELECT id, 'no_first_name' AS rule FROM table_entree WHERE coalesce(trim(prenom, ' '), '') = ''
UNION ALL SELECT id, 'no_town' FROM table_entree WHERE coalesce(trim(ville, ' '), '') = ''
UNION ALL SELECT id, 'no_client_key' FROM table_entree WHERE coalesce(trim(id_client, ' '), '') = ''
UNION ALL SELECT id, 'unknown_postcode' FROM table_entree WHERE NOT EXISTS (FROM refcp WHERE code_postal = cp)
UNION ALL SELECT id, 'bad_age' FROM table_entree WHERE age_declare < 1 OR age_declare > 110
UNION ALL SELECT id, 'bad_sex' FROM table_entree WHERE sexe <> 'H' AND sexe <> 'F'
UNION ALL SELECT DISTINCT id, 'too_long' FROM {_CELLS} WHERE length(value) > 255
UNION ALL (SELECT id, 'repeated_client_key' FROM table_entree WHERE trim(id_client, ' ') <> ''
           QUALIFY id > min(id) OVER (PARTITION BY id_client))
UNION ALL (SELECT id, 'repeated_row' FROM {_with_row_content("table_entree")}
           QUALIFY id > min(id) OVER (PARTITION BY content))"""

COLUMN_PROFILES = f"""
SELECT column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
       coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS n_blank, count(value) AS n_distinct,
       max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT column_name, value, count(*) AS n FROM {_CELLS} GROUP BY ALL) GROUP BY column_name"""


def _duplicate_keys_sql(table: str, key_1: str, key_2: str = "''") -> str:
    return f"""SELECT '{table}' AS lookup_table, min(id) AS first_id, {key_1}::VARCHAR AS key_1, {key_2} AS key_2,
       count(*) AS n_rows, count(DISTINCT content) AS n_variants
FROM {_with_row_content(table)} GROUP BY key_1, key_2 HAVING count(*) > 1"""


DUPLICATE_LOOKUP_KEYS = f"""{_duplicate_keys_sql("refcp", "code_postal", town_key("nom_de_la_commune"))}
UNION ALL {_duplicate_keys_sql("ref_iris", "depcom", place_key("lib_iris"))}
UNION ALL {_duplicate_keys_sql("tbrefgeo", "codgeo")}
UNION ALL {_duplicate_keys_sql("maj_references", "codgeo")}
UNION ALL {_duplicate_keys_sql("table_prenoms", "lower(prenom)")}"""

CUSTOMER_JOIN_FANOUT = f"""
SELECT * FROM (SELECT id, count(*) AS n_geocoded FROM {MATCHES} GROUP BY id)
JOIN (SELECT g.id, count(*) AS n_area_rows FROM {MATCHES} g LEFT JOIN maj_references USING (codgeo) GROUP BY g.id)
     USING (id)
JOIN (SELECT id, count(*) AS n_age_rows FROM {CUSTOMERS_WITH_GEOCODES} GROUP BY id) USING (id)
WHERE n_geocoded > 1 OR n_area_rows > 1 OR n_age_rows > 1"""

CLIENT_KEY_OUTCOMES = f"""
WITH located AS {LOCATED}
SELECT CASE WHEN donors = 0 THEN 'none' WHEN NOT is_own THEN 'foreign'
            WHEN donors = 1 THEN 'own' ELSE 'mixed' END AS status,
       count(*) AS n_customers, count(*) FILTER (is_wrong) AS n_wrong_area, count(*) FILTER (grade < 8) AS n_geocodable
FROM (SELECT t.id, t.c_qualite_iris AS grade, count(d.id) AS donors, bool_or(d.id = t.id) AS is_own,
             bool_or(d.codgeo <> t.codgeo) AS is_wrong
      FROM located t LEFT JOIN located d ON d.id_client = t.id::VARCHAR GROUP BY ALL)
GROUP BY status"""

COVERAGE_GAPS = f"""
SELECT t.codgeo,
       CASE WHEN a.codgeo IS NULL THEN 'absent' WHEN e_age_geo IS NULL THEN 'unusable' ELSE 'ok' END AS census,
       CASE WHEN m.codgeo IS NULL THEN 'absent' WHEN rev IS NULL THEN 'unusable' ELSE 'ok' END AS income,
       n_customers,
       prefix(t.codgeo, '0') AND EXISTS (
           FROM (SELECT codgeo FROM tbrefgeo UNION SELECT codgeo FROM maj_references) c WHERE c.codgeo = t.codgeo[2:]
       ) AS lost_zero
FROM (SELECT codgeo, count(*) AS n_customers FROM {LOCATED} WHERE c_qualite_iris < 8 GROUP BY codgeo) t
LEFT JOIN {AREA_AGES} a ON a.codgeo = t.codgeo LEFT JOIN {INDICATORS} m ON m.codgeo = t.codgeo
WHERE census <> 'ok' OR income <> 'ok'"""

UNKNOWN_FIRST_NAMES = f"""
SELECT name_key,
       CASE WHEN n_years IS NOT NULL THEN 'no_births'
            WHEN nullif(regexp_replace(name_key, '[^a-z]', '', 'g'), '')
                 IN (SELECT regexp_replace({fold("prenom")}, '[^a-z]', '', 'g') FROM table_prenoms) THEN 'spelling'
            ELSE 'unknown' END AS reason,
       n_customers
FROM (SELECT {fold("prenom")} AS name_key, count(*) AS n_customers
      FROM table_entree WHERE prenom IS NOT NULL GROUP BY 1)
LEFT JOIN {NAME_AGES} USING (name_key) WHERE e_age_prenom IS NULL"""
