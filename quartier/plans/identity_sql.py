"""DuckDB SQL for the exact results of ``quartier.plans.identity``."""

from quartier.plans.customer_base_sql import connected_components_sql
from quartier.plans.inputs_sql import (
    LOCATED,
    CONTACTS_WITH_SPLIT_NAMES,
    bare_key,
    place_key,
)

_EMAIL_KEY = "if(contains(email, '@'), lower(trim(email, ' ')), NULL)"
_PHONE_KEY = (
    "nullif(regexp_extract(regexp_replace(tel, '[^0-9]', '', 'g'), '.{9,}'), '')"
)

_LATEST_DETAILS = ", ".join(
    f"arg_max({column}, id) FILTER (trim({column}, ' ') <> '') OVER client AS {column}"
    for column in ("civilite", "prenom", "nom", "email", "tel")
)

GOLDEN_RECORDS = f"""
SELECT client_key, min(id) OVER client AS first_id, count(*) OVER client AS n_rows, {_LATEST_DETAILS},
       adresse, cp, ville, codgeo, c_qualite_iris
FROM (SELECT *, trim(id_client, ' ') AS client_key FROM {LOCATED}) WHERE client_key <> ''
WINDOW client AS (PARTITION BY client_key)
QUALIFY row_number() OVER (PARTITION BY client_key ORDER BY c_qualite_iris, id DESC) = 1"""

HOUSEHOLDS = f"""
SELECT min(id) AS household_id, c_insee, arg_min(codgeo, id) AS codgeo, count(*) AS n_rows,
       count(DISTINCT first_name) FILTER (first_name <> '') AS n_persons
FROM (SELECT *, {bare_key("adresse")} AS street, {bare_key("nom")} AS surname, {bare_key("prenom")} AS first_name
      FROM {LOCATED})
WHERE c_insee IS NOT NULL AND street <> '' AND surname <> '' GROUP BY c_insee, street, surname"""

IDENTITY_CLUSTERS = f"""
WITH keys AS (
    FROM (SELECT id, unnest(['c' || nullif(trim(id_client, ' '), ''), 'm' || {_EMAIL_KEY}, 'p' || {_PHONE_KEY}]) AS key
          FROM table_entree)
    WHERE key IS NOT NULL QUALIFY count(*) OVER (PARTITION BY key) <= 20)
SELECT id, coalesce(lowest, id) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM table_entree
LEFT JOIN {connected_components_sql("SELECT DISTINCT x.id AS a, y.id AS b FROM keys x JOIN keys y USING (key)")} ON node = id"""


def _contact_keys(table: str) -> str:
    name_key = f"[cp::VARCHAR, {place_key('prenom')}, {place_key('nom')}]::VARCHAR"
    return f"""(
SELECT id, unnest([1, 2, 3]) AS kind,
       unnest([{_EMAIL_KEY}, {_PHONE_KEY}, if(cp IS NOT NULL AND prenom <> '' AND nom <> '', {name_key}, NULL)]) AS key
FROM {table})"""


CONTACT_MATCHES = f"""
SELECT id, if(n IS NULL, 'none', ['email', 'tel', 'name'][kind]) AS matched_on, customer_id,
       coalesce(n, 0) AS n_candidates
FROM {_contact_keys(CONTACTS_WITH_SPLIT_NAMES)}
LEFT JOIN (SELECT kind, key, min(id) AS customer_id, count(*) AS n FROM {_contact_keys("table_entree")}
           GROUP BY kind, key HAVING kind = 3 OR n <= 20) USING (kind, key)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY n IS NULL, kind) = 1"""
