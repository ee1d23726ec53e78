"""DuckDB SQL for the results of ``quartier.plans.movements``."""

from quartier.plans.inputs_sql import INDICATORS, LOCATED, LOCATED_MOVEMENTS

LATEST_MOVEMENTS = f"""(
SELECT * FROM {LOCATED_MOVEMENTS} WHERE id_client IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_client ORDER BY event_ts DESC, mvt_id DESC) = 1)"""

_CLIENT_COLUMNS = (
    "id_client, prenom, nom, lieu_dit, cp, ville, c_insee, c_qualite_iris, codgeo"
)

CURRENT_CLIENTS = f"""
SELECT {_CLIENT_COLUMNS}, mvt_id AS last_mvt_id FROM {LATEST_MOVEMENTS} WHERE mvt_type IS DISTINCT FROM 'S'
UNION ALL (
    SELECT {_CLIENT_COLUMNS}, NULL FROM {LOCATED} ANTI JOIN mouvements USING (id_client) WHERE id_client IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY id_client))"""

_ADDRESS_INTERVALS = f"""(
WITH states AS (
    SELECT mvt_id, id_client, event_ts, if(mvt_type = 'S', 'closed', codgeo) AS codgeo,
           if(mvt_type = 'S', NULL, c_insee) AS c_insee,
           row_number() OVER (PARTITION BY id_client ORDER BY event_ts, mvt_id) AS place
    FROM {LOCATED_MOVEMENTS} WHERE id_client IS NOT NULL),
islands AS (
    SELECT first(mvt_id ORDER BY place) AS first_mvt_id, id_client, codgeo, first(c_insee ORDER BY place) AS c_insee,
           min(event_ts) AS valid_from, count(*) AS n_movements, min(place) AS start
    FROM (SELECT *, place - row_number() OVER (PARTITION BY id_client, codgeo ORDER BY place) AS island FROM states)
    GROUP BY id_client, codgeo, island)
SELECT *, lead(valid_from) OVER later AS valid_to, lead(c_insee) OVER later AS next_insee,
       lead(codgeo) OVER later AS next_area
FROM islands WINDOW later AS (PARTITION BY id_client ORDER BY start) QUALIFY codgeo <> 'closed')"""

ADDRESS_HISTORY = f"SELECT first_mvt_id, id_client, codgeo, c_insee, valid_from, valid_to, n_movements FROM {_ADDRESS_INTERVALS}"

MOVE_FLOWS = f"""
SELECT left(c_insee, 2) AS from_dept, left(next_insee, 2) AS to_dept, count(*) AS n_moves,
       count(DISTINCT id_client) AS n_clients, avg(a.rev + 0 * b.rev) AS mean_rev_before,
       avg(b.rev + 0 * a.rev) AS mean_rev_after
FROM {_ADDRESS_INTERVALS} s LEFT JOIN {INDICATORS} a ON a.codgeo = s.codgeo LEFT JOIN {INDICATORS} b ON b.codgeo = s.next_area
WHERE c_insee <> next_insee GROUP BY ALL"""

MONTH_END_CLIENTS = f"""
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(t)), max(t), INTERVAL 1 MONTH)) AS month
    FROM (SELECT make_timestamp(epoch_us(event_ts)) AS t FROM mouvements)),
active AS (
    SELECT month, id_client, coalesce(left(c_insee, 2), 'unknown') AS dept
    FROM months JOIN {_ADDRESS_INTERVALS} ON epoch_us(valid_from) < epoch_us(month + INTERVAL 1 MONTH)
         AND (valid_to IS NULL OR epoch_us(valid_to) >= epoch_us(month + INTERVAL 1 MONTH)))
SELECT month::DATE AS month_start, dept, count(is_now) AS n_active, count(*) FILTER (was_before IS NULL) AS n_in,
       count(*) FILTER (is_now IS NULL) AS n_out
FROM (SELECT *, true AS is_now FROM active)
FULL JOIN (SELECT month + INTERVAL 1 MONTH AS month, id_client, dept, true AS was_before FROM active)
     USING (month, id_client, dept)
WHERE month IN (FROM months) GROUP BY ALL"""
