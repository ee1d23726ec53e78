"""DuckDB SQL for the expected output of ``quartier.streaming.movements`` once all input is processed."""

from quartier.plans.geocoding_sql import GRADE_COUNTS
from quartier.plans.inputs_sql import LOCATED_MOVEMENTS
from quartier.plans.movements_sql import LATEST_MOVEMENTS

CURRENT_ADDRESSES = f"""
SELECT id_client, mvt_id, event_ts, cp, ville, c_qualite_iris, codgeo
FROM {LATEST_MOVEMENTS} WHERE mvt_type IS DISTINCT FROM 'S'"""

DAILY_MATCH_RATES = f"""
SELECT make_timestamp(epoch_us(event_ts))::DATE AS event_day, count(*) AS n_movements, {GRADE_COUNTS},
       avg((c_qualite_iris < 8)::INT) AS match_rate,
       count(*) FILTER (epoch_us(recu_ts) - epoch_us(event_ts) > 86400e6) AS n_late
FROM {LOCATED_MOVEMENTS} WHERE mvt_type IS DISTINCT FROM 'S' GROUP BY event_day"""

EDIT_SESSIONS = f"""
WITH gaps AS (
    SELECT *,
           epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY id_client ORDER BY event_ts, mvt_id) AS gap
    FROM {LOCATED_MOVEMENTS} WHERE id_client IS NOT NULL AND mvt_type IS DISTINCT FROM 'S')
SELECT id_client, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS n_movements,
       first(c_qualite_iris ORDER BY event_ts, mvt_id) AS first_grade,
       last(c_qualite_iris ORDER BY event_ts, mvt_id) AS last_grade
FROM (SELECT *, count(*) FILTER (gap > 1800e6) OVER (PARTITION BY id_client ORDER BY event_ts, mvt_id) AS session
      FROM gaps)
GROUP BY id_client, session"""
