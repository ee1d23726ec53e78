"""DuckDB SQL equivalent of the job in ``quartier.plans.erasure``."""

from quartier.plans.enrichment_sql import ALL_REPORTS

REPORTS_BEFORE_AND_AFTER_ERASURE = f"""
WITH deciding AS (
    FROM mouvements QUALIFY row_number() OVER (PARTITION BY id_client ORDER BY event_ts DESC, mvt_id DESC) = 1),
remaining AS (FROM table_entree ANTI JOIN (FROM deciding WHERE mvt_type = 'S') USING (id_client))
SELECT sheet, label, series, a.value AS value_before, b.value AS value_after
FROM ({ALL_REPORTS}) a
FULL JOIN (WITH table_entree AS (FROM remaining) FROM ({ALL_REPORTS})) b USING (sheet, label, series)"""
