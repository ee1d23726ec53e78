"""DuckDB SQL for the expected output of ``quartier.streaming.customers`` once all input is processed."""

from quartier.plans.ingestion_sql import RECORD_VALIDATION_RESULTS
from quartier.plans.inputs_sql import INDICATORS, LOCATED, PROFILES, TITLE_SEX

INTAKE_TOTALS = f"""
SELECT file_name, verdict, count(*) AS n_records, min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM ({RECORD_VALIDATION_RESULTS}) GROUP BY ALL"""

ENRICHED_CUSTOMERS = f"""
SELECT id, id_client, c_insee, c_qualite_iris, codgeo, e_age, indice_conf_age, sex, rev FROM {PROFILES}"""

COMMUNE_STATS = f"""
SELECT c_insee, count(*) AS n_customers, count(*) FILTER ({TITLE_SEX} = 'Femme') AS femme,
       count(*) FILTER ({TITLE_SEX} = 'Homme') AS homme, avg(rev) AS mean_rev
FROM {LOCATED} LEFT JOIN {INDICATORS} USING (codgeo) WHERE c_insee IS NOT NULL GROUP BY c_insee"""
