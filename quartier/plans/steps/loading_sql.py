"""DuckDB SQL for the results of ``quartier.plans.steps.loading``."""

from quartier.plans.ingestion_sql import (
    CELLS,
    COLUMN_TYPES,
    HEADER_FIELDS,
    LOADED_RECORDS,
)
from quartier.plans.sheets_sql import GEOCODED

RAW_FIELDS = f"SELECT table_name, id, column_name, field AS value FROM {CELLS} WHERE id IS NOT NULL"

NUMBERED_RECORDS = f"SELECT table_name, id, record_text FROM {LOADED_RECORDS}"

COLUMN_NAMES = f"SELECT table_name, header, column_name FROM {HEADER_FIELDS}"

STORED_TYPES = f"""
SELECT table_name, column_name, sql_type,
       CASE sql_type WHEN 'INT' THEN if(max(abs(try_cast(value AS DOUBLE))) >= 2 ^ 31, 'bigint', 'int')
                     WHEN 'VARCHAR(255)' THEN 'string'
                     ELSE if(max(abs(try_cast(value AS DOUBLE))) >= 1e8, 'decimal(31,2)', 'decimal(10,2)')
       END AS stored_type
FROM ({COLUMN_TYPES}) JOIN {CELLS} USING (table_name, column_name) GROUP BY table_name, column_name, sql_type"""

TABLE_COLUMNS = f"""
WITH types AS ({STORED_TYPES})
SELECT table_name, column_name, stored_type FROM types UNION SELECT table_name, 'id', 'bigint' FROM types"""

CUSTOMERS = "SELECT * FROM table_entree"

GEOCODE_LINKS = (
    f"SELECT id_client, c_insee, c_iris, c_qualite_iris, codgeo FROM ({GEOCODED})"
)

EXPORTED_GEOCODES = (
    f"SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM ({GEOCODED})"
)
