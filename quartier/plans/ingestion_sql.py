"""DuckDB SQL for the results of ``quartier.plans.ingestion``, computed from the archive without restoring files."""


def _fields(record: str) -> str:
    raw_fields = (
        f"""regexp_extract_all({record} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    )
    return f"""list_transform({raw_fields}, lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f))"""


def _has_unbalanced_quotes(record: str) -> str:
    return f"""len(string_split({record}, '"')) % 2 = 0"""


def _null_if_missing(field: str) -> str:
    null_markers = (
        "('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NULL', 'null', 'NaN', 'nan', 'None')"
    )
    return f"if({field} IN {null_markers}, NULL, {field})"


def _is_integer(value: str) -> str:
    return f"regexp_full_match({value}, ' *[+-]?[0-9]+ *')"


def try_cast_int(value: str) -> str:
    return f"try_cast(if({_is_integer(value)}, {value}, NULL) AS INT)"


_HEADERS = f"""(
SELECT *, coalesce({_fields("header_line")}, []) AS headers, list_transform(headers, lambda h: lower(h)) AS names
FROM csv_files)"""

_RECORDS = f"""(
SELECT *, {_fields("record_text")} AS fields, row_number() OVER (PARTITION BY file_id ORDER BY record_id) AS id
FROM csv_records WHERE trim(record_text, ' ') <> '')"""

FILES = f"""(
SELECT f.*, lower(file_name[:-5]) AS table_name, coalesce(n_rows, 0) AS n_rows,
       len(names) > 0 AND NOT list_contains(names, '') AND list_unique(names) = len(names)
           AND coalesce(NOT unclosed AND widest <= len(names), true)
           AND file_id = min(file_id) OVER (PARTITION BY lower(file_name)) AS loaded
FROM {_HEADERS} f
LEFT JOIN (SELECT file_id, count(*) AS n_rows, bool_or({_has_unbalanced_quotes("record_text")}) AS unclosed,
                  max(len(fields)) AS widest
           FROM {_RECORDS} GROUP BY file_id) USING (file_id)
WHERE suffix(file_name, '.csv') AND NOT contains(file_name, '/'))"""

LOADED_RECORDS = f"(SELECT * FROM {FILES} JOIN {_RECORDS} USING (file_id) WHERE loaded)"

HEADER_FIELDS = f"""(
SELECT file_id, file_name, table_name, n_rows, unnest(headers) AS header, unnest(names) AS column_name,
       generate_subscripts(names, 1)::INT AS ordinal
FROM {FILES} WHERE loaded)"""

CELLS = f"""(
SELECT h.*, id, fields[ordinal] AS field, {_null_if_missing("field")} AS value
FROM {HEADER_FIELDS} h LEFT JOIN {_RECORDS} USING (file_id))"""

FILE_LOAD_STATUSES = f"""
SELECT file_id, file_name, table_name, if(loaded, 'loaded', 'failed') AS status, if(loaded, n_rows, 0) AS n_rows
FROM {FILES}"""

COLUMN_TYPES = f"""
SELECT table_name, ordinal, column_name,
       CASE WHEN n_rows = 0 THEN 'VARCHAR(255)'
            WHEN count(*) FILTER ({_is_integer("value")}) = n_rows THEN 'INT'
            WHEN bool_and(value IS NULL
                          OR regexp_full_match(value, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'))
                THEN 'DECIMAL(10, 2)'
            ELSE 'VARCHAR(255)' END AS sql_type,
       n_rows - count(value) AS n_missing
FROM {CELLS} GROUP BY table_name, ordinal, column_name, n_rows"""

STORED_VALUES = f"""
SELECT table_name, id, column_name,
       CASE sql_type WHEN 'INT' THEN try_cast(value AS HUGEINT)::VARCHAR
                     WHEN 'DECIMAL(10, 2)' THEN round(try_cast(value AS DECIMAL(38, 18)), 2)::VARCHAR
                     ELSE value END AS value
FROM {CELLS} JOIN ({COLUMN_TYPES}) USING (table_name, column_name) WHERE id IS NOT NULL"""


def _field_by_name(column: str) -> str:
    return _null_if_missing(f"fields[list_position(names, '{column}')]")


RECORD_VALIDATION_RESULTS = f"""
SELECT record_id, file_name,
       CASE WHEN {_has_unbalanced_quotes("record_text")} THEN 'bad_quotes'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN {_field_by_name("cp")} IS NOT NULL AND {try_cast_int(_field_by_name("cp"))} IS NULL THEN 'bad_cp'
            WHEN {_field_by_name("num_voie")} IS NOT NULL AND {try_cast_int(_field_by_name("num_voie"))} IS NULL THEN 'bad_num_voie'
            ELSE 'ok' END AS verdict,
       if(verdict = 'ok', {_field_by_name("id_client")}, NULL) AS id_client,
       if(verdict = 'ok', {try_cast_int(_field_by_name("cp"))}, NULL) AS cp,
       if(verdict = 'ok', {try_cast_int(_field_by_name("num_voie"))}, NULL) AS num_voie,
       if(verdict = 'ok', {_field_by_name("ville")}, NULL) AS ville
FROM {_HEADERS} JOIN {_RECORDS} USING (file_id)
WHERE prefix(file_name, 'Entree_') AND suffix(file_name, '.csv')"""

EXPORTED_CUSTOMERS = (
    "SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM table_entree"
)
