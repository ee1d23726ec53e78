"""Validate the CSV files in a drop folder, infer their schemas and read their rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from quartier.functions import csv_text
from quartier.sources.csv_reader import CsvSource, list_csv_files, read_records
from quartier.toolkit.scratch import materialize

# SQL names of the three column types that can be inferred.
INTEGER_TYPE = "INT"
DECIMAL_TYPE = "DECIMAL(10, 2)"
TEXT_TYPE = "VARCHAR(255)"

# Storage types for each numeric SQL type, with the maximum magnitude allowed for each. Precision is capped at 31
# digits, which every common database supports. Columns with larger numbers are stored losslessly as strings.
_TYPE_WIDENING = {
    INTEGER_TYPE: (
        (IntegerType(), 2**31 - 1),
        (LongType(), 9.2e18),
        (DecimalType(31, 0), 9e30),
    ),
    DECIMAL_TYPE: ((DecimalType(10, 2), 99_999_999.99), (DecimalType(31, 2), 9e28)),
}
_SCALE_BY_TYPE = {INTEGER_TYPE: 0, DECIMAL_TYPE: 2}

# Spark error classes that indicate an unreadable file. Any other error is not file-specific and aborts the load.
_READ_ERROR_CLASSES = ("FAILED_READ_FILE", "PATH_NOT_FOUND")


@dataclass(frozen=True)
class CsvColumn:
    """A CSV column with its original header and the type inferred from all of its values."""

    header: str
    sql_type: str
    stored_type: DataType
    n_missing: int

    @property
    def name(self) -> str:
        return self.header.lower()

    def value(self, field_expr: str) -> Column:
        """Convert a raw field, given as a SQL expression, to this column's storage type."""
        if self.sql_type != TEXT_TYPE and self.stored_type == StringType():
            return csv_text.number_as_text(field_expr, _SCALE_BY_TYPE[self.sql_type])
        return csv_text.typed_value(field_expr, self.stored_type)


@dataclass(frozen=True)
class CsvFile:
    """An inspected CSV file, with raw ``records`` (``id``, ``text``) and parsed ``rows`` (``id``, ``fields``).

    If ``error`` is set, the file has no records, rows or columns.
    """

    file_id: int
    name: str
    error: str | None = None
    columns: tuple[CsvColumn, ...] = ()
    n_rows: int = 0
    records: DataFrame | None = None
    rows: DataFrame | None = None

    @property
    def table_name(self) -> str:
        return table_name(self.name)

    @property
    def stored_names(self) -> list[str]:
        """Column names in the target table. A source ``id`` column is renamed to avoid clashing with the row number."""
        names = [column.name for column in self.columns]
        id_alias = "id_"
        while id_alias in names:
            id_alias += "_"
        return [id_alias if name == "id" else name for name in names]

    def text_rows(self) -> DataFrame:
        """Return the 1-based record number ``id`` and each field as raw text. Absent fields are null."""
        field_exprs = (
            f"get(fields, {position})" for position in range(len(self.columns))
        )
        return self.rows.selectExpr("id", *field_exprs).toDF("id", *self.stored_names)

    def typed_rows(self) -> DataFrame:
        """Return ``id`` and each field cast to its inferred type, with missing values as null."""
        values = (
            column.value(f"get(fields, {position})")
            for position, column in enumerate(self.columns)
        )
        return self.rows.select("id", *values).toDF("id", *self.stored_names)

    def rows_as(self, schema: StructType) -> DataFrame:
        """Return ``id`` and the other columns of ``schema``, matched by name. Missing or invalid values are null."""
        positions = {
            column.name: position for position, column in enumerate(self.columns)
        }
        values = (
            csv_text.typed_value(
                f"get(fields, {positions.get(field.name, -1)})", field.dataType
            ).alias(field.name)
            for field in schema
            if field.name != "id"
        )
        return self.rows.select("id", *values)


def table_name(file_name: str) -> str:
    return file_name.removesuffix(".csv").lower()


def summarize_error(error: Exception) -> str:
    """Return the first line of a Spark error, without its stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]


def _field_statistics(rows: DataFrame, header_widths: Sequence[int]) -> list[Row]:
    """Collect statistics per file and field position, up to one position past the end of the file's header."""
    header_width = F.from_json(F.lit(str(list(header_widths))), "array<int>")[
        F.col("file_no")
    ]
    # Every character that can start a number sorts before a colon, so most text values skip the regex.
    is_number = (F.col("value") < ":") & F.col("value").rlike(csv_text.NUMBER)
    return (
        rows.where("record_no > 0")
        .select(
            "file_no",
            "record_no",
            F.posexplode_outer(F.slice("fields", 1, header_width + 1)).alias(
                "place", "field"
            ),
        )
        .withColumn("value", csv_text.null_if_missing("field"))
        .withColumn("number", F.when(is_number, F.col("value").cast("double")))
        .groupBy("file_no", F.expr("coalesce(place, 0) AS place"))
        .agg(
            F.count("*").alias("n_fields"),
            F.count("value").alias("n_values"),
            F.count("number").alias("n_numbers"),
            F.count_if(
                F.isnotnull("number") & F.col("value").rlike(csv_text.INTEGER)
            ).alias("n_integers"),
            F.expr("coalesce(max(abs(number)), 0) AS magnitude"),
            F.expr("min(record_no) AS first_record"),
            F.expr("min(record_no) FILTER (WHERE field IS NULL) AS first_unreadable"),
        )
        .collect()
    )


def _infer_column(name: str, stats: Row | None, n_rows: int) -> CsvColumn:
    """Infer a column's type. Integer columns with nulls and all-null columns are inferred as decimal."""
    n_values, n_numbers, n_integers, magnitude = (
        (stats.n_values, stats.n_numbers, stats.n_integers, stats.magnitude)
        if stats
        else (0, 0, 0, 0)
    )
    if n_rows == 0 or n_numbers < n_values:
        return CsvColumn(name, TEXT_TYPE, StringType(), n_rows - n_values)
    sql_type = INTEGER_TYPE if n_integers == n_rows else DECIMAL_TYPE
    stored_type = next(
        (dtype for dtype, limit in _TYPE_WIDENING[sql_type] if magnitude <= limit),
        StringType(),
    )
    return CsvColumn(name, sql_type, stored_type, n_rows - n_values)


def _format_malformed_record_error(record_no: int) -> str:
    return f"record {record_no} has an unclosed quote or is not UTF-8"


def _get_validation_error(
    header: Sequence[str] | None, stats: Sequence[Row]
) -> str | None:
    """Validate a file's header and field statistics. Return the error message, or None if the file is valid."""
    if header is None:
        return _format_malformed_record_error(0)
    if stats and stats[0].first_unreadable is not None:
        return _format_malformed_record_error(stats[0].first_unreadable)
    if not header:
        return "the file has no header"
    if "" in header or len({name.lower() for name in header}) < len(header):
        return "the header has an empty or repeated name"
    if len(stats) > len(header):
        return (
            f"record {stats[len(header)].first_record} has more fields than the header"
        )
    return None


def _inspect_batch(spark: SparkSession, sources: Sequence[CsvSource]) -> list[CsvFile]:
    """Parse the records of all files once and infer their schemas in a single pass."""
    records, unclosed_quotes = read_records(spark, sources)
    rows = materialize(
        records.select(
            "file_no", "record_no", csv_text.split_fields("text").alias("fields")
        ),
        "fields",
    )
    headers = defaultdict(
        list, rows.where("record_no = 0").select("file_no", "fields").collect()
    )
    stats_by_file = defaultdict(list)
    for row in sorted(
        _field_statistics(
            rows, [len(headers[file_no] or ()) for file_no in range(len(sources))]
        )
    ):
        stats_by_file[row.file_no].append(row)

    def build_csv_file(file_no: int, source: CsvSource) -> CsvFile:
        header = headers[file_no]
        stats = stats_by_file[file_no]
        if error := (
            _format_malformed_record_error(unclosed_quotes[file_no])
            if file_no in unclosed_quotes
            else _get_validation_error(header, stats)
        ):
            return CsvFile(source.file_id, source.name, error)
        n_rows = stats[0].n_fields if stats else 0
        stats_by_position = dict(enumerate(stats))
        columns = tuple(
            _infer_column(name, stats_by_position.get(position), n_rows)
            for position, name in enumerate(header)
        )
        data_filter = f"file_no = {file_no} AND record_no > 0"
        data_dfs = (
            df.where(data_filter).drop("file_no").withColumnRenamed("record_no", "id")
            for df in (records, rows)
        )
        return CsvFile(source.file_id, source.name, None, columns, n_rows, *data_dfs)

    return [build_csv_file(file_no, source) for file_no, source in enumerate(sources)]


def _inspect_with_fallback(
    spark: SparkSession, sources: Sequence[CsvSource]
) -> list[CsvFile]:
    """Inspect all files in one batch. On a read error, retry each file separately to isolate the unreadable ones."""
    try:
        return _inspect_batch(spark, sources) if sources else []
    except (Py4JJavaError, PySparkException) as error:
        if not any(error_class in str(error) for error_class in _READ_ERROR_CLASSES):
            raise
        if len(sources) == 1:
            return [
                CsvFile(sources[0].file_id, sources[0].name, summarize_error(error))
            ]
        return [
            file
            for source in sources
            for file in _inspect_with_fallback(spark, [source])
        ]


def inspect_folder(
    spark: SparkSession, folder: str, only: Collection[str] | None = None
) -> list[CsvFile]:
    """Validate the CSV files in a folder, or those named in ``only``, and infer their schemas without sampling.

    A file is invalid if its header is missing or has an empty or duplicate name, if a record has an unclosed
    quote or more fields than the header, or if an older file maps to the same table name.
    """
    source_by_table, rejected, to_read = {}, [], []
    for source in list_csv_files(spark, folder):
        first_source = source_by_table.setdefault(table_name(source.name), source)
        if only is not None and source.name not in only:
            continue
        if first_source is not source:
            rejected.append(
                CsvFile(
                    source.file_id,
                    source.name,
                    f"the table name is taken by {first_source.name}",
                )
            )
        elif source.fault or not source.pieces:
            rejected.append(
                CsvFile(
                    source.file_id,
                    source.name,
                    source.fault or _get_validation_error([], []),
                )
            )
        else:
            to_read.append(source)
    return sorted(
        _inspect_with_fallback(spark, to_read) + rejected, key=lambda file: file.file_id
    )
