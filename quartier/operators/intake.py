"""Record-level validation of customer deliveries, so that an invalid record does not fail the whole load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from quartier.functions import csv_text
from quartier.operators.columns import with_column_evaluated_once
from quartier.sources.schemas import CUSTOMER_SCHEMA
from quartier.toolkit.joins import join_lookup

DELIVERY_PREFIX = "Entree_"
OK = "ok"


def _customer_fields() -> list[StructField]:
    return [
        field for field in StructType.fromDDL(CUSTOMER_SCHEMA) if field.name != "id"
    ]


def _field_expr(name: str) -> str:
    return f"get(fields, place_of_{name})"


def _is_invalid_integer(name: str) -> Column:
    field = _field_expr(name)
    return (
        csv_text.null_if_missing(field).isNotNull()
        & csv_text.typed_value(field, IntegerType()).isNull()
    )


def validate_records(
    records: DataFrame, file_listing: DataFrame, prefix: str = DELIVERY_PREFIX
) -> DataFrame:
    """Validate each non-blank record of the CSV files whose names start with ``prefix``.

    Each record is parsed using its own file's header. ``verdict`` holds the first failed check, or 'ok'.
    ``records`` may be a streaming DataFrame. Pass the result to ``get_accepted_records`` and
    ``get_rejected_records``.
    """
    deliveries = file_listing.where(
        F.col("file_name").startswith(prefix) & F.col("file_name").endswith(".csv")
    )
    header_names = F.coalesce(csv_text.split_fields(F.lower("header_line")), F.array())
    index_exprs = (
        f"int(array_position(names, '{field.name}')) - 1 AS place_of_{field.name}"
        for field in _customer_fields()
    )
    headers = deliveries.withColumn("names", header_names).selectExpr(
        "file_id", "file_name", "size(names) AS width", *index_exprs
    )

    non_blank = join_lookup(
        records.where(F.trim("record_text") != ""), headers, "file_id", "inner"
    )
    parsed = with_column_evaluated_once(
        non_blank, "fields", csv_text.split_fields("record_text")
    )
    status = (
        F.when(csv_text.has_odd_quotes("record_text"), "bad_quotes")
        .when(F.expr("size(fields) > width"), "too_many_fields")
        .when(F.expr("size(fields) < width"), "too_few_fields")
        .when(_is_invalid_integer("cp"), "bad_cp")
        .when(_is_invalid_integer("num_voie"), "bad_num_voie")
        .otherwise(OK)
    )
    return parsed.withColumn("verdict", status)


def get_accepted_records(validated: DataFrame) -> DataFrame:
    """Return the valid records as typed customer rows, with their record id and source file name."""
    typed_columns = (
        csv_text.typed_value(_field_expr(field.name), field.dataType).alias(field.name)
        for field in _customer_fields()
    )
    return validated.where(F.col("verdict") == OK).select(
        "record_id", "file_name", *typed_columns
    )


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the invalid records, with their raw text and the rejection reason in ``verdict``."""
    return validated.where(F.col("verdict") != OK).select(
        "record_id", "file_name", "record_text", "verdict"
    )
