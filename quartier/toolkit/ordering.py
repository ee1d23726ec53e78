"""Global row numbers and running totals without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartier.functions.base import ColumnOrName
from quartier.toolkit.joins import join_lookup
from quartier.toolkit.literal import create_literal_df
from quartier.toolkit.scratch import materialize

SLICE_COLUMN = "_slice"


def with_range_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition the rows into roughly equal partitions and add the partition ID as ``SLICE_COLUMN``.

    The partition boundaries are non-deterministic, so materialize the result before reading it more than once.
    """
    return df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def with_running_counts(
    df: DataFrame, order_by: Sequence[ColumnOrName], count_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add a running total ``<name>`` and a grand total ``final_<name>`` for each entry of ``count_exprs``.

    The expressions must be non-null integers. Running totals are computed within each range partition and offset
    by the sum of the preceding partitions; only the per-partition sums are collected to the driver.
    """
    partitioned_df = materialize(with_range_slices(df, order_by), "ordered")
    totals, offsets = [0] * len(count_exprs), []
    for partition_id, subtotals in sorted(
        partitioned_df.groupBy(SLICE_COLUMN)
        .agg(F.array(*map(F.sum, count_exprs.values())))
        .collect()
    ):
        offsets.append((partition_id, totals))
        totals = [total + subtotal for total, subtotal in zip(totals, subtotals)]
    offsets_df = create_literal_df(
        df.sparkSession, offsets, f"{SLICE_COLUMN} int, _before array<bigint>"
    )

    running_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_columns = {}
    for i, (name, count_expr) in enumerate(count_exprs.items()):
        total_columns[name] = F.col("_before")[i] + F.sum(count_expr).over(
            running_window
        )
        total_columns[f"final_{name}"] = F.lit(totals[i])
    return (
        join_lookup(partitioned_df, offsets_df, SLICE_COLUMN, "inner")
        .withColumns(total_columns)
        .drop(SLICE_COLUMN, "_before")
    )


def with_position(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a 1-based global row number as ``pos``."""
    return with_running_counts(df, order_by, {"pos": F.lit(1)}).drop("final_pos")


def storage_location() -> Column:
    """Return a row's location in a Spark-written Parquet table: task number, file number within the task, row index."""
    return F.expr(r"""named_struct(
            'task', int(regexp_extract(_metadata.file_name, r'^part-(\d+)')),
            'file', int(regexp_extract(_metadata.file_name, r'.*c(\d+)[.]')),
            'row', _metadata.row_index)""")


def with_stored_position(df: DataFrame, table_col: str, location_col: str) -> DataFrame:
    """Add the row number ``pos`` to rows of tables that were written in sorted order, without re-sorting them.

    ``table_col`` identifies each row's table, and ``location_col`` holds its ``storage_location``.
    """
    keyed_df = df.withColumn(
        "_file", F.struct(f"{location_col}.task", f"{location_col}.file")
    )
    file_offset = F.sum("count").over(
        Window.partitionBy(table_col).orderBy("_file")
    ) - F.col("count")
    offsets_df = (
        keyed_df.groupBy(table_col, "_file")
        .count()
        .select(table_col, "_file", file_offset.alias("_before"))
    )
    return join_lookup(keyed_df, offsets_df, [table_col, "_file"]).selectExpr(
        *df.columns, f"_before + {location_col}.row + 1 AS pos"
    )
