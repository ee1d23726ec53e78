"""Aggregations used to build reports. All of them exclude rows with a null key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartier.functions.base import ratio


def value_counts(df: DataFrame, key: str, output_col: str = "counts") -> DataFrame:
    """Count the rows for each value of ``key``."""
    return df.where(F.isnotnull(key)).groupBy(key).agg(F.count("*").alias(output_col))


def normalize_to_shares(df: DataFrame, column: str) -> DataFrame:
    """Divide a column by its total."""
    return df.withColumn(column, ratio(column, df.agg(F.sum(column)).scalar()))


def value_shares(df: DataFrame, key: str, output_col: str = "share") -> DataFrame:
    """Return the fraction of rows for each value of ``key``. The fractions sum to 1."""
    return normalize_to_shares(value_counts(df, key, output_col), output_col)


def crosstab(
    df: DataFrame, key: str, pivot_col: str, output_cols: Mapping[str, str]
) -> DataFrame:
    """Count rows per ``key``, pivoted on ``pivot_col``. ``output_cols`` maps each pivot value to a column name."""
    counts = [
        F.count_if(F.col(pivot_col) == value).alias(name)
        for value, name in output_cols.items()
    ]
    return df.where(F.isnotnull(key)).groupBy(key).agg(*counts)


def group_mean(
    df: DataFrame, key: str, value_col: str, output_col: str = "mean"
) -> DataFrame:
    """Average ``value_col`` per key, ignoring nulls. The mean is null if all of a key's values are null."""
    return (
        df.where(F.isnotnull(key))
        .groupBy(key)
        .agg(F.avg(F.col(value_col).cast("double")).alias(output_col))
    )


def _aggregate_and_unpivot(
    df: DataFrame, aggs: Mapping[str, Column], label_col: str, output_col: str
) -> DataFrame:
    structs = [
        F.struct(F.lit(label).alias(label_col), agg.alias(output_col))
        for label, agg in aggs.items()
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def column_totals(
    df: DataFrame,
    columns: Iterable[str],
    label_col: str = "label",
    output_col: str = "total",
) -> DataFrame:
    """Return one row per column with its name and sum. The sum is 0 if the column has no non-null values."""
    sums = {
        column: F.coalesce(F.sum(column).cast("double"), F.lit(0.0))
        for column in columns
    }
    return _aggregate_and_unpivot(df, sums, label_col, output_col)


def band_counts(
    df: DataFrame, key: str, bands: Iterable[str], weight: Column | int = 1
) -> DataFrame:
    """Return the row ``counts`` for the given bands, weighted by ``weight`` and including empty bands."""
    counts = {
        band: F.coalesce(F.sum(F.when(F.col(key) == band, weight)), F.lit(0))
        for band in bands
    }
    return _aggregate_and_unpivot(df, counts, key, "counts")
