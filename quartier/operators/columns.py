"""Helpers for validating, renaming and adding columns."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str = "the input"
) -> DataFrame:
    """Return ``df`` if it has all required columns; otherwise raise a ``ValueError`` listing the missing ones."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in required_cols if name.lower() not in existing_cols]
    if missing_cols:
        raise ValueError(
            f"{table_name} lacks the column(s) {', '.join(map(repr, missing_cols))}"
        )
    return df


def normalize_name(name: str) -> str:
    """Lowercase a name and replace each character other than a-z and 0-9 with an underscore."""
    return re.sub("[^a-z0-9]", "_", name.lower())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalise every column name. Raise a ``ValueError`` if any normalised names collide."""
    names = [normalize_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"several columns normalise to {', '.join(map(repr, duplicates))}"
        )
    return df.toDF(*names)


def cast_codes_to_string(df: DataFrame, **lengths: int) -> DataFrame:
    """Cast code columns to string, zero-padding numeric ones to the given length to restore leading zeros."""
    is_numeric = {
        field.name.lower(): isinstance(field.dataType, NumericType)
        for field in df.schema
    }

    def cast_to_string(name: str) -> Column:
        if not is_numeric[name]:
            return F.col(name).cast("string")
        return F.when(
            F.isnotnull(name),
            F.format_string(f"%0{lengths[name]}d", F.col(name).cast("bigint")),
        )

    return df.withColumns({name: cast_to_string(name) for name in lengths})


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through ``explode``, so that predicate pushdown does not re-evaluate it in filters."""
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))
