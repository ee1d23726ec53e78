"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartier.functions.base import as_column
from quartier.toolkit.joins import join_lookup, get_shuffle_partition_count
from quartier.toolkit.scratch import frees_scratch, materialize
from quartier.toolkit.session import settings

# Arrow batches can reach 64 MB by default, and both the JVM and the Python worker hold several of them off-heap.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def in_steps(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a multi-step operator with small Arrow batches and free all scratch data except its materialized result."""

    @wraps(operator)
    def wrapper(docs: DataFrame, *args, **kwargs) -> DataFrame:
        with settings(docs.sparkSession, _SMALL_BATCH_CONF):
            return frees_scratch(operator)(docs, *args, **kwargs)

    return wrapper


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct(*map(as_column, df.columns)).alias("row")


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand the ``row`` struct into columns and append ``extra_cols``, which replace fields of the same name."""
    row_fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *[F.col("row").getField(name).alias(name) for name in row_fields], *extra_cols
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the row with the greatest ``text`` for each ID.

    Only the IDs are shuffled to detect duplicates. If there are none, only the null filter is applied.
    """
    docs = docs.where(F.isnotnull("doc_id"))
    duplicate_ids = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = materialize(duplicate_ids, "repeated")
    duplicate_rows = join_lookup(docs, duplicate_ids, "doc_id", "semi").select(
        "doc_id", "text", pack_row(docs)
    )
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        F.max_by("row", F.struct("text", F.to_json("row"))).alias("row")
    )
    return unpack_row(deduplicated).unionByName(
        join_lookup(docs, duplicate_ids, "doc_id", "anti")
    )


def select_unique_docs(docs: DataFrame) -> DataFrame:
    """Select a bigint ``doc_id`` and a non-null ``text``, removing duplicate IDs with ``deduplicate_by_id``."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    )


def with_exclusive_cumsum(
    df: DataFrame, group_cols: Sequence[str], hash_col: str, amount: Column, ties: str
) -> DataFrame:
    """Add ``before``: the exclusive cumulative sum of ``amount`` per group, ordered by ``hash_col``, then ``ties``.

    ``hash_col`` is a 64-bit hash, so its leading bits split even the largest group into evenly sized strata. Each
    stratum is summed in its own window partition and offset by the total of the preceding strata. Group keys must
    not be null.
    """
    stratified = df.withColumn(
        "stratum",
        F.shiftright(
            hash_col, 62 - get_shuffle_partition_count(df.sparkSession).bit_length()
        ),
    )
    stratum_keys = [*group_cols, "stratum"]
    preceding_total = F.sum("total").over(
        Window.partitionBy(*group_cols).orderBy("stratum")
    ) - F.col("total")
    offsets = (
        stratified.groupBy(stratum_keys)
        .agg(F.sum(amount).alias("total"))
        .select(*stratum_keys, preceding_total.alias("shift"))
    )
    cumsum_window = (
        Window.partitionBy(stratum_keys)
        .orderBy(hash_col, ties)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = join_lookup(
        stratified, materialize(offsets, "strata"), stratum_keys, "inner"
    )
    return with_offsets.withColumn(
        "before", F.col("shift") + F.sum(amount).over(cumsum_window) - amount
    ).drop("stratum", "shift")
