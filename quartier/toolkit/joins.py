"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.functions.base import quoted
from quartier.toolkit.scratch import materialize

# Config key and default for the broadcast threshold, in bytes on disk.
BROADCAST_SETTING = "spark.quartier.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 10 * 2**20

# Maximum number of copies of one row that a single task emits.
COPIES_PER_TASK = 1_000_000

# Number of 64-bit words in the ``split_by_keys`` hash bitmap. Even a full bitmap is small enough to broadcast.
_BITMAP_WORDS = 2**19


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and overestimates after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast threshold; otherwise leave it for a shuffle join."""
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return F.broadcast(df) if estimate_size_bytes(df) <= threshold else df


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return a shuffle partition count high enough to use the whole cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key before a step that is expensive relative to its input size.

    The partition count is explicit because adaptive query execution (AQE) would coalesce the small partitions.
    """
    return df.repartition(get_shuffle_partition_count(df.sparkSession), *keys)


def first_per_key(lookup_df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Deduplicate a lookup table, keeping the first loaded row (lowest ``id``) for each non-null key."""
    agg_exprs = [
        F.expr(f"min_by({name}, id) AS {name}") for name in map(quoted, columns)
    ]
    return lookup_df.where(F.isnotnull(key)).groupBy(key).agg(*agg_exprs)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table, broadcasting it if it is small to avoid shuffling ``df``."""
    return df.join(broadcast_if_small(lookup_df), on, how)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join to an aggregate that grows with the data.

    The aggregate is materialized first, so its actual size determines whether it is broadcast. If it is too large,
    AQE splits the skewed partitions of ``df``, which it cannot do when joining directly to an aggregation.
    """
    return join_lookup(df, materialize(agg_df, "summary"), on, how)


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``keys_df`` and rows whose key is not.

    Membership is tested against a bitmap of key hashes, whose size is bounded regardless of key cardinality. The
    first result can therefore include false positives, but all rows of a key stay together. Null is treated as a
    key, and both key columns must have the same type.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(_BITMAP_WORDS)).cast(
        "int"
    )
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.pmod(F.xxhash64(key), F.lit(64)).cast("int"),
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    bitmap_df = broadcast_if_small(materialize(bitmap_df, "marks"))
    in_bitmap = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return df.join(bitmap_df, in_bitmap, "semi"), df.join(bitmap_df, in_bitmap, "anti")


def left_join_skewed(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    copies_per_task: int = COPIES_PER_TASK,
) -> DataFrame:
    """Left join to a large, skewed table in which a key may have any number of rows but few distinct ones.

    Duplicate right-side rows are collapsed into one row with a count before the shuffle and exploded after the
    join. Copies beyond ``copies_per_task`` are distributed to other tasks in chunks of that size.
    """
    counts_df = (
        right_df.where(F.isnotnull(key))
        .groupBy(right_df.columns)
        .agg(F.count("*").alias("_copies"))
    )
    counts_df = materialize(counts_df, "partners")
    joined_df = join_lookup(left_df, counts_df, key)
    skewed_df = counts_df.where(F.col("_copies") > copies_per_task)
    if not skewed_df.isEmpty():
        remaining_copies = F.explode(
            F.sequence(
                F.col("_copies") - copies_per_task, F.lit(1), F.lit(-copies_per_task)
            )
        )
        overflow_df = join_aggregate(left_df, skewed_df, key, "inner").withColumn(
            "_copies", remaining_copies
        )
        joined_df = joined_df.union(repartition_by_keys(overflow_df, key, "_copies"))
    chunk_size = F.least(F.coalesce("_copies", F.lit(1)), F.lit(copies_per_task)).cast(
        "int"
    )
    return joined_df.withColumn(
        "_copies", F.explode(F.array_repeat(F.lit(True), chunk_size))
    ).drop("_copies")
