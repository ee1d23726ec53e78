"""Near-duplicate detection on name and address, blocked by postcode.

Similarity is the Jaccard index of the texts' character trigrams. Identical texts are deduplicated first.
Candidate pairs then come from MinHash LSH bands (Broder 1997), and each is verified by its exact similarity.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartier.functions.text import bare_key
from quartier.operators.columns import with_column_evaluated_once
from quartier.toolkit.components import connected_components_with_size
from quartier.toolkit.joins import join_aggregate, join_lookup, repartition_by_keys
from quartier.toolkit.scratch import frees_scratch, materialize

# Texts with fewer trigrams are too short to compare reliably.
MIN_TRIGRAMS = 10

HASHES_PER_BAND = 6
# False negative rate for a pair exactly at the similarity threshold. It drops quickly above the threshold.
MISS_RATE = 0.01

# Target task sizes: texts per shard when sorting bands, and rows per salt when generating a group's pairs.
TEXTS_PER_SHARD = 20_000
ROWS_PER_SALT = 500

# Per-text columns carried through to the LSH buckets.
_SUMMARY_COLUMNS = ("text_id", "bitmap", "length")


def _trigrams_expr(column: str) -> str:
    return f"array_distinct(transform(sequence(1, length({column}) - 2), i -> substring({column}, i, 3)))"


def _with_signatures(texts: DataFrame, threshold: float) -> DataFrame:
    """Add ``bands`` (LSH band hashes), ``bitmap`` (each trigram hashed to one bit) and ``length``.

    Two similar texts are very likely to share a band. The UDF is nested so that it is serialized with the task
    and executors do not need this package installed.
    """
    n_bands = (
        1
        if threshold == 1
        else math.ceil(math.log(MISS_RATE) / math.log1p(-(threshold**HASHES_PER_BAND)))
    )
    multipliers = (
        np.random.default_rng(0).integers(
            2**32, size=(n_bands, HASHES_PER_BAND), dtype=np.uint32
        )
        | 1
    )

    @F.arrow_udf("bands array<bigint>, bitmap bigint")
    def compute_signatures(batch: pa.Array) -> pa.Array:
        def mix64(values: np.ndarray) -> np.ndarray:
            values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
            values = (values ^ values >> 27) * 0x94D049BB133111EB
            return values ^ values >> 31

        # Concatenate the texts to hash all trigrams in one pass, dropping the two that cross the end of each text.
        strings = batch.to_pylist()
        chars = np.frombuffer("".join(strings).encode() + b"  ", np.uint8).astype(
            np.uint64
        )
        n_trigrams = np.array([len(text) - 2 for text in strings])
        ends = np.cumsum(n_trigrams + 2)
        hashes = mix64(
            np.delete(
                chars[:-2] << 16 | chars[1:-1] << 8 | chars[2:],
                np.r_[ends - 2, ends - 1],
            )
        )
        starts = np.cumsum(n_trigrams) - n_trigrams
        hashes32 = hashes.astype(np.uint32)
        bands = np.zeros((len(multipliers), len(strings)), np.uint64)
        for band, band_multipliers in zip(bands, multipliers):
            for multiplier in band_multipliers:
                band[:] = mix64(
                    band + np.minimum.reduceat(hashes32 * multiplier, starts)
                )
        bands_by_text = pa.ListArray.from_arrays(
            np.arange(len(strings) + 1) * len(bands), bands.T.ravel().view(np.int64)
        )
        bitmaps = np.bitwise_or.reduceat(np.uint64(1) << (hashes >> 58), starts).view(
            np.int64
        )
        return pa.StructArray.from_arrays(
            [bands_by_text, pa.array(bitmaps)], ["bands", "bitmap"]
        )

    signatures = texts.withColumn("signature", compute_signatures("text"))
    return signatures.selectExpr(
        *texts.columns, "length(text) AS length", "signature.*"
    )


def _build_lsh_buckets(texts: DataFrame, texts_per_share: int) -> DataFrame:
    """Return one row per text and ``bucket``, with the bucket size as ``count``, excluding singleton buckets.

    A bucket is a band hash within a postcode. Each postcode's bands are sharded according to its text count. A
    text is shuffled once to each shard in which it has a band. Most bands are unique and are filtered out there.
    """
    shard_counts = texts.groupBy("cp").agg(
        F.ceil(F.count("*") / texts_per_share).alias("shares")
    )
    sharded = join_aggregate(texts, shard_counts, "cp").selectExpr(
        "*",
        "explode(array_distinct(transform(bands, band -> pmod(band, shares)))) AS share",
    )
    sharded = sharded.selectExpr(
        *_SUMMARY_COLUMNS,
        "cp",
        "share",
        "filter(bands, band -> pmod(band, shares) = share) AS bands",
    )
    bands = repartition_by_keys(sharded, "cp", "share").selectExpr(
        *_SUMMARY_COLUMNS, "cp", "share", "explode(bands) AS band"
    )
    band_counts = bands.withColumn(
        "count", F.count("*").over(Window.partitionBy("band", "cp", "share"))
    )
    return band_counts.where("count > 1").selectExpr(
        *_SUMMARY_COLUMNS, "xxhash64(cp, band) AS bucket", "count"
    )


def _assign_salt(id_column: str, size_column: str) -> Column:
    """Return a salt, ``tile``, that spreads a large group across tasks.

    The other side of the join must be replicated to every salt with ``_explode_salts``.
    """
    return F.expr(
        f"pmod(xxhash64({id_column}), 1 + {size_column} DIV {ROWS_PER_SALT}) AS tile"
    )


def _explode_salts(size_column: str) -> Column:
    return F.expr(f"explode(sequence(0L, {size_column} DIV {ROWS_PER_SALT})) AS tile")


def _generate_candidate_pairs(buckets: DataFrame, threshold: float) -> DataFrame:
    """Return the text pairs that share a bucket and pass the bitmap prefilter. Pairs are not deduplicated."""
    left = repartition_by_keys(
        buckets.select("*", _assign_salt("text_id", "count")), "bucket", "tile"
    ).alias("a")
    right = buckets.select("*", _explode_salts("count")).alias("b")
    # Each differing bit implies a trigram found in only one text, so pairs with too many can be pruned.
    bitmap_filter = f"bit_count(a.bitmap ^ b.bitmap) * {1 + threshold}D <= (a.length + b.length) * {1 - threshold}D"
    pairs = left.join(right, ["bucket", "tile"]).where(
        f"a.text_id < b.text_id AND {bitmap_filter}"
    )
    return pairs.selectExpr("a.text_id AS text_a", "b.text_id AS text_b")


def _filter_by_similarity(
    candidates: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Keep the candidates whose exact ``similarity`` meets the threshold. Only candidate texts are shuffled."""
    candidate_ids = candidates.selectExpr(
        "stack(2, text_a, text_b) AS text_id"
    ).distinct()
    texts = join_aggregate(
        texts.select("text_id", "text", "cp", "copies"),
        candidate_ids,
        "text_id",
        "semi",
    )
    texts = materialize(texts, "paired")
    candidates = repartition_by_keys(candidates, "text_a", "text_b")
    pairs = join_lookup(
        candidates,
        texts.selectExpr("text_id AS text_a", "text AS a"),
        "text_a",
        "inner",
    )
    pairs = join_lookup(
        pairs,
        texts.selectExpr("text_id AS text_b", "text AS b", "cp", "copies"),
        "text_b",
        "inner",
    )
    trigrams = pairs.selectExpr(
        "*", f"{_trigrams_expr('a')} AS grams_a", f"{_trigrams_expr('b')} AS grams_b"
    )
    sizes = F.expr(
        "struct(size(grams_a) AS a, size(grams_b) AS b, size(array_intersect(grams_a, grams_b)) AS shared)"
    )
    return (
        with_column_evaluated_once(trigrams, "n", sizes)
        .withColumn("similarity", F.expr("n.shared / (n.a + n.b - n.shared)"))
        .where(f"least(n.a, n.b) >= {MIN_TRIGRAMS} AND similarity >= {threshold}D")
        .select("text_a", "text_b", "cp", "copies", "similarity")
    )


def _expand_to_id_pairs(
    similar_pairs: DataFrame, exact_duplicates: DataFrame
) -> DataFrame:
    """Expand text pairs to record id pairs. A text not in ``exact_duplicates`` has the id of its only record."""
    left_ids = exact_duplicates.selectExpr("text_id AS text_a", "id AS copy_a")
    right_ids = exact_duplicates.select(
        F.col("text_id").alias("text_b"),
        _explode_salts("copies"),
        F.col("id").alias("copy_b"),
    )
    left_expanded = similar_pairs.join(left_ids, "text_a", "left").withColumn(
        "a", F.coalesce("copy_a", "text_a")
    )
    return (
        repartition_by_keys(
            left_expanded.select("*", _assign_salt("a", "copies")), "text_b", "tile"
        )
        .join(right_ids, ["text_b", "tile"], "left")
        .withColumn("b", F.coalesce("copy_b", "text_b"))
        .where("text_a != text_b OR a < b")
        .selectExpr("least(a, b) AS id_a", "greatest(a, b) AS id_b", "cp", "similarity")
    )


def _find_similar_texts(
    customers: DataFrame, threshold: float, texts_per_share: int
) -> tuple[DataFrame, DataFrame]:
    """Return the similar text pairs, with a self-pair per duplicated text, and the exact-duplicate records."""
    if not 0.7 <= threshold <= 1:
        raise ValueError("the threshold must be from 0.7 to 1")
    text = F.concat(bare_key("prenom"), bare_key("nom"), bare_key("adresse"))
    records = with_column_evaluated_once(
        customers.where("cp IS NOT NULL"), "text", text
    )
    records = materialize(
        records.where(F.length("text") >= MIN_TRIGRAMS + 2).select("id", "cp", "text"),
        "entries",
    )
    texts = records.groupBy("cp", "text").agg(
        F.min("id").alias("text_id"), F.count("*").alias("copies")
    )
    texts = materialize(_with_signatures(texts, threshold), "texts")

    duplicate_texts = texts.where("copies > 1").select(
        "cp", "text", "text_id", "copies"
    )
    buckets = materialize(_build_lsh_buckets(texts, texts_per_share), "buckets")
    candidates = _generate_candidate_pairs(buckets, threshold).union(
        duplicate_texts.select("text_id", "text_id")
    )
    similar_pairs = _filter_by_similarity(
        materialize(candidates.distinct(), "candidates"), texts, threshold
    )
    return similar_pairs, join_lookup(records, duplicate_texts, ["cp", "text"], "inner")


def find_near_duplicates(
    customers: DataFrame, threshold: float = 0.8, texts_per_share: int = TEXTS_PER_SHARD
) -> DataFrame:
    """Return the pairs ``id_a`` < ``id_b`` within a ``cp`` whose similarity is at least ``threshold``.

    Records are compared on first name, surname and address. Pairs with similarity 1 are never missed, so n
    copies of a record produce n(n-1)/2 rows. Use ``near_duplicate_groups`` for heavily duplicated data.
    """
    return _expand_to_id_pairs(
        *_find_similar_texts(customers, threshold, texts_per_share)
    )


@frees_scratch
def near_duplicate_groups(customers: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return each ``id`` that has a near duplicate, with the minimum id and size of its connected component."""
    similar_pairs, exact_duplicates = _find_similar_texts(
        customers, threshold, TEXTS_PER_SHARD
    )
    edges = (
        similar_pairs.select("text_a", "text_b")
        .union(exact_duplicates.select("id", "text_id"))
        .toDF("a", "b")
    )
    return connected_components_with_size(edges).toDF("id", "group_id", "group_size")
