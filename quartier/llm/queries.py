"""Predefined jobs, one per corpus operator, that run on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text), ``labels``
(doc_id, quality, toxic) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.llm.decontamination import find_contamination
from quartier.llm.exact_dedup import find_exact_copies
from quartier.llm.frames import text_or_empty
from quartier.llm.html_extraction import extract_main_text, train_block_tree
from quartier.llm.jaccard_join import JoinOptions, similarity_classes
from quartier.llm.mixing import mix_sources, word_count
from quartier.llm.page_examples import generate_example_pages
from quartier.llm.pseudonyms import pseudonymize
from quartier.llm.quality import score_documents
from quartier.llm.secret_examples import generate_example_findings
from quartier.llm.sharding import ShardTree, assign_shards
from quartier.llm.substring_dedup import remove_repeated_passages
from quartier.sources.tables import table_path
from quartier.toolkit.scratch import materialize

log = logging.getLogger(__name__)

SECRET_CONF_KEY = "spark.quartier.pseudonymSecret"
DEFAULT_SHARD_TREE = ShardTree.even(regions=2, racks=3, shards=4)

_DEMO_SECRET = "a public secret for trial runs"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _digest(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-gram benchmark matches, with a digest of the matched item ids."""
    matches = find_contamination(
        read_table(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window_words=10,
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the secret configured under ``SECRET_CONF_KEY``."""
    if not (secret := spark.conf.get(SECRET_CONF_KEY, None)):
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONF_KEY
        )
    pseudonymized = pseudonymize(
        read_table(spark, data_dir), (secret or _DEMO_SECRET).encode()
    )
    kinds = F.array_join(F.sort_array(F.array_distinct("pii.kind")), ",")
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("pii").cast("bigint").alias("n_replaced"),
        kinds.alias("kinds"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard >= 0.85 on four-word shingles)."""
    return similarity_classes(
        read_table(spark, data_dir), JoinOptions(width=4, threshold=0.85)
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring ASCII case."""
    return find_exact_copies(read_table(spark, data_dir)).withColumnRenamed(
        "sha256", "text_sha256"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13+ words seen in earlier documents; return word counts and the remaining text's digest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir), min_words=13, keep_layout=False
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages"),
        train_block_tree(generate_example_pages(spark)),
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def temperature_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized training mix with near-uniform source weights and at most four epochs per source."""
    token_counts = read_table(spark, data_dir).select(
        "doc_id", "source", word_count().cast("bigint").alias("n_tokens")
    )
    return mix_sources(materialize(token_counts, "sized"), tokens=F.col("n_tokens"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's low-quality and toxicity probabilities, and whether it passes the filter."""
    return score_documents(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def hash_tree_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard (of 24), slot, record size and checksum, and its shard after adding a 25th."""
    text_bytes = text_or_empty().cast("binary")
    records = read_table(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(records, DEFAULT_SHARD_TREE)
    return sharded.withColumn(
        "grown_shard",
        DEFAULT_SHARD_TREE.grown().shard_of(F.col("doc_id").cast("bigint")),
    )


JOBS = (
    html_extraction,
    quality_classifier,
    exact_dedup,
    ngram_jaccard_join,
    substring_dedup,
    benchmark_decontamination,
    pii_pseudonyms,
    temperature_mixing,
    hash_tree_sharding,
)
