"""Build a sharded training mix from raw documents: filter, deduplicate, decontaminate, mix, shard.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
preserves the input columns.

Edge cases: the three filtering stages drop rows with a null ``doc_id`` and keep at most one row per id, the one whose
text sorts last. The first also drops null texts and texts with no words; the others keep them. Texts are evaluated in
full regardless of length, and nulls in other columns are treated as ordinary values. Mixing repeats a document once
per epoch, and sharding keeps every row. Extra columns pass through, except that the last stage overwrites ``shard``
and ``slot``. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartier.llm.decontamination import drop_contaminated
from quartier.llm.frames import unpack_row, pack_row
from quartier.llm.jaccard_join import JoinOptions, drop_near_duplicates
from quartier.llm.mixing import mix_sources
from quartier.llm.quality import drop_flawed
from quartier.llm.queries import DEFAULT_SHARD_TREE, read_table
from quartier.llm.sharding import assign_shards
from quartier.toolkit.scratch import frees_scratch, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality or toxic documents using classifiers co-trained on the ``labels`` table."""
    return drop_flawed(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group."""
    return drop_near_duplicates(docs, JoinOptions(width=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any item in the ``benchmark`` table."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, targeting the original total word count."""
    return unpack_row(
        mix_sources(docs.select("doc_id", "source", "text", pack_row(docs)))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` (one of 24) and a ``slot`` within that shard."""
    return assign_shards(docs, DEFAULT_SHARD_TREE)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("temperature_mixing", mix),
    ("hash_tree_sharding", shard),
]


@frees_scratch
def _run_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir), name)
    return final_stage(docs.sparkSession, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    return _run_stages(read_table(spark, sf_dir), sf_dir)
