"""Shingle set construction and candidate filtering for the document similarity join.

Each shingle is stored as a 64-bit hash, and each set is identified by a 128-bit digest.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartier.llm.arrays import (
    Batches,
    TokenizedTexts,
    binary_array,
    distinct_per_list,
    list_sums,
    counts_to_offsets,
    raw_bytes,
    mark_run_starts,
    mix64,
    shingle_hashes,
    split_batches,
)
from quartier.llm.packed_shuffle import (
    BLOCK_SCHEMA,
    pack_by_partition,
    apply_per_partition,
    unpack_blocks,
)
from quartier.toolkit.joins import get_shuffle_partition_count

_PROBES_PER_PARTITION = 1_000_000
_SUMMARY_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, n_probes bigint, probes binary"
)


def min_required_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles that a set of size ``n_shingles`` must share to meet the threshold."""
    return F.expr(
        f"(n_shingles * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    return distinct_per_list(*shingle_hashes(words.hashes(), words.offsets, width))


def explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per ``doc_id`` and distinct ``shingle``."""

    def explode_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            shingles, offsets = _build_shingle_sets(batch["text"], width)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
            yield pa.record_batch(
                {"doc_id": doc_ids, "shingle": shingles.view(np.int64)}
            )

    return texts.mapInArrow(explode_batches, "doc_id bigint, shingle bigint")


def summarize_sets(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each document's ``n_shingles``, shingle set ``digest`` and ``probes``.

    Probes are the shingles whose hashes fall in the lowest fraction of the hash range. That fraction is set well
    above the fraction of a set that a similar set can be missing.
    """
    max_probe_hash = np.uint64(
        min(Fraction(1, 20) + 2 * (1 - threshold), 1) * (2**64 - 1) // 1
    )

    def summarize_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            shingles, offsets = _build_shingle_sets(batch["text"], width)
            hash_sums = np.column_stack(
                [list_sums(shingles, offsets), list_sums(mix64(shingles), offsets)]
            )
            is_probe = shingles <= max_probe_hash
            probe_offsets = counts_to_offsets(is_probe)[offsets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": binary_array(
                        hash_sums.ravel(), 2 * np.arange(len(offsets))
                    ),
                    "n_probes": np.diff(probe_offsets),
                    "probes": binary_array(shingles[is_probe], probe_offsets),
                }
            )

    return texts.mapInArrow(summarize_batches, _SUMMARY_SCHEMA)


def _mark_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: every occurrence of a duplicated key, and all but one occurrence of each."""
    order = np.argsort(keys)
    repeats_previous = ~mark_run_starts(keys[order])
    is_duplicate = np.empty(len(keys), bool)
    is_redundant = np.empty(len(keys), bool)
    is_duplicate[order], is_redundant[order] = (
        repeats_previous | np.roll(repeats_previous, -1),
        repeats_previous,
    )
    return is_duplicate, is_redundant


def _partition_probes(parts: int, batches: Batches) -> Batches:
    """Hash-partition the probes, storing each as a 32-bit fingerprint.

    A shingle duplicated within a batch is already known to be shared. One occurrence goes to its hash partition
    and the rest are spread by document id, so very common shingles do not cause partition skew.
    """
    for batch in split_batches(batches, "probes", 8 * _PROBES_PER_PARTITION):
        probes = raw_bytes(batch["probes"])[0].view(np.uint64)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), batch["n_probes"].to_numpy())
        is_duplicate, is_redundant = _mark_duplicates(probes)
        partition_ids = (
            np.where(is_redundant, mix64(doc_ids.view(np.uint64)), probes >> 32) % parts
        )
        yield pack_by_partition(
            partition_ids,
            [
                np.where(is_redundant, 0, probes).astype(np.uint32),
                doc_ids,
                is_duplicate,
            ],
        )


def _find_shared_probes(blocks: list[bytes]) -> pa.Table:
    fingerprints, doc_ids, known_shared = unpack_blocks(
        blocks, [np.uint32, np.int64, np.bool_]
    )
    return pa.table(
        {"doc_id": doc_ids[known_shared | _mark_duplicates(fingerprints)[0]]}
    )


def find_candidate_docs(summaries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``doc_id`` of each document that may have a near-duplicate.

    A document is pruned if it has more globally unique probes than the threshold allows a set to differ by.
    Fingerprint collisions only make pruning less effective, so there are no false negatives.
    """
    n_probes = summaries.agg(F.sum("n_probes")).first()[0] or 0
    n_partitions = max(
        n_probes // _PROBES_PER_PARTITION,
        get_shuffle_partition_count(summaries.sparkSession),
    )
    blocks = summaries.select("doc_id", "n_probes", "probes").mapInArrow(
        partial(_partition_probes, n_partitions), BLOCK_SCHEMA
    )
    shared = apply_per_partition(
        blocks, n_partitions, _find_shared_probes, "doc_id bigint"
    ).select("doc_id", F.lit(1).alias("slack"))
    slack = F.col("n_shingles") - min_required_overlap(threshold) - F.col("n_probes")
    base_slack = summaries.where("n_shingles > 0").select(
        "doc_id", slack.alias("slack")
    )
    total_slack = (
        base_slack.union(shared).groupBy("doc_id").agg(F.sum("slack").alias("slack"))
    )
    return total_slack.where("slack >= 0").select("doc_id")
