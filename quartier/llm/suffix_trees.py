"""Find the maximal repeats of a corpus by building its suffix tree one subtree at a time.

The tree is partitioned as in ERA (Mansour et al., VLDB 2011): prefixes are extended until the suffixes under
each fit in a task's memory, and adjacent small subtrees are packed into one group. Each suffix fits in a single
integer because every word is hashed to one letter of a small alphabet, and the tree is truncated one letter past
the minimum repeat length. Equal words hash to equal letters, so there are no false negatives. Different words
can collide, so the repeats must be verified against the original words afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartier.llm.arrays import (
    Batches,
    TokenizedTexts,
    binary_array,
    counts_to_offsets,
    concat_ranges,
    raw_bytes,
    mark_run_starts,
    mix64,
    split_batches,
)
from quartier.llm.packed_shuffle import (
    BLOCK_SCHEMA,
    pack_by_partition,
    apply_per_partition,
    unpack_blocks,
)
from quartier.toolkit.scratch import materialize

# Number of suffixes that one task sorts at once; each takes about 100 bytes of working memory.
GROUP_SUFFIXES = 1_000_000
MAX_DEPTH = 59

_SUFFIXES_PER_SLICE = 1_000_000
_BOUNDARY_SCHEMA = "doc_id bigint, start int, source_id bigint, source_start int"


class SuffixLeaves(NamedTuple):
    """Parallel arrays holding each suffix's label, document id and starting word index."""

    label: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray

    def take(self, selection: np.ndarray) -> SuffixLeaves:
        return SuffixLeaves(*(column[selection] for column in self))


@dataclass(frozen=True)
class SuffixEncoding:
    """Encoding of suffixes as integer labels whose numeric order matches the tree's leaf order.

    Bit layout, from most significant: the path (the first ``depth`` letters), the next letter, and the letter
    preceding the suffix. The last two are offset by one, with 0 reserved for a document boundary.
    """

    depth: int

    @property
    def letter_bits(self) -> int:
        return min(8, (MAX_DEPTH + 2) // (self.depth + 2))

    @property
    def context_bits(self) -> int:
        return self.letter_bits + 1

    def path(self, label: np.ndarray) -> np.ndarray:
        return label >> 2 * self.context_bits

    def branch(self, label: np.ndarray) -> np.ndarray:
        """Return the bits holding the path and the next letter."""
        return label >> self.context_bits

    def letter_before(self, label: np.ndarray) -> np.ndarray:
        return label & (2**self.context_bits - 1)

    def spell(self, batches: Batches) -> Batches:
        """Encode each ``text`` as ``letters``, one byte per word."""
        for batch in split_batches(batches):
            words = TokenizedTexts.of(batch["text"])
            letters = (words.hashes() >> (64 - self.letter_bits)).astype(np.uint8)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "letters": binary_array(letters, words.offsets),
                }
            )

    def leaves(self, batch: pa.RecordBatch) -> SuffixLeaves:
        """Return all suffixes of at least ``depth`` letters. Every document must have at least one."""
        letters, offsets = raw_bytes(batch["letters"])
        letters = np.append(letters, 0).astype(np.int64)
        paths, length = letters, 1
        while step := min(length, self.depth - length):
            added_bits = step * self.letter_bits
            paths = paths[:-step] << added_bits | paths[step:] & (2**added_bits - 1)
            length = length + step
        counts = np.diff(offsets) - self.depth + 1
        positions = concat_ranges(offsets[:-1], counts)
        bounds = counts_to_offsets(counts)
        next_letters = letters[positions + self.depth] + 1
        prev_letters = letters[positions - 1] + 1
        next_letters[bounds[1:] - 1] = prev_letters[bounds[:-1]] = 0
        labels = (
            paths[positions] << self.context_bits | next_letters
        ) << self.context_bits | prev_letters
        return SuffixLeaves(
            labels,
            np.repeat(batch["doc_id"].to_numpy(), counts),
            concat_ranges(0, counts).astype(np.int32),
        )

    def parting_depths(self, labels: np.ndarray) -> np.ndarray:
        """Return each leaf's longest common prefix (LCP) length with the previous leaf, given sorted labels."""
        paths = self.path(labels)
        branches = self.branch(labels)
        letter_weights = 1 << np.arange(self.depth) * self.letter_bits
        path_lcp = self.depth - np.searchsorted(
            letter_weights, paths[1:] ^ paths[:-1], side="right"
        )
        same_branch = (branches[1:] == branches[:-1]) & (
            branches[1:] % 2**self.context_bits > 0
        )
        return np.append(0, path_lcp + same_branch)


class PrefixGroups(NamedTuple):
    """Consecutive path ranges, with their lower bounds in ``lows`` and their group counts in ``shares``.

    A range spans multiple groups only if it is a skewed node: a single path with more suffixes than fit in a group.
    """

    lows: np.ndarray
    shares: np.ndarray

    def range_of(self, paths: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.lows, paths, side="right") - 1


def _count_suffixes(
    encoded: DataFrame, spelling: SuffixEncoding, lower_bounds: np.ndarray
) -> np.ndarray:
    """Count the suffixes under each prefix, given each prefix's lowest path."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(len(lower_bounds), np.int64)
        for batch in split_batches(batches, "letters", _SUFFIXES_PER_SLICE):
            paths = np.sort(spelling.path(spelling.leaves(batch).label))
            counts += np.diff(np.searchsorted(paths, lower_bounds), append=len(paths))
        yield pa.record_batch(
            {"prefix": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    totals = (
        encoded.mapInArrow(count_partition, "prefix bigint, n bigint")
        .groupBy("prefix")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(len(lower_bounds), np.int64)
    counts[totals["prefix"].to_numpy()] = totals["n"].to_numpy()
    return counts


def plan_groups(
    encoded: DataFrame, spelling: SuffixEncoding, capacity: int
) -> PrefixGroups:
    """Extend prefixes until each has at most ``capacity`` suffixes or reaches full depth, then pack them into groups.

    One count per prefix is collected to the driver. Each pass adds at most one alphabet's worth of prefixes per group.
    """
    total = encoded.agg(F.sum(F.length("letters") - spelling.depth + 1)).first()[0] or 0
    lower_bounds = np.zeros(1, np.int64)
    lengths = np.zeros(1, np.int64)
    counts = np.array([total])
    while True:
        required_letters = np.ceil(
            np.log2(np.maximum(counts / capacity, 1)) / spelling.letter_bits
        ).astype(np.int64)
        added_letters = np.minimum(required_letters, spelling.depth - lengths)
        if not added_letters.any():
            break
        n_children = 1 << added_letters * spelling.letter_bits
        lengths = np.repeat(lengths + added_letters, n_children)
        lower_bounds = np.repeat(lower_bounds, n_children) + (
            concat_ranges(0, n_children)
            << (spelling.depth - lengths) * spelling.letter_bits
        )
        counts = _count_suffixes(encoded, spelling, lower_bounds)

    range_starts, remaining_capacity = [], -1
    for index, count in enumerate(counts.tolist()):
        if count > remaining_capacity:
            range_starts.append(index)
            remaining_capacity = capacity
        remaining_capacity -= count
    return PrefixGroups(
        lower_bounds[range_starts], np.maximum(-(-counts[range_starts] // capacity), 1)
    )


def _partition_suffixes(
    spelling: SuffixEncoding, groups: PrefixGroups, batches: Batches
) -> Batches:
    """Partition suffixes by prefix group, salting skewed nodes to spread them across their groups."""
    group_offsets = counts_to_offsets(groups.shares)
    for batch in split_batches(batches, "letters", _SUFFIXES_PER_SLICE):
        leaves = spelling.leaves(batch)
        range_ids = groups.range_of(spelling.path(leaves.label))
        group_ids = group_offsets[range_ids]
        group_counts = groups.shares[range_ids]
        skewed = np.flatnonzero(group_counts > 1)
        salts = (mix64(leaves.doc_id[skewed].view(np.uint64)) >> 2).view(
            np.int64
        ) + leaves.start[skewed]
        group_ids[skewed] += salts % group_counts[skewed]
        yield pack_by_partition(group_ids, leaves)


def _replicate_skewed_first_leaves(
    encoded: DataFrame, spelling: SuffixEncoding, groups: PrefixGroups
) -> DataFrame:
    """Build blocks that replicate the first leaf of each branch of a skewed node to all of that node's groups."""

    def find_local_first_leaves(batches: Batches) -> Batches:
        for batch in split_batches(batches, "letters", _SUFFIXES_PER_SLICE):
            leaves = spelling.leaves(batch)
            leaves = leaves.take(
                groups.shares[groups.range_of(spelling.path(leaves.label))] > 1
            )
            leaves = leaves.take(
                np.lexsort([leaves.start, leaves.doc_id, spelling.branch(leaves.label)])
            )
            yield pa.record_batch(
                leaves.take(mark_run_starts(spelling.branch(leaves.label)))._asdict()
            )

    def replicate_to_groups(batches: Batches) -> Batches:
        for batch in batches:
            leaves = SuffixLeaves(
                *(batch[name].to_numpy() for name in SuffixLeaves._fields)
            )
            range_ids = groups.range_of(spelling.path(leaves.label))
            group_counts = groups.shares[range_ids]
            replicas = [np.repeat(column, group_counts) for column in leaves]
            yield pack_by_partition(
                concat_ranges(
                    counts_to_offsets(groups.shares)[range_ids], group_counts
                ),
                replicas,
            )

    candidates = encoded.mapInArrow(
        find_local_first_leaves, "label bigint, doc_id bigint, start int"
    )
    by_branch = candidates.groupBy(F.shiftright("label", spelling.context_bits))
    first_leaves = by_branch.agg(
        F.min(F.struct("doc_id", "start", "label")).alias("leaf")
    ).select("leaf.*")
    return first_leaves.mapInArrow(replicate_to_groups, BLOCK_SCHEMA)


def _find_repeat_boundaries(spelling: SuffixEncoding, blocks: list[bytes]) -> pa.Table:
    """Build a group's subtrees and return the start and end boundaries of repeats, in ``_BOUNDARY_SCHEMA``.

    A subtree is represented by its sorted leaves and their LCP array. Under an internal node at least ``depth``
    letters deep, each leaf repeats the node's first leaf in corpus order. The repeat is left-maximal, and starts
    there, if the two have different preceding letters. It is right-maximal if they take different branches. The
    next suffix then repeats the successor of the first leaf on its own branch, or is not a repeat.
    """
    leaves = SuffixLeaves(*unpack_blocks(blocks, [np.int64, np.int64, np.int32]))
    order = np.argsort(leaves.label)
    lcp = spelling.parting_depths(leaves.label[order])
    under_deep_node = np.maximum(lcp, np.append(lcp[1:], 0)) >= spelling.depth
    leaves, lcp = leaves.take(order[under_deep_node]), lcp[under_deep_node]

    corpus_order = np.lexsort([leaves.start, leaves.doc_id])
    ranks = np.argsort(corpus_order)

    def find_first_leaves(depth: int) -> np.ndarray:
        node_starts = np.flatnonzero(lcp < depth)
        return np.repeat(
            corpus_order[np.minimum.reduceat(ranks, node_starts)],
            np.diff(node_starts, append=len(ranks)),
        )

    def is_same_suffix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # A skewed node's group may contain a first leaf twice: the original and a replica.
        return (leaves.doc_id[left] == leaves.doc_id[right]) & (
            leaves.start[left] == leaves.start[right]
        )

    indices = np.arange(len(ranks))
    first_of_node = find_first_leaves(spelling.depth)
    first_of_branch = find_first_leaves(spelling.depth + 1)
    prev_letters = spelling.letter_before(leaves.label)
    starts = indices[
        ~is_same_suffix(first_of_node, indices)
        & ((prev_letters == 0) | (prev_letters != prev_letters[first_of_node]))
    ]
    ends = indices[first_of_branch != first_of_node]

    boundaries = np.concatenate([starts, ends])
    sources = np.concatenate([first_of_node[starts], first_of_branch[ends]])
    shift = np.repeat(np.int32([0, 1]), [len(starts), len(ends)])
    return pa.table(
        {
            "doc_id": leaves.doc_id[boundaries],
            "start": leaves.start[boundaries] + shift,
            "source_id": pa.array(
                leaves.doc_id[sources], mask=is_same_suffix(sources, boundaries)
            ),
            "source_start": leaves.start[sources] + shift,
        }
    )


def find_maximal_repeats(
    texts: DataFrame, depth: int, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Find the maximal spans whose encoding first occurs at a single earlier position.

    Each row means that the ``windows`` consecutive ``depth``-word windows from word ``start`` of ``doc_id`` have
    encodings that first occur from ``source_start`` of ``source_id``. Every window other than the first occurrence
    of its encoding is in exactly one row. Word indices are zero-based, and the source may be the same document.
    Requires unique ids and non-null texts.
    """
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"the shortest repeat must have from 1 to {MAX_DEPTH} words")
    spelling = SuffixEncoding(depth)
    encoded = texts.mapInArrow(spelling.spell, "doc_id bigint, letters binary").where(
        F.length("letters") >= depth
    )
    encoded = materialize(encoded, "letters")
    groups = plan_groups(encoded, spelling, group_suffixes)
    blocks = encoded.mapInArrow(
        partial(_partition_suffixes, spelling, groups), BLOCK_SCHEMA
    )
    if groups.shares.max() > 1:
        blocks = blocks.union(_replicate_skewed_first_leaves(encoded, spelling, groups))
    boundaries = apply_per_partition(
        blocks,
        int(groups.shares.sum()),
        partial(_find_repeat_boundaries, spelling),
        _BOUNDARY_SCHEMA,
    )

    # Boundaries at the same word tie-break on the earlier source: it sorts last, so the other gets zero windows.
    doc_window = Window.partitionBy("doc_id").orderBy(
        "start", F.desc_nulls_first("source_id"), F.desc("source_start")
    )
    spans = boundaries.withColumn(
        "windows", F.lead("start").over(doc_window) - F.col("start")
    )
    return spans.where("source_id IS NOT NULL AND windows > 0")
