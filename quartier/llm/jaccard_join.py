"""Exact Jaccard self-join on word shingles using vertical partitioning (based on FS-Join, Rong et al., ICDE 2017).

Shingles are globally ordered by ascending frequency, and the ordering is range-partitioned into fragments. Each set
is split into one segment per fragment. Pairwise overlaps are computed per fragment and then summed.

Similar sets are bucketed into cells of bounded size. The unit of work is a tile: a pair of cells whose sets share a
prefix shingle, as any two similar sets must. A large cluster of near-duplicates is therefore compared as many small
matrices across tasks, without materializing a table of pairs. Counting its links requires all of those tiles;
finding only the connected components requires about one per cell, because already connected sets are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartier.llm.arrays import Batches, counts_to_offsets
from quartier.llm.frames import select_unique_docs, in_steps, deduplicate_by_id
from quartier.llm.packed_shuffle import pack_block, unpack_blocks
from quartier.llm.shingle_sets import (
    min_required_overlap,
    find_candidate_docs,
    explode_shingles,
    summarize_sets,
)
from quartier.toolkit.components import connected_components_with_size
from quartier.toolkit.joins import join_aggregate, join_lookup
from quartier.toolkit.scratch import materialize

# A global rank holds floor(log2(shingle frequency)) in its high bits, followed by this many hash bits.
_HASH_BITS = 57
_COLUMNS_PER_CHUNK = 4096
_NO_GROUP = "none"


class JoinOptions(NamedTuple):
    """Join settings. Documents are linked if their ``width``-word shingles have Jaccard similarity >= ``threshold``.

    The other options only control partitioning and do not affect the result: the number of ``fragments``, and upper
    bounds on the average number of sets and shingles per cell.
    """

    width: int = 5
    threshold: float = 0.8
    fragments: int = 4
    cell_sets: int = 400
    cell_shingles: int = 250_000

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def _rank_shingles(shingles: DataFrame) -> DataFrame:
    """Return the ``rank`` and ``count`` of shared shingles. Unique ones implicitly rank first and add no overlap."""
    shingle_counts = shingles.groupBy("shingle").count().where("count > 1")
    rank = F.shiftleft(F.floor(F.log2("count")), _HASH_BITS) + F.shiftrightunsigned(
        "shingle", 64 - _HASH_BITS
    )
    return shingle_counts.withColumn("rank", rank)


def _fragment_bounds(shingle_ranks: DataFrame, fragments: int) -> list[int]:
    """Return rank boundaries that split the global ordering into fragments with equal occurrence counts."""
    weights = np.zeros(2 ** (63 - _HASH_BITS) - 1, np.int64)
    for level, weight in (
        shingle_ranks.groupBy(F.shiftright("rank", _HASH_BITS)).sum("count").collect()
    ):
        weights[level] = weight
    offsets = counts_to_offsets(weights)
    levels = np.interp(
        np.linspace(0, offsets[-1], fragments + 1)[1:-1],
        offsets,
        np.arange(len(offsets)),
    )
    return [0, *(int(level * 2**_HASH_BITS) for level in levels), 2**63 - 1]


def _family_minhash() -> Column:
    """Return the MinHash of the rarer half of a set's ``ranks``, which near-duplicates tend to share."""
    rarer_half = "slice(ranks, 1, int((size(ranks) + 1) div 2))"
    return F.expr(f"array_min(transform({rarer_half}, rank -> rank % {2**_HASH_BITS}))")


def _build_cells(sets: DataFrame, options: JoinOptions, *extra_keys: str) -> DataFrame:
    """Group sets by ``family`` and ``extra_keys``; materialize each group as ``n_cells`` cells indexed by ``place``."""
    group_keys = ["family", *extra_keys]
    required_cells = F.greatest(
        F.count("*") / options.cell_sets, F.sum("n_shingles") / options.cell_shingles
    )
    large_groups = (
        sets.groupBy(group_keys)
        .agg(F.ceil(required_cells).alias("n_cells"))
        .where("n_cells > 1")
    )
    sets = join_aggregate(sets, large_groups, group_keys).fillna({"n_cells": 1})
    members = F.collect_list(
        F.struct("doc_id", "n_shingles", "copies", "prefix", "ranks")
    ).alias("members")
    cells = sets.groupBy(
        *group_keys, "n_cells", F.pmod(F.xxhash64("doc_id"), "n_cells").alias("place")
    ).agg(members)
    return materialize(
        cells.withColumn("cell", F.xxhash64(*group_keys, "place")), "cells"
    )


def _explode_prefixes(cells: DataFrame, side: str, *extra_cols: str) -> DataFrame:
    """Return one row per cell and distinct prefix ``rank``, with the cell id and set size range in struct ``side``."""
    return cells.selectExpr(
        "explode(array_distinct(flatten(transform(members, member -> slice(member.ranks, 1, member.prefix))))) AS rank",
        f"struct(cell, array_min(members.n_shingles) AS least, array_max(members.n_shingles) AS most) AS {side}",
        *extra_cols,
    )


def _apply_size_filter(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct tiles whose ``x`` and ``y`` set size ranges allow a pair to meet the threshold."""
    compatible = candidates.where(
        f"""x.most * {threshold.denominator} >= y.least * {threshold.numerator}
        AND y.most * {threshold.denominator} >= x.least * {threshold.numerator}"""
    )
    return compatible.selectExpr("x.cell AS a", "y.cell AS b").distinct()


def _find_candidate_tiles(cells: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the cell pairs ``a`` <= ``b`` that may contain a similar pair, using the prefix and size filters."""
    candidates = (
        _explode_prefixes(cells, "x")
        .join(_explode_prefixes(cells, "y"), "rank")
        .where("x.cell < y.cell")
    )
    self_pairs = cells.where("size(members.doc_id) > 1").select("cell", "cell")
    return _apply_size_filter(candidates, threshold).union(self_pairs)


def _count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between the lists in ``left`` and the lists in ``right``."""
    common = np.intersect1d(left.flatten(), right.flatten())

    def iter_incidence_chunks(lists: pa.ListArray) -> Iterator[np.ndarray]:
        values = lists.flatten().to_numpy()
        rows = lists.value_parent_indices().to_numpy()
        columns = np.searchsorted(common, values)
        columns[np.append(common, -1)[columns] != values] = -1
        for start in range(0, len(common), _COLUMNS_PER_CHUNK):
            matrix = np.zeros(
                (len(lists), min(_COLUMNS_PER_CHUNK, len(common) - start)), np.float32
            )
            in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_CHUNK)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
            yield matrix

    overlaps = np.zeros((len(left), len(right)), np.int32)
    for left_chunk, right_chunk in zip(
        iter_incidence_chunks(left), iter_incidence_chunks(right)
    ):
        overlaps += (left_chunk @ right_chunk.T).astype(np.int32)
    return overlaps


def _count_fragment_overlaps(batches: Batches) -> Batches:
    for batch in batches:
        pairs = zip(batch["a_segments"], batch["b_segments"])
        partials = [
            pack_block([_count_overlaps(left.values, right.values).ravel()])
            for left, right in pairs
        ]
        yield batch.select(["a", "b", "a_sets", "b_sets"]).append_column(
            "partial", pa.array(partials, pa.binary())
        )


def _partial_overlaps(
    cells: DataFrame, tiles: DataFrame, bounds: list[int]
) -> DataFrame:
    """Return each tile with the sets of both cells and ``partials``, one overlap matrix per shared fragment."""
    segment_exprs = ", ".join(
        f"transform(members.ranks, ranks -> filter(ranks, rank -> rank >= {low} AND rank < {high}))"
        for low, high in pairwise(bounds)
    )
    segments = cells.selectExpr(
        "cell",
        "concat(members.doc_id, members.n_shingles, members.copies) AS sets",
        f"posexplode(array({segment_exprs})) AS (fragment, segments)",
    ).where("exists(segments, segment -> size(segment) > 0)")
    segments = materialize(segments, "segments")
    left_segments = tiles.join(
        segments.toDF("a", "a_sets", "fragment", "a_segments"), "a"
    )
    # Force a sort-merge join so that the shuffle spreads a cell's many tiles across tasks.
    paired = left_segments.join(
        segments.toDF("b", "b_sets", "fragment", "b_segments").hint("merge"),
        ["b", "fragment"],
    )
    overlaps = paired.mapInArrow(
        _count_fragment_overlaps,
        "a bigint, b bigint, a_sets array<bigint>, b_sets array<bigint>, partial binary",
    )
    return overlaps.groupBy("a", "b", "a_sets", "b_sets").agg(
        F.collect_list("partial").alias("partials")
    )


class _Cell(NamedTuple):
    doc_id: np.ndarray
    n_shingles: np.ndarray
    copies: np.ndarray


def _compute_tile_similarities(
    batch: pa.RecordBatch, threshold: Fraction
) -> Iterator[tuple[_Cell, _Cell, np.ndarray]]:
    """Sum partial overlaps and yield the cells and similarity matrix of each tile with links. Unlinked pairs are 0."""
    for a_sets, b_sets, partials in zip(
        batch["a_sets"], batch["b_sets"], batch["partials"]
    ):
        left, right = (
            _Cell(*np.split(sets.values.to_numpy(), 3)) for sets in (a_sets, b_sets)
        )
        overlap = (
            unpack_blocks(partials.as_py(), [np.int32])[0]
            .reshape(-1, len(left.doc_id), len(right.doc_id))
            .sum(axis=0)
        )
        union = left.n_shingles[:, None] + right.n_shingles - overlap
        adjacency = overlap * threshold.denominator >= union * threshold.numerator
        if left.doc_id[0] == right.doc_id[0]:
            adjacency = np.triu(adjacency, 1)
        if adjacency.any():
            yield left, right, np.where(adjacency, overlap / union, 0)


def _build_spanning_forest(
    left: _Cell, right: _Cell, adjacency: np.ndarray
) -> np.ndarray:
    """Return each linked set's id, root (lowest reachable id) and linked document count within one tile."""
    sentinel = np.iinfo(np.int64).max
    left_roots = left.doc_id
    while True:
        right_roots = np.minimum(
            right.doc_id, np.where(adjacency, left_roots[:, None], sentinel).min(axis=0)
        )
        new_left_roots = np.minimum(
            left_roots, np.where(adjacency, right_roots, sentinel).min(axis=1)
        )
        if np.array_equal(new_left_roots, left_roots):
            break
        left_roots = new_left_roots
    left_nodes = [left.doc_id, left_roots, adjacency @ right.copies]
    nodes = np.hstack(
        [left_nodes, [right.doc_id, right_roots, left.copies @ adjacency]]
    )
    return nodes[:, nodes[2] > 0]


def _build_tile_forests(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Run ``_build_spanning_forest`` on each tile and materialize ``set_id``, ``root`` and ``n_links``."""

    def build_forests(batches: Batches) -> Batches:
        for batch in batches:
            if forests := [
                _build_spanning_forest(left, right, similarity > 0)
                for left, right, similarity in _compute_tile_similarities(
                    batch, threshold
                )
            ]:
                yield pa.record_batch(
                    list(np.hstack(forests)), ["set_id", "root", "n_links"]
                )

    return materialize(
        tiles.mapInArrow(build_forests, "set_id bigint, root bigint, n_links bigint"),
        "forests",
    )


def _find_connected_components(forests: DataFrame) -> DataFrame:
    """Return each linked ``set_id`` with the ``lowest`` id and the ``size`` of its connected component."""
    edges = forests.selectExpr("set_id AS a", "root AS b").where("a != b")
    return connected_components_with_size(edges).withColumnRenamed("node", "set_id")


def _partition_sets(
    docs: DataFrame, options: JoinOptions
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Deduplicate and partition the shingle sets, returning the document-to-set mapping, cells and fragment bounds.

    In the mapping, ``set_id`` is the lowest id among documents with an identical set and ``copies`` is their count.
    """
    if options.width < 1 or not 0 < options.threshold <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    texts = select_unique_docs(docs)
    threshold = options.ratio
    summaries = materialize(
        summarize_sets(texts, options.width, threshold), "summaries"
    )
    duplicates = summaries.where("n_shingles > 0").groupBy("n_shingles", "digest")
    duplicates = duplicates.agg(
        F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
    ).where("copies > 1")
    members = join_aggregate(
        summaries, duplicates, ["n_shingles", "digest"]
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(set_id, doc_id) AS set_id",
        "coalesce(copies, 1) AS copies",
    )

    candidates = members.where("doc_id = set_id").join(
        find_candidate_docs(summaries, threshold), "doc_id"
    )
    candidates = materialize(candidates, "contenders")
    shingles = explode_shingles(
        join_lookup(texts, candidates.select("doc_id"), "doc_id", "semi"), options.width
    )
    shingles = materialize(shingles, "shingles")
    shingle_ranks = materialize(_rank_shingles(shingles), "order")
    ranked = (
        shingles.join(shingle_ranks, "shingle")
        .select("doc_id", "rank")
        .repartition("doc_id")
    )
    sets = (
        ranked.groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
        .join(candidates, "doc_id")
    )
    sets = sets.withColumn(
        "prefix", (F.size("ranks") - min_required_overlap(threshold) + 1).cast("int")
    ).where("prefix > 0")
    sets = materialize(sets.withColumn("family", _family_minhash()), "sets")
    return (
        members,
        _build_cells(sets, options),
        _fragment_bounds(shingle_ranks, options.fragments),
    )


def _compute_partial_overlaps(
    docs: DataFrame, options: JoinOptions
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-set mapping from ``_partition_sets`` and the partial overlaps of all candidate tiles."""
    members, cells, bounds = _partition_sets(docs, options)
    return members, _partial_overlaps(
        cells, _find_candidate_tiles(cells, options.ratio), bounds
    )


def _link_first_pass(
    cells: DataFrame, bounds: list[int], threshold: Fraction
) -> DataFrame:
    """Build spanning forests for tiles between the families' first cells and along a binary tree within each family.

    Near-duplicates may match their original without matching each other, so a large family's representative set is
    added to all of its cells. It is the set with the fewest unique shingles, then the most frequent rarest shingle.
    """
    large_family_sets = cells.where("n_cells > 1").select(
        "family", F.explode("members").alias("one")
    )
    representative = F.expr(
        "max_by(one, struct(size(one.ranks) - one.n_shingles, one.ranks[0], one.doc_id)) AS typical"
    )
    cells = join_aggregate(
        cells, large_family_sets.groupBy("family").agg(representative), "family"
    )
    cells = cells.withColumn(
        "members",
        F.expr("if(typical IS NULL, members, array_append(members, typical))"),
    )
    parent_tiles = cells.where("place > 0").select(
        "cell", F.xxhash64("family", F.shiftright("place", 1))
    )
    tiles = _find_candidate_tiles(cells.where("place = 0"), threshold).union(
        parent_tiles
    )
    return _build_tile_forests(_partial_overlaps(cells, tiles, bounds), threshold)


def _link_second_pass(
    cells: DataFrame, components: DataFrame, bounds: list[int], options: JoinOptions
) -> DataFrame:
    """Build spanning forests for all remaining links that could merge first-pass ``components``.

    Sets are regrouped by the ``circle`` key: their component if it is large, otherwise whether they were in a first
    cell. Sets in the same group are already connected or compared, so their cells are never paired. Ungrouped sets
    (``_NO_GROUP``) are still compared with each other.
    """
    group_key = F.expr(
        f"""CASE WHEN size >= {options.cell_sets} OR size * n_shingles >= {options.cell_shingles} THEN string(lowest)
                 WHEN place = 0 THEN 'compared' ELSE '{_NO_GROUP}' END"""
    )
    sets = cells.select("family", "place", F.inline("members"))
    sets = join_aggregate(
        sets, components.withColumnRenamed("set_id", "doc_id"), "doc_id"
    )
    cells = _build_cells(sets.withColumn("circle", group_key), options, "circle")

    is_ungrouped = F.col("circle") == _NO_GROUP
    prefixes = materialize(_explode_prefixes(cells, "x", "circle"), "prefixes")
    grouped_prefixes = prefixes.where(~is_ungrouped).toDF("rank", "y", "other")
    matches = prefixes.join(grouped_prefixes.select("rank", "other").distinct(), "rank")
    candidates = matches.where(is_ungrouped | (F.col("circle") < F.col("other"))).join(
        grouped_prefixes, ["rank", "other"]
    )
    tiles = materialize(
        _apply_size_filter(candidates, options.ratio).union(
            _find_candidate_tiles(cells.where(is_ungrouped), options.ratio)
        ),
        "tiles",
    )
    used_cells = join_aggregate(
        cells,
        tiles.select(F.explode(F.array("a", "b")).alias("cell")).distinct(),
        "cell",
        "semi",
    )
    return _build_tile_forests(
        _partial_overlaps(used_cells, tiles, bounds), options.ratio
    )


@in_steps
def similar_pairs(docs: DataFrame, options: JoinOptions = JoinOptions()) -> DataFrame:
    """Return linked pairs ``first_id`` < ``second_id`` with their ``similarity``; see ``similarity_classes`` for rules.

    Documents with identical sets are represented by their lowest id. Each duplicate is paired only with that
    representative, at similarity 1, so the output grows linearly with the size of a duplicate group.
    """
    members, tiles = _compute_partial_overlaps(docs, options)
    threshold = options.ratio

    def extract_pairs(batches: Batches) -> Batches:
        for batch in batches:
            for left, right, similarity in _compute_tile_similarities(batch, threshold):
                rows, columns = np.nonzero(similarity)
                first, second = np.sort(
                    [left.doc_id[rows], right.doc_id[columns]], axis=0
                )
                yield pa.record_batch(
                    {
                        "first_id": first,
                        "second_id": second,
                        "similarity": similarity[rows, columns],
                    }
                )

    duplicate_pairs = members.where("set_id < doc_id").select(
        "set_id", "doc_id", F.lit(1.0)
    )
    return tiles.mapInArrow(
        extract_pairs, "first_id bigint, second_id bigint, similarity double"
    ).union(duplicate_pairs)


@in_steps
def similarity_classes(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Cluster documents into the connected components of the similarity graph.

    A document's set is its distinct shingles, after lowercasing A-Z and splitting on ASCII whitespace. Returns one
    row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its component, possibly its own)
    and ``n_links`` (the number of other documents it links to). The similarity threshold is inclusive.

    A text shorter than the shingle width forms a single shingle. A null text or one without words has an empty set
    and no links. Texts are never truncated. Rows with a null ``doc_id`` are dropped, and for duplicate ids the
    greatest text is used. Other columns are ignored, and empty input produces an empty result.
    """
    members, tiles = _compute_partial_overlaps(docs, options)
    forests = _build_tile_forests(tiles, options.ratio)
    degrees = forests.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    components = degrees.join(_find_connected_components(forests), "set_id")
    return join_aggregate(members, components, "set_id").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(lowest, set_id) AS component_id",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
    )


@in_steps
def near_duplicate_classes(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Return exactly the same ``doc_id`` and ``component_id`` as ``similarity_classes``, including for edge cases.

    Links are not counted, so the cost of a near-duplicate cluster is linear rather than quadratic in its size.
    """
    members, cells, bounds = _partition_sets(docs, options)
    first_pass = _link_first_pass(cells, bounds, options.ratio)
    second_pass = _link_second_pass(
        cells, _find_connected_components(first_pass), bounds, options
    )
    components = join_aggregate(
        members, _find_connected_components(first_pass.union(second_pass)), "set_id"
    )
    return components.selectExpr("doc_id", "coalesce(lowest, set_id) AS component_id")


def drop_near_duplicates(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Keep only the row with the lowest id in each ``near_duplicate_classes`` component, preserving all columns."""
    duplicate_ids = (
        near_duplicate_classes(docs, options)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return join_aggregate(deduplicate_by_id(docs), duplicate_ids, "doc_id", "anti")
