"""Shard assignment by hierarchical weighted rendezvous hashing, using only built-in DataFrame functions.

A document is routed from the root to a region, a rack and a shard. At each level, every child is scored from the
document id, its own name and its weight, and the highest score is selected, as in the straw buckets of CRUSH (Weil
et al., 2006). A child's score is independent of its siblings, so when weights change, documents move only into or
out of reweighted subtrees, never between two unchanged ones.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartier.llm.frames import (
    unpack_row,
    text_or_empty,
    pack_row,
    with_exclusive_cumsum,
)


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. It receives documents in proportion to its ``weight``; a weight of 0 drains it."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


class ShardTree:
    """A region/rack/shard hierarchy. The weight of a region or rack is the sum of its shard weights."""

    def __init__(self, shards: Sequence[Shard]):
        if len({shard.number for shard in shards}) < len(shards):
            raise ValueError("each shard needs a number of its own")
        if any(shard.weight < 0 for shard in shards) or not any(
            shard.weight for shard in shards
        ):
            raise ValueError("weights must not be negative, and one must be positive")
        self.shards = tuple(shards)

    @classmethod
    def even(cls, regions: int, racks: int, shards: int) -> ShardTree:
        """Build a tree of equally weighted shards numbered from 0, with ``racks`` per region and ``shards`` per rack."""
        shard_ids = range(regions * racks * shards)
        return cls(
            [
                Shard(f"region{n // (racks * shards)}", f"rack{n // shards % racks}", n)
                for n in shard_ids
            ]
        )

    def grown(self, weight: float = 1.0) -> ShardTree:
        """Return a copy of the tree with one additional shard in a new region.

        Existing subtree weights are unchanged, so the new shard takes its proportional share and nothing else moves.
        Adding a shard to an existing rack would also move some documents to the other shards in its region.
        """
        shard_id = max(shard.number for shard in self.shards) + 1
        return ShardTree(
            [*self.shards, Shard(f"extension{shard_id}", "rack0", shard_id, weight)]
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for a key. Only the children of nodes on the key's path are scored."""
        active = [
            ((shard.region, shard.rack, shard.number), shard.weight)
            for shard in self.shards
            if shard.weight
        ]
        parents, selected_index = [()], F.lit(0)
        for depth in (1, 2, 3):
            weights = defaultdict(float)
            for path, weight in active:
                weights[path[:depth]] += weight
            children = {parent: [] for parent in parents}
            for index, (path, weight) in enumerate(weights.items()):
                children[path[:-1]].append(
                    {"name": json.dumps(path), "weight": weight, "place": index}
                )
            level = _nested_literal(
                list(children.values()),
                "array<array<struct<name: string, weight: double, place: int>>>",
            )
            parents, selected_index = list(weights), _rendezvous_select(
                level[selected_index], key
            )
        return _nested_literal([shard_id for _, _, shard_id in parents], "array<int>")[
            selected_index
        ]


def _nested_literal(value: list, schema: str) -> Column:
    """Encode a nested list as a single literal, so the query plan does not grow with the list."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _rendezvous_select(children: Column, key: Column) -> Column:
    """Return the ``place`` of the child with the highest log(u) / weight, which selects in proportion to weight."""

    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(child["name"], key), 12) + 0.5
        ) / 2**52
        return F.struct(
            (F.log(uniform) / child["weight"]).alias("lot"),
            child["place"].alias("place"),
        )

    return F.array_max(F.transform(children, score_child))["place"]


def assign_shards(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """Add ``shard``, determined by ``doc_id`` and the tree, and ``slot``, a contiguous 0-based index in the shard.

    Slots are ordered by id hash, so each shard has a deterministic pseudorandom order and is numbered in parallel.

    All rows are kept regardless of their text. Rows with the same ``doc_id``, including null, go to the same shard
    and get adjacent slots, ordered by text hash. Existing ``shard`` and ``slot`` columns are overwritten and all
    other columns are preserved. Empty input returns an empty result.
    """
    key = F.col("doc_id").cast("bigint")
    tiebreaker = F.xxhash64(text_or_empty()) if "text" in docs.columns else F.lit(0)
    sharded = docs.select(
        pack_row(docs),
        tree.shard_of(key).alias("shard"),
        F.xxhash64(key).alias("draw"),
        tiebreaker.alias("tie"),
    )
    numbered = with_exclusive_cumsum(sharded, ["shard"], "draw", F.lit(1), ties="tie")
    return unpack_row(numbered.withColumnRenamed("before", "slot"), "shard", "slot")


def write_shards(docs: DataFrame, tree: ShardTree, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet table, partitioned by shard and sorted by slot."""
    assign_shards(docs, tree).orderBy("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
