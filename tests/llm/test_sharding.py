import re
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quartier.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    get_executed_plan,
)

TREE = ShardTree.even(regions=3, racks=2, shards=4)
NUM_KEYS = 48_000


def count_moved_keys(spark, new_tree):
    """Count the keys reassigned between ``TREE`` and ``new_tree``, grouped by (old shard, new shard)."""
    df = spark.range(NUM_KEYS).select(
        TREE.shard_of(F.col("id")).alias("old"),
        new_tree.shard_of(F.col("id")).alias("new"),
    )
    return {
        (old, new): count
        for old, new, count in df.where("old != new")
        .groupBy("old", "new")
        .count()
        .collect()
    }


def test_shard_sizes_are_proportional_to_weights(spark):
    shards = [Shard("a", "x", 0, 1), Shard("a", "x", 1, 3), Shard("a", "y", 5, 2)]
    shards += [Shard("b", "x", 9, 4), Shard("c", "x", 2, 0)]
    counts = dict(
        spark.range(NUM_KEYS)
        .groupBy(ShardTree(shards).shard_of(F.col("id")))
        .count()
        .collect()
    )
    assert counts == {
        shard.number: pytest.approx(NUM_KEYS * shard.weight / 10, rel=0.05)
        for shard in shards[:4]
    }


def test_adding_shard_moves_proportional_share_of_keys_only_to_new_shard(spark):
    moved = count_moved_keys(spark, TREE.grown())
    assert set(moved) == {(old, 24) for old in range(24)}
    assert sum(moved.values()) == pytest.approx(NUM_KEYS / 25, rel=0.08)


def test_increasing_shard_weight_moves_keys_only_into_enclosing_subtrees(spark):
    reweighted_tree = ShardTree(
        [
            replace(shard, weight=3.0) if shard.number == 0 else shard
            for shard in TREE.shards
        ]
    )
    for old, new in count_moved_keys(spark, reweighted_tree):
        into_region = new < 8 <= old
        into_rack = new < 4 <= old
        into_shard = new == 0
        assert into_region or into_rack or into_shard


def test_slots_are_contiguous_and_independent_of_partitioning(spark, configure):
    docs = spark.range(3000).toDF("doc_id")
    assignments = collect_by_id(
        sharded_df := assign_shards(docs, TREE), "shard", "slot"
    )
    assert not re.search("Python|Arrow|SinglePartition", get_executed_plan(sharded_df))
    sizes = Counter(shard for shard, _ in assignments.values())
    assert set(assignments.values()) == {
        (shard, slot) for shard in range(24) for slot in range(sizes[shard])
    }
    configure({"spark.sql.shuffle.partitions": 37})
    assert (
        collect_by_id(assign_shards(docs.repartition(3), TREE), "shard", "slot")
        == assignments
    )


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(table):
    rows = [
        (doc_id, text, "old", "own")
        for doc_id in (None, 1, 1, 2)
        for text in EDGE_CASE_TEXTS
    ]
    sharded_df = assign_shards(
        table(f"{DOCUMENT_SCHEMA}, Shard string, draw string", *rows), TREE
    )
    assert sharded_df.columns == ["doc_id", "text", "draw", "shard", "slot"]
    actual = sharded_df.collect()
    slots_by_shard = defaultdict(list)
    assert Counter(row[:3] for row in actual) == Counter(
        (doc_id, text, draw) for doc_id, text, _, draw in rows
    )
    assert len({(row.doc_id, row.shard) for row in actual}) == 3
    for row in actual:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert assign_shards(table(DOCUMENT_SCHEMA), TREE).isEmpty()


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        spark.range(500).toDF("doc_id"), ShardTree.even(1, 1, 2), str(tmp_path / "out")
    )
    for shard in (0, 1):
        parts = sorted((tmp_path / "out" / f"shard={shard}").glob("part-*"))
        slots = [
            slot for part in parts for slot in pq.read_table(part)["slot"].to_pylist()
        ]
        assert len(slots) > 200 and slots == list(range(len(slots)))


@pytest.mark.parametrize(
    "shards", [[], [Shard("a", "x", 0, -1)], [Shard("a", "x", 0), Shard("b", "x", 0)]]
)
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
