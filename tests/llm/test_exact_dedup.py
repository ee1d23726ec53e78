import hashlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from quartier.llm.exact_dedup import Bucket, Directory, TextIndex, find_exact_copies
from quartier.toolkit import files
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    assign_random_ids,
    words,
)

REPORT_COLUMNS = ("keep_id", "group_size", "kept", "sha256")


def brute_force_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    return {
        doc_id: (
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    }


def make_corpus(seed):
    rng = Random(seed)
    texts = [
        rng.choice([str.upper, str])(" ".join(words(rng, 2, 15))) for _ in range(400)
    ]
    return assign_random_ids(
        rng, texts + ["a third of all rows"] * 200 + EDGE_CASE_TEXTS * 2 + ["É", "é"]
    )


@pytest.mark.parametrize("key_bits", [63, 3])
def test_matches_brute_force_even_with_hash_collisions(
    spark, table, tmp_path, key_bits
):
    rows = make_corpus(1)
    index = TextIndex(spark, str(tmp_path), bucket_bytes=4000, key_bits=key_bits)
    assert collect_by_id(
        index.insert(table(DOCUMENT_SCHEMA, *rows).repartition(5)), *REPORT_COLUMNS
    ) == brute_force_exact_dedup(rows)
    n_chained = index.entries().where("link > 0").count()
    assert (
        n_chained > 100
        if key_bits == 3
        else (n_chained == 0 and index.directory.depth >= 3)
    )


def test_directory_doubles_only_when_splitting_single_slot_bucket():
    directory = Directory([Bucket(0, 0)])
    loaded_bucket_ids = directory.make_room(
        np.array([6, 6, 0, 0, 1, 1, 6, 3]), capacity=10
    )
    assert [directory.buckets[bucket_id][:2] for bucket_id in directory.slots] == [
        *[(0, 3), (1, 3)],
        *[(1, 2)] * 2,
        *[(2, 2)] * 2,
        *[(3, 2)] * 2,
    ]
    assert sorted(
        directory.buckets[bucket_id][:2] for bucket_id in loaded_bucket_ids
    ) == [(0, 3), (1, 3), (2, 2), (3, 2)]


def test_incremental_inserts_match_existing_texts_and_rewrite_only_affected_buckets(
    spark, table, tmp_path
):
    rows = sorted(make_corpus(2), key=lambda row: row[0] % 7)
    TextIndex(spark, str(tmp_path), bucket_bytes=4000).insert(
        table(DOCUMENT_SCHEMA, *rows[:150])
    )
    index = TextIndex(spark, str(tmp_path), bucket_bytes=4000)
    expected = brute_force_exact_dedup(rows)
    assert collect_by_id(
        index.insert(table(DOCUMENT_SCHEMA, *rows[150:])), *REPORT_COLUMNS
    ) == {i: expected[i] for i, _ in rows[150:]}

    buckets_before = set(index.directory.buckets)
    assert collect_by_id(
        index.insert(table(DOCUMENT_SCHEMA, (10**9, "A third of all rows"))),
        "group_size",
    ) == {10**9: 201}
    assert len(buckets_before - set(index.directory.buckets)) == 1
    assert index.entries().count() == len({report[-1] for report in expected.values()})
    with pytest.raises(ValueError, match="ignore_case"):
        TextIndex(spark, str(tmp_path), ignore_case=False)


def test_failed_insert_leaves_index_unchanged(spark, table, tmp_path, monkeypatch):
    index = TextIndex(spark, str(tmp_path))
    index.insert(table(DOCUMENT_SCHEMA, (1, "a")))

    def failing_rename(*_):
        raise OSError("a made-up failure")

    monkeypatch.setattr(files, "rename", failing_rename)
    with pytest.raises(OSError):
        index.insert(table(DOCUMENT_SCHEMA, (2, "a"), (3, "b")))
    assert TextIndex(spark, str(tmp_path)).entries().select(
        "keep_id", "group_size"
    ).collect() == [(1, 1)]


def test_handles_null_ids_duplicate_ids_and_column_collisions(table):
    rows = [
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (2, None),
        (3, "a"),
        (4, None),
        (5, ""),
    ]
    docs_df = table(
        f"{DOCUMENT_SCHEMA}, key string, keep_id string",
        *[(*row, "x", None) for row in rows],
    )
    actual = collect_by_id(
        find_exact_copies(docs_df, ignore_case=False), "keep_id", "group_size"
    )
    assert actual == {1: (3, 2), 2: (2, 1), 3: (3, 2), 4: (5, 2), 5: (5, 2)}


def test_empty_table(table):
    assert find_exact_copies(table(DOCUMENT_SCHEMA)).isEmpty()
