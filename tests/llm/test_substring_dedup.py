from random import Random

import numpy as np
import pyarrow as pa
import pytest

from quartier.llm.substring_dedup import remove_repeated_passages
from quartier.llm.suffix_trees import SuffixEncoding, find_maximal_repeats, plan_groups
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_near_duplicate,
    assign_random_ids,
    words,
)


def brute_force_substring_dedup(rows, width):
    first_seen, expected = {}, {}
    for doc_id, text in sorted(rows):
        tokens, removed_positions = (text or "").encode().split(), set()
        for start in range(len(tokens) - width + 1):
            if (
                first_seen.setdefault(tuple(tokens[start : start + width]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(start, start + width))
        deduped_text = b" ".join(
            token
            for position, token in enumerate(tokens)
            if position not in removed_positions
        )
        expected[doc_id] = (deduped_text.decode(), len(tokens), len(removed_positions))
    return expected


def make_corpus(seed):
    """Generate exact and near duplicates, a passage shared by a third of the texts, and periodic and tiny-vocabulary texts."""
    rng = Random(seed)
    passage = words(rng, 60)
    original = words(rng, 200)
    long_text = words(rng, 6000)
    texts = [
        words(rng, rng.randint(0, 40)) + passage + words(rng, rng.randint(0, 9))
        for _ in range(50)
    ]
    texts += [
        make_near_duplicate(rng, original, rng.randint(0, 9)) for _ in range(30)
    ] + [long_text, make_near_duplicate(rng, long_text, 40)]
    texts += [words(rng, rng.randint(1, 4), 3) * rng.randint(1, 90) for _ in range(30)]
    texts += [words(rng, rng.randint(0, 120), 2) for _ in range(30)]
    return assign_random_ids(
        rng,
        [rng.choice([" ", "\n", " \t"]).join(text) for text in texts]
        + EDGE_CASE_TEXTS * 2,
    )


def collect_encoded_texts(rows, encoding):
    batch = pa.record_batch(
        {"doc_id": [row[0] for row in rows], "text": [row[1] for row in rows]}
    )
    encoded_rows = pa.Table.from_batches(encoding.spell([batch])).to_pylist()
    return sorted(
        (row["doc_id"], row["letters"])
        for row in encoded_rows
        if len(row["letters"]) >= encoding.depth
    )


@pytest.mark.parametrize(
    "width, group_suffixes", [(13, 1_000_000), (13, 150), (1, 900), (4, 400), (50, 300)]
)
def test_matches_brute_force(table, width, group_suffixes):
    rows = make_corpus(width + group_suffixes)
    deduped_df = remove_repeated_passages(
        table(DOCUMENT_SCHEMA, *rows),
        width,
        keep_layout=False,
        group_suffixes=group_suffixes,
    )
    assert collect_by_id(
        deduped_df, "text", "n_words", "n_removed"
    ) == brute_force_substring_dedup(rows, width)


def test_groups_fit_capacity_except_for_single_hot_paths(table):
    encoding = SuffixEncoding(13)
    encoded_df = table(
        "doc_id bigint, letters binary",
        *collect_encoded_texts(make_corpus(1), encoding),
    )
    groups = plan_groups(encoded_df, encoding, 200)
    paths = encoding.path(
        encoding.leaves(encoded_df.toArrow().combine_chunks().to_batches()[0]).label
    )
    range_ids = groups.range_of(paths)
    assert (
        np.bincount(range_ids, minlength=len(groups.lows)) <= 200 * groups.shares
    ).all()
    skewed_ranges = np.flatnonzero(groups.shares > 1)
    assert len(skewed_ranges) and all(
        len(set(paths[range_ids == range_id])) == 1 for range_id in skewed_ranges
    )


def test_repeats_map_windows_to_first_occurrence_and_are_maximal(table):
    rows = [(doc_id, text or "") for doc_id, text in make_corpus(2)]
    first_seen = {}
    sources = {}
    for doc_id, encoded in collect_encoded_texts(rows, SuffixEncoding(13)):
        for start in range(len(encoded) - 12):
            if (
                first := first_seen.setdefault(
                    encoded[start : start + 13], (doc_id, start)
                )
            ) != (doc_id, start):
                sources[doc_id, start] = first
    repeats = find_maximal_repeats(table(DOCUMENT_SCHEMA, *rows), 13, 300).collect()
    actual = [
        ((r.doc_id, r.start + i), (r.source_id, r.source_start + i))
        for r in repeats
        for i in range(r.windows)
    ]
    assert sorted(actual) == sorted(sources.items())
    assert all(
        sources.get((r.doc_id, r.start - 1)) != (r.source_id, r.source_start - 1)
        for r in repeats
    )


def test_preserves_whitespace_and_merges_spans(table):
    docs = table(
        DOCUMENT_SCHEMA,
        (1, "a b c d"),
        (2, " x\ta b  c\nd y\n\nb c d "),
        (3, "a b c"),
        (4, "A b c p q r p q r\n"),
    )
    assert collect_by_id(remove_repeated_passages(docs, 3), "text", "removed") == {
        1: ("a b c d", []),
        2: (" x\ty\n\n", [(1, 5), (6, 9)]),
        3: ("", [(0, 3)]),
        4: ("A b c p q r p q r\n", []),
    }


def test_handles_null_and_duplicate_ids_and_column_name_collisions(table):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "c d"),
        (2, "a b c d"),
        (2, "a b c d"),
        (3, None),
    ]
    docs = table(
        f"{DOCUMENT_SCHEMA}, spans string, n_words string",
        *[(*row, "x", None) for row in rows],
    )
    assert collect_by_id(remove_repeated_passages(docs, 2), "text", "n_removed") == {
        1: ("c d", 0),
        2: ("a b ", 2),
        3: ("", 0),
    }


def test_handles_empty_table_and_rejects_invalid_width(table):
    assert remove_repeated_passages(table(DOCUMENT_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="from 1 to"):
        remove_repeated_passages(table(DOCUMENT_SCHEMA), 60)
