import re
from random import Random

import pytest

from quartier.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from quartier.toolkit.joins import BROADCAST_SETTING
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_near_duplicate,
    assign_random_ids,
    get_executed_plan,
    words,
)

ITEM_SCHEMA = "item_id bigint, text string"


def reference_tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items):
    doc_tokens = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_tokens = reference_tokenize(item_text)
        ngram_size = min(len(item_tokens), 10)
        ngrams = {
            tuple(item_tokens[start : start + ngram_size])
            for start in range(len(item_tokens) - ngram_size + 1)
        }
        for start in range(len(doc_tokens) - ngram_size + 1 if item_tokens else 0):
            if tuple(doc_tokens[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    spans = list(
        zip(
            sorted(i for i in hit_positions if i - 1 not in hit_positions),
            sorted(i + 1 for i in hit_positions if i + 1 not in hit_positions),
        )
    )
    return len(doc_tokens), len(hit_positions), sorted(matched_ids - {None}), spans


@pytest.mark.parametrize("broadcast", [True, False])
def test_matches_brute_force(table, configure, broadcast):
    if not broadcast:
        configure({BROADCAST_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    rng = Random(1)
    passages = [words(rng, count, 60) for count in (1, 2, 3, 9, 10, 11, 30, 30, 45)]
    items = list(enumerate(map(" ".join, passages + passages[-1:])))
    items += [
        items[5],
        (20, None),
        (21, "?!"),
        (22, "É É"),
        (23, "a " * 12),
        (None, "one"),
    ]
    texts = [words(rng, 20_000, 60)]
    for _ in range(80):
        leaked_tokens = make_near_duplicate(
            rng, rng.choice(passages) * rng.randint(1, 2), rng.randint(0, 1)
        )
        texts.append(
            words(rng, rng.randint(0, 9), 60)
            + leaked_tokens
            + words(rng, rng.randint(0, 9), 60)
        )
    texts = [
        rng.choice([str.upper, str])(rng.choice([" ", ",\n", "_", "\x00"]).join(tokens))
        for tokens in texts
    ]
    rows = assign_random_ids(rng, texts + EDGE_CASE_TEXTS + ["é é", "É-É"])

    result_df = find_contamination(
        table(DOCUMENT_SCHEMA, *rows), table(ITEM_SCHEMA, *items)
    )
    assert (
        "BroadcastHashJoin" in get_executed_plan(result_df)
    ) == broadcast and not re.search("Python|Arrow", get_executed_plan(result_df))
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids", "spans") == {
        i: brute_force_contamination(text, items) for i, text in rows
    }


def test_span_and_document_removal_handle_nulls_duplicates_and_column_collisions(table):
    rows = [(1, "« Keep:  RED-fox, this!\nred fox"), (2, " red hen"), (2, " red hen")]
    rows += [(3, None), (None, "x"), (4, "(red fox)")]
    docs_df = table(
        f"{DOCUMENT_SCHEMA}, spans string, `row.x` int",
        *[(*row, "own", None) for row in rows],
    )
    items_df = table(f"{ITEM_SCHEMA}, words int", (7, "Red fox.", 1))
    expected = [(1, "« Keep:  this!\n"), (2, " red hen"), (3, None), (4, "(")]
    assert sorted(remove_contaminated_spans(docs_df, items_df).collect()) == [
        (*row, "own", None) for row in expected
    ]
    assert sorted(drop_contaminated(docs_df, items_df).collect()) == [
        (*row, "own", None) for row in expected[1:3]
    ]


def test_empty_tables(table):
    assert find_contamination(
        table(DOCUMENT_SCHEMA), table(ITEM_SCHEMA, (1, "a"))
    ).isEmpty()
    assert find_contamination(
        table(DOCUMENT_SCHEMA, (1, "a b")), table(ITEM_SCHEMA)
    ).collect() == [(1, 2, 0, [], [])]
