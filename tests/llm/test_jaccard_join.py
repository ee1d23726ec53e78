from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from quartier.llm import jaccard_join
from quartier.llm.jaccard_join import (
    JoinOptions,
    drop_near_duplicates,
    near_duplicate_classes,
    similar_pairs,
    similarity_classes,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_near_duplicate,
    assign_random_ids,
    words,
)


def shingle_set(text, width):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def brute_force_similar_pairs(rows, options):
    shingles = {doc_id: shingle_set(text, options.width) for doc_id, text in rows}
    candidate_pairs = (
        (a, b)
        for a, b in combinations(sorted(shingles), 2)
        if shingles[a] & shingles[b]
    )
    similarities = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in candidate_pairs
    }
    return shingles, {
        pair: value
        for pair, value in similarities.items()
        if value >= Fraction(str(options.threshold))
    }


def make_corpus(seed):
    """Generate near-duplicates of one text (a third of the rows), exact duplicates, an edit chain and shared boilerplate."""
    rng = Random(seed)
    original = words(rng, 120)
    boilerplate = words(rng, 25)
    long_doc = words(rng, 9000)
    edit_chain = [words(rng, 150)]
    while len(edit_chain) < 25:
        edit_chain.append(make_near_duplicate(rng, edit_chain[-1], 2))
    texts = (
        [make_near_duplicate(rng, original, rng.randint(0, 6)) for _ in range(70)]
        + edit_chain
        + [edit_chain[3]] * 9
    )
    texts += [boilerplate + words(rng, rng.randint(0, 12)) for _ in range(40)] + [
        long_doc,
        make_near_duplicate(rng, long_doc, 30),
    ]
    texts += [words(rng, rng.randint(1, 30), 2) for _ in range(40)]
    return assign_random_ids(
        rng,
        [rng.choice([str.upper, str])(" ".join(tokens)) for tokens in texts]
        + EDGE_CASE_TEXTS * 2,
    )


@pytest.mark.parametrize(
    "options",
    [
        JoinOptions(4, 0.85),
        JoinOptions(5, 0.8, fragments=9, cell_sets=6),
        JoinOptions(1, 0.4, 1, 20, 500),
    ],
)
def test_components_match_brute_force(table, options):
    rows = make_corpus(options.width)
    shingles, edges = brute_force_similar_pairs(rows, options)
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    expected = {
        i: (len(shingles[i]), min(components[i]), sum(i in pair for pair in edges))
        for i in shingles
    }
    result_df = similarity_classes(table(DOCUMENT_SCHEMA, *rows), options)
    assert collect_by_id(result_df, "n_shingles", "component_id", "n_links") == expected
    components_df = near_duplicate_classes(table(DOCUMENT_SCHEMA, *rows), options)
    assert collect_by_id(components_df, "component_id") == {
        i: min(components[i]) for i in shingles
    }


@pytest.mark.parametrize(
    "edits", [1, 3], ids=["like each other", "like their original only"]
)
def test_clustering_many_near_duplicates_avoids_all_pairs_comparison(
    table, monkeypatch, edits
):
    rng = Random(edits)
    options = JoinOptions(cell_sets=20)
    tile_counts = []
    original = words(rng, 150, 10**6)
    texts = [original] + [
        make_near_duplicate(rng, original, edits) for _ in range(2999)
    ]
    real_partial_overlaps = jaccard_join._partial_overlaps

    def spy_partial_overlaps(cells, tiles, bounds):
        tile_counts.append(tiles.count())
        return real_partial_overlaps(cells, tiles, bounds)

    monkeypatch.setattr(jaccard_join, "_partial_overlaps", spy_partial_overlaps)
    docs_df = table(DOCUMENT_SCHEMA, *enumerate(map(" ".join, texts)))
    assert collect_by_id(
        near_duplicate_classes(docs_df, options), "component_id"
    ) == dict.fromkeys(range(3000), 0)
    # An all-pairs comparison of the 150 cells would need over 11,000 tiles.
    assert sum(tile_counts) < 600, tile_counts


def test_similar_pairs_include_all_edges_between_distinct_shingle_sets(table):
    rows = make_corpus(7)
    options = JoinOptions(cell_sets=10)
    shingles, edges = brute_force_similar_pairs(rows, options)
    min_id_by_set = {
        shingles[doc_id]: doc_id for doc_id in sorted(shingles, reverse=True)
    }
    expected = [
        (a, b, float(edges[a, b]))
        for a, b in edges
        if min_id_by_set[shingles[a]] == a and min_id_by_set[shingles[b]] in (a, b)
    ]
    assert sorted(
        similar_pairs(table(DOCUMENT_SCHEMA, *rows), options).collect()
    ) == sorted(expected)


def test_similarity_threshold_is_inclusive(table):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 3))

    docs_df = table(
        DOCUMENT_SCHEMA,
        (1, make_text("a", 100)),
        (2, make_text("a", 85)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    )
    assert collect_by_id(
        similarity_classes(docs_df, JoinOptions(4, 0.85)), "component_id"
    ) == {1: 1, 2: 1, 3: 3, 4: 4}


def test_deduplication_keeps_one_row_per_component_and_preserves_input_columns(table):
    rows = [
        (None, "a"),
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, None),
        (4, None),
        (5, "a b"),
        (5, "z"),
    ]
    docs_df = table(
        f"{DOCUMENT_SCHEMA}, component_id string, row int",
        *[(*row, "own", None) for row in rows],
    )
    expected = [(1, "a b"), (3, None), (4, None), (5, "z")]
    assert sorted(drop_near_duplicates(docs_df).collect()) == [
        (*row, "own", None) for row in expected
    ]


def test_empty_table_and_invalid_threshold(table):
    assert similarity_classes(table(DOCUMENT_SCHEMA)).isEmpty()
    assert near_duplicate_classes(table(DOCUMENT_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        similarity_classes(table(DOCUMENT_SCHEMA), JoinOptions(threshold=0))
