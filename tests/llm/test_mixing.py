import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from quartier.llm.mixing import MixTarget, mix_sources, solve_temperature, word_count
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    get_executed_plan,
)

SIZES = [(90_000, 1), (4000, 2), (1000, 2)]
LONGEST = 30


def weights(target):
    solution = solve_temperature(SIZES, target)
    return [
        size**solution.exponent / solution.normaliser
        for size, count in SIZES
        for _ in range(count)
    ]


def test_exponent_meets_target_entropy():
    actual = weights(MixTarget(entropy_bits=1.7, max_epochs=100))
    assert sum(actual) == pytest.approx(1) and -sum(
        w * math.log2(w) for w in actual
    ) == pytest.approx(1.7)
    assert weights(MixTarget(evenness=0)) == pytest.approx(
        [0.9, 0.04, 0.04, 0.01, 0.01]
    )
    assert weights(MixTarget(entropy_bits=9, max_epochs=100)) == pytest.approx(
        [0.2] * 5
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    assert weights(MixTarget(evenness=1, max_epochs=3))[
        -1
    ] * 100_000 / 1000 == pytest.approx(3)
    with pytest.raises(ValueError, match="cannot fill"):
        weights(MixTarget(max_epochs=2, budget_tokens=200_001))


@pytest.fixture(scope="module")
def sized(table):
    rng = Random(1)
    sources = ["large"] * 3000 + ["middle"] * 600 + [None] * 200 + [""] * 200
    rows = [
        (doc_id, source, rng.randint(1, LONGEST))
        for doc_id, source in enumerate(sources)
    ]
    return table("doc_id bigint, source string, n int", *rows)


def test_sources_meet_token_quotas_with_even_repetition_and_interleaving(sized):
    mixed_df = mix_sources(
        sized,
        MixTarget(budget_tokens=50_000, max_epochs=2.5, block_tokens=200),
        F.col("n"),
    )
    assert not re.search("Python|Arrow|SinglePartition", get_executed_plan(mixed_df))
    rows = mixed_df.collect()
    documents = sized.collect()
    for source in ("large", "middle", None, ""):
        sampled = [row for row in rows if row.source == source]
        available = [row for row in documents if row.source == source]
        tokens = sum(row.n for row in sampled)
        quota = sampled[0].weight * 50_000
        epochs = quota / sum(row.n for row in available)
        assert quota - 1 <= tokens < quota + LONGEST and epochs <= 2.5 + 1e-9
        assert (epochs < 1) == (source == "large")
        sample_counts = Counter(row.doc_id for row in sampled)
        assert {sample_counts[row.doc_id] for row in available} == {
            math.floor(epochs),
            math.ceil(epochs),
        }
        assert len({(row.doc_id, row.epoch) for row in sampled}) == len(sampled)
        assert sum(row.n for row in sampled if row.progress < 0.3) == pytest.approx(
            0.3 * tokens, rel=0.1
        )

    def get_block_order(epoch):
        progress_by_block = {
            row.block: row.progress
            for row in rows
            if row.source == "" and row.epoch == epoch
        }
        return sorted(progress_by_block, key=progress_by_block.get)

    assert get_block_order(0) != get_block_order(1) and sorted(
        get_block_order(0)
    ) == sorted(get_block_order(1))


def test_mix_depends_on_seed_but_not_partitioning(sized, configure):
    def collect_mix(docs, seed):
        mixed_df = mix_sources(docs, MixTarget(block_tokens=500, seed=seed), F.col("n"))
        return sorted(mixed_df.select("doc_id", "epoch").collect())

    baseline = collect_mix(sized, 1)
    configure({"spark.sql.shuffle.partitions": 19})
    assert collect_mix(sized.repartition(3), 1) == baseline != collect_mix(sized, 2)


def test_word_count_covers_full_text(table):
    rows = list(enumerate([*EDGE_CASE_TEXTS, "a\x0b\x0cb\r\n c ", "w " * 100_000]))
    counts_df = table(DOCUMENT_SCHEMA, *rows).withColumn("n", word_count())
    assert collect_by_id(counts_df, "n") == {
        doc_id: len((text or "").encode().split()) for doc_id, text in rows
    }


def test_handles_edge_case_rows_and_column_name_collisions(table):
    schema = f"{DOCUMENT_SCHEMA}, source string, epoch string, tokens string"
    expected = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, None, "x"),
        (None, "a b c", None),
        (None, "d", None),
        (3, "", None),
    ]
    mixed_df = mix_sources(
        table(
            schema,
            *[(*row, "old", "own") for row in [*expected, (4, " ", "without tokens")]],
        )
    )
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "source",
        "tokens",
        "weight",
        "epoch",
        "block",
        "progress",
    ]
    assert Counter(row[:6] for row in mixed_df.collect()) == Counter(
        (*row, "own", 0.5, 0) for row in expected
    )
    assert mix_sources(table(schema)).isEmpty()
