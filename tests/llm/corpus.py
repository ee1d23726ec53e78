"""Synthetic text data for the tests."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One",
    "\x00",
    "É é à 😀",
    "x" * 50_000,
    "a " * 300,
]

_DIGITS_TO_LETTERS = str.maketrans("0123456789", "aeioulnrst")


def words(rng: Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [
        f"w{rng.randrange(vocab_size)}".translate(_DIGITS_TO_LETTERS)
        for _ in range(count)
    ]


def make_near_duplicate(rng: Random, original: list[str], n_edits: int) -> list[str]:
    """Return a near-duplicate in which each random edit replaces, deletes or inserts at most one word."""
    edited = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def assign_random_ids(
    rng: Random, texts: list[str | None]
) -> list[tuple[int, str | None]]:
    """Pair the texts with unique IDs in random order, including negative and very large values."""
    ids = [
        -(2**63),
        2**63 - 1,
        *rng.sample(range(-len(texts), 10 * len(texts)), len(texts)),
    ][: len(texts)]
    rng.shuffle(ids)
    return list(zip(ids, texts))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
