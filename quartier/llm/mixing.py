"""Temperature-based source mixing using only built-in DataFrame functions.

A source's weight is its token share raised to an exponent and then normalised: 1 keeps the natural distribution and
0 weights all sources equally. The exponent is found by bisection. Each source is then split into blocks of documents,
and its token quota is filled from those blocks, which are reshuffled for each epoch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartier.llm.frames import (
    unpack_row,
    text_or_empty,
    pack_row,
    with_exclusive_cumsum,
)
from quartier.toolkit.joins import join_aggregate, join_lookup
from quartier.toolkit.scratch import materialize

_BISECTION_STEPS = 50
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixTarget:
    """Targets and constraints for a source mix.

    The target entropy of the weights is ``entropy_bits`` if set; otherwise ``evenness`` interpolates between the
    natural and maximum entropy. ``max_epochs`` caps the epochs per source and takes precedence over that target.
    ``budget_tokens`` defaults to the corpus token count. ``block_tokens`` is the average block size.
    """

    evenness: float = 0.9
    entropy_bits: float | None = None
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_tokens: int = 100_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.evenness <= 1 or self.max_epochs <= 0 or self.block_tokens < 1:
            raise ValueError(
                "evenness must be from 0 to 1, and max_epochs and block_tokens positive"
            )


@dataclass(frozen=True)
class Temperature:
    """Sampling parameters: a source with ``n`` tokens gets ``n ** exponent / normaliser`` of the token ``budget``."""

    exponent: float
    normaliser: float
    budget: int


def _bisect(predicate: Callable[[float], bool], safe: float, wanted: float) -> float:
    """Bisect from ``safe`` to find the value closest to ``wanted`` that satisfies a monotonic predicate."""
    if predicate(wanted):
        return wanted
    for _ in range(_BISECTION_STEPS):
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe


def solve_temperature(
    size_counts: Sequence[tuple[int, int]], target: MixTarget
) -> Temperature:
    """Find the highest exponent that meets the target entropy, then increase it as needed to respect ``max_epochs``.

    ``size_counts`` pairs each positive token count with the number of sources of that size.
    """
    if not size_counts:
        return Temperature(1.0, 1.0, 0)
    total_tokens = sum(size * count for size, count in size_counts)
    budget = total_tokens if target.budget_tokens is None else target.budget_tokens
    if not 0 <= budget <= target.max_epochs * total_tokens:
        raise ValueError(
            f"{target.max_epochs} epochs of {total_tokens} tokens cannot fill a budget of {budget}"
        )
    min_size = min(size for size, _ in size_counts)

    def normaliser(exponent: float) -> float:
        return math.fsum(count * size**exponent for size, count in size_counts)

    def entropy(exponent: float) -> float:
        mean_log = math.fsum(
            count * size**exponent * math.log2(size) for size, count in size_counts
        ) / normaliser(exponent)
        return math.log2(normaliser(exponent)) - exponent * mean_log

    def max_source_epochs(exponent: float) -> float:
        return budget * min_size ** (exponent - 1) / normaliser(exponent)

    target_entropy = target.entropy_bits
    if target_entropy is None:
        target_entropy = entropy(1) + target.evenness * (entropy(0) - entropy(1))
    entropy_exponent = _bisect(
        lambda exponent: entropy(exponent) >= target_entropy - _TOLERANCE,
        safe=0.0,
        wanted=1.0,
    )
    exponent = _bisect(
        lambda exponent: max_source_epochs(exponent) <= target.max_epochs,
        safe=1.0,
        wanted=entropy_exponent,
    )
    return Temperature(exponent, normaliser(exponent), budget)


def word_count() -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace. Null text counts as 0."""
    normalised_text = F.regexp_replace(text_or_empty(), r"[\x09-\x0D]", " ")
    return F.size(F.array_remove(F.split(normalised_text, " "), ""))


def _plan_source_quotas(doc_tokens: DataFrame, target: MixTarget) -> DataFrame:
    """Return the ``size``, ``weight``, token ``quota`` and ``n_blocks`` of each source that has tokens.

    Only distinct sizes are collected to the driver: at most sqrt(2n) for n tokens, regardless of the source count.
    """
    sizes = (
        doc_tokens.groupBy("source_key")
        .agg(F.sum("tokens").alias("size"))
        .where("size > 0")
    )
    temperature = solve_temperature(
        [tuple(row) for row in sizes.groupBy("size").count().collect()], target
    )
    weight = F.pow("size", F.lit(temperature.exponent)) / temperature.normaliser
    quota = F.least(
        F.round(weight * temperature.budget).cast("bigint"),
        F.floor(F.col("size") * target.max_epochs),
    )
    n_blocks = F.ceil(F.col("size") / target.block_tokens)
    return sizes.withColumns({"weight": weight, "quota": quota, "n_blocks": n_blocks})


def _assign_blocks(df: DataFrame, quotas: DataFrame) -> DataFrame:
    return join_lookup(df, quotas, "source_key", "inner").withColumn(
        "block", F.pmod("draw", "n_blocks")
    )


def _build_epoch_schedule(
    doc_tokens: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Select the blocks for each source and epoch. The block that crosses the quota gets a ``last_draw`` cutoff."""
    doc_tokens = _assign_blocks(doc_tokens, quotas)
    blocks = doc_tokens.groupBy("source_key", "block", "size", "quota").agg(
        F.sum("tokens").alias("tokens")
    )
    epoch_blocks = blocks.withColumn(
        "epoch", F.explode(F.expr("sequence(0, int(greatest(quota - 1, 0) div size))"))
    )
    permuted = epoch_blocks.withColumn(
        "turn", F.xxhash64(F.lit(seed), "source_key", "epoch", "block")
    )
    selected = with_exclusive_cumsum(
        permuted, ["source_key", "epoch"], "turn", F.col("tokens"), ties="block"
    )
    selected = materialize(
        selected.selectExpr("*", "quota - epoch * size - before AS room").where(
            "room > 0"
        ),
        "blocks",
    )

    keys = ["source_key", "block", "epoch"]
    boundary_docs = join_lookup(
        doc_tokens,
        selected.where("room < tokens").select(*keys, "room"),
        keys[:2],
        "inner",
    )
    boundary_docs = boundary_docs.groupBy(*keys, "room", "draw").agg(
        F.sum("tokens").alias("tokens")
    )
    tokens_before = F.sum("tokens").over(
        Window.partitionBy(keys).orderBy("draw")
    ) - F.col("tokens")
    cutoffs = (
        boundary_docs.withColumn("before", tokens_before)
        .where("before < room")
        .groupBy(keys)
        .agg(F.max("draw").alias("last_draw"))
    )
    return selected.join(cutoffs, keys, "left").selectExpr(
        *keys,
        "(quota - room + least(room, tokens) / 2) / quota AS progress",
        "last_draw",
    )


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Resample documents by ``source``, returning each once per epoch that selects it (possibly never).

    ``tokens`` is a row's token count and defaults to ``word_count``. Each source gets its weighted share of the
    budget, overshooting by less than one document. Adds the source's ``weight``, the zero-based ``epoch``, the
    ``block``, and the block's ``progress`` through its source's quota, from 0 to 1. Ordering by ``progress``
    interleaves the sources so that any long range matches the target weights. Deterministic for a given seed.

    Null is treated as a regular source. Rows with zero, null or negative token counts use no budget and are selected
    with their block, but a source with only such rows has no weight and is dropped. Documents are never split.
    Rows in a source with the same ``doc_id``, including null, all count towards the quota and are selected together.
    Existing columns with the added names are overwritten and all others are preserved. Empty input gives an empty mix.
    """
    keyed_docs = docs.select(
        pack_row(docs),
        F.xxhash64("source").alias("source_key"),
        F.xxhash64(F.lit(target.seed), F.col("doc_id").cast("bigint")).alias("draw"),
        F.greatest(
            (word_count() if tokens is None else tokens).cast("bigint"), F.lit(0)
        ).alias("tokens"),
    )
    doc_tokens = materialize(keyed_docs.drop("row"), "units")
    quotas = materialize(_plan_source_quotas(doc_tokens, target), "sources")
    docs_with_blocks = _assign_blocks(keyed_docs.drop("tokens"), quotas)
    mixed = join_aggregate(
        docs_with_blocks,
        _build_epoch_schedule(doc_tokens, quotas, target.seed),
        ["source_key", "block"],
        "inner",
    )
    return unpack_row(
        mixed.where("last_draw IS NULL OR draw <= last_draw"),
        "weight",
        "epoch",
        "block",
        "progress",
    )
