"""Document quality classification with co-training (Blum and Mitchell, 1998).

For each flaw, such as low quality or toxicity, one logistic classifier is trained on content features and another
on metadata features. Both are first fitted on the labelled documents. In each co-training round, each classifier
pseudo-labels the unlabelled documents it predicts with high confidence, and the other is refitted with those
pseudo-labels. The two views are then calibrated and combined on held-out labelled documents.

Only the labelled sample is capped in size. Every unlabelled document is used in every round: tasks sum the gradient
and Hessian of the pseudo-label loss, and only these sums are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartier.llm.arrays import Batches
from quartier.llm.frames import in_steps, deduplicate_by_id, text_or_empty
from quartier.llm.logistic import (
    QuadraticLoss,
    fit_platt_scaling,
    fit_logistic,
    sigmoid,
    with_intercept,
)
from quartier.llm.quality_features import (
    CUE_PRECISION,
    CueWords,
    content_view,
    extract_features,
    distinct_words,
    metadata_view,
)
from quartier.toolkit.joins import join_aggregate, join_lookup
from quartier.toolkit.scratch import materialize

# L2 penalties for the content view and the metadata view, respectively.
_RIDGE_PENALTIES = (0.01, 10.0)
# A cue word must occur in enough flawed documents that all being flawed by chance has probability <= 1 / _CUE_ODDS.
_CUE_ODDS = 400
# Cap on the absolute log odds from one view, even for documents far outside the labelled distribution.
_MAX_LOGIT = 10.0
_MAX_FLAWS = 15


class CoTrainingOptions(NamedTuple):
    """Co-training hyperparameters.

    At most ``max_labelled`` labelled documents are sampled by id hash, and a ``held_out`` fraction of them is
    reserved for calibration. A view assigns a pseudo-label when its calibrated probability is at least
    ``confidence``. The total weight of the unlabelled documents is ``pseudo_weight`` times that of the labelled ones.
    """

    max_labelled: int = 30_000
    held_out: float = 0.3
    exchanges: int = 3
    confidence: float = 0.97
    pseudo_weight: float = 0.5


class ViewClassifier(NamedTuple):
    """A logistic classifier for one view: its weights and Platt scaling parameters."""

    weights: np.ndarray
    calibration: np.ndarray

    def log_odds(self, design_matrix: np.ndarray) -> np.ndarray:
        return np.clip(
            with_intercept(design_matrix @ self.weights) @ self.calibration,
            -_MAX_LOGIT,
            _MAX_LOGIT,
        )


def standard_flaws() -> dict[str, Column]:
    """Return the default flaw conditions for a labels table with 0/1 ``quality`` and ``toxic`` columns."""
    return {"low_quality": F.col("quality") == 0, "toxic": F.col("toxic") == 1}


def _build_design_matrices(
    batch: pa.RecordBatch, flaw: int, flaws: int
) -> list[np.ndarray]:
    return [
        with_intercept(content_view(batch, flaw, flaws)),
        with_intercept(metadata_view(batch)),
    ]


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, flaws: list[Column], training: CoTrainingOptions
) -> DataFrame:
    """Sample labelled ids with a ``held_out`` flag and a ``tag`` bitmask (two bits per flaw: labelled, flawed)."""
    label_bits = [
        F.coalesce(F.max(flaw).cast("int") * 2 + 1, F.lit(0)) * 4**i
        for i, flaw in enumerate(flaws)
    ]
    tagged = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        sum(label_bits).alias("tag")
    )
    eligible = tagged.where("tag > 0").join(docs, "doc_id", "semi")
    sample = eligible.orderBy(F.xxhash64("doc_id")).limit(training.max_labelled)
    return sample.withColumn(
        "held_out", F.pmod(F.xxhash64("doc_id"), F.lit(1000)) < 1000 * training.held_out
    )


def _find_cue_words(docs: DataFrame, sample: DataFrame, flaws: int) -> list[CueWords]:
    """Find each flaw's candidate cue words: those with enough support and leave-one-out precision in the sample."""
    bit_counts = [
        F.sum(F.getbit("tag", F.lit(bit))).alias(f"bit{bit}")
        for bit in range(2 * flaws)
    ]
    totals = np.array([count or 0 for count in sample.agg(*bit_counts).first()])
    min_supports = (
        np.log(_CUE_ODDS) / np.log((totals[0::2] + 2) / (totals[1::2] + 1))
    ).tolist()
    word_counts = (
        distinct_words(join_lookup(docs, sample, "doc_id", "inner"))
        .groupBy("word")
        .agg(*bit_counts)
    )
    cue_flags = [
        F.expr(
            f"bit{2 * flaw + 1} >= greatest({CUE_PRECISION}D * (bit{2 * flaw} - 1), {min_support}D) AS may{flaw}"
        )
        for flaw, min_support in enumerate(min_supports)
    ]
    candidates = (
        word_counts.select("*", *cue_flags)
        .where(" OR ".join(f"may{flaw}" for flaw in range(flaws)))
        .toArrow()
    )

    def build_cue_words(flaw: int) -> CueWords:
        flaw_cues = candidates.filter(candidates[f"may{flaw}"]).select(
            ["word", f"bit{2 * flaw}", f"bit{2 * flaw + 1}"]
        )
        return CueWords(
            *(column.to_numpy() for column in flaw_cues.columns), min_supports[flaw]
        )

    return [build_cue_words(flaw) for flaw in range(flaws)]


class _FlawLearner:
    """Fits and calibrates the classifiers for one flaw on its labelled rows."""

    def __init__(self, labelled: pa.RecordBatch, flaw: int, flaws: int):
        label_bits = labelled["tag"].to_numpy() >> 2 * flaw & 3
        held_out = labelled["held_out"].to_numpy(zero_copy_only=False)
        self.designs = _build_design_matrices(labelled, flaw, flaws)
        self.flawed = label_bits == 3
        self.fitting = (label_bits > 0) & ~held_out
        self.held_out = (label_bits > 0) & held_out

    def fit(self, pseudo_losses: list[QuadraticLoss | None]) -> list[ViewClassifier]:
        """Fit each view on the training rows plus its pseudo-label loss, then calibrate it on the held-out rows."""
        views = []
        for design, ridge, pseudo_loss in zip(
            self.designs, _RIDGE_PENALTIES, pseudo_losses
        ):
            weights = fit_logistic(
                design[self.fitting], self.flawed[self.fitting], ridge, pseudo_loss
            )
            views.append(
                ViewClassifier(
                    weights,
                    fit_platt_scaling(
                        design[self.held_out] @ weights, self.flawed[self.held_out]
                    ),
                )
            )
        return views

    def combination(self, views: list[ViewClassifier]) -> np.ndarray:
        logits = np.column_stack(
            [
                view.log_odds(design[self.held_out])
                for view, design in zip(views, self.designs)
            ]
        )
        return fit_platt_scaling(logits, self.flawed[self.held_out])


def _pseudo_label_losses(
    models: list[list[ViewClassifier]], confidence: float, batches: Batches
) -> Batches:
    """Yield a partition's flattened loss terms per flaw and view, using the other view's confident pseudo-labels."""
    sums = {}
    for batch in batches:
        for flaw, views in enumerate(models):
            designs = _build_design_matrices(batch, flaw, len(models))
            for student, teacher in ((0, 1), (1, 0)):
                probs = sigmoid(views[teacher].log_odds(designs[teacher]))
                confident = np.maximum(probs, 1 - probs) >= confidence
                loss = QuadraticLoss.of_log_loss(
                    designs[student][confident],
                    probs[confident] > 0.5,
                    views[student].weights,
                )
                sums[flaw, student] = (
                    sums.get((flaw, student), 0) + np.vstack(loss).ravel()
                )
    for (flaw, view), terms in sums.items():
        yield pa.record_batch({"flaw": [flaw], "view": [view], "terms": [terms]})


def _aggregate_pseudo_label_losses(
    unlabelled: DataFrame, models: list[list[ViewClassifier]], confidence: float
) -> dict[tuple[int, int], np.ndarray]:
    """Sum the pseudo-label loss by flaw and view. Each result stacks the gradient on top of the Hessian."""
    partial_sums = unlabelled.mapInArrow(
        partial(_pseudo_label_losses, models, confidence),
        "flaw bigint, view bigint, terms array<double>",
    )
    terms = (
        partial_sums.select("flaw", "view", F.posexplode("terms"))
        .groupBy("flaw", "view", "pos")
        .sum("col")
    )
    grouped = (
        terms.toArrow()
        .to_pandas()
        .sort_values("pos")
        .groupby(["flaw", "view"])["sum(col)"]
    )
    return {
        (flaw, view): sums.to_numpy().reshape(-1, len(models[flaw][view].weights))
        for (flaw, view), sums in grouped
    }


def _co_train(
    features: DataFrame, sample: DataFrame, flaws: int, training: CoTrainingOptions
) -> list[tuple[list[ViewClassifier], np.ndarray]]:
    """Run co-training and return each flaw's two view classifiers and their ensemble weights."""
    table = join_lookup(features, sample, "doc_id", "inner").toArrow().sort_by("doc_id")
    labelled = pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )
    learners = [_FlawLearner(labelled, flaw, flaws) for flaw in range(flaws)]
    models = [learner.fit([None, None]) for learner in learners]

    unlabelled = join_lookup(features, sample, "doc_id", "anti")
    n_unlabelled = features.count() - labelled.num_rows
    for _ in range(training.exchanges if n_unlabelled else 0):
        losses = _aggregate_pseudo_label_losses(unlabelled, models, training.confidence)
        for flaw, learner in enumerate(learners):
            weight = training.pseudo_weight * learner.fitting.sum() / n_unlabelled
            weighted_losses = [weight * losses[flaw, view] for view in (0, 1)]
            models[flaw] = learner.fit(
                [QuadraticLoss(terms[0], terms[1:]) for terms in weighted_losses]
            )
    return [
        (views, learner.combination(views)) for views, learner in zip(models, learners)
    ]


@in_steps
def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    flaws: Mapping[str, Column] | None = None,
    training: CoTrainingOptions = CoTrainingOptions(),
    threshold: float = 0.5,
) -> DataFrame:
    """Train on ``labels`` and score every document. ``docs`` must also have ``source``, ``lang`` and ``n_chars``.

    ``flaws`` maps flaw names to conditions on ``labels`` and defaults to ``standard_flaws``. Returns one row per
    document with ``doc_id``; ``kept``, true if it has at least one word and no flaw probability exceeds
    ``threshold``; and, for each flaw, the combined probability ``p_<flaw>`` and the per-view probabilities
    ``p_<flaw>_content`` and ``p_<flaw>_metadata``. Labelled documents are scored like any other.

    Null text is treated as empty, and text is never truncated. Null metadata is treated as a regular value. Null
    labels are ignored and conflicting labels resolve to flawed; a flaw with no labels gets probability 0.5. Rows
    with a null ``doc_id`` are dropped, and duplicate ids keep the row whose text sorts last. Other columns are
    ignored, and empty input returns an empty result.
    """
    flaws = standard_flaws() if flaws is None else flaws
    if not 1 <= len(flaws) <= _MAX_FLAWS:
        raise ValueError(f"name from 1 to {_MAX_FLAWS} flaws")
    docs = docs.select(
        F.col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        "source",
        "lang",
        "n_chars",
    )
    docs = deduplicate_by_id(docs)
    sample = materialize(
        _sample_labelled_docs(docs, labels, list(flaws.values()), training), "labelled"
    )
    cues = _find_cue_words(docs, sample, len(flaws))
    features = materialize(
        extract_features(join_lookup(docs, sample, "doc_id"), cues), "features"
    )
    models = _co_train(features, sample, len(flaws), training)
    prob_columns = [
        f"p_{flaw}{suffix}"
        for flaw in flaws
        for suffix in ("", "_content", "_metadata")
    ]

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            scores = []
            for flaw, (views, ensemble_weights) in enumerate(models):
                logits = [
                    view.log_odds(design)
                    for view, design in zip(
                        views, _build_design_matrices(batch, flaw, len(models))
                    )
                ]
                scores += [
                    with_intercept(np.column_stack(logits)) @ ensemble_weights,
                    *logits,
                ]
            scores = sigmoid(np.array(scores)).round(6)
            keep_mask = (batch["n_words"].to_numpy() > 0) & (
                scores[::3] <= threshold
            ).all(axis=0)
            yield pa.record_batch(
                [batch["doc_id"], keep_mask, *scores], ["doc_id", "kept", *prob_columns]
            )

    prob_schema = ", ".join(f"`{name}` double" for name in prob_columns)
    return features.mapInArrow(
        score_batches, f"doc_id bigint, kept boolean, {prob_schema}"
    )


def drop_flawed(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Deduplicate by ``doc_id`` and drop the documents that ``score_documents`` rejects, preserving all columns."""
    rejected = (
        score_documents(docs, labels, **options).where(~F.col("kept")).select("doc_id")
    )
    return join_aggregate(deduplicate_by_id(docs), rejected, "doc_id", "anti")
