"""The texts here are made up for the tests, and some are spoilt on purpose."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quartier.llm.logistic import (
    QuadraticLoss,
    fit_platt_scaling,
    fit_logistic,
    sigmoid,
    with_intercept,
)
from quartier.llm.quality import CoTrainingOptions, drop_flawed, score_documents
from quartier.llm.queries import read_table
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, collect_by_id, words

SCHEMA = f"{DOCUMENT_SCHEMA}, source string, lang string, n_chars bigint"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    assert fit_platt_scaling(
        scores, rng.random(20_000) < sigmoid(3 * scores - 1)
    ) == pytest.approx([3, -1], abs=0.12)


def test_fit_with_quadratic_loss_approximation_matches_full_fit():
    rng = np.random.default_rng(0)
    features = with_intercept(rng.normal(size=(500, 3)))
    targets = rng.random(500) < sigmoid(features[:, 0])
    full_fit = fit_logistic(features, targets, 1.0)
    remaining_loss = QuadraticLoss.of_log_loss(features[50:], targets[50:], full_fit)
    assert fit_logistic(
        features[:50], targets[:50], 1.0, remaining_loss
    ) == pytest.approx(full_fit, abs=1e-5)


def test_held_out_accuracy(spark, large_dir):
    labels = read_table(spark, large_dir, "labels")
    scores = score_documents(
        read_table(spark, large_dir), labels.where("doc_id % 3 > 0")
    )
    held_out = scores.join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    is_clean = (held_out.quality == 1) & (held_out.toxic == 0)
    assert held_out.kept[is_clean].mean() >= 0.99
    assert (
        held_out.kept[held_out.quality == 0].mean() <= 0.03
        and held_out.kept[held_out.toxic == 1].mean() <= 0.03
    )
    assert ((held_out.p_low_quality - (1 - held_out.quality)) ** 2).mean() < 0.01


def test_co_training_propagates_labels_between_views(table):
    """Co-training generalizes from labelled "!!" junk to unlabelled "###" junk in the same source, then a new source."""
    rng, rows, labels = Random(1), [], []
    doc_specs = [
        ("press", "", 300, 1),
        ("farm", "!!", 300, 0),
        ("press", "", 300, None),
        ("farm", "###", 300, None),
    ]
    for source, suffix, count, quality in [*doc_specs, ("new", "###", 100, None)]:
        for _ in range(count):
            text = " ".join(word + suffix for word in words(rng, rng.randint(20, 90)))
            labels.append((len(rows), quality, None))
            rows.append((len(rows), text, source, "en", len(text)))

    def get_mean_probabilities(num_rounds):
        flaws = {"junk": F.col("quality") == 0}
        options = CoTrainingOptions(exchanges=num_rounds, confidence=0.9)
        scores = score_documents(
            table(SCHEMA, *rows), table(LABEL_SCHEMA, *labels), flaws, options
        )
        return (
            scores.where("doc_id >= 1200")
            .agg(*map(F.avg, ["p_junk", "p_junk_content", "p_junk_metadata"]))
            .first()
        )

    assert (
        max(get_mean_probabilities(0)) < 0.75 and min(get_mean_probabilities(3)) > 0.85
    )


def test_handles_edge_case_rows_and_column_name_collisions(table):
    rng = Random(2)
    texts = [
        (" ", "### ")[doc_id % 2].join(words(rng, rng.randint(20, 90)))
        for doc_id in range(120)
    ]
    long_text = " ".join(words(rng, 200_000, 10**6))
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[0]),
        (200, None),
        (201, " ,"),
        (202, long_text),
    ]
    docs = table(
        f"{SCHEMA}, kept string, tag string",
        *[(*row, None, None, None, "own", None) for row in rows],
    )
    labels = [(doc_id, 1 - doc_id % 2, None) for doc_id in range(100)]
    labels += [(1, 1, 0), (None, 0, 1), (999, 0, 1), (2, None, None)]
    assert collect_by_id(
        drop_flawed(docs, table(LABEL_SCHEMA, *labels)), "kept"
    ) == dict.fromkeys([*range(0, 120, 2), 202], "own")


def test_keeps_all_texts_with_words_when_labels_are_empty(table):
    docs = table(
        SCHEMA,
        *[(doc_id, text, "s", "en", -1) for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    )
    expected = {doc_id: (doc_id > 2, 0.5) for doc_id in range(len(EDGE_CASE_TEXTS))}
    assert (
        collect_by_id(score_documents(docs, table(LABEL_SCHEMA)), "kept", "p_toxic")
        == expected
    )
    assert score_documents(table(SCHEMA), table(LABEL_SCHEMA, (1, 1, 0))).isEmpty()
