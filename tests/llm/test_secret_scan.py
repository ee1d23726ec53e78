"""All credentials here are made up for the tests."""

import re
from random import Random

import numpy as np
import pytest

from quartier.llm.char_network import CharNetwork, Finding

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = CharNetwork(
        *(rng.normal(weights, 0.01) for weights in CharNetwork.untrained(rng))
    )
    findings = [Finding("key=", "aZ39xq", "\n"), Finding("", "word", " é")]
    labels = np.array([True, False])

    def loss(index, delta):
        scores = network._replace(
            **{network._fields[index]: network[index] + delta}
        ).scores(findings)
        return np.mean(np.logaddexp(0, scores) - labels * scores)

    for index, gradient in enumerate(network.gradients(findings, labels)):
        delta = rng.normal(0, 1e-7, gradient.shape)
        assert (loss(index, delta) - loss(index, -delta)) / 2 == pytest.approx(
            np.sum(gradient * delta), rel=1e-4
        )
