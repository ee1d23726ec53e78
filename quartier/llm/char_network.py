"""A small character-level CNN, implemented in NumPy, that scores a string in its surrounding context.

Character embeddings pass through a convolution and a ReLU. Each filter is max- and mean-pooled separately over three
zones (left context, string, right context), and two dense layers map the pooled features to a single logit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quartier.llm.arrays import counts_to_offsets, chunk_by_size
from quartier.llm.logistic import sigmoid

# Number of context characters before and after a string.
BEFORE, AFTER = 32, 8

_SYMBOLS = 128
_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 48
_HIDDEN = 32
_NUM_ZONES = 3
# Longer strings are split into chunks that share the same context. The string's score is the maximum chunk score.
_CHUNK_LENGTH = 256
_SYMBOLS_PER_BATCH = 20_000
_BATCH, _LEARNING_RATE = 32, 0.01


class Finding(NamedTuple):
    before: str
    value: str
    after: str


def _encode_finding(finding: Finding) -> list[list[bytes]]:
    """Encode each chunk's three zones as ASCII, with "?" for other characters. A marker keeps each zone non-empty."""
    chunks = [
        finding.value[start : start + _CHUNK_LENGTH]
        for start in range(0, len(finding.value) or 1, _CHUNK_LENGTH)
    ]
    # Pad both ends so that the kernel does not overlap adjacent examples.
    padding = "\0" * (_KERNEL // 2)
    before = padding + "\1" + finding.before[-BEFORE:]
    after = "\3" + finding.after[:AFTER] + padding
    return [
        [zone.encode("ascii", "replace") for zone in (before, "\2" + chunk, after)]
        for chunk in chunks
    ]


class _Activations(NamedTuple):
    symbols: np.ndarray
    lengths: np.ndarray
    windows: np.ndarray
    responses: np.ndarray
    peaks: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray
    scores: np.ndarray


class CharNetwork(NamedTuple):
    """Weights and biases of the character-level CNN."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> CharNetwork:
        def init_layer(fan_in: int, fan_out: int) -> list[np.ndarray]:
            return [rng.normal(0, fan_in**-0.5, (fan_in, fan_out)), np.zeros(fan_out)]

        embedding = rng.normal(0, 0.5, (_SYMBOLS, _EMBEDDING))
        # Initialize both cases of a letter identically, apart from the case flags, to generalize across casing.
        embedding[ord("A") : ord("Z") + 1] = embedding[ord("a") : ord("z") + 1]
        embedding[:, :3] = [
            (c.islower(), c.isupper(), c.isdigit()) for c in map(chr, range(_SYMBOLS))
        ]
        layers = (
            init_layer(_KERNEL * _EMBEDDING, _FILTERS)
            + init_layer(2 * _NUM_ZONES * _FILTERS, _HIDDEN)
            + init_layer(_HIDDEN, 1)
        )
        return cls(*(weights.astype(np.float32) for weights in [embedding, *layers]))

    def _forward(self, chunks: Sequence[list[bytes]]) -> _Activations:
        zones = [zone for chunk in chunks for zone in chunk]
        symbols = np.frombuffer(b"".join(zones), np.uint8)
        lengths = np.array([len(zone) for zone in zones])
        symbols = sliding_window_view(np.pad(symbols, _KERNEL // 2), _KERNEL)
        windows = self.embedding.take(symbols, axis=0).reshape(len(symbols), -1)
        responses = np.maximum(windows @ self.filters + self.filter_bias, 0)
        starts = counts_to_offsets(lengths)[:-1]
        max_pooled = np.maximum.reduceat(responses, starts)
        mean_pooled = np.add.reduceat(responses, starts) / lengths[:, None].astype(
            responses.dtype
        )
        pooled = np.hstack([max_pooled, mean_pooled]).reshape(len(chunks), -1)
        hidden = np.maximum(pooled @ self.dense + self.dense_bias, 0)
        scores = (hidden @ self.output + self.output_bias)[:, 0]
        return _Activations(
            symbols, lengths, windows, responses, max_pooled, pooled, hidden, scores
        )

    def scores(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return the uncalibrated logit for each finding."""
        encoded = [_encode_finding(finding) for finding in findings]
        chunks = [chunk for finding_chunks in encoded for chunk in finding_chunks]
        sizes = np.array([sum(map(len, chunk)) for chunk in chunks], int)
        scores = [
            self._forward(chunks[batch_slice]).scores
            for batch_slice in chunk_by_size(sizes, _SYMBOLS_PER_BATCH)
        ]
        return np.maximum.reduceat(
            np.concatenate([[], *scores]),
            counts_to_offsets([len(finding_chunks) for finding_chunks in encoded])[:-1],
        )

    def gradients(self, findings: Sequence[Finding], labels: np.ndarray) -> CharNetwork:
        """Compute the gradient of the mean log loss over all chunks with respect to each weight array."""
        encoded = [_encode_finding(finding) for finding in findings]
        activations = self._forward(
            [chunk for finding_chunks in encoded for chunk in finding_chunks]
        )
        dtype = activations.scores.dtype
        errors = sigmoid(activations.scores) - np.repeat(
            labels, [len(finding_chunks) for finding_chunks in encoded]
        ).astype(dtype)
        grad_scores = errors[:, None] / len(errors)
        grad_hidden = grad_scores @ self.output.T * (activations.hidden > 0)
        grad_max, grad_mean = np.hsplit(
            (grad_hidden @ self.dense.T).reshape(len(activations.lengths), -1), 2
        )

        def expand_to_positions(per_zone: np.ndarray) -> np.ndarray:
            return np.repeat(per_zone, activations.lengths, axis=0)

        grad_responses = expand_to_positions(grad_max) * (
            activations.responses == expand_to_positions(activations.peaks)
        )
        grad_responses += expand_to_positions(
            grad_mean / activations.lengths[:, None].astype(dtype)
        )
        grad_responses *= activations.responses > 0
        grad_windows = (grad_responses @ self.filters.T).reshape(-1, _EMBEDDING)
        symbols = activations.symbols.astype(np.intp).ravel()
        return CharNetwork(
            np.column_stack(
                [np.bincount(symbols, column, _SYMBOLS) for column in grad_windows.T]
            ),
            activations.windows.T @ grad_responses,
            grad_responses.sum(axis=0),
            activations.pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            activations.hidden.T @ grad_scores,
            grad_scores.sum(axis=0),
        )


def train_network(
    findings: Sequence[Finding], labels: np.ndarray, steps: int = 500, seed: int = 0
) -> CharNetwork:
    """Train a network with Adam on ``steps`` random mini-batches, linearly decaying the learning rate toward zero."""
    rng = np.random.default_rng(seed)
    network = CharNetwork.untrained(rng)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(findings), size=_BATCH)
        gradients = network.gradients(
            [findings[i] for i in batch_indices], labels[batch_indices]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
