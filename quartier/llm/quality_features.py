"""Feature extraction for the two views used by the quality classifiers: text content and document metadata."""

from __future__ import annotations

import string
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.llm.arrays import (
    Batches,
    TokenizedTexts,
    binary_array,
    distinct_per_list,
    list_sums,
    raw_bytes,
    mark_run_starts,
    shingle_hashes,
    split_batches,
)

NUM_CONTENT_FEATURES = 15
NUM_CUE_FEATURES = 4
CUE_PRECISION = 0.75
SOURCE_SLOTS, LANGUAGE_SLOTS = 64, 16

_SENTENCE_MARKS = ".,"
_SYMBOLS = "".join(set(string.punctuation) - set(_SENTENCE_MARKS))
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_MARKS,
    _SYMBOLS,
    "!?",
    "#$%&*",
    "|<>{}[]",
)
_CLASS_MEMBERSHIP = np.array(
    [[chr(code) in members for members in _CHARACTER_CLASSES] for code in range(256)],
    float,
)
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    string.ascii_lowercase.encode() + b" " * len(string.punctuation),
)
# Byte and word pseudo-counts that smooth the ratios, so very short texts do not get extreme feature values.
_PRIOR_BYTES, _PRIOR_WORDS = 40, 6


class CueWords(NamedTuple):
    """Hashes of the candidate cue words for a flaw, with each word's labelled and flawed document counts.

    A word is a cue if it occurs in at least ``least_flawed`` flawed documents with precision >= ``CUE_PRECISION``.
    """

    words: np.ndarray
    labelled: np.ndarray
    flawed: np.ndarray
    least_flawed: float

    def support(self, word_hashes: np.ndarray, label_bits: np.ndarray) -> np.ndarray:
        """Return the flawed document count for each word of a document, or 0 if the word is not a cue.

        Counts are leave-one-out: if the two ``label_bits`` show that the document was itself counted, it is
        subtracted. Otherwise target leakage would make cues look far more reliable in training than they are.
        """
        indices = (
            pc.index_in(word_hashes.view(np.int64), pa.array(self.words))
            .fill_null(-1)
            .to_numpy()
        )
        n_labelled = np.append(self.labelled, 0)[indices] - (label_bits & 1)
        n_flawed = np.append(self.flawed, 0)[indices] - (label_bits >> 1 & 1)
        return n_flawed * (
            n_flawed >= np.maximum(CUE_PRECISION * n_labelled, self.least_flawed)
        )


def _tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts after lowercasing ASCII letters and replacing punctuation with whitespace."""
    data, offsets = raw_bytes(texts)
    return TokenizedTexts.of(
        binary_array(
            np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
            offsets,
        )
    )


def distinct_words(docs: DataFrame) -> DataFrame:
    """Return a (``tag``, ``word``) row for each distinct word of each document, after dropping near-duplicates.

    Near-duplicates are identified by the MinHash of their word trigrams. Without this step, any rare word in a
    heavily duplicated text would appear to predict its tag.
    """

    def extract_vocabularies(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = _tokenize_normalized(batch["text"])
            hashes = words.hashes()
            trigrams, trigram_offsets = distinct_per_list(
                *shingle_hashes(hashes, words.offsets, 3)
            )
            minhash = np.append(trigrams.view(np.int64), 0)[trigram_offsets[:-1]] * (
                words.counts > 0
            )
            vocabulary, offsets = distinct_per_list(hashes, words.offsets)
            word_lists = pa.ListArray.from_arrays(offsets, vocabulary.view(np.int64))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "tag": batch["tag"],
                    "family": minhash,
                    "words": word_lists,
                }
            )

    schema = "doc_id bigint, tag int, family bigint, words array<bigint>"
    grouped = (
        docs.select("doc_id", "text", "tag")
        .mapInArrow(extract_vocabularies, schema)
        .groupBy("family", "tag")
    )
    return grouped.agg(F.min_by("words", "doc_id").alias("words")).select(
        "tag", F.explode("words").alias("word")
    )


def _byte_counts(texts: pa.Array) -> np.ndarray:
    data, offsets = raw_bytes(texts)
    return np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets.tolist())
        ]
    )


def _content(
    words: TokenizedTexts,
    byte_counts: np.ndarray,
    cues: list[CueWords],
    tags: np.ndarray,
) -> np.ndarray:
    """Compute character class, repetition and length features, followed by the cue word features for each flaw."""
    hashes = words.hashes()
    offsets = words.offsets
    n_words = words.counts
    vocabulary, vocabulary_offsets = distinct_per_list(hashes, offsets)
    trigrams, trigram_offsets = shingle_hashes(hashes, offsets, 3)
    repeats_previous = ~mark_run_starts(hashes)
    repeats_previous[offsets[offsets < len(hashes)]] = False
    repeat_counts = [
        list_sums(repeats_previous, offsets),
        n_words - np.diff(vocabulary_offsets),
        np.diff(trigram_offsets - distinct_per_list(trigrams, trigram_offsets)[1]),
    ]
    repeat_ratios = np.column_stack(repeat_counts) / (n_words[:, None] + _PRIOR_WORDS)
    n_word_bytes = list_sums(words.edges[1::2] - words.edges[0::2], offsets)
    columns = [
        np.sqrt(
            byte_counts
            @ _CLASS_MEMBERSHIP
            / (byte_counts.sum(axis=1, keepdims=True) + _PRIOR_BYTES)
        ),
        repeat_ratios,
        np.sqrt(repeat_ratios),
        np.log((n_word_bytes + 5 * _PRIOR_WORDS) / (n_words + _PRIOR_WORDS)),
        1 / np.sqrt(n_words + 1),
    ]
    for flaw, flaw_cues in enumerate(cues):
        supports = flaw_cues.support(
            vocabulary, np.repeat(tags >> 2 * flaw, np.diff(vocabulary_offsets))
        )
        n_cues = list_sums(supports > 0, vocabulary_offsets)
        total_support = list_sums(supports, vocabulary_offsets)
        columns += [
            n_cues > 0,
            np.log1p(n_cues),
            np.log1p(total_support),
            np.sqrt(n_cues / (n_words + _PRIOR_WORDS)),
        ]
    return np.column_stack(columns)


def _pack_matrix(matrix: np.ndarray) -> pa.Array:
    return binary_array(
        matrix.astype(np.float32).ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def unpack_matrix(rows: pa.Array, width: int) -> np.ndarray:
    return raw_bytes(rows)[0].view(np.float32).reshape(-1, width).astype(float)


def extract_features(docs: DataFrame, cues: list[CueWords]) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``content`` and ``metadata`` feature vectors, packed as float32.

    Metadata features cover source, language, declared and actual size, and newline count. Documents that were used
    to count cue words must carry their ``tag``.
    """

    def featurize_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = _tokenize_normalized(batch["text"])
            byte_counts = _byte_counts(batch["text"])
            log_sizes = np.log1p(
                [
                    byte_counts.sum(axis=1),
                    byte_counts[:, ord("\n")],
                    batch["stated"].to_numpy(),
                ]
            )
            metadata = np.column_stack(
                [batch["source"].to_numpy(), batch["lang"].to_numpy(), *log_sizes]
            )
            content = _content(
                words, byte_counts, cues, batch["tag"].fill_null(0).to_numpy()
            )
            views = {
                "content": _pack_matrix(content),
                "metadata": _pack_matrix(metadata),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_words": words.counts, **views}
            )

    inputs = docs.select(
        "doc_id",
        "text",
        "tag",
        F.pmod(F.xxhash64("source"), F.lit(SOURCE_SLOTS)).alias("source"),
        F.pmod(F.xxhash64("lang"), F.lit(LANGUAGE_SLOTS)).alias("lang"),
        F.greatest(F.col("n_chars").cast("bigint"), F.lit(0)).alias("stated"),
    )
    return inputs.mapInArrow(
        featurize_batches,
        "doc_id bigint, n_words bigint, content binary, metadata binary",
    )


def content_view(batch: pa.RecordBatch, flaw_index: int, n_flaws: int) -> np.ndarray:
    """Unpack the shared content features and one flaw's cue word features from ``extract_features`` output."""
    matrix = unpack_matrix(
        batch["content"], NUM_CONTENT_FEATURES + n_flaws * NUM_CUE_FEATURES
    )
    cue_start = NUM_CONTENT_FEATURES + flaw_index * NUM_CUE_FEATURES
    return np.hstack(
        [
            matrix[:, :NUM_CONTENT_FEATURES],
            matrix[:, cue_start : cue_start + NUM_CUE_FEATURES],
        ]
    )


def metadata_view(batch: pa.RecordBatch) -> np.ndarray:
    """Unpack the metadata from ``extract_features`` output, one-hot encoding the source and language hash buckets."""
    source, language, size, newlines, declared_size = unpack_matrix(
        batch["metadata"], 5
    ).T
    one_hot = [
        source[:, None] == np.arange(SOURCE_SLOTS),
        language[:, None] == np.arange(LANGUAGE_SLOTS),
    ]
    return np.column_stack(
        [*one_hot, size, newlines, newlines == 0, np.abs(size - declared_size)]
    )
