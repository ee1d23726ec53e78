"""Executor-side NumPy and Arrow helpers for tokenization, hashing and ragged arrays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Bytes of text a task processes at a time. Intermediate arrays use roughly 20 times this much memory.
SLICE_BYTES = 2 * 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flat array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list, returning 0 for empty lists."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the new values and offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    keep_mask = mark_run_starts(values)
    keep_mask[offsets[offsets < len(values)]] = True
    return values[keep_mask], counts_to_offsets(keep_mask)[offsets]


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices whose total size is at most ``limit`` plus one item."""
    chunk_starts = np.flatnonzero(
        mark_run_starts(counts_to_offsets(sizes)[:-1] // limit)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def split_batches(
    batches: Batches, column: str = "text", limit: int = SLICE_BYTES
) -> Batches:
    """Split batches on row boundaries so that each contains about ``limit`` bytes of ``column``."""
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), limit
        ):
            yield batch[row_slice]


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per list from flat values and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


class TokenizedTexts(NamedTuple):
    """A batch of texts tokenized into words on ASCII whitespace.

    Word ``i`` is ``data[edges[2 * i] : edges[2 * i + 1]]``, and text ``t`` starts at word index ``offsets[t]``.
    """

    data: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        data, text_offsets = raw_bytes(
            pc.binary_join_element_wise(
                texts.cast(pa.binary()).fill_null(b""), b"", b" "
            )
        )
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        return cls(data, edges, np.searchsorted(edges, text_offsets) // 2, text_offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing it in 8-byte blocks."""
        starts, ends = self.edges[0::2], self.edges[1::2]
        lengths = ends - starts
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        hashes = mix64(
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)

        long_indices = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_indices] - 1) // 8
        block_offsets = concat_ranges(1, n_extra_blocks) * 8
        blocks = uint64_view[
            np.repeat(starts[long_indices], n_extra_blocks) + block_offsets
        ]
        blocks &= _LOW_BYTE_MASKS[
            np.minimum(
                np.repeat(lengths[long_indices], n_extra_blocks) - block_offsets, 8
            )
        ]
        hashes[long_indices] += list_sums(
            mix64(blocks + block_offsets.view(np.uint64) * _HASH_MULTIPLIER),
            counts_to_offsets(n_extra_blocks),
        )
        return mix64(hashes)

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as a binary array."""
        words_and_gaps = binary_array(self.data, np.append(self.edges, len(self.data)))
        return words_and_gaps.take(2 * indices)

    def joined(self, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at ``indices``, in order, into space-separated strings of ``counts`` words each."""
        return pc.binary_join(
            pa.ListArray.from_arrays(counts_to_offsets(counts), self.take(indices)),
            b" ",
        ).view(pa.string())


def shingle_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and per-text offsets of all ``width``-word shingles. A shorter non-empty text is one shingle."""
    counts = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(counts)) * width
    padded = np.zeros(len(word_hashes) + (len(counts) + 1) * width, np.uint64)
    padded[concat_ranges(starts, counts)] = word_hashes
    rolling_hashes = padded[:-width].copy()
    for shift in range(1, width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[shift : shift - width]
    shingle_counts = np.maximum(counts - width + 1, counts > 0)
    return mix64(
        rolling_hashes[concat_ranges(starts, shingle_counts)]
    ), counts_to_offsets(shingle_counts)
