import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quartier.llm.arrays import (
    TokenizedTexts,
    distinct_per_list,
    counts_to_offsets,
    chunk_by_size,
)
from quartier.llm.packed_shuffle import pack_by_partition, unpack_blocks

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.none() | st.text("ab \t\n\x0b\x00é ", max_size=40)))
def test_tokenizes_on_ascii_whitespace_and_hashes_whole_tokens(texts):
    expected = [(text or "").encode().split() for text in texts]
    flat_tokens = [token for tokens in expected for token in tokens]
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert tokenized.joined(
        np.arange(len(flat_tokens)), tokenized.counts
    ).to_pylist() == [b" ".join(tokens).decode() for tokens in expected]
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(zip(flat_tokens, hashes))) == len(set(flat_tokens)) == len(set(hashes))
    )


def test_long_token_hash_depends_on_every_byte_and_its_position():
    variants = ["x" * pos + "y" + "x" * (99 - pos) for pos in range(100)]
    assert len(set(TokenizedTexts.of(pa.array(variants)).hashes().tolist())) == 100


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 3))))
def test_deduplicates_each_list_independently(lists):
    flat_values = np.array([value for sublist in lists for value in sublist], int)
    values, offsets = distinct_per_list(
        flat_values, counts_to_offsets([len(sublist) for sublist in lists])
    )
    assert [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        sorted(set(sublist)) for sublist in lists
    ]


@hypothesis_settings
@given(st.lists(st.integers(0, 30)))
def test_chunks_cover_input_and_exceed_limit_by_at_most_one_item(sizes):
    chunks = [
        sizes[chunk_slice] for chunk_slice in chunk_by_size(np.array(sizes, int), 10)
    ]
    assert sum(chunks, []) == sizes and all(sum(chunk[:-1]) < 10 for chunk in chunks)


def test_pack_and_unpack_round_trip_per_partition():
    rng = np.random.default_rng(0)
    partition_ids = rng.integers(300, size=5000)
    values = rng.integers(-(2**63), 2**63, 5000)
    flags = rng.random(5000) < 0.5
    for row in pack_by_partition(partition_ids, [values, flags]).to_pylist():
        unpacked = unpack_blocks([row["block"]], [np.int64, np.bool_])
        assert all(
            np.array_equal(a, b[partition_ids == row["part"]])
            for a, b in zip(unpacked, [values, flags])
        )
