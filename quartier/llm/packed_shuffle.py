"""Shuffle large numbers of small records (e.g. one per word) as compressed blocks instead of individual rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quartier.llm.arrays import counts_to_offsets, mark_run_starts
from quartier.toolkit.joins import get_shuffle_partition_count

BLOCK_SCHEMA = "part int, block binary"

_PARTS_PER_TASK = 4


def _to_byte_planes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Split each column into one row per byte position. Grouping bytes of equal significance improves compression."""
    return np.stack(
        [
            plane
            for column in columns
            for plane in column.view(np.uint8).reshape(-1, column.itemsize).T
        ]
    )


def _compress_planes(planes: np.ndarray) -> bytes:
    return planes.size.to_bytes(8) + pa.compress(planes.ravel(), "zstd", asbytes=True)


def pack_block(columns: Sequence[np.ndarray]) -> bytes:
    """Pack equal-length arrays into one compressed block."""
    return _compress_planes(_to_byte_planes(columns))


def unpack_blocks(blocks: Iterable[bytes], dtypes: Sequence[type]) -> list[np.ndarray]:
    """Decompress one or more packed blocks and concatenate each column across them."""
    plane_offsets = counts_to_offsets([np.dtype(dtype).itemsize for dtype in dtypes])
    columns = [[] for _ in dtypes]
    for block in blocks:
        decompressed = pa.decompress(block[8:], int.from_bytes(block[:8]), "zstd")
        planes = np.frombuffer(decompressed, np.uint8).reshape(plane_offsets[-1], -1)
        for chunks, (start, end) in zip(columns, pairwise(plane_offsets)):
            chunks.append(np.stack(planes[start:end], axis=1))
    return [
        np.concatenate(chunks).view(dtype)[:, 0]
        for chunks, dtype in zip(columns, dtypes)
    ]


def pack_by_partition(
    partition_ids: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Pack records into one ``BLOCK_SCHEMA`` row per partition."""
    partition_ids = partition_ids.astype(
        np.min_scalar_type(partition_ids.max(initial=0))
    )
    order = np.argsort(partition_ids, kind="stable")
    partition_ids, planes = partition_ids.take(order), _to_byte_planes(
        [column.take(order) for column in columns]
    )
    starts = np.flatnonzero(mark_run_starts(partition_ids))
    blocks = [
        _compress_planes(planes[:, start:end])
        for start, end in pairwise([*starts, len(partition_ids)])
    ]
    return pa.record_batch(
        {
            "part": partition_ids[starts].astype(np.int32),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def apply_per_partition(
    blocks: DataFrame,
    n_partitions: int,
    func: Callable[[list[bytes]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's blocks. Rows must match ``BLOCK_SCHEMA`` and partitions must fit in memory."""
    n_tasks = max(
        get_shuffle_partition_count(blocks.sparkSession),
        n_partitions // _PARTS_PER_TASK,
    )
    grouped = blocks.repartitionById(n_tasks, "part").groupBy("part")
    return grouped.applyInArrow(lambda table: func(table["block"].to_pylist()), schema)
