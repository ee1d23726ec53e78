"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

The leading bits of a text's hash key select a directory slot, which points to a bucket: a Parquet folder with one
entry per distinct text. A bucket that overflows splits on its next bit, and the directory doubles when the split needs
more slots. Each bucket affected by a batch is rewritten by a single owner task; other buckets are not read. Texts with
the same key are chained and compared byte for byte, so a hash collision costs time but never merges different texts.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quartier.llm.arrays import SLICE_BYTES, Batches, counts_to_offsets, split_batches
from quartier.llm.frames import select_unique_docs, in_steps
from quartier.toolkit import files
from quartier.toolkit.joins import join_aggregate, join_lookup
from quartier.toolkit.literal import create_literal_df
from quartier.toolkit.scratch import materialize, make_scratch_folder

BUCKET_BYTES = 16 * 2**20
KEY_BITS = 63

_ENTRY_OVERHEAD_BYTES = 100
# Measure loads this many bits deeper than a uniform split would need, to allow for skew.
_EXTRA_DEPTH = 3

_ENTRY_SCHEMA = "key bigint, link int, text binary, size bigint, sha256 string, keep_id bigint, group_size bigint"
_MERGE_OUTPUT_SCHEMA = pa.schema(
    {
        "page": pa.string(),
        "key": pa.int64(),
        "link": pa.int32(),
        "text": pa.binary(),
        "size": pa.int64(),
        "sha256": pa.string(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "copies": pa.list_(pa.int64()),
    }
)


class Bucket(NamedTuple):
    """Hash bucket for keys whose first ``depth`` bits equal ``prefix``. ``folder`` stores its entries, if any."""

    prefix: int
    depth: int
    folder: str | None = None

    def span(self, depth: int) -> slice:
        """Return the range of ``depth``-bit prefixes covered by this bucket."""
        return slice(
            self.prefix << depth - self.depth, self.prefix + 1 << depth - self.depth
        )


class Directory:
    """Extendible hash directory. ``slots`` maps the first ``depth`` bits of a key to an index into ``buckets``."""

    def __init__(self, buckets: list[Bucket]):
        self.buckets = list(buckets)
        self.depth = max(bucket.depth for bucket in buckets)
        self.slots = np.empty(2**self.depth, np.int32)
        for bucket_id, bucket in enumerate(buckets):
            self.slots[bucket.span(self.depth)] = bucket_id

    def split(self, bucket_id: int) -> None:
        """Split a bucket in two, doubling the directory if the bucket has only one slot."""
        prefix, depth, _ = self.buckets[bucket_id]
        if depth == self.depth:
            self.slots, self.depth = np.repeat(self.slots, 2), depth + 1
        self.buckets[bucket_id], upper = Bucket(2 * prefix, depth + 1), Bucket(
            2 * prefix + 1, depth + 1
        )
        self.slots[upper.span(self.depth)] = len(self.buckets)
        self.buckets.append(upper)

    def make_room(self, loads: np.ndarray, capacity: int) -> list[int]:
        """Split buckets that exceed ``capacity`` and return the ids of all buckets with a non-zero load.

        ``loads`` holds the load for every key prefix of a fixed length.
        """
        depth = len(loads).bit_length() - 1
        cumulative_loads = counts_to_offsets(loads)
        nonempty_ids, bucket_id = [], 0
        while bucket_id < len(self.buckets):
            span = self.buckets[bucket_id].span(depth)
            load = cumulative_loads[span.stop] - cumulative_loads[span.start]
            if load > capacity and self.buckets[bucket_id].depth < depth:
                self.split(bucket_id)
                continue
            if load:
                nonempty_ids.append(bucket_id)
            bucket_id += 1
        return nonempty_ids


def _deduplicate_batches(ignore_case: bool, key_bits: int, batches: Batches) -> Batches:
    """Deduplicate each batch to one row per text, with its hash ``key`` and its document ids in ``copies``."""
    for batch in batches:
        texts = (
            (pc.ascii_lower(batch["text"]) if ignore_case else batch["text"])
            .cast(pa.binary())
            .dictionary_encode()
        )
        doc_ids = batch["doc_id"].to_numpy()
        group_ids = texts.indices.to_numpy()
        doc_ids = doc_ids[np.lexsort([doc_ids, group_ids])]
        group_sizes = np.bincount(group_ids)
        hashes = np.fromiter(
            (xxhash.xxh3_64_intdigest(text.as_buffer()) for text in texts.dictionary),
            np.uint64,
        )
        yield pa.record_batch(
            {
                "key": (hashes >> 64 - key_bits << KEY_BITS - key_bits).view(np.int64),
                "text": texts.dictionary,
                "size": pc.binary_length(texts.dictionary).cast(pa.int64()),
                "keep_id": doc_ids[np.cumsum(group_sizes) - 1],
                "group_size": group_sizes,
                "copies": pa.ListArray.from_arrays(
                    counts_to_offsets(group_sizes), doc_ids
                ),
            }
        )


def _merge_collision_chain(rows: Iterator[dict]) -> Iterator[dict]:
    """Merge the rows for one key into a collision chain of distinct texts. Existing entries must come first.

    Also yields a ``placed`` record with the chain position of each incoming text.
    """
    chain = []
    for row in rows:
        if row["text"] is None:
            yield row | {"page": "copies"}
            continue
        entry = next((entry for entry in chain if entry["text"] == row["text"]), None)
        if entry is None:
            digest = hashlib.sha256(row["text"]).hexdigest()
            chain.append(
                entry := row
                | {"page": str(row["owner"]), "link": len(chain), "sha256": digest}
            )
        else:
            entry["keep_id"] = max(entry["keep_id"], row["keep_id"])
            entry["group_size"] += row["group_size"]
        if row["link"] is None:
            yield {
                "page": "placed",
                "keep_id": row["keep_id"],
                "key": row["key"],
                "link": entry["link"],
            }
    yield from chain


def _merge_bucket(batches: Batches) -> Batches:
    """Merge one bucket's rows, which must be sorted by key, holding one collision chain in memory at a time."""
    rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
    buffer, buffer_bytes = [], 0
    for _, key_rows in groupby(rows, itemgetter("key")):
        for row in _merge_collision_chain(key_rows):
            buffer.append(row)
            buffer_bytes += (row.get("size") or 0) + _ENTRY_OVERHEAD_BYTES
            if buffer_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _MERGE_OUTPUT_SCHEMA)
                buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _MERGE_OUTPUT_SCHEMA)


class TextIndex:
    """Persistent index of distinct texts at ``location``, created if missing. Concurrent writers are not supported.

    With ``ignore_case``, texts are compared after lower-casing A-Z. Hash keys have ``key_bits`` bits. Neither setting
    can change after the first insert. A bucket splits when it exceeds ``bucket_bytes``, so the directory, the only
    part held on the driver, has a few slots per ``bucket_bytes`` of distinct text.

    Inserts are atomic: new folders are written before the new directory, so a failure leaves the index unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        ignore_case: bool = True,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ):
        self.spark = spark
        self.location = location
        self.bucket_bytes = bucket_bytes
        self._hashing = [ignore_case, key_bits]
        files.make_folder(spark, location)
        matches = (
            re.fullmatch(r"directory-(\d+)\.json", entry.name)
            for entry in files.list_folder(spark, location)
        )
        self._version = max((int(match[1]) for match in matches if match), default=0)
        self.directory = Directory([Bucket(0, 0)])
        if self._version:
            metadata = json.loads(
                files.read_text(spark, f"{location}/directory-{self._version}.json")
            )
            if metadata["hashing"] != self._hashing:
                raise ValueError(
                    f"the index at {location} has ignore_case and key_bits {metadata['hashing']}"
                )
            self.directory = Directory(
                [Bucket(*bucket) for bucket in metadata["buckets"]]
            )

    def entries(self) -> DataFrame:
        """Return each distinct ``text`` with its ``key``, chain position (``link``), highest id and ``group_size``."""
        return self._read(
            [bucket.folder for bucket in self.directory.buckets], _ENTRY_SCHEMA
        )

    def insert(self, docs: DataFrame) -> DataFrame:
        """Insert documents and return their duplicate groups in the same format as ``find_exact_copies``.

        The ids must be new to the index. A document's group includes its duplicates from all earlier inserts.
        """
        texts = select_unique_docs(docs)
        deduplicate = partial(_deduplicate_batches, *self._hashing)
        keys = texts.mapInArrow(
            lambda batches: (
                batch.select(["key", "size"]) for batch in deduplicate(batches)
            ),
            "key bigint, size bigint",
        )
        directory = Directory(self.directory.buckets)
        existing, bucket_ids = self._make_room(directory, materialize(keys, "keys"))

        # Sort so that a task retried after executor loss merges the same duplicates as the original attempt.
        incoming = texts.sortWithinPartitions("doc_id").mapInArrow(
            deduplicate,
            "key bigint, text binary, size bigint, keep_id bigint, group_size bigint, copies array<bigint>",
        )
        folder = f"insert-{uuid.uuid4().hex}"
        output = self._to_owners(incoming, existing, directory, bucket_ids)
        output = output.mapInArrow(
            _merge_bucket, from_arrow_schema(_MERGE_OUTPUT_SCHEMA)
        )
        output.write.parquet(
            f"{self.location}/{folder}", partitionBy="page", compression="zstd"
        )
        for partition_id, bucket_id in enumerate(bucket_ids):
            directory.buckets[bucket_id] = directory.buckets[bucket_id]._replace(
                folder=f"{folder}/page={partition_id}"
            )
        self._commit(directory, folder)
        return self._report(
            folder, [directory.buckets[bucket_id].folder for bucket_id in bucket_ids]
        )

    def _read(self, folders: list[str | None], schema: str) -> DataFrame:
        paths = [
            files.literal_path(f"{self.location}/{folder}")
            for folder in folders
            if folder
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(self.spark, [], schema)
        )

    def _make_room(
        self, directory: Directory, keys: DataFrame
    ) -> tuple[DataFrame, list[int]]:
        """Split buckets that the new keys would overflow. Return the entries to rewrite and the bucket ids to write."""
        slots = (
            keys.select(F.shiftright("key", KEY_BITS - directory.depth))
            .distinct()
            .toArrow()[0]
            .to_numpy()
        )
        affected_folders = [
            directory.buckets[bucket_id].folder
            for bucket_id in np.unique(directory.slots[slots])
        ]
        existing = self._read(affected_folders, _ENTRY_SCHEMA)

        # Splitting cannot help when a single text fills a bucket, so cap each key's load at a quarter of a bucket.
        load = F.least(
            F.max("size") + _ENTRY_OVERHEAD_BYTES, F.lit(self.bucket_bytes // 4 + 1)
        )
        key_loads = (
            keys.union(existing.select("key", "size"))
            .groupBy("key")
            .agg(load.alias("load"))
        )
        estimated_buckets = (
            key_loads.agg(F.sum("load")).first()[0] or 0
        ) // self.bucket_bytes
        depth = max(directory.depth, estimated_buckets.bit_length()) + _EXTRA_DEPTH
        prefix_loads = (
            key_loads.groupBy(F.shiftright("key", KEY_BITS - depth))
            .sum("load")
            .toArrow()
        )
        loads = np.zeros(2**depth, np.int64)
        loads[prefix_loads[0].to_numpy()] = prefix_loads[1].to_numpy()
        return existing, directory.make_room(loads, self.bucket_bytes)

    def _to_owners(
        self,
        incoming: DataFrame,
        existing: DataFrame,
        directory: Directory,
        bucket_ids: list[int],
    ) -> DataFrame:
        """Repartition incoming and existing rows into one sorted partition per bucket to write.

        To avoid skew, each batch's duplicate id lists are separated from their text and spread across all
        partitions, so the partition for a very frequent text receives only one row for it per batch.
        """
        n_tasks = max(len(bucket_ids), 1)
        partition_ids = np.zeros(len(directory.buckets), np.int32)
        partition_ids[bucket_ids] = range(len(bucket_ids))
        routing_table = pa.table(
            {
                "slot": np.arange(len(directory.slots)),
                "owner": partition_ids[directory.slots],
            }
        )
        stacked = incoming.selectExpr(
            "keep_id",
            "stack(2, key, text, size, group_size, NULL, NULL, NULL, NULL, NULL, copies)"
            " AS (key, text, size, group_size, copies)",
        ).where("text IS NOT NULL OR size(copies) > 1")
        combined = stacked.unionByName(
            existing.drop("sha256"), allowMissingColumns=True
        )
        combined = combined.withColumn(
            "slot", F.shiftright("key", KEY_BITS - directory.depth)
        )
        routed = join_lookup(
            combined, self.spark.createDataFrame(routing_table), "slot"
        ).drop("slot")
        routed = routed.withColumn(
            "owner", F.coalesce("owner", F.pmod(F.hash("keep_id"), F.lit(n_tasks)))
        )
        return routed.repartitionById(n_tasks, "owner").sortWithinPartitions(
            "key", F.asc_nulls_last("link"), "keep_id"
        )

    def _commit(self, directory: Directory, folder: str) -> None:
        temp_path = f"{self.location}/{folder}/_directory.json"
        files.write_text(
            self.spark,
            temp_path,
            json.dumps({"hashing": self._hashing, "buckets": directory.buckets}),
        )
        files.rename(
            self.spark, temp_path, f"{self.location}/directory-{self._version + 1}.json"
        )
        self.directory, self._version = directory, self._version + 1

    def _report(self, folder: str, bucket_folders: list[str]) -> DataFrame:
        def read_page(name: str, schema: str) -> DataFrame:
            page_exists = files.exists(
                self.spark, f"{self.location}/{folder}/page={name}"
            )
            return self._read(
                [f"{folder}/page={name}"] if page_exists else [],
                f"keep_id bigint, {schema}",
            )

        inserted = read_page("placed", "key bigint, link int").join(
            read_page("copies", "copies array<bigint>"), "keep_id", "left"
        )
        groups = self._read(bucket_folders, _ENTRY_SCHEMA).drop("text", "size")
        members = inserted.selectExpr(
            "coalesce(copies, array(keep_id)) AS copies", "key", "link"
        )
        per_doc = join_aggregate(members, groups, ["key", "link"], "inner").selectExpr(
            "*", "explode(copies) AS doc_id"
        )
        return per_doc.selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "sha256"
        )


@in_steps
def find_exact_copies(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Group exact duplicates using a temporary ``TextIndex``, marking the highest id in each group as kept.

    Returns one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept``, and the ``sha256`` of the
    compared bytes.

    Null text is treated as an empty string, and texts are never truncated. Rows with a null ``doc_id`` are
    dropped, and duplicate ids resolve to the text that sorts last. Other columns are ignored, and empty input
    produces an empty result.
    """
    spark = docs.sparkSession
    return TextIndex(spark, make_scratch_folder(spark, "index"), ignore_case).insert(
        docs
    )
