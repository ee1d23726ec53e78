"""A hash-bucketed table that supports incremental batch upserts."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.sources.store import Store
from quartier.toolkit import files
from quartier.toolkit.concurrency import run_concurrently
from quartier.toolkit.joins import split_by_keys
from quartier.toolkit.literal import create_literal_df
from quartier.toolkit.scratch import scratch_scope
from quartier.toolkit.session import settings

# Session config key and default for a new table's bucket count. Increase it for larger tables.
BUCKETS_SETTING = "spark.quartier.keyBuckets"
DEFAULT_NUM_BUCKETS = 8

# Each task writes only a few buckets, so use concurrent writers to avoid sorting its rows by bucket.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class KeyedTable:
    """A table in a store, bucketed by a hash of the ``key`` column.

    A batch reads and rewrites only the buckets containing its keys, and copies their unaffected rows without a
    shuffle. New files are staged and then moved into place, so an interrupted commit is completed the next time
    the table is opened.
    """

    def __init__(self, store: Store, name: str, schema: str, key: str):
        self._store = store
        self._spark = store.spark
        self._name = name
        self._key = key
        self._empty = create_literal_df(store.spark, [], schema)
        self._records = store.path("batches", name)
        if not store.exists(name):
            configured_buckets = self._spark.conf.get(
                BUCKETS_SETTING, str(DEFAULT_NUM_BUCKETS)
            )
            files.write_text(
                self._spark, f"{self._records}/buckets", configured_buckets
            )
            store.replace(name, self._empty)
        n_buckets = int(files.read_text(self._spark, f"{self._records}/buckets"))
        self._bucket = F.pmod(F.xxhash64(key), F.lit(n_buckets))
        self._install_staged()

    def read(self) -> DataFrame:
        return self._store.read(self._name)

    def read_buckets_of(self, batch: DataFrame) -> DataFrame:
        """Read all rows from the buckets that the batch's keys hash to."""
        return self._read(self._touched_by(batch))

    def has_applied(self, batch_id: int | str) -> bool:
        return files.exists(self._spark, f"{self._records}/applied-{batch_id}")

    @scratch_scope()
    def update(
        self,
        batch_id: int | str,
        batch: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace the rows for a batch's keys with the result of ``merge_fn``, unless the batch was already applied.

        ``merge_fn`` receives the existing rows for those keys. It may also receive rows for other keys and must
        preserve them. Streaming queries pass their micro-batch ID as ``batch_id``.
        """
        self._install_staged()
        if isinstance(batch_id, int) and self.has_applied(batch_id + 1):
            raise ValueError(
                f"'{self._name}' is past batch {batch_id}; the stream has lost its progress"
            )
        if self.has_applied(batch_id):
            return
        affected_buckets = self._touched_by(batch)
        affected, unaffected = split_by_keys(
            self._read(affected_buckets), batch, self._key
        )
        merged = (
            merge_fn(affected).to(self._empty.schema).withColumn("bucket", self._bucket)
        )
        rows = merged.hint("rebalance", "bucket").unionByName(
            unaffected.withColumn("bucket", self._bucket)
        )
        with (
            settings(rows.sparkSession, _CONCURRENT_WRITER_CONF),
            self._store.staged(self._name, rows, partition_by="bucket") as staging_path,
        ):
            files.write_text(
                self._spark,
                f"{staging_path}/_draft",
                json.dumps([batch_id, affected_buckets]),
            )
            files.rename(
                self._spark, f"{staging_path}/_draft", f"{staging_path}/_batch"
            )
            self._install_staged()

    def _touched_by(self, batch: DataFrame) -> list[int]:
        return [bucket for (bucket,) in batch.select(self._bucket).distinct().collect()]

    def _read(self, buckets: Iterable[int]) -> DataFrame:
        table_path = self._store.table_path(self._name)
        paths = [
            path
            for bucket in buckets
            if files.exists(self._spark, path := f"{table_path}/bucket={bucket}")
        ]
        reader = self._spark.read.schema(self._empty.schema)
        return reader.parquet(*map(files.literal_path, paths)) if paths else self._empty

    def _empty_bucket(self, bucket: int) -> None:
        # A partitioned write of an empty DataFrame produces no data files.
        writer = self._empty.withColumn("bucket", F.lit(bucket)).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(
            f"{self._store.table_path(self._name)}/bucket={bucket}",
            "overwrite",
            partitionBy="bucket",
        )

    def _install_staged(self) -> None:
        staging_path = self._store.staging_path(self._name)
        table_path = self._store.table_path(self._name)
        if not files.exists(self._spark, f"{staging_path}/_batch"):
            return
        batch_id, affected_buckets = json.loads(
            files.read_text(self._spark, f"{staging_path}/_batch")
        )
        if self.has_applied(batch_id):
            return
        if not files.exists(self._spark, f"{staging_path}/_emptied"):
            run_concurrently(
                self._spark,
                [partial(self._empty_bucket, bucket) for bucket in affected_buckets],
            )
            files.write_text(self._spark, f"{staging_path}/_emptied", "")
        for bucket in files.list_folder(self._spark, staging_path):
            if bucket.name.startswith("bucket="):
                for file in files.list_folder(self._spark, bucket.path):
                    files.rename(
                        self._spark,
                        file.path,
                        f"{table_path}/{bucket.name}/{file.name}",
                    )
        files.write_text(self._spark, f"{self._records}/applied-{batch_id}", "")
