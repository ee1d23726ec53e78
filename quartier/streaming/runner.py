"""Helpers for reading tables as streams and running queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quartier.sources.store import Store
from quartier.toolkit import files
from quartier.toolkit.session import settings

# Session config for unbounded state: keep it on disk in RocksDB and checkpoint only the changelog.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # The file source requires a plain path to be a folder, while a glob can match a file or a folder.
    parent, name = files.literal_path(files.qualify_path(spark, path)).rsplit("/", 1)
    return reader.parquet(f"{parent}/{{{name}}}")


def run_available_now(
    writer: DataStreamWriter,
    store: Store,
    checkpoint_name: str,
    default_conf: Mapping[str, str] | None = None,
) -> None:
    """Process all available data, then stop. The next run resumes from the checkpoint saved in the store.

    Settings in ``default_conf`` apply to this query unless they are already set on the session.
    """
    missing_conf = {
        key: value
        for key, value in (default_conf or {}).items()
        if store.spark.conf.get(key, None) is None
    }
    with settings(store.spark, missing_conf):
        query = (
            writer.option("checkpointLocation", store.path("progress", checkpoint_name))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_deduplicated_batch(
    stream: DataFrame,
    key_columns: Sequence[str],
    process_batch: Callable[[DataFrame, int], None],
    store: Store,
    checkpoint_name: str,
) -> None:
    """Deduplicate all available data, passing one row per key to ``process_batch`` in the batch where it first appears.

    There is no watermark, so late rows are never dropped and duplicates are detected however far apart they are.
    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so hot keys do not cause skew.
    The aggregation state supports string columns only as part of the key.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    first_values = (
        F.first(column).alias(column)
        for column in stream.columns
        if column not in key_columns
    )
    deduplicated = timestamped.groupBy(key_columns).agg(
        *first_values, F.expr("min(_batch_time) = max(_batch_time) AS _is_new")
    )

    def materialize_and_process(batch: DataFrame, batch_id: int) -> None:
        # State is committed only when the whole batch is evaluated, which the callback may skip on a replay.
        batch.persist().count()
        try:
            process_batch(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (
        deduplicated.where("_is_new")
        .drop("_is_new")
        .writeStream.outputMode("update")
        .foreachBatch(materialize_and_process)
    )
    run_available_now(writer, store, checkpoint_name, LARGE_STATE_CONF)
