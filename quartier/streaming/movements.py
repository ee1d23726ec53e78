"""Streaming jobs for the change feed, which contains late, out-of-order and duplicate events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartier.functions.base import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    time_bucket,
    utc_date,
)
from quartier.operators.geocode import BestMatch
from quartier.operators.geocode_repair import GRADE_COUNTS, count_grades
from quartier.operators.history import is_closure
from quartier.plans.inputs import Inputs
from quartier.plans.movements import ClientRegister
from quartier.sources.keyed_table import KeyedTable
from quartier.sources.schemas import MOVEMENT_SCHEMA
from quartier.sources.store import Store
from quartier.sources.tables import TABLE_NAMES, table_path
from quartier.streaming.runner import (
    run_available_now,
    for_each_deduplicated_batch,
    read_stream,
)

_DAILY_COUNT_COLUMNS = ("n_movements", *GRADE_COUNTS, "n_late")

# A session's first and last movements are stored as structs that sort in event order (event_ts, then mvt_id).
_MOVEMENT_STRUCT = "struct<event_ts: timestamp, mvt_id: bigint, c_qualite_iris: int>"
_SESSION_SCHEMA = f"id_client string, opening {_MOVEMENT_STRUCT}, closing {_MOVEMENT_STRUCT}, n_movements bigint"


def track_addresses(
    movements: DataFrame, best_match: BestMatch, store: Store
) -> DataFrame:
    """Merge a stream of movements into a ``ClientRegister`` and return the current clients."""
    register = ClientRegister(store, best_match)
    run_available_now(
        movements.writeStream.foreachBatch(lambda batch, _: register.merge(batch)),
        store,
        "clients",
    )
    return register.clients().selectExpr(
        "id_client",
        "last_mvt_id AS mvt_id",
        "event_ts",
        "cp",
        "ville",
        "c_qualite_iris",
        "codgeo",
    )


def maintain_daily_match_rates(
    movements: DataFrame, best_match: BestMatch, store: Store
) -> DataFrame:
    """Maintain match grade counts for address changes by UTC event date. Late events update their original date."""
    schema = ", ".join(
        ["event_day date", *(f"{name} bigint" for name in _DAILY_COUNT_COLUMNS)]
    )
    daily_counts = KeyedTable(store, "daily_match_rates", schema, "event_day")

    def upsert_counts(batch: DataFrame, batch_id: int) -> None:
        increments = batch.groupBy("event_day").agg(
            F.count("*"), *count_grades(), F.count_if("is_late")
        )
        sums = [F.sum(name).alias(name) for name in _DAILY_COUNT_COLUMNS]
        daily_counts.update(
            batch_id,
            batch,
            lambda existing: existing.union(increments).groupBy("event_day").agg(*sums),
        )

    geocoded = best_match(movements.where(~is_closure())).select(
        "mvt_id",
        utc_date("event_ts").alias("event_day"),
        "c_qualite_iris",
        (F.unix_micros("recu_ts") - F.unix_micros("event_ts") > MICROS_PER_DAY).alias(
            "is_late"
        ),
    )
    for_each_deduplicated_batch(
        geocoded, ["mvt_id"], upsert_counts, store, "daily_match_rates"
    )
    return daily_counts.read().selectExpr(
        "event_day",
        "n_movements",
        *GRADE_COUNTS,
        "(n_iris + n_commune_only) / n_movements AS match_rate",
        "n_late",
    )


def _merge_sessions(intervals: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each client's activity intervals that overlap or are at most ``gap_micros`` apart."""
    client_window = Window.partitionBy("id_client").orderBy("opening")
    max_previous_end = F.max(F.unix_micros("closing.event_ts")).over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.unix_micros("opening.event_ts") - max_previous_end > gap_micros, F.lit(True)
    )
    return (
        intervals.withColumn("starts", is_new_session)
        .withColumn("session_no", F.count_if("starts").over(client_window))
        .groupBy("id_client", "session_no")
        .agg(F.min("opening"), F.max("closing"), F.sum("n_movements"))
        .toDF("id_client", "session_no", "opening", "closing", "n_movements")
    )


def maintain_edit_sessions(
    movements: DataFrame, best_match: BestMatch, store: Store, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each client's changes, recording the first and last match grade of each session.

    Each batch is pre-aggregated into time buckets of ``gap_minutes``, since movements in one bucket always share
    a session. This bounds a client's row count by time span, regardless of event volume. The buckets are then
    merged with the client's existing sessions, so a late movement can merge two sessions into one.
    """
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    sessions = KeyedTable(store, "edit_sessions", _SESSION_SCHEMA, "id_client")

    def upsert_sessions(batch: DataFrame, batch_id: int) -> None:
        movement = F.struct("event_ts", "mvt_id", "c_qualite_iris")
        intervals = batch.groupBy(
            "id_client", time_bucket("event_ts", gap_micros).alias("slot")
        ).agg(
            F.min(movement).alias("opening"),
            F.max(movement).alias("closing"),
            F.count("*").alias("n_movements"),
        )
        sessions.update(
            batch_id,
            batch,
            lambda existing: _merge_sessions(
                existing.union(intervals.drop("slot")), gap_micros
            ),
        )

    edits = best_match(movements.where(~is_closure() & F.isnotnull("id_client")))
    geocoded = edits.select("mvt_id", "id_client", "event_ts", "c_qualite_iris")
    for_each_deduplicated_batch(
        geocoded, ["mvt_id", "id_client"], upsert_sessions, store, "edit_sessions"
    )
    return sessions.read().selectExpr(
        "id_client",
        "opening.event_ts AS first_ts",
        "closing.event_ts AS last_ts",
        "n_movements",
        "opening.c_qualite_iris AS first_grade",
        "closing.c_qualite_iris AS last_grade",
    )


def _prepare_stream_inputs(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[DataFrame, BestMatch, Store]:
    movements = read_stream(
        spark, table_path(data_dir, TABLE_NAMES["movements"]), MOVEMENT_SCHEMA
    )
    return movements, Inputs.in_folder(spark, data_dir).best_match, Store(spark, output)


def stream_current_address(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each client's current address and geocode, handling late, duplicate and closure events."""
    return track_addresses(*_prepare_stream_inputs(spark, data_dir, output))


def stream_daily_match_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the geocoding match rate of incoming address changes by event date."""
    return maintain_daily_match_rates(*_prepare_stream_inputs(spark, data_dir, output))


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each client's address edits into sessions and report the first and last match grade."""
    return maintain_edit_sessions(*_prepare_stream_inputs(spark, data_dir, output))
