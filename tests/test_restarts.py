"""Tests that incremental jobs match the batch result regardless of input batching, failures and replays."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quartier import Store
from quartier.plans import movements as batch_movements
from quartier.plans.movements_sql import CURRENT_CLIENTS
from quartier.sources.keyed_table import KeyedTable
from quartier.streaming import customers, customers_sql, movements, movements_sql
from quartier.streaming.runner import LARGE_STATE_CONF
from tests.compare import assert_same_rows, run_sql

STREAMS = [
    (customers.stream_record_intake, "csv_records", customers_sql.INTAKE_TOTALS),
    (
        customers.stream_enrich_customers,
        "table_entree",
        customers_sql.ENRICHED_CUSTOMERS,
    ),
    (customers.stream_commune_stats, "table_entree", customers_sql.COMMUNE_STATS),
    (movements.stream_current_address, "mouvements", movements_sql.CURRENT_ADDRESSES),
    (movements.stream_daily_match_rate, "mouvements", movements_sql.DAILY_MATCH_RATES),
    (movements.stream_edit_sessions, "mouvements", movements_sql.EDIT_SESSIONS),
]


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    (commits_dir,) = output_dir.glob("progress/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table", "sql"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)
def test_stream_matches_batch_with_out_of_order_input_and_replay(
    spark, odd_dir, tmp_path, job, table, sql
):
    source_dir = tmp_path / "data" / f"{table}.parquet"
    output_dir = tmp_path / "out"
    source_dir.mkdir(parents=True)
    for path in Path(odd_dir).iterdir():
        if path.name != source_dir.name:
            (source_dir.parent / path.name).write_bytes(path.read_bytes())

    source_table = pq.read_table(Path(odd_dir, source_dir.name))
    for part in range(3):
        pq.write_table(
            source_table.take(pa.array(range(part, source_table.num_rows, 3))),
            source_dir / f"{part}.parquet",
        )
        result_df = job(spark, str(source_dir.parent), str(output_dir))
        if part == 1:
            delete_last_commit(output_dir)
    assert_same_rows(result_df, run_sql(sql, odd_dir))


def inject_merge_failure(monkeypatch, fail_on_call: int) -> None:
    original_update, calls = KeyedTable.update, []

    def failing_update(*args):
        calls.append(None)
        if len(calls) == fail_on_call:
            raise InterruptedError
        original_update(*args)

    monkeypatch.setattr(KeyedTable, "update", failing_update)


def test_retried_batch_is_not_dropped_as_duplicate(
    spark, odd_dir, tmp_path, monkeypatch
):
    inject_merge_failure(monkeypatch, 1)
    with pytest.raises(StreamingQueryException):
        movements.stream_daily_match_rate(spark, odd_dir, str(tmp_path))
    resumed_df = movements.stream_daily_match_rate(spark, odd_dir, str(tmp_path))
    assert_same_rows(resumed_df, run_sql(movements_sql.DAILY_MATCH_RATES, odd_dir))
    assert any(
        tmp_path.glob("progress/*/state/**/*.changelog")
    ), "the state belongs in RocksDB"
    assert not any(
        spark.conf.get(key, None) for key in LARGE_STATE_CONF
    ), "the session must keep its own settings"


def test_monthly_upsert_recovers_from_failure_and_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    inject_merge_failure(monkeypatch, 4)
    with pytest.raises(InterruptedError):
        batch_movements.geocode_upsert(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        batch_movements.geocode_upsert(spark, odd_dir, str(tmp_path)),
        run_sql(CURRENT_CLIENTS, odd_dir),
    )
    assert_same_rows(
        Store(spark, str(tmp_path)).read("clients").drop("event_ts"),
        run_sql(CURRENT_CLIENTS, odd_dir),
    )

    files_before = sorted(tmp_path.rglob("*"))
    batch_movements.geocode_upsert(spark, odd_dir, str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == files_before
