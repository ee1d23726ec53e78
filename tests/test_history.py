"""Tests for address validity intervals and sessionization, using change feeds with hand-computed expected results."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quartier import BestMatch, Store
from quartier.operators import history
from quartier.streaming.movements import maintain_edit_sessions
from quartier.streaming.runner import read_stream

FEED_SCHEMA = """
    mvt_id bigint, id_client string, mvt_type string, event_ts timestamp, cp int, ville string, lieu_dit string
"""


@pytest.fixture(scope="module")
def best_match(table):
    postcodes = table(
        "id bigint, code_commune_insee string, nom_de_la_commune string, code_postal int",
        (1, "1053", "BOURG", 1),
        (2, "2A004", "AJACCIO", 1),
    )
    return BestMatch(
        postcodes, table("id bigint, code_iris string, lib_iris string, depcom string")
    )


def test_merges_address_intervals_across_partitions(spark, configure, best_match):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    feed = spark.range(9000).selectExpr(
        "id AS mvt_id",
        "'COMPTOIR' AS id_client",
        "if(id = 8000, 'S', 'M') AS mvt_type",
        "timestamp_seconds(0) AS event_ts",
        "1 AS cp",
        "if(id = 5000, 'Ajaccio', 'Bourg') AS ville",
        "string(NULL) AS lieu_dit",
    )
    intervals = history.build_address_history(feed, best_match)
    assert sorted(
        intervals.selectExpr(
            "first_mvt_id", "c_insee", "n_movements", "valid_to IS NULL"
        ).collect()
    ) == [
        (0, "01053", 5000, False),
        (5000, "2A004", 1, False),
        (5001, "01053", 2999, False),
        (8001, "01053", 999, True),
    ]


def test_address_change_on_month_boundary_counts_in_new_month(table, best_match):
    feed = table(
        FEED_SCHEMA,
        (1, "a", "C", datetime(2024, 1, 15, tzinfo=UTC), 1, "Bourg", None),
        (2, "a", "M", datetime(2024, 3, 1, tzinfo=UTC), 1, "Ajaccio", None),
        (3, "a", "S", datetime(2024, 4, 2, tzinfo=UTC), None, None, None),
        (4, "a", "C", datetime(2024, 4, 3, tzinfo=UTC), 1, "Ajaccio", None),
    )
    counts = history.count_month_end_clients(
        history.build_address_history(feed, best_match), F.lit(date(2024, 4, 1))
    )
    assert sorted(counts.collect()) == [
        (date(2024, 1, 1), "01", 1, 1, 0),
        (date(2024, 2, 1), "01", 1, 0, 0),
        (date(2024, 3, 1), "01", 0, 0, 1),
        (date(2024, 3, 1), "2A", 1, 1, 0),
        (date(2024, 4, 1), "2A", 1, 0, 0),
    ]


def test_late_event_merges_two_sessions(spark, table, best_match, tmp_path):
    store = Store(spark)
    folder = str(tmp_path / "feed")

    def process_batch(*edits: tuple[int, int, str]) -> list:
        noon = datetime(2024, 1, 1, 12, tzinfo=UTC)
        rows = [
            (mvt_id, "a", "M", noon + timedelta(minutes=minute), 1, town, None)
            for mvt_id, minute, town in edits
        ]
        table(FEED_SCHEMA, *rows).write.mode("append").parquet(folder)
        sessions = maintain_edit_sessions(
            read_stream(spark, folder, FEED_SCHEMA), best_match, store
        )
        return (
            sessions.orderBy("first_ts")
            .select("n_movements", "first_grade", "last_grade")
            .collect()
        )

    assert process_batch((1, 0, "Borg"), (2, 60, "Bourg")) == [(1, 8, 8), (1, 2, 2)]
    assert process_batch((3, 30, "Bour"), (1, 0, "Borg")) == [(3, 8, 2)]
