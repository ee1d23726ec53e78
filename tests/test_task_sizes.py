"""Tests that the number of sort and aggregation tasks scales with the row count."""

import uuid

import pytest

from quartier.models.linkage import LinkageModel
from quartier.operators import profile

ROWS_SETTING = "spark.quartier.rowsPerTask"


@pytest.fixture
def most_tasks(spark, configure):
    """Provide a function that runs an action and returns its result and the maximum task count across its stages."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def run(action):
        sc.setLocalProperty("spark.jobGroup.id", group_id := uuid.uuid4().hex)
        try:
            result = action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        stage_ids = [
            stage_id
            for job_id in tracker.getJobIdsForGroup(group_id)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        return result, max(
            info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
        )

    return run


def test_geo_rollup_respects_rows_per_task(spark, configure, most_tasks):
    configure({ROWS_SETTING: 50})
    geo_exprs = [
        f"string(id % 2) AS {column}" for column in profile.GEO_LEVELS.values()
    ]
    profiles_df = spark.range(1000).selectExpr(
        *geo_exprs,
        "string(id % 301) AS id_client",
        "'F' AS sex",
        "1 AS age",
        "1D AS rev",
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    rows, max_tasks = most_tasks(
        lambda: profile.build_geo_rollup(profiles_df).collect()
    )
    assert max_tasks >= 100 and [row.n_clients for row in rows] == [301] * 9
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def people(spark, n_rows: int):
    """Names and contact details that are made up for the test."""
    return spark.range(n_rows).selectExpr(
        "id",
        "concat('Anne', id % 7) AS prenom",
        "concat('Roux', id) AS nom",
        "int(id) AS num_voie",
        "'Haute' AS lib_voie",
        "string(NULL) AS adresse",
        "1000 AS cp",
        "concat('anne', id, '@mail.example') AS email",
        "string(NULL) AS tel",
    )


def test_linkage_fit_respects_rows_per_task(spark, configure, most_tasks):
    contacts_df = people(spark, 40)
    customers_df = people(spark, 160)
    expected = LinkageModel(contacts_df, customers_df).pair_counts
    configure({ROWS_SETTING: 62})
    model, max_tasks = most_tasks(lambda: LinkageModel(contacts_df, customers_df))
    assert max_tasks >= 100 and model.pair_counts == expected


def test_best_matches_respects_rows_per_task(spark, configure, most_tasks):
    model = LinkageModel(people(spark, 40), people(spark, 160))
    configure({ROWS_SETTING: 6})
    rows, max_tasks = most_tasks(
        lambda: model.best_matches().select("id", "customer_id").collect()
    )
    assert max_tasks >= 100 and sorted(rows) == [
        (row_id, row_id) for row_id in range(40)
    ]
