"""Tests for physical plans and for code paths used only by large or skewed tables."""

import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from quartier.plans import (
    audits,
    customer_base,
    demographics,
    geocoding,
    movements,
    sheets,
)
from quartier.toolkit import joins
from quartier.toolkit.ordering import (
    storage_location,
    with_running_counts,
    with_stored_position,
)
from quartier.toolkit.scratch import materialize
from tests.compare import assert_same_rows

NO_BROADCAST_OR_COALESCE_CONF = {
    joins.BROADCAST_SETTING: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        sheets.share_by_town,
        geocoding.geocode_fallback,
        demographics.age_shrink_global,
        demographics.area_age_fallback,
        audits.column_profile,
        customer_base.commune_penetration,
        movements.month_end_client_base,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, odd_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_executed_plan(job(spark, odd_dir))
    )


def test_geocoding_prunes_columns_and_does_not_shuffle_customers(spark, odd_dir):
    plan = get_executed_plan(geocoding.geocode_best_match(spark, odd_dir))
    plan_above_scan, customer_scan = plan.split("FileScan")[:2]
    assert "Exchange" not in plan_above_scan and "SortMergeJoin" not in plan
    assert (
        "struct<id:bigint,lieu_dit:string,cp:int,ville:string,id_client:string>"
        in customer_scan
    )


def test_audit_sample_applies_group_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(geocoding.geocode_audit_sample(spark, odd_dir)),
    )


def test_join_aggregate_uses_aqe_skew_join_for_hot_key(spark, configure):
    configure(
        NO_BROADCAST_OR_COALESCE_CONF
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key"
    )
    joined_df = joins.join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 90_000 and "skew=true" in get_executed_plan(
        joined_df
    )


def test_left_join_skewed_matches_standard_left_join(spark, configure):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    left_df = spark.range(200).selectExpr("id", "nullif(string(id % 150), '9') AS key")
    right_df = spark.range(900).selectExpr(
        "CASE id % 4 WHEN 0 THEN '7' WHEN 1 THEN 'x' WHEN 2 THEN string(id) END AS key",
        "id AS n",
    )
    right_df = right_df.withColumn("n", F.expr("nullif(n % 3, 0)"))
    expected_df = left_df.join(right_df, "key", "left")
    for copies_per_task in (1, 25, 1000):
        assert_same_rows(
            joins.left_join_skewed(left_df, right_df, "key", copies_per_task),
            expected_df,
        )


def test_left_join_skewed_distributes_hot_key_across_partitions(spark, configure):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    clients_df = spark.range(90_000).selectExpr("string(id) AS id_client")
    geocodes_df = spark.range(90_000).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS id_client", "'0000' AS codgeo"
    )
    hot_key_df = joins.left_join_skewed(
        clients_df, geocodes_df, "id_client", copies_per_task=500
    ).where("id_client = '0'")
    partition_sizes = [
        count
        for _, count in hot_key_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 8000


def test_running_counts_span_partitions(spark, configure):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    counts_df = with_running_counts(
        spark.range(1000), [F.desc("id")], {"pos": F.lit(1), "sum": F.col("id")}
    )
    rows = sorted(counts_df.collect(), reverse=True)
    assert [row.pos for row in rows] == list(range(1, 1001))
    assert [row.sum for row in rows] == list(accumulate(row.id for row in rows))
    assert {row.final_sum for row in rows} == {rows[-1].sum}


def test_stored_positions_span_files_and_reset_per_table(spark, configure):
    configure(NO_BROADCAST_OR_COALESCE_CONF | {"spark.sql.files.maxRecordsPerFile": 30})
    sizes = {"few": 3, "many": 1000}
    small_df, large_df = (
        materialize(spark.range(size).orderBy(F.desc("id")), name).select(
            "id", F.lit(name), storage_location()
        )
        for name, size in sizes.items()
    )
    rows = with_stored_position(
        small_df.union(large_df).toDF("id", "name", "place"), "name", "place"
    ).collect()
    assert len(rows) == 1003 and all(
        row.pos == sizes[row.name] - row.id for row in rows
    )
