"""Tests that compare approximate and sampled results with exact values."""

import pytest
from pyspark.sql import functions as F

from quartier.operators import sketches
from quartier.plans import customer_base, geocoding
from quartier.plans.inputs_sql import LOCATED, PROFILES, place_key
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_exact_at_low_cardinality(spark, data_dir):
    exact_sql = f"""
    SELECT coalesce(code, 'all') AS dept, count(*) AS n_rows, count(DISTINCT id_client) AS approx_clients,
           count(DISTINCT lower(trim(email, ' '))) FILTER (contains(email, '@')) AS approx_emails
    FROM (SELECT *, coalesce(dept, 'unknown') AS code FROM {LOCATED}) GROUP BY ROLLUP (code)"""
    assert_same_rows(
        customer_base.approx_distinct_clients(spark, data_dir),
        run_sql(exact_sql, data_dir),
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    input_df = spark.range(300_000).selectExpr(
        "string(id % 2) AS dept",
        "string(id) AS id_client",
        "id DIV 3 || '@a.example' AS email",
    )
    result_df, duplicated_result_df = (
        sketches.estimate_distinct_clients(df).drop("n_rows")
        for df in (input_df, input_df.union(input_df).repartition(3))
    )
    assert_same_rows(result_df, duplicated_result_df)
    expected = {
        "0": (150_000, 100_000),
        "1": (150_000, 100_000),
        "all": (300_000, 100_000),
    }
    for dept, *estimates in result_df.collect():
        assert estimates == pytest.approx(expected[dept], rel=0.03)


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    profiles = run_sql(
        f"SELECT coalesce(region, 'unknown') AS region, rev::DOUBLE AS rev, age FROM {PROFILES}",
        data_dir,
    ).to_pandas()
    groups = {"all": profiles, **dict(list(profiles.groupby("region")))}
    actual = customer_base.approx_profile_quantiles(spark, data_dir).collect()
    assert len(actual) == 5 * sum(
        group[measure].notna().any()
        for group in groups.values()
        for measure in ("rev", "age")
    )
    for region, measure, pct, n_values, value in actual:
        values = groups[region][measure].dropna()
        assert n_values == len(values)
        assert (values < value).sum() <= (pct + 1) / 100 * n_values + 1
        assert (values <= value).sum() >= (pct - 1) / 100 * n_values - 1


def test_frequent_towns_match_exact_counts_above_min_support(spark, data_dir):
    exact_sql = f"""
    SELECT {place_key("ville")} AS town_key, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS n_total
    FROM table_entree WHERE ville IS NOT NULL GROUP BY 1 QUALIFY approx_count >= 0.002 * n_total"""
    assert_same_rows(
        customer_base.frequent_towns(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_audit_sample_takes_ten_per_stratum_and_weights_sum_to_row_count(
    spark, data_dir
):
    population = run_sql(
        f"SELECT id, coalesce(dept, 'unknown') AS dept, c_qualite_iris, codgeo FROM {LOCATED}",
        data_dir,
    ).to_pandas()
    strata = ["dept", "c_qualite_iris"]
    population["stratum_size"] = population.groupby(strata).id.transform("size")
    sample = geocoding.geocode_audit_sample(spark, data_dir).toArrow().to_pandas()
    assert sample.id.is_unique and len(sample.merge(population)) == len(sample)
    assert (
        sample.groupby(strata)
        .size()
        .equals(population.groupby(strata).size().clip(upper=10))
    )
    assert sample.weight.sum() == pytest.approx(len(population))


def test_stratified_sample_is_uniform_and_independent_of_row_order(spark):
    df = spark.range(20_000).withColumn("stratum", F.col("id") % 200)
    sample_df = sketches.stratified_sample(df, ["stratum"], 10)
    assert_same_rows(
        sample_df,
        sketches.stratified_sample(
            df.orderBy(F.desc("id")).repartition(3), ["stratum"], 10
        ),
    )
    assert sample_df.where("id < 10000").count() == pytest.approx(1000, rel=0.1)
