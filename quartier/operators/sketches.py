"""Memory-efficient summaries of large customer files: distinct count sketches, frequent items and samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartier.functions.base import or_unknown
from quartier.functions.contact import mail_key
from quartier.functions.text import place_key
from quartier.operators.aggregates import value_counts

# A sketch retains 2^14 hashes. It is exact up to that many distinct values, with a 0.8% standard error beyond.
SKETCH_SIZE_LOG2 = 14


def _theta_sketch(value: Column) -> Column:
    # Theta sketches ignore empty strings, so add a prefix to count them like any other value.
    return F.theta_sketch_agg(F.concat(F.lit("="), value), SKETCH_SIZE_LOG2)


def estimate_distinct_clients(geocoded: DataFrame) -> DataFrame:
    """Count rows and estimate distinct client keys and email addresses, per dept and for 'all'.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect the estimates. The
    overall estimates come from the union of the per-dept sketches.
    """
    dept_sketches = geocoded.groupBy(or_unknown("dept").alias("dept")).agg(
        F.count("*").alias("n_rows"),
        _theta_sketch(F.col("id_client")).alias("clients"),
        _theta_sketch(mail_key("email")).alias("emails"),
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_SIZE_LOG2)).alias(
            f"approx_{name}"
        )
        for name in ("clients", "emails")
    )
    with_total = dept_sketches.withColumn(
        "dept", F.explode(F.array("dept", F.lit("all")))
    )
    return with_total.groupBy("dept").agg(F.sum("n_rows").alias("n_rows"), *estimates)


def find_frequent_towns(customers: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Return the town keys that account for at least ``1 / inverse_support`` of the rows with a non-null town.

    Raw spellings are pre-aggregated, so only distinct ones are normalized and shuffled, and the counts are exact.
    """
    towns = value_counts(customers, "ville").groupBy(
        place_key("ville").alias("town_key")
    )
    return (
        towns.agg(F.sum("counts").alias("approx_count"))
        .withColumn("n_total", customers.agg(F.count("ville")).scalar())
        .where(F.col("approx_count") * inverse_support >= F.col("n_total"))
    )


def stratified_sample(
    df: DataFrame, strata: list[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per stratum, adding ``stratum_size`` and the sampling ``weight``.

    Rows are ranked by a seeded hash of ``id``, so the sample is reproducible. Each task shuffles only its
    top-ranked rows per stratum, so a large stratum does not cause skew. The strata columns must not be null.
    """
    window = Window.partitionBy(strata).orderBy(F.xxhash64("id", F.lit(seed)), "id")
    sampled = (
        df.withColumn("_lot", F.row_number().over(window))
        .where(F.col("_lot") <= size)
        .drop("_lot")
    )
    stratum_sizes = df.groupBy(strata).agg(F.count("*").alias("stratum_size"))
    return sampled.join(stratum_sizes, strata).withColumn(
        "weight", F.expr(f"stratum_size / least(stratum_size, {size})")
    )
