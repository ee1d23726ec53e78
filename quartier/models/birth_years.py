"""Estimate a customer base's birth year distribution from first names using expectation-maximisation."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.functions.base import ratio
from quartier.functions.text import pooled_name
from quartier.operators.aggregates import value_counts
from quartier.operators.first_names import BIRTH_YEARS, aggregate_births_by_name
from quartier.toolkit.joins import join_lookup
from quartier.toolkit.literal import create_literal_df
from quartier.toolkit.scratch import materialize, scratch_scope


def _name_rates(customers: DataFrame, first_names: DataFrame) -> DataFrame:
    """Return the customer count (``bearers``) and yearly share of births for each first name with birth records."""
    births = aggregate_births_by_name(first_names)
    births_with_totals = join_lookup(
        births, births.groupBy("year").agg(F.sum("births").alias("all_births")), "year"
    )
    rates_by_year = F.map_from_entries(
        F.collect_list(F.struct("year", ratio("births", "all_births")))
    )
    raw_name_counts = value_counts(customers, "prenom")
    name_counts = raw_name_counts.groupBy(pooled_name("prenom").alias("name")).agg(
        F.sum("counts").alias("bearers")
    )
    years = f"sequence({BIRTH_YEARS[0]}, {BIRTH_YEARS[-1]})"
    return (
        births_with_totals.groupBy("name")
        .agg(rates_by_year.alias("by_year"))
        .join(name_counts, "name")
        .selectExpr(
            "bearers",
            f"transform({years}, year -> coalesce(by_year[year], 0D)) AS rates",
        )
    )


def _allocate_to_years(name_rates: DataFrame, shares: np.ndarray) -> np.ndarray:
    """Compute the expected number of customers per birth year under the given shares (the E-step)."""
    year_shares = F.from_json(F.lit(json.dumps(shares.tolist())), "array<double>")
    weighted = name_rates.withColumn(
        "weights", F.zip_with("rates", year_shares, lambda rate, share: rate * share)
    )
    scaled = weighted.selectExpr(
        "weights",
        "bearers / aggregate(weights, 0D, (sum, weight) -> sum + weight) AS scale",
    )
    totals = (
        scaled.select("scale", F.posexplode("weights"))
        .groupBy("pos")
        .agg(F.expr("sum(scale * col)"))
    )
    return np.array([total for _, total in sorted(totals.collect())])


@scratch_scope()
def birth_year_mix(
    customers: DataFrame, first_names: DataFrame, iterations: int = 30
) -> DataFrame:
    """Estimate each ``birth_year``'s ``share`` of customers whose name has birth records; null if there are none.

    Customers are first aggregated to a count per name. Each iteration allocates that count across years in
    proportion to the year's share times the name's rate in that year, then updates the shares from the totals.
    """
    name_rates = materialize(_name_rates(customers, first_names), "name-rates")
    (n_customers,) = name_rates.agg(F.sum("bearers")).first()
    rows = [(year, None, None) for year in BIRTH_YEARS]
    if n_customers:
        shares = np.full(len(BIRTH_YEARS), 1 / len(BIRTH_YEARS))
        for _ in range(iterations):
            shares = _allocate_to_years(name_rates, shares) / n_customers
        rows = [
            (year, share, share * n_customers)
            for year, share in zip(BIRTH_YEARS, shares.tolist())
        ]
    return create_literal_df(
        customers.sparkSession,
        rows,
        "birth_year int, share double, expected_customers double",
    )
