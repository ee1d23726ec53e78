"""Raking (iterative proportional fitting) of adult customers to the census marginals for age, sex and dept."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.functions import geo
from quartier.functions.base import head_count
from quartier.operators.census import ADULT_BANDS
from quartier.operators.first_names import adult_band
from quartier.toolkit.joins import first_per_key, join_lookup
from quartier.toolkit.literal import create_literal_df
from quartier.toolkit.scratch import materialize

DIMENSIONS = ["band", "sex", "dept"]

# Census population column for each sex code.
SEX_COLUMNS = {"F": "f", "H": "m"}


def _census_targets(census: DataFrame) -> dict[str, Counter]:
    """Return the census population per category for each dimension."""
    columns = [*ADULT_BANDS, *SEX_COLUMNS.values()]
    areas = first_per_key(
        census.where(geo.is_full_area_code("codgeo")), "codgeo", columns
    )
    sums = (F.sum(head_count(name)).cast("double").alias(name) for name in columns)
    targets = {dimension: Counter() for dimension in DIMENSIONS}
    for dept in areas.groupBy(geo.dept_of("codgeo").alias("code")).agg(*sums).collect():
        targets["band"].update({band: dept[band] for band in ADULT_BANDS})
        targets["sex"].update(
            {sex: dept[column] for sex, column in SEX_COLUMNS.items()}
        )
        targets["dept"][dept.code] = sum(dept[band] for band in ADULT_BANDS)
    return targets


def compute_raking_weights(
    customers: DataFrame, census: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute the raking ``weight`` of each adult customer with a known sex and dept.

    Customers with the same age band, sex and dept always share a weight, so fitting only needs the count of
    each such cell. There are about 1,200 cells regardless of the number of customers.
    """
    adults = customers.select(
        "id", adult_band(F.col("age")).alias("band"), "sex", "dept"
    ).dropna()
    adults = materialize(adults, "adults")
    cells = sorted(adults.groupBy(DIMENSIONS).count().collect())
    cell_counts = np.array([cell["count"] for cell in cells], dtype=float)

    marginals = []
    for dimension, population in _census_targets(census).items():
        categories, category_idx = np.unique(
            [cell[dimension] for cell in cells], return_inverse=True
        )
        target = np.array(
            [population[category] for category in categories], dtype=float
        )
        if target.sum() > 0:
            marginals.append((category_idx, target * cell_counts.sum() / target.sum()))

    weights = np.ones(len(cells))
    for _ in range(iterations):
        for category_idx, target in marginals:
            totals = np.bincount(category_idx, weights * cell_counts)
            weights *= np.divide(
                target, totals, out=np.ones_like(target), where=totals > 0
            )[category_idx]

    rows = [(*cell[:-1], weight) for cell, weight in zip(cells, weights.tolist())]
    weights_df = create_literal_df(
        customers.sparkSession,
        rows,
        "band string, sex string, dept string, weight double",
    )
    return join_lookup(adults, weights_df, DIMENSIONS).select(
        "id", *DIMENSIONS, "weight"
    )
