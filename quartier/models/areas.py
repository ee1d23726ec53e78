"""Models of areas: their income where it is withheld, their type, and the customers that they should have."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.models.regression import LinearModel, fit_linear, is_held_out
from quartier.operators.areas import get_area_indicators, with_customer_counts
from quartier.operators.census import get_inhabited_areas
from quartier.toolkit.scratch import materialize

# The indicators of income, households, education and housing by which areas resemble each other.
SIMILARITY_INDICATORS = (
    "rev",
    "tx_seul",
    "tx_fammono",
    "tx_coupaenf",
    "et_niv2",
    "propr",
    "locat_hlm",
    "h_ind",
)

# The two measures of income, which are withheld together.
INCOME_INDICATORS = ("rev", "rfmd911")

# k-means draws its first centres partition by partition, so their number must not depend on the cluster.
_KMEANS_PARTITIONS = 8
_KMEANS_SEEDS = range(1, 11)


def _indicator_names(indicators: DataFrame) -> list[str]:
    return [name for name in indicators.columns if name not in ("id", "codgeo")]


def build_area_vectors(
    indicators: DataFrame, columns: Sequence[str] = SIMILARITY_INDICATORS
) -> DataFrame:
    """Each ``codgeo`` that has all the indicators, with ``point``, their z-scores. A constant one is 0."""
    areas = materialize(get_area_indicators(indicators, columns).dropna(), "areas")
    # Decimal sums are exact, so the order in which the rows were added leaves no trace in the points.
    exact = (f"CAST({name} AS decimal(18, 4))" for name in columns)
    sums = ", ".join(f"array(sum({value}), sum({value} * {value}))" for value in exact)
    n_areas, found = areas.agg(F.count("*"), F.expr(f"array({sums})")).first()
    scores = []
    for name, (total, squares) in zip(columns, found):
        variance = (
            n_areas and Fraction(squares) / n_areas - (Fraction(total) / n_areas) ** 2
        )
        scores.append(
            f"({name} - {float(total / n_areas)!r}D) / {math.sqrt(variance)!r}D"
            if variance
            else "0D"
        )
    return areas.selectExpr("codgeo", f"array({', '.join(scores)}) AS point")


def segment_areas(points: DataFrame, n_segments: int = 6) -> DataFrame:
    """Each ``codgeo`` with its k-means ``segment``. The result depends on neither row order nor cluster size."""
    distinct = points.groupBy("point").agg(F.count("*").cast("double").alias("weight"))
    training = (
        distinct.repartition(_KMEANS_PARTITIONS, "point")
        .sortWithinPartitions("point")
        .persist()
    )
    try:
        reachable = min(n_segments, training.count())
        if reachable < 2:
            return points.select("codgeo", F.lit(0).alias("segment"))
        for seed in _KMEANS_SEEDS:
            kmeans = KMeans(
                k=n_segments,
                seed=seed,
                maxIter=40,
                tol=0.02,
                featuresCol="point",
                weightCol="weight",
            )
            model = kmeans.setPredictionCol("segment").fit(
                training.withColumn("point", array_to_vector("point"))
            )
            if sum(size > 0 for size in model.summary.clusterSizes) == reachable:
                break
    finally:
        training.unpersist()
    return model.transform(points.withColumn("point", array_to_vector("point"))).select(
        "codgeo", "segment"
    )


def impute_income(indicators: DataFrame) -> DataFrame:
    """Each area's income ``rev`` as predicted from its other indicators, and ``rev_filled`` without gaps."""
    features = [
        name for name in _indicator_names(indicators) if name not in INCOME_INDICATORS
    ]
    areas = get_area_indicators(indicators, ["id", "rev", *features])
    areas = materialize(areas.withColumn("held_out", is_held_out()), "areas")
    model = fit_linear(
        areas.where("NOT held_out"), F.col("rev"), features
    ) or LinearModel(0.0)
    predicted = areas.select(
        "codgeo", "held_out", "rev", model.prediction().alias("predicted_rev")
    )
    return predicted.withColumn(
        "rev_filled", F.coalesce(F.col("rev").cast("double"), "predicted_rev")
    )


def predict_demand(
    located: DataFrame, indicators: DataFrame, census: DataFrame
) -> DataFrame:
    """Each inhabited area's customers, and those that its population and indicators would suggest.

    Customers per inhabitant are a Poisson regression on the indicators.
    """
    features = _indicator_names(indicators)
    inhabited = get_inhabited_areas(census).selectExpr(
        "codgeo", "double(population) AS population", "ln(population) AS exposure"
    )
    areas = get_area_indicators(indicators, ["id", *features]).join(inhabited, "codgeo")
    areas = materialize(
        with_customer_counts(areas, located).withColumn("held_out", is_held_out()),
        "areas",
    )

    training = areas.where("NOT held_out")
    if training.where("n_customers > 0").isEmpty():
        model = LinearModel(-20.0)
    else:
        model = fit_linear(
            training,
            F.col("n_customers"),
            features,
            family="poisson",
            offsetCol="exposure",
            tol=1e-4,
        )
    rate = F.exp(F.least(F.greatest(model.prediction(), F.lit(-20.0)), F.lit(20.0)))
    return areas.select(
        "codgeo",
        "held_out",
        "population",
        "n_customers",
        (rate * F.col("population")).alias("predicted_customers"),
    )
