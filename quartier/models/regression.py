"""Linear models that are fitted by MLlib and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rates that sum to 100 make features collinear; a small L2 penalty keeps the solution unique.
RIDGE_PENALTY = 1e-3


def is_held_out(id_col: str = "id") -> Column:
    """Flag the 20% holdout set, which is excluded from all training and used for evaluation."""
    return F.col(id_col) % 5 == 0


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per term. Terms are SQL expressions that are never null."""

    intercept: float
    terms: tuple[tuple[str, float], ...] = ()

    def prediction(self) -> Column:
        products = (f"{coefficient!r}D * {term}" for term, coefficient in self.terms)
        return F.expr(" + ".join([f"{self.intercept!r}D", *products]))


def _standardize_features(
    df: DataFrame, features: Sequence[str]
) -> tuple[int, list[str]]:
    """Return the row count and a z-score expression per non-constant feature, imputing nulls with the mean."""
    stats_sql = ", ".join(
        f"array(avg(double({feature})), stddev_pop(double({feature})))"
        for feature in features
    )
    n_rows, stats = df.agg(F.count("*"), F.expr(f"array({stats_sql})")).first()
    return n_rows, [
        f"coalesce((double({feature}) - {mean!r}D) / {stddev!r}D, 0D)"
        for feature, (mean, stddev) in zip(features, stats)
        if stddev
    ]


def fit_linear(
    df: DataFrame, label: Column, features: Sequence[str], **family
) -> LinearModel | None:
    """Fit a linear model of ``label`` on nullable SQL expressions. Return None if no row has a label.

    ``family`` holds extra parameters for MLlib's ``GeneralizedLinearRegression``; the default is least squares.
    """
    labelled = df.withColumn("label", label.cast("double")).where("label IS NOT NULL")
    n_rows, terms = _standardize_features(labelled, features)
    if n_rows == 0:
        return None
    terms = terms or ["0D"]
    train_df = labelled.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(terms)})"))
    )
    model = GeneralizedLinearRegression(regParam=RIDGE_PENALTY, **family).fit(train_df)
    return LinearModel(
        float(model.intercept), tuple(zip(terms, model.coefficients.toArray().tolist()))
    )
