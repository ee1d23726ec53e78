"""Predict age from first name and neighbourhood, training on customers with a declared age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartier.functions import person
from quartier.functions.base import ratio
from quartier.functions.text import pooled_name
from quartier.models.regression import fit_linear
from quartier.operators.census import ADULT_BANDS, BAND_AGES, get_adult_counts
from quartier.operators.first_names import with_band_probabilities
from quartier.toolkit.joins import join_aggregate, join_lookup
from quartier.toolkit.scratch import materialize

# The expected adult age given both name and area, given the name alone and given the area alone. The last
# two get separate coefficients when they act as fallbacks for the first.
FEATURES = (
    "by_both",
    "by_area",
    "e_age_prenom",
    "if(by_both IS NULL, by_area, NULL)",
    "if(by_both IS NULL, e_age_prenom, NULL)",
    "int(by_both IS NULL)",
)

# Shrinkage strength: a name's mean residual gets 50% weight when it has this many declared ages.
NAME_PRIOR_WEIGHT = 5

# Fallback prediction when a person has no age estimate and there is no training data.
DEFAULT_AGE = 50.0


def _mean_adult_age(weights_col: str) -> Column:
    indices = range(len(ADULT_BANDS))
    weighted_sum = " + ".join(
        f"{weights_col}[{i}] * {BAND_AGES[band]}"
        for i, band in zip(indices, ADULT_BANDS)
    )
    return ratio(
        F.expr(weighted_sum), F.expr(" + ".join(f"{weights_col}[{i}]" for i in indices))
    )


def predict_ages(
    people: DataFrame,
    first_names: DataFrame,
    census: DataFrame,
    current_year: int,
    held_out: Column,
) -> DataFrame:
    """Return each ``id`` with its ``predicted_age`` and a rule-based ``baseline_age`` for comparison.

    A regression calibrates the estimates from birth and census data. Each first name's shrunken mean residual is
    then added, which also covers names missing from the birth table. ``held_out`` rows are excluded from training.
    """
    df = people.select(
        "id",
        "prenom",
        "codgeo",
        "e_age",
        "e_age_prenom",
        held_out.alias("held_out"),
        F.when(~held_out, person.plausible_age("age_declare")).alias("known_age"),
    )
    df = join_lookup(
        with_band_probabilities(df, first_names, census, current_year),
        get_adult_counts(census),
        "codgeo",
    )
    features = {
        "by_both": _mean_adult_age("band_chances"),
        "by_area": _mean_adult_age("adults"),
        "name": pooled_name("prenom"),
    }
    df = materialize(
        df.withColumns(features).drop("band_chances", "adults", "prenom", "codgeo"),
        "age-features",
    )

    model = fit_linear(df, F.col("known_age"), FEATURES)
    df = df.withColumn(
        "fitted",
        model.prediction() if model else F.coalesce("e_age", F.lit(DEFAULT_AGE)),
    )
    corrections = (
        df.where("known_age IS NOT NULL")
        .groupBy("name")
        .agg(
            F.expr(
                f"sum(known_age - fitted) / (count(*) + {NAME_PRIOR_WEIGHT}) AS correction"
            )
        )
    )
    corrected = F.expr(
        f"least(greatest(fitted + coalesce(correction, 0), {person.MIN_AGE}), {person.MAX_AGE})"
    )
    baseline = F.coalesce("e_age", df.agg(F.avg("known_age")).scalar())
    return join_aggregate(df, corrections, "name").select(
        "id",
        "held_out",
        baseline.alias("baseline_age"),
        corrected.alias("predicted_age"),
    )
