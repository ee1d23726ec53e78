"""Predict sex from first name, using customers with a declared sex as training data.

Each name's female rate is smoothed towards that of its suffix, and each suffix's towards that of the next shorter
one. Predictions for common names mostly reflect their own counts, while rare or unseen names back off to suffixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartier.functions import person
from quartier.functions.text import pooled_name
from quartier.toolkit.joins import join_lookup
from quartier.toolkit.scratch import materialize

ENDING_LENGTHS = (1, 2, 3)

# Pseudo-count given to the prior (the coarser estimate) at each smoothing step.
PRIOR_WEIGHT = 2


def _smoothed_female_rate(prior: Column) -> Column:
    return (F.expr("coalesce(_women, 0)") + PRIOR_WEIGHT * prior) / F.expr(
        f"coalesce(_people, 0) + {PRIOR_WEIGHT}"
    )


class SexModel:
    """First-name sex classifier, trained on the rows of ``customers`` with a valid ``sexe``."""

    def __init__(self, customers: DataFrame):
        sex = person.declared_sex("sexe")
        by_name = customers.where(sex.isNotNull()).groupBy(
            pooled_name("prenom").alias("_name")
        )
        name_counts = by_name.agg(
            F.count_if(sex == "F").alias("_women"), F.count("*").alias("_people")
        )
        self._names = materialize(name_counts, "names")
        # Count each name once per suffix, since unseen names resemble rare names more than common ones.
        suffix_counts = (
            self._names.where("_name IS NOT NULL")
            .withColumn("length", F.explode(F.lit([0, *ENDING_LENGTHS])))
            .groupBy("length", F.expr("right(_name, length) AS _ending"))
            .agg(
                F.expr("sum(_women / _people) AS _women"), F.count("*").alias("_people")
            )
        )
        self._endings = materialize(suffix_counts, "endings")
        overall = (
            self._endings.where("length = 0")
            .select(_smoothed_female_rate(F.lit(0.5)))
            .first()
        )
        self._overall = overall[0] if overall else 0.5

    def predict(self, customers: DataFrame) -> DataFrame:
        """Add ``p_female`` (never null) and ``predicted_sex`` ('F' or 'H')."""
        df = customers.withColumns(
            {"_name": pooled_name("prenom"), "p_female": F.lit(self._overall)}
        )
        for length in ENDING_LENGTHS:
            suffix_counts = self._endings.where(f"length = {length}").drop("length")
            df = join_lookup(
                df.withColumn("_ending", F.expr(f"right(_name, {length})")),
                suffix_counts,
                "_ending",
            )
            df = df.withColumn(
                "p_female", _smoothed_female_rate(F.col("p_female"))
            ).drop("_women", "_people")
        # Round so that floating-point summation order cannot flip a prediction at the 0.5 threshold.
        df = join_lookup(df, self._names, "_name").withColumn(
            "p_female", F.round(_smoothed_female_rate(F.col("p_female")), 9)
        )
        return df.select(
            *customers.columns,
            "p_female",
            F.expr("if(p_female >= 0.5, 'F', 'H') AS predicted_sex"),
        )
