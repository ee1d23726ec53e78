"""Estimate age from yearly birth counts by first name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartier.functions.base import quoted, ratio
from quartier.functions.text import fold, pooled_name
from quartier.operators.census import ADULT_BANDS, get_adult_counts
from quartier.operators.columns import require_columns, with_column_evaluated_once
from quartier.toolkit.joins import first_per_key, join_lookup

# Years covered by the first-name table, in columns n1913 to n2014.
BIRTH_YEARS = range(1913, 2015)


def _births_by_year(first_names: DataFrame) -> Column:
    """Build an array of birth counts for ``BIRTH_YEARS``, with null for years missing from the table."""
    existing_columns = set(
        require_columns(first_names, ("id", "prenom"), "the first-name table").columns
    )
    count_exprs = (
        f"n{year}" if f"n{year}" in existing_columns else "NULL" for year in BIRTH_YEARS
    )
    return F.expr(f"CAST(array({', '.join(count_exprs)}) AS array<double>)")


def compute_name_ages(first_names: DataFrame, current_year: int) -> DataFrame:
    """Compute ``e_age_prenom`` for each name as the unweighted mean age over the years with births.

    ``name_key`` is the lower-cased name with accents preserved. Only the first row per key is used, and years are
    weighted equally regardless of birth count; see ``compute_weighted_name_ages`` for a more accurate estimate.
    """
    ages_expr = f"transform(births, (n, i) -> if(n > 0, {current_year - BIRTH_YEARS.start} - i, NULL))"
    name_ages = (
        first_names.select(
            "id",
            F.lower("prenom").alias("name_key"),
            _births_by_year(first_names).alias("births"),
        )
        .selectExpr("id", "name_key", f"array_compact({ages_expr}) AS ages")
        .selectExpr(
            "id",
            "name_key",
            "size(ages) AS n_years",
            "aggregate(ages, 0, (sum, age) -> sum + age) AS years",
        )
        .withColumn("e_age_prenom", ratio("years", "n_years"))
    )
    return first_per_key(name_ages, "name_key", ("n_years", "e_age_prenom"))


def with_name_age(
    customers: DataFrame,
    first_names: DataFrame,
    current_year: int,
    column: str = "prenom",
) -> DataFrame:
    """Add ``e_age_prenom``. Only the customer's name is accent-folded, so accented lookup names never match."""
    name_ages = compute_name_ages(first_names, current_year).selectExpr(
        "name_key AS _name", "e_age_prenom"
    )
    return join_lookup(
        customers.withColumn("_name", fold(column)), name_ages, "_name"
    ).drop("_name")


def aggregate_births_by_name(first_names: DataFrame) -> DataFrame:
    """Sum ``births`` across spellings by normalized ``name`` and ``year``, omitting years with no births.

    Counts are scaled by 100 and rounded to integers so that sums are exact.
    """
    return (
        with_column_evaluated_once(first_names, "name", pooled_name("prenom"))
        .select(
            "name",
            F.posexplode_outer(_births_by_year(first_names)).alias("offset", "n"),
        )
        .selectExpr(
            "name",
            f"offset + {BIRTH_YEARS.start} AS year",
            "bigint(rint(100 * n)) AS births",
        )
        .where("name IS NOT NULL AND births > 0")
        .groupBy("name", "year")
        .agg(F.sum("births").alias("births"))
    )


def compute_weighted_name_ages(first_names: DataFrame, current_year: int) -> DataFrame:
    """Compute the birth-weighted mean and median age for each normalized ``name``.

    ``p_5ans`` is the share of births within five years of the median.
    """
    name_window = Window.partitionBy("name")
    median_reached = 2 * F.sum("births").over(name_window.orderBy("age")) >= F.sum(
        "births"
    ).over(name_window)
    return (
        aggregate_births_by_name(first_names)
        .withColumn("age", current_year - F.col("year"))
        .withColumn("half_reached", median_reached)
        .withColumn(
            "median_age",
            F.min(F.when(F.col("half_reached"), F.col("age"))).over(name_window),
        )
        .groupBy("name")
        .agg(
            ratio(F.expr("sum(births * age)"), F.sum("births")).alias("mean_age"),
            F.min("median_age").alias("median_age"),
            ratio(
                F.expr("sum(births) FILTER (WHERE abs(age - median_age) <= 5)"),
                F.sum("births"),
            ).alias("p_5ans"),
        )
    )


def join_on_normalized_name(
    customers: DataFrame, name_stats: DataFrame, how: str = "left"
) -> DataFrame:
    """Join customers to a lookup table with one row per normalized ``name``."""
    keyed = customers.withColumn("_name", pooled_name("prenom"))
    return join_lookup(
        keyed, name_stats.withColumnRenamed("name", "_name"), "_name", how
    ).drop("_name")


def adult_band(age: Column) -> Column:
    """Map an age to its band in ``ADULT_BANDS``, or null for a minor."""
    return F.coalesce(
        *(
            F.when(age >= min_age, band)
            for band, min_age in reversed(ADULT_BANDS.items())
        )
    )


def with_band_probabilities(
    geocoded: DataFrame, first_names: DataFrame, census: DataFrame, current_year: int
) -> DataFrame:
    """Add ``band_chances``, the posterior probability of each of ``ADULT_BANDS``; null without supporting data.

    By Bayes' rule, the posterior is proportional to the area's population in the band (the prior) times the
    share of the band's births with the customer's first name (the likelihood).
    """
    births = aggregate_births_by_name(first_names).withColumn(
        "band", adult_band(current_year - F.col("year"))
    )
    band_totals = F.array(
        *(
            F.expr(f"double(sum(births) FILTER (WHERE band = '{band}'))")
            for band in ADULT_BANDS
        )
    )
    name_rates = (
        births.groupBy("name")
        .agg(band_totals.alias("births"))
        .withColumn("all_births", births.agg(band_totals).scalar())
        .selectExpr(
            "name",
            "zip_with(births, all_births, (own, total) -> coalesce(own / total, 0)) AS _rates",
        )
    )

    joined = join_lookup(
        join_on_normalized_name(geocoded, name_rates),
        get_adult_counts(census),
        "codgeo",
    )
    scores = [f"_rates[{index}] * adults[{index}]" for index in range(len(ADULT_BANDS))]
    posterior_expr = f"if(_total > 0, array({', '.join(f'{score} / _total' for score in scores)}), NULL) AS band_chances"
    with_total = with_column_evaluated_once(
        joined, "_total", F.expr(" + ".join(scores))
    )
    return with_total.selectExpr(*map(quoted, geocoded.columns), posterior_expr)


def select_most_likely_band(scored: DataFrame) -> DataFrame:
    """Replace ``band_chances`` with the most likely ``band`` and its ``probability``; ties go to the youngest."""
    band_position = F.expr("int(array_position(band_chances, probability))")
    return (
        scored.where("band_chances IS NOT NULL")
        .withColumn("probability", F.array_max("band_chances"))
        .withColumn("band", F.element_at(F.lit(list(ADULT_BANDS)), band_position))
        .drop("band_chances")
    )
