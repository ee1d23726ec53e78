"""Area-level socio-economic indicators and the geographic distribution of customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartier.functions import geo
from quartier.functions.base import quoted, ratio
from quartier.operators.aggregates import value_counts
from quartier.operators.census import compute_area_ages, get_inhabited_areas
from quartier.operators.columns import require_columns, cast_codes_to_string
from quartier.toolkit.joins import first_per_key, join_lookup
from quartier.toolkit.ordering import with_running_counts

# Income, housing, education, occupation and household indicators used to profile an area's population.
PROFILE_INDICATORS = (
    "rev",
    "propr",
    "locat",
    "locat_hlm",
    "h_ind",
    "et_niv0",
    "et_niv1",
    "et_niv2",
    "t_mm",
    "t_m",
    "t_p",
    "t_pp",
    "tx_seul",
    "tx_fammono",
    "tx_coupsenf",
    "tx_coupaenf",
)

# Census counts are fractional, so scale them to integer millionths to keep running sums exact.
_UNITS_PER_PERSON = 1_000_000


def attach_area_profile(geocoded: DataFrame, indicators: DataFrame) -> DataFrame:
    """Join all columns of ``indicators`` on ``codgeo``. Duplicate area keys fan out the matching customer rows.

    Indicator columns whose names collide with existing columns are prefixed with ``area_``.
    """
    require_columns(geocoded, ["codgeo"], "the geocoded table")
    require_columns(indicators, ["codgeo"], "the indicator table")
    existing_cols = set(geocoded.columns) - {"codgeo"}
    areas = indicators.toDF(
        *(
            f"area_{name}" if name in existing_cols else name
            for name in indicators.columns
        )
    )
    areas = cast_codes_to_string(areas, codgeo=geo.AREA_CODE_LENGTH)
    added_cols = [name for name in areas.columns if name != "codgeo"]
    return join_lookup(geocoded, areas, "codgeo").selectExpr(
        *map(quoted, geocoded.columns + added_cols)
    )


def get_area_indicators(indicators: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns and deduplicate on ``codgeo``, keeping the first row."""
    require_columns(indicators, ["codgeo", *columns], "the indicator table")
    return first_per_key(
        cast_codes_to_string(indicators, codgeo=geo.AREA_CODE_LENGTH), "codgeo", columns
    )


def with_indicators(
    geocoded: DataFrame, indicators: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add the given indicators for each row's area, preserving the row count."""
    return join_lookup(geocoded, get_area_indicators(indicators, columns), "codgeo")


def count_customers_by_area(geocoded: DataFrame) -> DataFrame:
    return value_counts(geocoded, "codgeo", "n_customers")


def with_customer_counts(areas: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Add ``n_customers`` to each area, defaulting to 0."""
    return areas.join(count_customers_by_area(geocoded), "codgeo", "left").fillna(
        0, "n_customers"
    )


def compute_commune_penetration(geocoded: DataFrame, census: DataFrame) -> DataFrame:
    """Compute customers per 1000 inhabitants and its index (overall = 100) for each commune with customers."""
    commune_population = (
        compute_area_ages(census)
        .where(geo.is_full_area_code("codgeo"))
        .groupBy(geo.commune_of("codgeo").alias("c_insee"))
        .agg(F.sum("population").cast("double").alias("population"))
    )
    communes = value_counts(geocoded, "c_insee", "n_customers").join(
        commune_population, "c_insee", "left"
    )
    overall_rate = (
        communes.where("population > 0")
        .agg(F.expr("1000 * sum(n_customers) / sum(population)"))
        .scalar()
    )
    per_1000 = F.expr("if(population > 0, 1000 * n_customers / population, NULL)")
    return communes.withColumns(
        {"per_1000": per_1000, "penetration_index": 100 * ratio(per_1000, overall_rate)}
    )


def compare_customers_to_population(
    geocoded: DataFrame,
    indicators: DataFrame,
    census: DataFrame,
    columns: Sequence[str] = PROFILE_INDICATORS,
) -> DataFrame:
    """Compute each indicator's customer and population means, and their ratio as an index (population = 100)."""
    areas = get_area_indicators(indicators, columns).join(
        get_inhabited_areas(census), "codgeo", "left"
    )
    areas = with_customer_counts(areas, geocoded)
    unpivoted = areas.unpivot(
        ["n_customers", "population"], list(columns), "indicator", "value"
    )

    def weighted_mean(weight_col: str):
        return ratio(F.expr(f"sum(double(value) * {weight_col})"), F.sum(weight_col))

    means = (
        unpivoted.where("value IS NOT NULL")
        .groupBy("indicator")
        .agg(
            F.sum("n_customers").alias("n_customers"),
            weighted_mean("n_customers").alias("customer_mean"),
            weighted_mean("population").alias("population_mean"),
        )
    )
    all_indicators = geocoded.sparkSession.tvf.explode(F.lit(list(columns))).toDF(
        "indicator"
    )
    return (
        all_indicators.join(means, "indicator", "left")
        .fillna(0, "n_customers")
        .withColumn("profile_index", 100 * ratio("customer_mean", "population_mean"))
    )


def compute_income_deciles(
    geocoded: DataFrame, indicators: DataFrame, census: DataFrame
) -> DataFrame:
    """Split the population into deciles by area income and compute the customer ``lift`` in each."""
    areas = (
        get_area_indicators(indicators, ["rev"])
        .where("rev IS NOT NULL")
        .join(get_inhabited_areas(census), "codgeo")
    )
    areas = areas.selectExpr(
        "codgeo",
        "rev",
        "population",
        f"bigint(ceil(population * {_UNITS_PER_PERSON})) AS units",
    )
    ranked = with_running_counts(areas, ["rev", "codgeo"], {"reached": F.col("units")})
    decile = F.expr("int(1 + 10 * (reached - units) DIV final_reached)")
    deciles = (
        with_customer_counts(ranked.withColumn("decile", decile), geocoded)
        .groupBy("decile")
        .agg(
            F.count("*").alias("n_areas"),
            F.min("rev").alias("min_rev"),
            F.max("rev").alias("max_rev"),
            F.sum("population").cast("double").alias("population"),
            F.sum("n_customers").alias("n_customers"),
        )
    )
    overall_rate = deciles.agg(
        ratio(F.sum("n_customers"), F.sum("population"))
    ).scalar()
    return deciles.withColumn(
        "lift", ratio(ratio("n_customers", "population"), overall_rate)
    )


def rank_prospect_areas(
    geocoded: DataFrame, census: DataFrame, per_dept: int = 5
) -> DataFrame:
    """Return each dept's top areas by customer shortfall against the count ``expected`` at its penetration rate."""
    areas = (
        get_inhabited_areas(census)
        .where(geo.is_full_area_code("codgeo"))
        .withColumn("dept", geo.dept_of("codgeo"))
    )
    window = Window.partitionBy("dept")
    # Scaling the shortfall by dept population preserves the order and avoids a division whose rounding could break ties.
    shortfall = F.expr("population * dept_customers - n_customers * dept_population")
    return (
        with_customer_counts(areas, geocoded)
        .withColumns(
            {
                "dept_customers": F.sum("n_customers").over(window),
                "dept_population": F.sum("population").over(window),
            }
        )
        .where("dept_customers > 0")
        .withColumn(
            "pos", F.row_number().over(window.orderBy(shortfall.desc(), "codgeo"))
        )
        .where(F.col("pos") <= per_dept)
        .select(
            "dept",
            "pos",
            "codgeo",
            F.col("population").cast("double"),
            "n_customers",
            ratio(F.expr("population * dept_customers"), "dept_population").alias(
                "expected"
            ),
        )
    )
