"""Jobs that profile the customer base and compare it with the general population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartier.operators import areas, profile, sketches, territories
from quartier.plans.inputs import Inputs
from quartier.sources.store import Store


def _load_customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs.in_folder(spark, data_dir)
    return profile.build_customer_view(
        inputs.people(), inputs.indicators, inputs.regions
    )


def customer_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the single customer view: own geocode, region, best available age and sex, and area indicators."""
    return Store(spark, output).replace(
        "customer_profile", _load_customer_view(spark, data_dir)
    )


def child_presence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probabilities of having children at home, based on sex and age."""
    inputs = Inputs.in_folder(spark, data_dir)
    return profile.with_child_probabilities(inputs.people(), inputs.children).select(
        "id", "sexe_age", *profile.CHILD_PROBABILITY_COLUMNS
    )


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up customer metrics by commune, department, region and zone into one table with a grand total."""
    return profile.build_geo_rollup(_load_customer_view(spark, data_dir))


def age_pyramid_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by region, age band and sex."""
    inputs = Inputs.in_folder(spark, data_dir)
    return profile.build_age_pyramid(
        profile.with_region(inputs.people(), inputs.regions)
    )


def approx_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of customer age and area income, per region and overall."""
    return profile.compute_percentiles_by_region(_load_customer_view(spark, data_dir))


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of clients and email addresses, per department and overall."""
    return sketches.estimate_distinct_clients(
        Inputs.in_folder(spark, data_dir).located()
    )


def frequent_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find towns with at least 0.2% of customers, grouping spelling variants together."""
    return sketches.find_frequent_towns(Inputs.in_folder(spark, data_dir).customers)


def commune_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customers per capita for each commune, as a penetration rate and an index."""
    inputs = Inputs.in_folder(spark, data_dir)
    return areas.compute_commune_penetration(inputs.located(), inputs.census)


def customer_vs_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the customer mean of each area indicator with the national mean."""
    inputs = Inputs.in_folder(spark, data_dir)
    return areas.compare_customers_to_population(
        inputs.located(), inputs.indicators, inputs.census
    )


def income_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count and lift for each national decile of area income."""
    inputs = Inputs.in_folder(spark, data_dir)
    return areas.compute_income_deciles(
        inputs.located(), inputs.indicators, inputs.census
    )


def prospect_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five areas per department with the largest customer shortfall given their population."""
    inputs = Inputs.in_folder(spark, data_dir)
    return areas.rank_prospect_areas(inputs.located(), inputs.census)


def postal_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the smallest sales territories that split neither a postcode nor a commune, with customer counts."""
    inputs = Inputs.in_folder(spark, data_dir)
    return territories.build_postal_zones(inputs.postcodes, inputs.customers)
