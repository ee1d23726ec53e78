"""Data quality jobs for the customer file, the lookup tables and their join keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.functions.text import locality_key, town_key
from quartier.operators import audits, quality
from quartier.operators.aggregates import value_counts
from quartier.plans.inputs import DATA_YEAR, Inputs
from quartier.sources.store import Store
from quartier.sources.tables import TABLE_NAMES


def customer_quality_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each row's rule violations, writing them to ``quality_findings`` and counts to ``quality_counts``."""
    inputs = Inputs.in_folder(spark, data_dir)
    store = Store(spark, output)
    violations = store.replace(
        "quality_findings",
        quality.find_rule_violations(inputs.customers, inputs.postcodes),
    )
    store.replace("quality_counts", value_counts(violations, "rule", "n_rows"))
    return violations


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each customer file column: null, blank and distinct counts, max length and most frequent value."""
    return quality.profile_columns(
        Inputs.in_folder(spark, data_dir).customers.drop("id")
    )


def lookup_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the five lookup tables, which cause join fan-out or order-dependent results."""
    inputs = Inputs.in_folder(spark, data_dir)
    join_keys = {
        "postcodes": ("code_postal", town_key("nom_de_la_commune")),
        "neighbourhoods": ("depcom", locality_key("lib_iris")),
        "census": ("codgeo",),
        "first_names": (F.lower("prenom"),),
        "indicators": ("codgeo",),
    }
    duplicates = (
        audits.find_duplicate_keys(getattr(inputs, table), *key).select(
            F.lit(TABLE_NAMES[table]).alias("lookup_table"), "*"
        )
        for table, key in join_keys.items()
    )
    return reduce(DataFrame.union, duplicates)


def row_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers that fan out to multiple enriched rows because of duplicate lookup keys."""
    inputs = Inputs.in_folder(spark, data_dir)
    return audits.audit_join_fanout(
        inputs.customers, inputs.postcodes, inputs.neighbourhoods, inputs.indicators
    )


def client_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often joining the row number to the client key returns no geocode or another customer's."""
    return audits.audit_client_key_join(Inputs.in_folder(spark, data_dir).located())


def area_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the areas that have customers but missing or unusable census age or income data."""
    inputs = Inputs.in_folder(spark, data_dir)
    return audits.find_coverage_gaps(inputs.located(), inputs.census, inputs.indicators)


def unknown_first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer first names that yield no age estimate, with the reason, to help fix the lookup table."""
    inputs = Inputs.in_folder(spark, data_dir)
    return audits.find_unknown_first_names(
        inputs.customers, inputs.first_names, DATA_YEAR
    )
