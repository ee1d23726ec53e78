"""Aggregations used in the reports, applied to caller-specified columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.functions import person
from quartier.operators import aggregates, areas, reports
from quartier.plans.inputs import Inputs
from quartier.plans.sheets import get_sheet_and_rows
from quartier.toolkit.ordering import with_position


def value_counts(
    spark: SparkSession, data_dir: str, column: str = "prenom"
) -> DataFrame:
    """Count the customers for each value of ``column``."""
    return aggregates.value_counts(Inputs.in_folder(spark, data_dir).customers, column)


def value_shares(spark: SparkSession, data_dir: str, column: str = "pays") -> DataFrame:
    """Compute the share of customers for each value of ``column``."""
    return aggregates.value_shares(Inputs.in_folder(spark, data_dir).customers, column)


def sort_by_frequency(
    spark: SparkSession, data_dir: str, column: str = "nom"
) -> DataFrame:
    """Rank the values of a customer column by descending frequency."""
    return with_position(
        value_counts(spark, data_dir, column), [F.desc("counts"), column]
    ).orderBy("pos")


def sort_by_key(spark: SparkSession, data_dir: str, column: str = "cp") -> DataFrame:
    """Rank the values of a customer column in ascending order, with their counts."""
    return with_position(value_counts(spark, data_dir, column), [column]).orderBy("pos")


def crosstab(spark: SparkSession, data_dir: str, column: str = "cp") -> DataFrame:
    """Cross-tabulate a customer column against the sex inferred from each customer's title."""
    customers_df = reports.with_title_sex(Inputs.in_folder(spark, data_dir).customers)
    return aggregates.crosstab(customers_df, column, "sexe", reports.SEX_COLUMNS)


def group_mean(
    spark: SparkSession, data_dir: str, column: str = "dept", indicator: str = "rev"
) -> DataFrame:
    """Average an area indicator over customers grouped by ``column`` (department by default)."""
    inputs = Inputs.in_folder(spark, data_dir)
    enriched_df = areas.with_indicators(
        inputs.located(), inputs.indicators, [indicator]
    )
    return aggregates.group_mean(enriched_df, column, indicator)


def column_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each area-level demographic indicator over all customers."""
    inputs = Inputs.in_folder(spark, data_dir)
    enriched_df = areas.with_indicators(
        inputs.located(), inputs.indicators, areas.PROFILE_INDICATORS
    )
    return aggregates.column_totals(enriched_df, areas.PROFILE_INDICATORS, "indicator")


def band_counts(
    spark: SparkSession, data_dir: str, column: str = "age_declare"
) -> DataFrame:
    """Count the customers in each report age band by declared age, including empty bands."""
    banded_df = Inputs.in_folder(spark, data_dir).customers.withColumn(
        "tranche_age", person.age_band(column)
    )
    return aggregates.band_counts(banded_df, "tranche_age", person.AGE_BANDS)


def report_detail(
    spark: SparkSession, data_dir: str, name: str = "count_by_town"
) -> DataFrame:
    """Select the row-level detail columns for a report sheet."""
    sheet, source_df = get_sheet_and_rows(Inputs.in_folder(spark, data_dir), name)
    return source_df.select(*sheet.detail)
