"""Jobs that compute individual report sheets directly from the input tables, without persisting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartier.operators import reports
from quartier.operators.areas import attach_area_profile
from quartier.plans.inputs import Inputs


def get_sheet_and_rows(
    inputs: Inputs, sheet_name: str
) -> tuple[reports.Sheet, DataFrame]:
    """Return the named sheet and the enriched DataFrame that it aggregates."""
    if sheet_name in reports.GEOCODE_SHEETS:
        return reports.GEOCODE_SHEETS[sheet_name], reports.with_title_sex(
            inputs.geocoded()
        )
    if sheet_name in reports.AGE_SHEETS:
        return reports.AGE_SHEETS[sheet_name], reports.with_report_age(
            inputs.estimates()
        )
    return reports.AREA_SHEETS[sheet_name], attach_area_profile(
        inputs.geocoded(), inputs.indicators
    )


def _summarize_sheet(spark: SparkSession, data_dir: str, sheet_name: str) -> DataFrame:
    sheet, enriched_df = get_sheet_and_rows(
        Inputs.in_folder(spark, data_dir), sheet_name
    )
    return sheet.summarize(enriched_df)


def count_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geocoded customers per title, most frequent first."""
    return _summarize_sheet(spark, data_dir, "count_by_title")


def count_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geocoded customers per raw town name, most frequent first."""
    return _summarize_sheet(spark, data_dir, "count_by_town")


def share_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of women and men, inferring sex from title."""
    return _summarize_sheet(spark, data_dir, "share_by_sex")


def sex_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count women and men per raw town name, inferring sex from title."""
    return _summarize_sheet(spark, data_dir, "sex_by_town")


def count_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per matched commune, most frequent first."""
    return _summarize_sheet(spark, data_dir, "count_by_commune")


def share_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commune's share of matched customers."""
    return _summarize_sheet(spark, data_dir, "share_by_commune")


def share_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of customers per raw town name, excluding customers with no town."""
    return _summarize_sheet(spark, data_dir, "share_by_town")


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by estimated age in years."""
    return _summarize_sheet(spark, data_dir, "age_distribution")


def mean_age_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean estimated age per town."""
    return _summarize_sheet(spark, data_dir, "mean_age_by_town")


def age_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers in each of the five age bands, most frequent first."""
    return _summarize_sheet(spark, data_dir, "age_band_distribution")


def mean_age_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean estimated age per declared sex, returning a single group if no sex is declared."""
    return _summarize_sheet(spark, data_dir, "mean_age_by_sex")


def mean_income_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean income of the customers' areas per town."""
    return _summarize_sheet(spark, data_dir, "mean_income_by_town")


def housing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the owner, tenant and social-housing rates of the customers' areas."""
    return _summarize_sheet(spark, data_dir, "housing_totals")


def housing_quality_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean quality index of the housing data per commune."""
    return _summarize_sheet(spark, data_dir, "housing_quality_by_commune")


def education_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the rates of the three education levels in the customers' areas."""
    return _summarize_sheet(spark, data_dir, "education_totals")


def single_parent_rate_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean single-parent rate of the customers' areas per commune."""
    return _summarize_sheet(spark, data_dir, "single_parent_rate_by_commune")


def couple_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the rates of couples with and without children in the customers' areas."""
    return _summarize_sheet(spark, data_dir, "couple_totals")


def income_quality_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean quality index of the income data per town."""
    return _summarize_sheet(spark, data_dir, "income_quality_by_town")
