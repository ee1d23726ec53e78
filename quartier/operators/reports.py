"""Definitions of the eighteen sheets that make up the three reports.

A sheet is the summary table for a chart, together with the row-level columns it is computed from.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.functions import person
from quartier.operators import aggregates
from quartier.toolkit.ordering import storage_location, with_stored_position

# Reference year for computing ages in the age report.
REPORT_YEAR = 2023

# Crosstab column name for each sex.
SEX_COLUMNS = {"Femme": "femme", "Homme": "homme"}

_COUNTS = {"counts": "count(*)"}
_IS_GRAND_TOTAL = "of_all_rows"


@dataclass(frozen=True)
class Sheet:
    """Definition of a summary table.

    key: the grouping column, with one output row per non-null value; None for a global aggregate.
    figures: SQL aggregate expressions by alias. An alias must have the same meaning throughout a report.
    present: formats the key and aggregates as the summary table, with the label in the first column.
    detail: the row-level columns that accompany the summary.
    rank: a SQL sort expression on the summary. The label breaks ties and is the only sort key by default.
    """

    key: str | None
    figures: Mapping[str, str]
    present: Callable[[DataFrame], DataFrame]
    detail: tuple[str, ...]
    rank: str = "0"

    def of_figures(self, metrics: DataFrame) -> DataFrame:
        """Build the sorted summary from a ``compute_report_metrics`` result that includes this sheet."""
        sheet_metrics = metrics.where(
            F.isnotnull(self.key) if self.key else F.col(_IS_GRAND_TOTAL)
        )
        summary = self.present(
            sheet_metrics.select(*filter(None, [self.key]), *self.figures)
        )
        return summary.orderBy(F.expr(f"double({self.rank})"), summary.columns[0])

    def summarize(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` into this sheet's sorted summary."""
        return self.of_figures(compute_report_metrics(df, [self]))


def compute_report_metrics(df: DataFrame, sheets: Collection[Sheet]) -> DataFrame:
    """Compute the metrics for several sheets in one scan and one shuffle, using grouping sets.

    The result has one row per value of each grouping key, with the other key columns null.
    """
    keys = list(dict.fromkeys(sheet.key for sheet in sheets))
    group_columns = [key for key in keys if key]
    metrics = {
        name: F.expr(f"{agg_expr} AS {name}")
        for sheet in sheets
        for name, agg_expr in sheet.figures.items()
    }
    if not group_columns:
        return df.agg(*metrics.values(), F.lit(True).alias(_IS_GRAND_TOTAL))
    grouped = df.groupingSets([[key] if key else [] for key in keys], *group_columns)
    return grouped.agg(
        *metrics.values(),
        (F.grouping_id() == 2 ** len(group_columns) - 1).alias(_IS_GRAND_TOTAL),
    )


def _counts(
    key: str, label: str | None = None, also: Sequence[str] = (), rank: str = "-counts"
) -> Sheet:
    return Sheet(
        key,
        _COUNTS,
        lambda counts: counts.toDF(label or key, "counts"),
        (key, *also),
        rank,
    )


def _share_sheet(key: str, label: str | None = None) -> Sheet:
    def format_summary(counts: DataFrame) -> DataFrame:
        return aggregates.normalize_to_shares(counts, "counts").toDF(
            label or key, "pourcentage"
        )

    return Sheet(key, _COUNTS, format_summary, (key,), "-pourcentage")


def _crosstab_sheet(key: str, pivot_column: str, columns: Mapping[str, str]) -> Sheet:
    count_exprs = {
        name: f"count_if({pivot_column} = '{value}')" for value, name in columns.items()
    }
    return Sheet(key, count_exprs, lambda counts: counts, (key, pivot_column))


def _band_sheet(key: str, bands: Collection[str]) -> Sheet:
    def format_summary(counts: DataFrame) -> DataFrame:
        return aggregates.band_counts(counts, key, bands, weight=F.col("counts"))

    return Sheet(key, _COUNTS, format_summary, (key,), "-counts")


def _mean_sheet(key: str, measure: str, alias: str) -> Sheet:
    return Sheet(
        key,
        {f"mean_{measure}": f"avg(double({measure}))"},
        lambda means: means.toDF(key, alias),
        (key, measure),
    )


def _total_sheet(label: str, *columns: str) -> Sheet:
    def format_summary(sums: DataFrame) -> DataFrame:
        return aggregates.column_totals(sums.toDF(*columns), columns, label, "counts")

    sort_expr = f"find_in_set({label}, '{','.join(columns)}')"
    return Sheet(
        None,
        {f"sum_{column}": f"sum({column})" for column in columns},
        format_summary,
        columns,
        sort_expr,
    )


GEOCODE_SHEETS = {
    "count_by_title": _counts("civilite", also=("nom", "prenom")),
    "count_by_town": _counts("ville", also=("nom", "prenom")),
    "share_by_sex": _share_sheet("sexe"),
    "sex_by_town": _crosstab_sheet("ville", "sexe", SEX_COLUMNS),
    "count_by_commune": _counts("c_insee", "code_insee"),
    "share_by_commune": _share_sheet("c_insee", "code_insee"),
    "share_by_town": _share_sheet("ville"),
}

AGE_SHEETS = {
    "age_distribution": _counts("age", rank="age"),
    "mean_age_by_town": _mean_sheet("ville", "age", "moyenne_age"),
    "age_band_distribution": _band_sheet("tranche_age", person.AGE_BANDS),
    "mean_age_by_sex": _mean_sheet("sexe", "age", "age_moyen"),
}

AREA_SHEETS = {
    "mean_income_by_town": _mean_sheet("ville", "rev", "moyenne_revenu"),
    "housing_totals": _total_sheet("type_logement", "propr", "locat", "locat_hlm"),
    "housing_quality_by_commune": _mean_sheet(
        "nom_de_la_commune", "c_indice_qualite_logement", "qualite_logement_moyenne"
    ),
    "education_totals": _total_sheet(
        "niveau_education", "et_niv0", "et_niv1", "et_niv2"
    ),
    "single_parent_rate_by_commune": _mean_sheet(
        "nom_de_la_commune", "tx_fammono", "taux_familles_monoparentales"
    ),
    "couple_totals": _total_sheet("type_couple", "tx_coupsenf", "tx_coupaenf"),
    "income_quality_by_town": _mean_sheet(
        "ville", "c_indice_qualite_rev", "qualite_revenu_moyenne"
    ),
}


def with_title_sex(geocoded: DataFrame) -> DataFrame:
    """Prepare the input for ``GEOCODE_SHEETS`` by deriving ``sexe`` from each geocoded customer's title."""
    return geocoded.withColumn("sexe", person.sex_from_title("civilite"))


def with_report_age(estimates: DataFrame, report_year: int = REPORT_YEAR) -> DataFrame:
    """Prepare the input for ``AGE_SHEETS`` by adding ``age`` as of the report year and its age band.

    When the age is unknown, the birth year is the current year, so ``age`` is 0 or negative and has no band.
    """
    with_age = estimates.withColumn(
        "age", person.age_in_year("e_annee_naissance", report_year)
    )
    return with_age.withColumn("tranche_age", person.age_band("age"))


def to_long_format(stored_sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot stored summaries into one table: ``sheet``, ``label``, ``series``, ``value`` and the label's ``pos``."""

    def to_common_schema(name: str, summary: DataFrame) -> DataFrame:
        label, *metrics = summary.columns
        series = ", ".join(
            f"'{metric.capitalize()}', double({metric})" for metric in metrics
        )
        return summary.select(
            F.lit(name),
            F.expr(f"string({label})"),
            F.expr(f"map({series})"),
            storage_location(),
        )

    combined = reduce(
        DataFrame.union, starmap(to_common_schema, stored_sheets.items())
    ).toDF("sheet", "label", "figures", "place")
    numbered = with_stored_position(combined, "sheet", "place")
    return numbered.selectExpr(
        "sheet", "label", "explode(figures) AS (series, value)", "pos"
    )
