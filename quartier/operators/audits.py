"""Data quality audits of the lookup tables and join keys used for enrichment.

``geocoded`` always refers to customers after ``BestMatch`` has been applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.functions.base import ColumnOrName, as_column, quoted
from quartier.functions.text import fold
from quartier.operators.aggregates import value_counts
from quartier.operators.areas import get_area_indicators, count_customers_by_area
from quartier.operators.census import compute_area_ages
from quartier.operators.first_names import compute_name_ages
from quartier.operators.geocode import with_all_matches
from quartier.toolkit.joins import join_lookup
from quartier.toolkit.scratch import materialize


def find_duplicate_keys(
    lookup: DataFrame, key_1: ColumnOrName, key_2: ColumnOrName | None = None
) -> DataFrame:
    """Find duplicate keys in a lookup table, with the number of rows and distinct variants for each."""
    content = F.expr(
        f"struct({', '.join(quoted(name) for name in lookup.columns if name != 'id')})"
    )
    keyed = lookup.select(
        "id",
        as_column(key_1).cast("string").alias("key_1"),
        (F.lit("") if key_2 is None else as_column(key_2)).alias("key_2"),
        content.alias("content"),
    )
    return (
        keyed.groupBy("key_1", "key_2")
        .agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("n_rows"),
            F.count_distinct("content").alias("n_variants"),
        )
        .where("n_rows > 1")
        .select("first_id", "key_1", "key_2", "n_rows", "n_variants")
    )


def audit_join_fanout(
    customers: DataFrame,
    postcodes: DataFrame,
    neighbourhoods: DataFrame,
    indicators: DataFrame,
) -> DataFrame:
    """Find customers that fan out to multiple rows in the geocoded, area or age table, with their count in each.

    Row counts for the area and age tables are derived from join key frequencies, without building the tables.
    """
    matches = with_all_matches(customers, postcodes, neighbourhoods)
    row_counts = (
        join_lookup(matches, value_counts(indicators, "codgeo", "area_rows"), "codgeo")
        .groupBy("id", "id_client")
        .agg(
            F.count("*").alias("n_geocoded"),
            F.expr("sum(coalesce(area_rows, 1)) AS n_area_rows"),
        )
    )
    row_counts = materialize(row_counts, "inflation")
    client_counts = row_counts.groupBy(F.col("id_client").alias("client")).agg(
        F.sum("n_geocoded").alias("partners")
    )
    return (
        row_counts.join(client_counts, F.expr("string(id) = client"), "left")
        .selectExpr(
            "id", "n_geocoded", "n_area_rows", "coalesce(partners, 1) AS n_age_rows"
        )
        .where("greatest(n_geocoded, n_area_rows, n_age_rows) > 1")
    )


def audit_client_key_join(geocoded: DataFrame) -> DataFrame:
    """Count customers by the geocode that joining ``id`` to ``id_client`` yields: none, own, another's, or both."""
    keys = materialize(
        geocoded.selectExpr("string(id) AS id", "id_client", "codgeo", "c_insee"),
        "client-keys",
    )
    match_stats = keys.groupBy(F.col("id_client").alias("id")).agg(
        F.count("*").alias("n_donors"),
        F.min("codgeo").alias("lowest_area"),
        F.max("codgeo").alias("highest_area"),
    )
    status = (
        F.when(F.isnull("n_donors"), "none")
        .when(F.expr("NOT id_client <=> id"), "foreign")
        .when(F.col("n_donors") == 1, "own")
        .otherwise("mixed")
    )
    return (
        keys.join(match_stats, "id", "left")
        .groupBy(status.alias("status"))
        .agg(
            F.count("*").alias("n_customers"),
            F.expr(
                "count_if(lowest_area != codgeo OR highest_area != codgeo) AS n_wrong_area"
            ),
            F.count("c_insee").alias("n_geocodable"),
        )
    )


def find_coverage_gaps(
    geocoded: DataFrame, census: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Find areas that have customers but missing or unusable census age or income data.

    ``lost_zero`` flags codes that appear in a lookup table without their leading zero, which is easy to fix.
    """

    def status_expr(value_col: str, output_col: str) -> str:
        return f"if({value_col} IS NULL, 'unusable', 'ok') AS {output_col}"

    ages = compute_area_ages(census).selectExpr(
        "codgeo", status_expr("e_age_geo", "census")
    )
    incomes = get_area_indicators(indicators, ["rev"]).selectExpr(
        "codgeo", status_expr("rev", "income")
    )
    codes = census.select("codgeo").union(indicators.select("codgeo"))
    padded_codes = codes.selectExpr(
        "concat('0', codgeo) AS codgeo", "true AS lost_zero"
    ).distinct()

    areas = count_customers_by_area(geocoded.where("c_insee IS NOT NULL"))
    for lookup in (ages, incomes, padded_codes):
        areas = join_lookup(areas, lookup, "codgeo")
    return (
        areas.fillna({"census": "absent", "income": "absent", "lost_zero": False})
        .where("census != 'ok' OR income != 'ok'")
        .select("codgeo", "census", "income", "n_customers", "lost_zero")
    )


def find_unknown_first_names(
    customers: DataFrame, first_names: DataFrame, current_year: int
) -> DataFrame:
    """Find customer first names with no age estimate, and the reason: no births, spelling mismatch or unknown."""

    def strip_non_letters(normalized_name: ColumnOrName):
        return F.regexp_replace(normalized_name, "[^a-z]+", "").alias("letters")

    names = value_counts(customers, "prenom").groupBy(fold("prenom").alias("name_key"))
    names = names.agg(F.sum("counts").alias("n_customers"))
    without_age = join_lookup(
        names, compute_name_ages(first_names, current_year), "name_key"
    ).where("e_age_prenom IS NULL")
    spellings = first_names.select(
        strip_non_letters(fold("prenom")), F.lit(True).alias("has_spelling")
    ).distinct()
    reason = (
        F.when(F.isnotnull("n_years"), "no_births")
        .when(F.expr("has_spelling AND letters != ''"), "spelling")
        .otherwise("unknown")
    )
    return join_lookup(
        without_age.select("*", strip_non_letters("name_key")), spellings, "letters"
    ).select("name_key", reason.alias("reason"), "n_customers")
