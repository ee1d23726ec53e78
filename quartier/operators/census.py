"""Area-level age statistics derived from the census."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.functions import geo
from quartier.functions.base import head_count, ratio
from quartier.operators.columns import require_columns, cast_codes_to_string
from quartier.toolkit.joins import first_per_key, join_lookup

# Representative age for each census age band.
BAND_AGES = {
    "age_0_5": 2.5,
    "age_6_10": 8,
    "age_11_17": 14,
    "age_18_24": 21,
    "age_25_39": 32,
    "age_40_54": 47,
    "age_55_64": 60,
    "age_65_79": 72,
    "age_over_80": 85,
}

# Inclusive lower bound of each adult age band.
ADULT_BANDS = {
    "age_18_24": 18,
    "age_25_39": 25,
    "age_40_54": 40,
    "age_55_64": 55,
    "age_65_79": 65,
    "age_over_80": 80,
}


def compute_area_ages(census: DataFrame) -> DataFrame:
    """Compute ``population`` and mean age ``e_age_geo`` for each ``codgeo`` from its first census row.

    Both are null if any band is null. Sums keep the input's numeric type, so they are exact for decimals.
    """
    require_columns(census, ("id", "codgeo", *BAND_AGES), "the census table")
    population_sql = " + ".join(BAND_AGES)
    total_age_sql = " + ".join(f"{band} * {age}" for band, age in BAND_AGES.items())
    normalized = cast_codes_to_string(census, codgeo=geo.AREA_CODE_LENGTH)
    sums = normalized.selectExpr(
        "id", "codgeo", f"{population_sql} AS population", f"{total_age_sql} AS years"
    )
    with_mean_age = sums.withColumn("e_age_geo", ratio("years", "population"))
    return first_per_key(with_mean_age, "codgeo", ("population", "e_age_geo"))


def get_inhabited_areas(census: DataFrame) -> DataFrame:
    """Return the rows of ``compute_area_ages`` with a positive population."""
    return compute_area_ages(census).where("population > 0")


def get_adult_counts(census: DataFrame) -> DataFrame:
    """Return each ``codgeo`` with ``adults``, an array of its population in each of ``ADULT_BANDS``."""
    counts = F.array(*map(head_count, ADULT_BANDS)).cast("array<double>")
    normalized = cast_codes_to_string(census, codgeo=geo.AREA_CODE_LENGTH)
    return first_per_key(normalized, "codgeo", tuple(ADULT_BANDS)).select(
        "codgeo", counts.alias("adults")
    )


def with_area_age(customers: DataFrame, census: DataFrame) -> DataFrame:
    """Add ``e_age_geo``, the mean age of the customer's own area."""
    return join_lookup(
        customers, compute_area_ages(census).drop("population"), "codgeo"
    )


def with_fallback_area_age(geocoded: DataFrame, census: DataFrame) -> DataFrame:
    """Add the mean age at the finest geographic level that has census data for each customer.

    ``geo_level`` is the level used (area, commune, dept or country) and ``n_areas`` is the number of areas averaged.
    """
    areas = get_inhabited_areas(census).where(geo.is_full_area_code("codgeo"))
    areas = areas.withColumns(
        {"c_insee": geo.commune_of("codgeo"), "dept": geo.dept_of("codgeo")}
    )

    def build_age_stats(level: str):
        return F.struct(
            F.when(F.count("*") > 0, level).otherwise("none").alias("geo_level"),
            ratio(F.expr("sum(e_age_geo * population)"), F.sum("population")).alias(
                "e_age_geo"
            ),
            F.count("*").alias("n_areas"),
        ).alias(f"_{level}")

    result = geocoded
    for level, key in {"area": "codgeo", "commune": "c_insee", "dept": "dept"}.items():
        result = join_lookup(
            result, areas.groupBy(key).agg(build_age_stats(level)), key
        )
    finest_stats = F.coalesce(
        "_area", "_commune", "_dept", areas.agg(build_age_stats("country")).scalar()
    )
    return result.withColumn("_nearest", finest_stats).select(
        *geocoded.columns, "_nearest.*"
    )
