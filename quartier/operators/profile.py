"""The single customer view and the customer base aggregates built on it.

Each step that builds the view keeps one row per customer and joins only to lookup tables, so the view also
supports streaming input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartier.functions import person
from quartier.functions.base import or_unknown, ratio
from quartier.operators.areas import with_indicators
from quartier.operators.demographics import with_estimated_age
from quartier.toolkit.joins import first_per_key, join_lookup, repartition_by_keys
from quartier.toolkit.scratch import materialize
from quartier.toolkit.sizing import limit_task_size

VIEW_INDICATORS = ("rev", "propr", "et_niv2", "tx_fammono")
VIEW_COLUMNS = (
    "id",
    "id_client",
    "c_insee",
    "dept",
    "region",
    "region_9",
    "codgeo",
    "c_qualite_iris",
    "e_age_geo",
    "e_age_prenom",
    "e_age",
    "indice_conf_age",
    "age",
    "sex",
    *VIEW_INDICATORS,
)

# Probabilities of having at least one child, at least two, and a child aged under 5, 5-10, 10-15 and 15-20.
CHILD_PROBABILITY_COLUMNS = ("p_1enf", "p_2enf", "p_m5", "p_5_10", "p_10_15", "p_15_20")

# Geographic rollup levels below the national total, each mapped to its code column.
GEO_LEVELS = {
    "commune": "c_insee",
    "dept": "dept",
    "region": "region",
    "zone": "region_9",
}


def with_best_age_and_sex(
    geocoded: DataFrame, census: DataFrame, first_names: DataFrame, current_year: int
) -> DataFrame:
    """Add the age estimates, plus ``age`` and ``sex``: the declared values if valid, otherwise the estimates."""
    return with_estimated_age(geocoded, census, first_names, current_year).withColumns(
        {
            "indice_conf_age": person.confidence(
                "e_top_age_ok", "e_age_geo", "e_age_prenom"
            ),
            "age": F.coalesce(
                person.plausible_age("age_declare"), person.round_age("e_age")
            ),
            "sex": F.coalesce(
                person.declared_sex("sexe"), person.sex_from_first_name("prenom")
            ),
        }
    )


def with_region(geocoded: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``region`` and ``region_9`` (the zone), looked up by ``dept``."""
    return join_lookup(
        geocoded, first_per_key(regions, "dept", ("region", "region_9")), "dept"
    )


def build_customer_view(
    customers: DataFrame, indicators: DataFrame, regions: DataFrame
) -> DataFrame:
    """Join regions and indicators to the output of ``with_best_age_and_sex`` and select ``VIEW_COLUMNS``."""
    return with_indicators(
        with_region(customers, regions), indicators, VIEW_INDICATORS
    ).select(*VIEW_COLUMNS)


def with_child_probabilities(
    customers: DataFrame, probabilities: DataFrame
) -> DataFrame:
    """Add the join key ``sexe_age`` (e.g. 'F34') and look up its ``CHILD_PROBABILITY_COLUMNS``."""
    sex_code = F.expr("CASE sex WHEN 'F' THEN 'F' WHEN 'H' THEN 'M' END")
    keyed = customers.withColumn(
        "sexe_age", F.concat(sex_code, F.col("age").cast("string"))
    )
    return join_lookup(
        keyed,
        first_per_key(probabilities, "sexe_age", CHILD_PROBABILITY_COLUMNS),
        "sexe_age",
    )


def _explode_geo_levels() -> Column:
    levels = {level: or_unknown(column) for level, column in GEO_LEVELS.items()} | {
        "total": F.lit("all")
    }
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(level).alias("geo_level"), code.alias("code"))
                for level, code in levels.items()
            )
        )
    )


def _count_clients_by_level(df: DataFrame) -> DataFrame:
    """Return the exact distinct client count, ``n_clients``, per geographic level and code.

    Task size is limited because each task holds its clients in memory once per level.
    """
    with limit_task_size(df.sparkSession, df.count() * (len(GEO_LEVELS) + 1)):
        locations = (
            df.where("id_client IS NOT NULL")
            .select("id_client", *GEO_LEVELS.values())
            .distinct()
        )
        clients = (
            repartition_by_keys(locations, "id_client")
            .select("id_client", _explode_geo_levels())
            .distinct()
        )
        return materialize(
            clients.groupBy("geo_level", "code").agg(F.count("*").alias("n_clients")),
            "clients",
        )


def build_geo_rollup(view: DataFrame) -> DataFrame:
    """Aggregate customers, distinct clients, sex, age and income at each of ``GEO_LEVELS`` and in total.

    Income is an area-level value, so its histogram is small and gives exact medians. Clients are repartitioned
    once, before being exploded across the levels.
    """
    geo_columns = list(GEO_LEVELS.values())
    df = materialize(
        view.select(*geo_columns, "id_client", "sex", "age", "rev"), "view"
    )
    histogram = df.groupBy(*geo_columns, F.col("rev").cast("double").alias("rev")).agg(
        F.count("*").alias("n"),
        F.count("sex").alias("n_sexes"),
        F.count_if(F.col("sex") == "F").alias("n_women"),
        F.count("age").alias("n_ages"),
        F.sum("age").alias("years"),
    )
    metrics = (
        histogram.select("*", _explode_geo_levels())
        .groupBy("geo_level", "code")
        .agg(
            F.sum("n").alias("n_customers"),
            ratio(F.sum("n_women"), F.sum("n_sexes")).alias("share_female"),
            ratio(F.sum("years"), F.sum("n_ages")).alias("mean_age"),
            F.expr("sum(rev * n) / sum(n) FILTER (WHERE rev IS NOT NULL) AS mean_rev"),
            F.percentile("rev", 0.5, F.col("n")).alias("median_rev"),
        )
    )
    return (
        metrics.join(_count_clients_by_level(df), ["geo_level", "code"], "left")
        .fillna(0, "n_clients")
        .select(
            "geo_level",
            "code",
            "n_customers",
            "n_clients",
            "share_female",
            "mean_age",
            "mean_rev",
            "median_rev",
        )
    )


def build_age_pyramid(customers: DataFrame) -> DataFrame:
    """Count women, men and customers of unknown sex per ``region`` and age band, filling empty bands with 0."""
    sex_filters = {"femme": "sex = 'F'", "homme": "sex = 'H'", "inconnu": "sex IS NULL"}
    counts = (
        F.expr(f"sum(if(band = tranche_age AND {condition}, count, 0)) AS {name}")
        for name, condition in sex_filters.items()
    )
    band_total = F.expr(" + ".join(sex_filters))
    return (
        customers.where("region IS NOT NULL")
        .groupBy("region", or_unknown(person.age_band("age")).alias("band"), "sex")
        .count()
        .withColumn("tranche_age", F.explode(F.lit([*person.AGE_BANDS, "unknown"])))
        .groupBy("region", "tranche_age")
        .agg(*counts)
        .withColumn(
            "share_of_region",
            ratio(band_total, F.sum(band_total).over(Window.partitionBy("region"))),
        )
    )


def compute_percentiles_by_region(
    view: DataFrame,
    measures: Sequence[str] = ("rev", "age"),
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Compute approximate percentiles of ``measures`` per region and for 'all', with a rank error of at most 0.1%."""
    numeric_df = view.select(
        or_unknown("region").alias("region"),
        *(F.col(name).cast("double") for name in measures),
    )
    unpivoted = numeric_df.unpivot("region", list(measures), "measure", "value").where(
        "value IS NOT NULL"
    )
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], 1000
    )
    return (
        unpivoted.withColumn(
            "region", F.explode(F.array_distinct(F.array("region", F.lit("all"))))
        )
        .groupBy("region", "measure")
        .agg(
            F.count("*").alias("n_values"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select(
            "region",
            "measure",
            "n_values",
            F.explode("estimates").alias("pct", "value"),
        )
        .select("region", "measure", "pct", "n_values", "value")
    )
