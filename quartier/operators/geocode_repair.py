"""Measure strict matching failures and repair the affected geocodes.

Throughout this module, ``geocoded`` is a customer DataFrame processed by ``BestMatch``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartier.functions import geo
from quartier.functions.base import or_unknown, ratio
from quartier.functions.text import (
    NO_TOWN,
    locality_key,
    loose_key,
    place_key,
    town_key,
)
from quartier.operators.geocode import BestMatch, with_commune_key
from quartier.toolkit.joins import join_aggregate, join_lookup
from quartier.toolkit.ordering import with_running_counts
from quartier.toolkit.scratch import materialize

# Maps each output count column to its match grade.
GRADE_COUNTS = {
    "n_iris": geo.GRADE_IRIS,
    "n_commune_only": geo.GRADE_COMMUNE,
    "n_unmatched": geo.GRADE_UNMATCHED,
}


def count_grades() -> list[Column]:
    """Return the aggregate expressions for ``GRADE_COUNTS``."""
    return [
        F.expr(f"count_if(c_qualite_iris = {grade}) AS {name}")
        for name, grade in GRADE_COUNTS.items()
    ]


def compute_match_rates(geocoded: DataFrame) -> DataFrame:
    """Compute match grade counts, the ambiguous match count and the commune match rate per postal department."""
    return (
        geocoded.groupBy(or_unknown(geo.postal_dept("cp")).alias("cp_dept"))
        .agg(
            F.count("*").alias("n_customers"),
            *count_grades(),
            F.expr("count_if(n_candidates > 1) AS n_ambiguous"),
        )
        .withColumn("match_rate", F.expr("(n_iris + n_commune_only) / n_customers"))
    )


def _count_unmatched_pairs(geocoded: DataFrame) -> DataFrame:
    unmatched = geocoded.where("c_insee IS NULL")
    return unmatched.groupBy("cp", town_key("ville").alias("town_key")).agg(
        F.count("*").alias("n_customers")
    )


def find_unmatched_towns(geocoded: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Rank unmatched (postcode, town) pairs by descending customer count, with the reason and cumulative share."""
    communes = with_commune_key(postcodes)
    known_postcodes = communes.selectExpr(
        "code_postal AS cp", "true AS known_postcode"
    ).distinct()
    known_towns = communes.selectExpr(
        "commune_key AS town_key", "true AS known_town"
    ).distinct()
    reason = (
        F.when(F.isnull("cp"), "no_postcode")
        .when(F.col("town_key").isin(NO_TOWN, ""), "no_town")
        .when(F.isnull("known_postcode"), "unknown_postcode")
        .when(F.isnull("known_town"), "unknown_town")
        .otherwise("mismatch")
    )
    pairs = join_lookup(
        join_lookup(_count_unmatched_pairs(geocoded), known_postcodes, "cp"),
        known_towns,
        "town_key",
    )
    ranked = with_running_counts(
        pairs.select("cp", "town_key", reason.alias("reason"), "n_customers"),
        [F.desc("n_customers"), F.asc_nulls_last("cp"), "town_key"],
        {"pos": F.lit(1), "reached": F.col("n_customers")},
    )
    return ranked.selectExpr(
        "pos",
        "cp",
        "town_key",
        "reason",
        "n_customers",
        "reached / final_reached AS cum_share",
    )


def find_nearest_town_names(
    geocoded: DataFrame, postcodes: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each unmatched town to the closest commune name in its postcode by Levenshtein distance.

    Only distinct spellings are compared, each against the few communes that share its postcode.
    """
    unmatched_towns = _count_unmatched_pairs(
        geocoded.where("cp IS NOT NULL AND ville IS NOT NULL")
    )
    communes = (
        with_commune_key(postcodes)
        .where("nom_de_la_commune IS NOT NULL AND c_insee IS NOT NULL")
        .groupBy(F.col("code_postal").alias("cp"), "commune_key")
        .agg(F.expr("min(struct(id, nom_de_la_commune, c_insee)) AS commune"))
    )
    return (
        join_lookup(unmatched_towns, communes, "cp", "inner")
        .withColumn("distance", F.levenshtein("town_key", "commune_key"))
        .where(F.col("distance") <= max_distance)
        .groupBy("cp", "town_key", "n_customers")
        .agg(F.expr("min(struct(distance, commune.*)) AS best"))
        .select(
            "cp",
            "town_key",
            "best.nom_de_la_commune",
            "best.c_insee",
            "best.distance",
            "n_customers",
        )
    )


def with_fallback_commune(geocoded: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Fill ``c_insee`` using progressively looser fallbacks, recording the first rule that matches in ``method``.

    The order is: strict match, postcode and loose town key, town only, then postcode only. The last two apply
    only if they identify a single commune.
    """
    communes = with_commune_key(postcodes).where("c_insee IS NOT NULL")
    communes = communes.select(
        "id",
        "c_insee",
        F.col("code_postal").alias("cp"),
        loose_key("nom_de_la_commune").alias("_loose"),
    )

    def build_unambiguous_lookup(key: str, alias: str) -> DataFrame:
        return communes.groupBy(key).agg(
            F.expr(f"if(min(c_insee) = max(c_insee), min(c_insee), NULL) AS {alias}")
        )

    loose_lookup = communes.groupBy("cp", "_loose").agg(
        F.min_by("c_insee", "id").alias("_by_both")
    )
    df = geocoded.withColumn("_loose", F.when(F.isnull("c_insee"), loose_key("ville")))
    df = join_lookup(df, loose_lookup, ["cp", "_loose"])
    df = join_lookup(df, build_unambiguous_lookup("_loose", "_by_town"), "_loose")
    df = join_lookup(df, build_unambiguous_lookup("cp", "_by_postcode"), "cp")

    method_columns = {
        "strict": "c_insee",
        "loose": "_by_both",
        "town_only": "_by_town",
        "postcode_only": "_by_postcode",
    }
    method = F.coalesce(
        *(F.when(F.isnotnull(column), name) for name, column in method_columns.items()),
        F.lit("none"),
    )
    resolved = df.withColumns(
        {"method": method, "c_insee": F.coalesce(*method_columns.values())}
    )
    return resolved.select(*geocoded.columns, "method")


def infer_iris_from_street(geocoded: DataFrame) -> DataFrame:
    """Impute the neighbourhood of commune-only matches using the most frequent one on their street.

    Only fully matched customers are counted; ties go to the lowest code.
    """
    street_keys = ["c_insee", "street_type", "street_name"]
    residents = geocoded.where("c_insee IS NOT NULL AND lib_voie != ''").select(
        "id",
        "c_insee",
        locality_key("type_voie_long").alias("street_type"),
        locality_key("lib_voie").alias("street_name"),
        F.when(F.col("c_qualite_iris") == geo.GRADE_IRIS, F.col("c_iris")).alias(
            "vote"
        ),
    )
    residents = materialize(residents, "streets")
    iris_counts = (
        residents.where("vote IS NOT NULL").groupBy(*street_keys, "vote").count()
    )
    most_frequent_iris = iris_counts.groupBy(street_keys).agg(
        F.expr("min_by(vote, struct(-count, vote)) AS c_iris"),
        F.expr("max(count) AS n_votes"),
        ratio(F.max("count"), F.sum("count")).alias("vote_share"),
    )
    return join_aggregate(
        residents.where("vote IS NULL"), most_frequent_iris, street_keys, "inner"
    ).select(
        "id",
        "c_insee",
        "c_iris",
        geo.area_code("c_insee", "c_iris").alias("codgeo"),
        "n_votes",
        "vote_share",
    )


def repair_geocodes(
    geocoded: DataFrame, postcodes: DataFrame, best_match: BestMatch
) -> DataFrame:
    """Apply all repairs and return each customer's geocode with the ``commune_method`` and ``iris_method`` used.

    The commune is resolved by ``with_fallback_commune``, falling back to the closest town name. The locality is
    then looked up in that commune, and any neighbourhood still missing is inferred from the street.
    """
    street_columns = ("type_voie_long", "lib_voie")
    df = with_fallback_commune(
        geocoded.select("id", "cp", "ville", "lieu_dit", *street_columns, "c_insee"),
        postcodes,
    )
    df = materialize(df, "communes")
    fuzzy_matches = find_nearest_town_names(df, postcodes).selectExpr(
        "cp", "town_key", "c_insee AS nearest"
    )
    df = join_aggregate(
        df.withColumn("town_key", place_key("ville")), fuzzy_matches, ["cp", "town_key"]
    )
    with_communes = df.selectExpr(
        "id",
        "lieu_dit",
        *street_columns,
        "coalesce(c_insee, nearest) AS c_insee",
        "if(c_insee IS NULL AND nearest IS NOT NULL, 'nearest_name', method) AS commune_method",
    )
    locality_matches = materialize(
        best_match.within_commune(with_communes), "localities"
    )
    street_matches = infer_iris_from_street(locality_matches).selectExpr(
        "id", "c_iris AS voted"
    )
    iris_method = (
        F.when(F.col("c_qualite_iris") == geo.GRADE_IRIS, "locality")
        .when(F.isnotnull("voted"), "street")
        .otherwise("none")
    )
    return locality_matches.join(street_matches, "id", "left").select(
        "id",
        "c_insee",
        "commune_method",
        geo.area_code("c_insee", F.coalesce("voted", "c_iris")).alias("codgeo"),
        iris_method.alias("iris_method"),
    )


def geocode_changes(geocoded: DataFrame) -> DataFrame:
    """Return customers whose area or grade differs from ``old_codgeo`` or ``old_grade``, and classify each change."""
    outcome = "CASE WHEN new_grade < old_grade THEN 'gained' WHEN new_grade > old_grade THEN 'lost' ELSE 'recoded' END"
    return (
        geocoded.withColumnsRenamed(
            {"codgeo": "new_codgeo", "c_qualite_iris": "new_grade"}
        )
        .where("old_codgeo != new_codgeo OR old_grade != new_grade")
        .selectExpr(
            "id",
            "old_codgeo",
            "new_codgeo",
            "old_grade",
            "new_grade",
            f"{outcome} AS outcome",
        )
    )
