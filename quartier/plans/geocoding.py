"""Jobs that geocode alternative input layouts, measure match quality and repair strict-match failures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.functions.base import or_unknown
from quartier.functions.text import locality_key, town_key
from quartier.operators import geocode_repair
from quartier.operators.geocode import BEST_MATCH_COLUMNS, BestMatch, geocode
from quartier.operators.sketches import stratified_sample
from quartier.plans.inputs import Inputs
from quartier.sources.store import Store
from quartier.toolkit.joins import join_aggregate
from quartier.toolkit.scratch import materialize, scratch_scope

GEOCODES_TABLE = "geocodes"
CHANGES_TABLE = "geocode_changes"
# Snapshot of the lookup tables used to compute the stored geocodes.
LOOKUP_SNAPSHOT_TABLES = ("geocodes_postcodes", "geocodes_neighbourhoods")

_STORED_COLUMNS = ("id", "id_client", *BEST_MATCH_COLUMNS)


def get_best_geocodes(customers: DataFrame, best_match: BestMatch) -> DataFrame:
    return best_match(customers).select(*_STORED_COLUMNS)


def _store_lookup_snapshot(store: Store, best_match: BestMatch) -> None:
    for table_name, lookup_df in zip(
        LOOKUP_SNAPSHOT_TABLES, (best_match.postcodes, best_match.neighbourhoods)
    ):
        store.replace(table_name, lookup_df)


def store_geocodes(store: Store, customers: DataFrame, best_match: BestMatch) -> None:
    """Store one geocode per customer, along with a snapshot of the lookup tables used."""
    store.replace(GEOCODES_TABLE, get_best_geocodes(customers, best_match))
    _store_lookup_snapshot(store, best_match)


@scratch_scope()
def refresh_geocodes(
    store: Store, customers: DataFrame, new_edition: BestMatch
) -> DataFrame:
    """Refresh the stored geocodes with a new version of the lookup tables and return the affected customers.

    Each customer is matched against both versions in one pass, which avoids joining two large tables.
    """
    old_df = BestMatch(*map(store.read, LOOKUP_SNAPSHOT_TABLES))(customers)
    old_df = old_df.withColumnsRenamed(
        {"codgeo": "old_codgeo", "c_qualite_iris": "old_grade"}
    )
    comparison_df = materialize(
        new_edition(old_df).select(*_STORED_COLUMNS, "old_codgeo", "old_grade"),
        "editions",
    )
    changes_df = store.replace(
        CHANGES_TABLE, geocode_repair.geocode_changes(comparison_df)
    )
    store.replace(GEOCODES_TABLE, comparison_df.select(*_STORED_COLUMNS))
    _store_lookup_snapshot(store, new_edition)
    return changes_df


def geocode_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one geocode per customer, with the number of candidate matches."""
    inputs = Inputs.in_folder(spark, data_dir)
    return get_best_geocodes(inputs.customers, inputs.best_match)


def geocode_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the contact file, splitting title and names where ``top_tnp`` flags a combined name field."""
    inputs = Inputs.in_folder(spark, data_dir)
    return geocode(
        inputs.contacts,
        inputs.postcodes,
        inputs.neighbourhoods,
        full_names=F.col("top_tnp") == 1,
    )


def place_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each place name spelling with its normalised join key and the number of spellings sharing that key."""
    inputs = Inputs.in_folder(spark, data_dir)
    sources = (
        (inputs.customers, "ville", town_key),
        (inputs.customers, "lieu_dit", locality_key),
        (inputs.postcodes, "nom_de_la_commune", town_key),
        (inputs.neighbourhoods, "lib_iris", locality_key),
    )
    count_dfs = (
        df.groupBy(col).count().select(F.lit(col), col, key_fn(col), "count")
        for df, col, key_fn in sources
    )
    spellings_df = reduce(DataFrame.union, count_dfs).toDF(
        "source", "raw_value", "place_key", "n_rows"
    )
    spellings_df = materialize(spellings_df, "spellings")
    counts_df = spellings_df.groupBy("source", "place_key").agg(
        F.count("*").alias("n_spellings")
    )
    return join_aggregate(spellings_df, counts_df, ["source", "place_key"]).select(
        *spellings_df.columns, "n_spellings"
    )


def geocode_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer's commune with progressively looser rules and report the first rule that matches."""
    inputs = Inputs.in_folder(spark, data_dir)
    return geocode_repair.with_fallback_commune(
        inputs.located(), inputs.postcodes
    ).select("id", "method", "c_insee")


def town_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match each misspelt town to a commune with the same postcode, within an edit distance of two."""
    inputs = Inputs.in_folder(spark, data_dir)
    return geocode_repair.find_nearest_town_names(inputs.located(), inputs.postcodes)


def iris_from_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing neighbourhoods (IRIS) from fully matched customers on the same street."""
    return geocode_repair.infer_iris_from_street(
        Inputs.in_folder(spark, data_dir).located()
    )


def geocode_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's geocode and match method after fallback rules, fuzzy matching and street inference."""
    inputs = Inputs.in_folder(spark, data_dir)
    return geocode_repair.repair_geocodes(
        inputs.located(), inputs.postcodes, inputs.best_match
    )


def match_rate_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count full, commune-only, failed and ambiguous matches per postal department."""
    return geocode_repair.compute_match_rates(
        Inputs.in_folder(spark, data_dir).located()
    )


def unmatched_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched postcode and town pairs with the failure reason, ranked by number of affected customers."""
    inputs = Inputs.in_folder(spark, data_dir)
    return geocode_repair.find_unmatched_towns(inputs.located(), inputs.postcodes)


def geocode_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Draw a deterministic, weighted customer sample for manual review, stratified by department and match grade."""
    located_df = Inputs.in_folder(spark, data_dir).located()
    df = materialize(
        located_df.select(
            "id", or_unknown("dept").alias("dept"), "c_qualite_iris", "codgeo"
        ),
        "strata",
    )
    return stratified_sample(df, ["dept", "c_qualite_iris"], size).select(
        *df.columns, "stratum_size", "weight"
    )
