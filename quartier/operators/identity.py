"""Entity resolution: identify the records that belong to the same client, person or household."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartier.functions.contact import (
    PLACEHOLDER_ROW_THRESHOLD,
    client_key,
    mail_key,
    phone_key,
)
from quartier.functions.text import bare_key, place_key
from quartier.operators.columns import with_column_evaluated_once
from quartier.toolkit.components import connected_components_with_size
from quartier.toolkit.joins import join_aggregate

CONTACT_COLUMNS = ("civilite", "prenom", "nom", "email", "tel")
ADDRESS_COLUMNS = ("adresse", "cp", "ville", "codgeo", "c_qualite_iris")


def build_golden_records(geocoded: DataFrame) -> DataFrame:
    """Return one row per client key, with the latest non-blank contact fields and the best-matched address."""
    latest = (
        F.expr(f"max_by({name}, if(trim({name}) != '', id, NULL)) AS {name}")
        for name in CONTACT_COLUMNS
    )
    address = F.expr(
        f"max_by(struct({', '.join(ADDRESS_COLUMNS)}), struct(-c_qualite_iris, id)) AS address"
    )
    return (
        geocoded.withColumn("client_key", client_key("id_client"))
        .where("client_key IS NOT NULL")
        .groupBy("client_key")
        .agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("n_rows"),
            *latest,
            address,
        )
        .select("client_key", "first_id", "n_rows", *CONTACT_COLUMNS, "address.*")
    )


def build_households(geocoded: DataFrame) -> DataFrame:
    """Return one row per commune, street address and surname, with counts of records and distinct first names."""
    keys = F.struct(
        *(bare_key(name).alias(name) for name in ("adresse", "nom", "prenom"))
    )
    return (
        with_column_evaluated_once(geocoded.where("c_insee IS NOT NULL"), "keys", keys)
        .select("id", "c_insee", "codgeo", "keys.*")
        .where("adresse != '' AND nom != ''")
        .groupBy("c_insee", "adresse", "nom")
        .agg(
            F.min("id").alias("household_id"),
            F.min_by("codgeo", "id").alias("codgeo"),
            F.count("*").alias("n_rows"),
            F.expr("count(DISTINCT nullif(prenom, '')) AS n_persons"),
        )
        .select("household_id", "c_insee", "codgeo", "n_rows", "n_persons")
    )


def _explode_match_keys(df: DataFrame, keys: list[Column]) -> DataFrame:
    """Return one row per ``id`` and match key, with the key's index in ``keys`` as ``kind``."""
    return df.withColumn("keys", F.array(*keys)).select(
        "id", F.posexplode("keys").alias("kind", "key")
    )


def build_identity_clusters(
    customers: DataFrame, max_rows_per_key: int = PLACEHOLDER_ROW_THRESHOLD
) -> DataFrame:
    """Cluster records that are transitively linked by a shared client key, email or phone number.

    Return each ``id`` with the minimum id and the size of its cluster.
    """
    keys = _explode_match_keys(
        customers, [client_key("id_client"), mail_key("email"), phone_key("tel")]
    )
    key_window = Window.partitionBy("kind", "key")
    # One row over the threshold is enough to detect a placeholder value. Spark applies that limit in each task
    # before the shuffle, so a placeholder shared by millions of rows does not cause skew.
    edges = (
        keys.where("key IS NOT NULL")
        .withColumn("place", F.row_number().over(key_window.orderBy("id")))
        .where(F.col("place") <= max_rows_per_key + 1)
        .select(
            F.col("id").alias("a"),
            F.min("id").over(key_window).alias("b"),
            F.count("*").over(key_window).alias("n"),
        )
        .where(f"a != b AND n <= {max_rows_per_key}")
    )
    return (
        customers.select("id")
        .join(
            connected_components_with_size(edges).withColumnRenamed("node", "id"),
            "id",
            "left",
        )
        .selectExpr(
            "id",
            "coalesce(lowest, id) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )


def match_contacts_to_customers(
    contacts: DataFrame,
    customers: DataFrame,
    max_rows_per_key: int = PLACEHOLDER_ROW_THRESHOLD,
) -> DataFrame:
    """Match each contact to the lowest customer id by email, falling back to phone, then name and postcode."""
    has_name_and_postcode = F.expr("cp IS NOT NULL AND prenom != '' AND nom != ''")
    name_key = F.when(
        has_name_and_postcode,
        F.to_json(
            F.array(F.col("cp").cast("string"), place_key("prenom"), place_key("nom"))
        ),
    )
    keys = {"email": mail_key("email"), "tel": phone_key("tel"), "name": name_key}
    customers_by_key = (
        _explode_match_keys(customers, list(keys.values()))
        .where("key IS NOT NULL")
        .groupBy("kind", "key")
        .agg(F.min("id").alias("customer_id"), F.count("*").alias("n"))
        .where(f"kind = {list(keys).index('name')} OR n <= {max_rows_per_key}")
    )
    matches = (
        join_aggregate(
            _explode_match_keys(contacts, list(keys.values())),
            customers_by_key,
            ["kind", "key"],
            "inner",
        )
        .groupBy("id")
        .agg(F.expr("min(struct(kind, customer_id, n)) AS best"))
    )
    return contacts.join(matches, "id", "left").select(
        "id",
        F.coalesce(F.get(F.lit(list(keys)), "best.kind"), F.lit("none")).alias(
            "matched_on"
        ),
        "best.customer_id",
        F.coalesce("best.n", F.lit(0)).alias("n_candidates"),
    )
