"""Sales territories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.operators.aggregates import value_counts
from quartier.operators.geocode import with_commune_key
from quartier.toolkit.components import connected_components
from quartier.toolkit.joins import join_lookup


def build_postal_zones(postcodes: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per commune with its postal zone.

    Zones are the connected components of the commune-postcode graph: the smallest areas that split neither a
    postcode nor a commune.
    """
    pairs = (
        with_commune_key(postcodes)
        .selectExpr("id", "c_insee", "code_postal AS cp")
        .dropna()
    )
    # Use the minimum row id of each commune or postcode as its node id.
    communes = pairs.groupBy("c_insee").agg(F.min("id").alias("node"))
    postcode_nodes = pairs.groupBy("cp").agg(F.min("id").alias("node"))
    edges = join_lookup(
        join_lookup(pairs, communes.toDF("c_insee", "a"), "c_insee"),
        postcode_nodes.toDF("cp", "b"),
        "cp",
    )
    components = connected_components(edges)

    communes = join_lookup(communes, components, "node")
    zones = communes.groupBy("component").agg(
        F.min("c_insee").alias("zone_id"), F.count("*").alias("n_communes")
    )
    zone_counts = (
        join_lookup(postcode_nodes, components, "node")
        .join(value_counts(customers, "cp"), "cp", "left")
        .groupBy("component")
        .agg(
            F.count("*").alias("n_postcodes"),
            F.expr("coalesce(sum(counts), 0) AS n_customers"),
        )
    )
    return communes.join(zones.join(zone_counts, "component"), "component").select(
        "c_insee", "zone_id", "n_communes", "n_postcodes", "n_customers"
    )
