"""Pipeline steps for matching an address to its geographic area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.functions import geo, text
from quartier.operators import areas, geocode
from quartier.operators.profile import VIEW_INDICATORS
from quartier.plans.inputs import Inputs


def _match_customers(inputs: Inputs) -> DataFrame:
    return geocode.with_all_matches(
        inputs.customers, inputs.postcodes, inputs.neighbourhoods
    )


def select_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the customer columns mapped to the thirteen input roles, in role order."""
    return geocode.select_roles(
        Inputs.in_folder(spark, data_dir).customers, geocode.Roles.same_named()
    )


def split_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's full name and the title, first name and surname parsed from it."""
    contacts_df = Inputs.in_folder(spark, data_dir).contacts.withColumn(
        "full_name", F.col("nom")
    )
    parsed_df = geocode.split_full_name(contacts_df, where=F.col("top_tnp") == 1)
    return parsed_df.select("id", "full_name", "gender", "prenom", "nom")


def place_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's town and locality with their normalized join keys."""
    return Inputs.in_folder(spark, data_dir).customers.select(
        "id",
        "ville",
        text.town_key("ville").alias("town_key"),
        "lieu_dit",
        text.locality_key("lieu_dit").alias("locality_key"),
    )


def pad_commune_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad the commune codes in the postcode table to restore dropped leading zeros."""
    communes_df = geocode.with_commune_key(Inputs.in_folder(spark, data_dir).postcodes)
    return communes_df.select("id", "code_commune_insee", "c_insee")


def join_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer to every commune that matches on postcode and town."""
    inputs = Inputs.in_folder(spark, data_dir)
    return geocode.join_commune(
        inputs.customers.select("id", "cp", "ville"), inputs.postcodes
    )


def join_iris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer to every IRIS neighbourhood that matches on commune and locality."""
    inputs = Inputs.in_folder(spark, data_dir)
    commune_matches_df = geocode.join_commune(
        inputs.customers, inputs.postcodes
    ).select("id", "c_insee", "lieu_dit")
    return geocode.join_iris(commune_matches_df, inputs.neighbourhoods)


def iris_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IRIS code in the neighbourhood table and the suffix used to build an area code."""
    neighbourhoods_df = Inputs.in_folder(spark, data_dir).neighbourhoods
    return neighbourhoods_df.select(
        "id", "code_iris", geo.iris_suffix("code_iris").alias("c_iris")
    )


def geocode_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address with the quality code of each of its matches."""
    return _match_customers(Inputs.in_folder(spark, data_dir)).select(
        "id", "cp", "ville", "lieu_dit", "c_qualite_iris"
    )


def build_codgeo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's area code and its components: the commune code and the IRIS suffix."""
    return _match_customers(Inputs.in_folder(spark, data_dir)).select(
        "id", "c_insee", "c_iris", "codgeo"
    )


def join_area_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer to every matching row of the indicator table and select the main indicators."""
    inputs = Inputs.in_folder(spark, data_dir)
    enriched_df = areas.attach_area_profile(_match_customers(inputs), inputs.indicators)
    return enriched_df.select("id", "codgeo", "area_id", *VIEW_INDICATORS)
