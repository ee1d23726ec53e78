"""Entity resolution jobs that find records belonging to the same client, person or household."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.models.linkage import LinkageModel
from quartier.operators import identity
from quartier.operators.geocode import split_full_name
from quartier.operators.near_duplicates import (
    near_duplicate_groups,
    find_near_duplicates,
)
from quartier.plans.inputs import Inputs


def _split_contact_names(inputs: Inputs) -> DataFrame:
    return split_full_name(inputs.contacts, where=F.col("top_tnp") == 1)


def customer_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per client, with the latest contact details and the best-matched address."""
    return identity.build_golden_records(Inputs.in_folder(spark, data_dir).located())


def household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into households by commune, street address and surname, to deduplicate mailings."""
    return identity.build_households(Inputs.in_folder(spark, data_dir).located())


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records that are transitively linked by a shared client key, email address or phone number."""
    return identity.build_identity_clusters(Inputs.in_folder(spark, data_dir).customers)


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record pairs within a postcode whose names and addresses are at least 80% similar."""
    return find_near_duplicates(Inputs.in_folder(spark, data_dir).customers)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates into connected components, returning one row per record rather than per pair."""
    return near_duplicate_groups(Inputs.in_folder(spark, data_dir).customers)


def contact_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match contacts to existing customers by email address, phone number, or name and postcode."""
    inputs = Inputs.in_folder(spark, data_dir)
    return identity.match_contacts_to_customers(
        _split_contact_names(inputs), inputs.customers
    )


def record_linkage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each contact to the most likely customer, using agreement weights from an unsupervised model."""
    inputs = Inputs.in_folder(spark, data_dir)
    return LinkageModel(_split_contact_names(inputs), inputs.customers).best_matches()


def record_linkage_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linkage model's learned agreement and disagreement weights for each field."""
    inputs = Inputs.in_folder(spark, data_dir)
    return LinkageModel(_split_contact_names(inputs), inputs.customers).field_weights()
