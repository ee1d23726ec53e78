"""Pipeline steps for estimating a customer's sex and age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartier.functions import person, text
from quartier.operators import census, columns, demographics, first_names, reports
from quartier.plans.inputs import DATA_YEAR, Inputs


def _load_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs.in_folder(spark, data_dir).estimates()


def require_columns(
    spark: SparkSession, data_dir: str, sex: str = "sexe", age: str = "age_declare"
) -> DataFrame:
    """Select the customer columns required to estimate with declared values; raise an error naming any missing."""
    required = demographics.AgeSexOptions(
        declared_sex=sex, declared_age=age
    ).needed_columns()
    return columns.require_columns(
        Inputs.in_folder(spark, data_dir).customers, required
    ).select(required)


def key_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's row and client IDs as string keys for the geocode join, and whether they are equal."""
    row_key = demographics.geocode_join_key("id")
    client_key = demographics.geocode_join_key("id_client")
    keys_df = Inputs.in_folder(spark, data_dir).customers.select(
        row_key, client_key, row_key.eqNullSafe(client_key)
    )
    return keys_df.toDF("row_key", "client_key", "same_key")


def join_customer_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer to every geocode whose client key equals the customer's row ID."""
    inputs = Inputs.in_folder(spark, data_dir)
    return demographics.attach_geocodes(
        inputs.customers.select("id"), inputs.geocode_links()
    )


def lookup_area_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the mean age of each customer's matched areas."""
    geocoded_df = join_customer_geo(spark, data_dir)
    return census.with_area_age(
        geocoded_df, Inputs.in_folder(spark, data_dir).census
    ).select("id", "codgeo", "e_age_geo")


def first_name_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first name and its normalized lookup key."""
    return Inputs.in_folder(spark, data_dir).customers.select(
        "id", "prenom", text.fold("prenom").alias("name_key")
    )


def lookup_name_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the estimated age for each customer's first name."""
    inputs = Inputs.in_folder(spark, data_dir)
    return first_names.with_name_age(
        inputs.customers.select("id", "prenom"), inputs.first_names, DATA_YEAR
    )


def blend_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area and first-name age estimates and their average."""
    return _load_estimates(spark, data_dir).select(
        "id", "e_age_geo", "e_age_prenom", "e_age"
    )


def declared_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's age columns, using the declared age instead of an estimate."""
    customers_df = Inputs.in_folder(spark, data_dir).customers
    return demographics.with_declared_age(
        customers_df.select("id", "age_declare"), "age_declare"
    )


def shrink_to_group_mean(
    spark: SparkSession, data_dir: str, group: str = "c_insee"
) -> DataFrame:
    """Return each age before and after shrinking it halfway to its group mean (by commune by default)."""
    shrunk_df = Inputs.in_folder(spark, data_dir).shrunk_estimates(group)
    return shrunk_df.select("id", group, "e_age_raw", "e_age")


def shrink_to_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each age before and after shrinking it halfway to the global mean."""
    return (
        Inputs.in_folder(spark, data_dir)
        .shrunk_estimates()
        .select("id", "e_age_raw", "e_age")
    )


def age_source_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each age and the flag indicating whether it could be estimated."""
    return _load_estimates(spark, data_dir).select("id", "e_age", "e_top_age_ok")


def birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each estimated age and the birth year derived from it."""
    return _load_estimates(spark, data_dir).select("id", "e_age", "e_annee_naissance")


def confidence_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area and first-name age estimates and the resulting confidence label."""
    return _load_estimates(spark, data_dir).select(
        "id", "e_age_geo", "e_age_prenom", "indice_conf_age"
    )


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output columns that are constant when no declared values are used."""
    return _load_estimates(spark, data_dir).select("id", "sexe", "e_p_5ans")


def output_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the estimates to the output schema without writing them."""
    return _load_estimates(spark, data_dir).select(*demographics.AGE_SEX_COLUMNS)


def estimate_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's declared sex, falling back to an estimate from their first name."""
    customers_df = Inputs.in_folder(spark, data_dir).customers
    return customers_df.select(
        "id", "sexe", "prenom", person.estimate_sex("sexe", "prenom").alias("e_sexe")
    )


def sex_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's title and the sex inferred from it for the geocoding report."""
    return reports.with_title_sex(
        Inputs.in_folder(spark, data_dir).customers.select("id", "civilite")
    )


def report_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each birth year and the age derived from it for the age report."""
    return reports.with_report_age(_load_estimates(spark, data_dir)).select(
        "id", "e_annee_naissance", "age"
    )


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report age and its age band."""
    return reports.with_report_age(_load_estimates(spark, data_dir)).select(
        "id", "age", "tranche_age"
    )
