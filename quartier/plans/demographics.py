"""Jobs that build the age lookups, compute variants of the age and sex estimates, and evaluate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.functions import person
from quartier.operators import census, evaluation, first_names
from quartier.operators.demographics import AgeSexOptions, with_age_and_sex
from quartier.operators.reports import with_report_age
from quartier.plans.inputs import DATA_YEAR, Inputs


def area_mean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population and mean age of each area from its nine census age bands."""
    area_ages_df = census.compute_area_ages(Inputs.in_folder(spark, data_dir).census)
    return area_ages_df.withColumn("population", F.col("population").cast("double"))


def name_mean_age(
    spark: SparkSession, data_dir: str, current_year: int = DATA_YEAR
) -> DataFrame:
    """Estimate an age for each first name from the years with any births, unweighted by birth count."""
    return first_names.compute_name_ages(
        Inputs.in_folder(spark, data_dir).first_names, current_year
    )


def age_sex_declared(
    spark: SparkSession, data_dir: str, sex: str = "sexe", age: str = "age_declare"
) -> DataFrame:
    """Enrich customers using their declared age and sex, without the census or first-name lookups."""
    inputs = Inputs.in_folder(spark, data_dir)
    options = AgeSexOptions(declared_sex=sex, declared_age=age, current_year=DATA_YEAR)
    return with_age_and_sex(
        inputs.customers, inputs.geocode_links(), None, None, options
    ).select(
        "id",
        "codgeo",
        "sexe",
        "e_sexe",
        "e_age",
        "e_age_geo",
        "e_age_prenom",
        "e_top_age_ok",
        "e_annee_naissance",
        "indice_conf_age",
        "e_p_5ans",
    )


def age_shrink_by_town(
    spark: SparkSession, data_dir: str, group: str = "ville"
) -> DataFrame:
    """Shrink estimated ages halfway toward their group mean, grouping by town by default."""
    shrunk_df = Inputs.in_folder(spark, data_dir).shrunk_estimates(group)
    return shrunk_df.select(
        "id",
        "ville",
        "e_age_raw",
        "e_age",
        "e_annee_naissance",
        "e_top_age_ok",
        "indice_conf_age",
    )


def age_shrink_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink estimated ages halfway toward the global mean, without inferring sex."""
    shrunk_df = Inputs.in_folder(spark, data_dir).shrunk_estimates(guess_sex=False)
    return shrunk_df.select(
        "id", "e_age_raw", "e_age", "e_annee_naissance", "e_top_age_ok", "e_sexe"
    )


def confidence_graded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each estimate's five-level confidence label alongside its standard label."""
    return (
        Inputs.in_folder(spark, data_dir)
        .estimates()
        .select(
            "id",
            person.count_sources("e_age_geo", "e_age_prenom").alias("n_sources"),
            person.graded_confidence("e_age_geo", "e_age_prenom").alias("conf_graded"),
            "indice_conf_age",
        )
    )


def mean_age_by_declared_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean report age by declared sex, over all rows and over rows with an estimated age."""
    estimates_df = with_report_age(
        Inputs.in_folder(spark, data_dir).estimates(declared_sex="sexe")
    )
    return (
        estimates_df.where("sexe IS NOT NULL")
        .groupBy("sexe")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("age").alias("age_moyen"),
            F.expr(
                f"avg(age) FILTER (WHERE e_top_age_ok = {person.AGE_ESTIMATED}) AS age_moyen_connu"
            ),
        )
    )


def name_age_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's age from first-name birth counts, with the probability of being within five years."""
    inputs = Inputs.in_folder(spark, data_dir)
    name_ages_df = first_names.compute_weighted_name_ages(inputs.first_names, DATA_YEAR)
    customer_ages_df = first_names.join_on_normalized_name(
        inputs.customers, name_ages_df
    )
    return customer_ages_df.select("id", "mean_age", "median_age", "p_5ans")


def area_age_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer an area age, falling back from neighbourhood to commune, department and country."""
    inputs = Inputs.in_folder(spark, data_dir)
    customer_ages_df = census.with_fallback_area_age(inputs.located(), inputs.census)
    return customer_ages_df.select("id", "geo_level", "e_age_geo", "n_areas")


def age_band_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most likely adult age band given their first name and neighbourhood."""
    inputs = Inputs.in_folder(spark, data_dir)
    geocoded_df = inputs.located().select("id", "prenom", "codgeo")
    scored_df = first_names.with_band_probabilities(
        geocoded_df, inputs.first_names, inputs.census, DATA_YEAR
    )
    return first_names.select_most_likely_band(scored_df).select(
        "id", "band", "probability"
    )


def age_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the area, name and blended age estimates against declared ages, per confidence label."""
    return evaluation.evaluate_age_accuracy(Inputs.in_folder(spark, data_dir).people())


def sex_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the title-based and first-name-based sex inferences match the declared sex."""
    return evaluation.evaluate_sex_agreement(
        Inputs.in_folder(spark, data_dir).customers
    )
