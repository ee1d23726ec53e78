"""Jobs that fit and apply a model. Supervised jobs flag the rows held out from training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartier.models import areas, birth_years, social_class
from quartier.models.age import predict_ages
from quartier.models.neighbours import nearest_neighbours
from quartier.models.raking import compute_raking_weights
from quartier.models.regression import is_held_out
from quartier.models.sex import SexModel
from quartier.operators.areas import with_customer_counts
from quartier.plans.inputs import DATA_YEAR, Inputs


def sex_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of being female, training on first names with a declared sex."""
    customers_df = Inputs.in_folder(spark, data_dir).customers.withColumn(
        "held_out", is_held_out()
    )
    predictions_df = SexModel(customers_df.where("NOT held_out")).predict(customers_df)
    return predictions_df.select("id", "held_out", "p_female", "predicted_sex")


def age_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's age from first name and neighbourhood, training on declared ages."""
    inputs = Inputs.in_folder(spark, data_dir)
    return predict_ages(
        inputs.people(), inputs.first_names, inputs.census, DATA_YEAR, is_held_out()
    )


def birth_year_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of customer birth years from first names alone."""
    inputs = Inputs.in_folder(spark, data_dir)
    return birth_years.birth_year_mix(inputs.customers, inputs.first_names)


def census_raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights that calibrate adult customers to the census marginals for age, sex and department."""
    inputs = Inputs.in_folder(spark, data_dir)
    return compute_raking_weights(inputs.people(), inputs.census)


def individual_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's income, occupation, education, tenure and household type from area and age."""
    inputs = Inputs.in_folder(spark, data_dir)
    return social_class.compute_class_scores(
        inputs.people(), *inputs.open("indicators", "coefficients", "classes")
    )


def income_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each area's income from its other indicators to impute suppressed values."""
    return areas.impute_income(Inputs.in_folder(spark, data_dir).indicators)


def similar_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each area's five nearest neighbours in feature space, as candidates for extending a local campaign."""
    return nearest_neighbours(
        areas.build_area_vectors(Inputs.in_folder(spark, data_dir).indicators), "codgeo"
    )


def area_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each area to one of six geo-demographic segments and add its customer count."""
    inputs = Inputs.in_folder(spark, data_dir)
    return with_customer_counts(
        areas.segment_areas(areas.build_area_vectors(inputs.indicators)),
        inputs.located(),
    )


def area_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each area's customer count from its population and profile to identify low-penetration areas."""
    inputs = Inputs.in_folder(spark, data_dir)
    return areas.predict_demand(inputs.located(), inputs.indicators, inputs.census)
