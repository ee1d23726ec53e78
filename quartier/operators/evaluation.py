"""Evaluate the age and sex estimation rules against customer-declared values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartier.functions import person
from quartier.functions.base import or_unknown, ratio

ESTIMATORS = {"area": "e_age_geo", "name": "e_age_prenom", "blend": "e_age"}


def evaluate_age_accuracy(customers: DataFrame) -> DataFrame:
    """Compute error metrics for ``ESTIMATORS`` against plausible declared ages, per confidence label and for 'all'."""
    error_exprs = (
        f"{column} - age_declare AS {name}" for name, column in ESTIMATORS.items()
    )
    errors = customers.where(
        person.plausible_age("age_declare").isNotNull()
    ).selectExpr("indice_conf_age", *error_exprs)
    return (
        errors.unpivot("indice_conf_age", list(ESTIMATORS), "estimator", "error")
        .where("error IS NOT NULL")
        .withColumn(
            "indice_conf_age", F.explode(F.array("indice_conf_age", F.lit("all")))
        )
        .groupBy("estimator", "indice_conf_age")
        .agg(
            F.expr("count(*) AS n_customers"),
            F.expr("avg(error) AS bias"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
            F.expr("count_if(abs(error) <= 5) / count(*) AS share_within_5"),
        )
    )


def evaluate_sex_agreement(customers: DataFrame) -> DataFrame:
    """Count customers by declared, title-based and name-based sex, with shares within each declared sex."""
    counts = customers.groupBy(
        or_unknown(person.declared_sex("sexe")).alias("declared"),
        F.when(person.has_male_title("civilite"), "H").otherwise("F").alias("by_title"),
        or_unknown(person.sex_from_first_name("prenom")).alias("by_name"),
    ).agg(F.count("*").alias("n_customers"))
    declared_total = F.sum("n_customers").over(Window.partitionBy("declared"))
    return counts.withColumn("share_of_declared", ratio("n_customers", declared_total))
