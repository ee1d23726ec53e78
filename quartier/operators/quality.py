"""Data quality checks and profiling for a customer file before enrichment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartier.functions import person
from quartier.functions.base import quoted
from quartier.functions.text import is_blank
from quartier.operators.columns import require_columns
from quartier.toolkit.joins import join_aggregate, join_lookup

CHECKED_COLUMNS = ("id", "prenom", "ville", "id_client", "cp", "age_declare", "sexe")

# Values must fit in a downstream VARCHAR(255) column.
MAX_TEXT_LENGTH = 255


def _explode_violations(rules: dict[str, Column]) -> Column:
    """Explode to one row per rule, holding the rule name if it is violated and null otherwise."""
    return F.explode(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    ).alias("rule")


def _find_row_violations(customers: DataFrame, postcodes: DataFrame) -> DataFrame:
    known_postcodes = postcodes.selectExpr(
        "code_postal AS cp", "true AS _known_postcode"
    ).distinct()
    string_columns = [
        quoted(name) for name, dtype in customers.dtypes if dtype == "string"
    ]
    rules = {
        "no_first_name": is_blank("prenom"),
        "no_town": is_blank("ville"),
        "no_client_key": is_blank("id_client"),
        "unknown_postcode": F.isnull("_known_postcode"),
        "bad_age": ~F.col("age_declare").between(person.MIN_AGE, person.MAX_AGE),
        "bad_sex": ~F.col("sexe").isin("H", "F"),
        "too_long": F.expr(
            " OR ".join(
                f"length({name}) > {MAX_TEXT_LENGTH}" for name in string_columns
            )
        ),
    }
    return (
        join_lookup(customers, known_postcodes, "cp")
        .select("id", _explode_violations(rules))
        .where("rule IS NOT NULL")
    )


def _find_duplicates(keyed: DataFrame, rule: str) -> DataFrame:
    """Flag every row except the one with the lowest ``id`` per ``key`` as a violation of ``rule``.

    Only duplicate keys are joined back, and that join splits skewed keys.
    """
    id_ranges = keyed.groupBy("key").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    duplicates = join_aggregate(
        keyed, id_ranges.where("first_id < last_id"), "key", "inner"
    ).where("id > first_id")
    return duplicates.select("id", F.lit(rule).alias("rule"))


def find_rule_violations(customers: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Return one row per customer ``id`` and violated ``rule``."""
    require_columns(customers, CHECKED_COLUMNS, "the customer file")
    content_columns = ", ".join(
        quoted(name) for name in customers.columns if name != "id"
    )
    row_hashes = customers.selectExpr(
        "id", f"unhex(sha2(to_json(struct({content_columns})), 256)) AS key"
    )
    client_keys = customers.where(~is_blank("id_client")).selectExpr(
        "id", "id_client AS key"
    )
    return (
        _find_row_violations(customers, postcodes)
        .union(_find_duplicates(client_keys, "repeated_client_key"))
        .union(_find_duplicates(row_hashes, "repeated_row"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile every column in one scan: null, blank and exact distinct counts, max length and most frequent value."""
    columns = df.columns
    cells = F.expr(
        f"posexplode(array({', '.join(f'string({quoted(name)})' for name in columns)}))"
    )
    counts = df.select(cells.alias("place", "value")).groupBy("place", "value").count()
    # Add a zero-count null per column so that every column gets a row even if the table is empty.
    padding = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "NULL", "0"
    )
    return (
        counts.union(padding)
        .groupBy(F.lit(columns)[F.col("place")].alias("column_name"))
        .agg(
            F.expr("sum(if(value IS NULL, count, 0)) AS n_null"),
            F.expr("sum(if(trim(value) = '', count, 0)) AS n_blank"),
            F.expr("count(value) AS n_distinct"),
            F.expr("max(length(value)) AS max_length"),
            F.expr("min_by(value, struct(value IS NULL, -count, value)) AS top_value"),
            F.expr("max(if(value IS NULL, 0, count)) AS top_count"),
        )
    )
