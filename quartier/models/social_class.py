"""Estimate a customer's socio-economic classes from area-level rates.

Occupation, education and tenure are ordinal. Each area rate maps to a class and a number of points. A customer's
index is the area's weighted mean points divided by the national mean, times the coefficient for their age and sex.
Thresholds bucket the index into classes. Income is indexed in the same way against the mean over all areas.

Household type is nominal: the coefficient reweights the rates that have points, and the most likely type is chosen.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quartier.functions import person
from quartier.functions.base import ratio
from quartier.operators.areas import get_area_indicators
from quartier.toolkit.joins import join_lookup

ORDINAL_DIMENSIONS = ("occupation", "education", "tenure")
NOMINAL_DIMENSIONS = ("household",)
DIMENSIONS = ("income", *ORDINAL_DIMENSIONS, *NOMINAL_DIMENSIONS)

# Exclusive upper bound of the index for each income class.
INCOME_CLASSES = {"modest": 0.8, "middle": 1.25, "affluent": None}

# Sentinel values for unknown sex and age in the coefficient join key.
_NO_SEX, _NO_AGE = "", -1


def get_coefficients_by_sex_and_age(coefficients: DataFrame) -> DataFrame:
    """Return each dimension's coefficient per ``sex_key`` and ``age_key``, taken from the first matching row.

    A null ``sexe``, ``age_min`` or ``age_max`` acts as a wildcard.
    """
    exploded = coefficients.where("coeff > 0").withColumn(
        "sex_key", F.explode(F.lit(["F", "H", _NO_SEX]))
    )
    exploded = exploded.withColumn(
        "age_key", F.expr(f"explode(sequence({_NO_AGE}, {person.MAX_AGE}))")
    )
    age = f"nullif(age_key, {_NO_AGE})"
    matched = exploded.where(
        f"""(sexe IS NULL OR sexe = sex_key)
            AND (age_min IS NULL OR age_min <= {age}) AND (age_max IS NULL OR age_max >= {age})"""
    )
    aggs = [
        f"min_by(double(coeff), id) FILTER (WHERE dimension = '{name}') AS {name}_coeff"
        for name in DIMENSIONS
    ]
    return matched.groupBy("sex_key", "age_key").agg(*map(F.expr, aggs))


def _collect_class_rows(
    classes: DataFrame, rate_cols: Sequence[str]
) -> dict[str, list[Row]]:
    """Collect the first class row for each of ``rate_cols``, grouped by dimension and ordered by ``id``."""
    matched = classes.where(
        F.col("dimension").isin(*ORDINAL_DIMENSIONS, *NOMINAL_DIMENSIONS)
        & F.col("indicateur").isin(rate_cols)
    )
    fields_sql = "coalesce(points, 0) AS points, coalesce(double(part_nationale), 0) AS share, double(seuil) AS seuil"
    structs = matched.selectExpr(
        f"struct(id, dimension, indicateur, classe, {fields_sql}) AS row"
    )
    deduplicated = (
        structs.groupBy("row.dimension", "row.indicateur")
        .agg(F.min("row").alias("row"))
        .select("row.*")
    )
    by_dimension = defaultdict(list)
    for row in sorted(deduplicated.collect()):
        by_dimension[row.dimension].append(row)
    return by_dimension


def _total(values: Iterable[Column]) -> Column:
    return sum(values, F.lit(0.0))


def _get_rates_with_fallback(rows: Sequence[Row]) -> list[Column]:
    """Return the area's rates, falling back to the national shares if any rate is null or all are 0."""
    has_rates = _total(F.col(row.indicateur) for row in rows) > 0
    return [
        F.when(has_rates, F.col(row.indicateur)).otherwise(row.share) for row in rows
    ]


def _first_matching_class(conditions: Iterable[tuple[str, Column]]) -> Column:
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions],
        F.lit(None).cast("string"),
    )


def _classify_index(
    index: Column, bounds: Iterable[tuple[str, float | None]]
) -> Column:
    """Return the first class whose upper bound exceeds the index or is None."""
    return _first_matching_class(
        (name, index.isNotNull() if upper is None else index < upper)
        for name, upper in bounds
    )


def _score_ordinal_dimension(dimension: str, rows: Sequence[Row]) -> dict[str, Column]:
    def mean_points(weights: list[Column]) -> Column:
        return ratio(
            _total(weight * row.points for weight, row in zip(weights, rows)),
            _total(weights),
        )

    national_mean = mean_points([F.lit(row.share) for row in rows])
    index = ratio(mean_points(_get_rates_with_fallback(rows)), national_mean) * F.col(
        f"{dimension}_coeff"
    )
    bounds = [(row.classe, row.seuil) for row in rows]
    return {
        f"{dimension}_index": index,
        f"{dimension}_class": _classify_index(index, bounds),
    }


def _score_nominal_dimension(dimension: str, rows: Sequence[Row]) -> dict[str, Column]:
    weights = defaultdict(lambda: F.lit(0.0))
    for rate, row in zip(_get_rates_with_fallback(rows), rows):
        weights[row.classe] += rate * F.pow(f"{dimension}_coeff", F.lit(row.points))
    max_weight = F.array_max(F.array(F.lit(0.0), *weights.values()))
    top_class = _first_matching_class(
        (name, weight == max_weight) for name, weight in weights.items()
    )
    return {
        f"{dimension}_probability": ratio(max_weight, _total(weights.values())),
        f"{dimension}_class": top_class,
    }


def compute_class_scores(
    customers: DataFrame,
    indicators: DataFrame,
    coefficients: DataFrame,
    classes: DataFrame,
    income_classes: Mapping[str, float | None] = INCOME_CLASSES,
) -> DataFrame:
    """Estimate each customer's ``income`` and a ``<dimension>_class`` for each of ``DIMENSIONS``.

    Ordinal classes come with a ``<dimension>_index``, and nominal ones with a ``<dimension>_probability``.
    ``coefficients`` has a ``coeff`` per ``dimension``, sex and age band; unmatched customers default to 1.
    ``classes`` maps each rate (``indicateur``) of a ``dimension`` to its ``classe``, ``points``, ``part_nationale``
    and upper bound (``seuil``), ordered from the lowest class to the highest.
    """
    class_rows = _collect_class_rows(classes, indicators.columns)
    value_cols = [
        "rev",
        *sorted(
            {row.indicateur for group in class_rows.values() for row in group} - {"rev"}
        ),
    ]
    areas = get_area_indicators(indicators, value_cols)
    areas = areas.withColumns(
        {
            name: F.when(F.col(name) >= 0, F.col(name).cast("double"))
            for name in value_cols
        }
    )
    mean_income = F.lit(areas.agg(F.avg("rev")).first()[0]).cast("double")

    join_keys = {
        "sex_key": F.coalesce("sex", F.lit(_NO_SEX)),
        "age_key": F.coalesce("age", F.lit(_NO_AGE)),
    }
    with_areas = join_lookup(
        customers.select("id", "codgeo", "sex", "age").withColumns(join_keys),
        areas,
        "codgeo",
    )
    enriched = join_lookup(
        with_areas, get_coefficients_by_sex_and_age(coefficients), list(join_keys)
    )
    enriched = enriched.fillna(1.0, [f"{dimension}_coeff" for dimension in DIMENSIONS])

    income = F.coalesce("rev", mean_income) * F.col("income_coeff")
    index = ratio(income, mean_income)
    columns = {
        "income": income,
        "income_index": index,
        "income_class": _classify_index(index, income_classes.items()),
    }
    for dimension in ORDINAL_DIMENSIONS + NOMINAL_DIMENSIONS:
        columns |= (
            _score_ordinal_dimension
            if dimension in ORDINAL_DIMENSIONS
            else _score_nominal_dimension
        )(dimension, class_rows[dimension])
    return enriched.select(
        "id",
        "codgeo",
        "sex",
        "age",
        *(value.alias(name) for name, value in columns.items()),
    )
