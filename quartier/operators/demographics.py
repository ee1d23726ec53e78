"""Estimate each customer's sex and age from first name and neighbourhood."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartier.functions import person
from quartier.functions.base import as_column, quoted
from quartier.operators.census import with_area_age
from quartier.operators.columns import require_columns
from quartier.operators.first_names import with_name_age
from quartier.toolkit.joins import join_aggregate, left_join_skewed
from quartier.toolkit.scratch import materialize

# Columns required from the geocoded table.
GEOCODE_LINK_COLUMNS = ("id_client", "c_insee", "c_iris", "c_qualite_iris", "codgeo")

# Output columns, in order.
AGE_SEX_COLUMNS = (
    "e_annee_naissance",
    "e_p_5ans",
    "indice_conf_age",
    "e_top_age_ok",
    "e_age",
    "e_sexe",
    "c_insee",
    "c_iris",
    "c_qualite_iris",
    "civilite",
    "codgeo",
    "complement_adrs",
    "complement_nom",
    "cp",
    "e_age_geo",
    "e_age_prenom",
    "id",
    "pays",
    "prenom",
    "sexe",
    "ville",
)

# Output constants: the default for sexe when none is declared, and e_p_5ans, the nominal probability that an age
# is accurate to within five years. It is not measured; see ``quartier.operators.evaluation`` for actual accuracy.
UNDECLARED_SEX = "NA"
NOMINAL_P_5ANS = 0.9


@dataclass(frozen=True)
class AgeSexOptions:
    """Options for age and sex estimation.

    first_name: the first-name column.
    declared_sex: the declared-sex column. 'H' and 'F' are kept; sex is inferred for any other value.
    declared_age: the declared-age column. If set, it is used for every row and age estimation is skipped.
    guess_sex: whether to populate ``e_sexe``.
    customer_key: the join key to ``id_client`` in the geocoded table, compared as a string.
    shrink: whether to shrink each age halfway towards the mean.
    shrink_by: the grouping column for that mean. If unset or missing, the global mean is used.
    graded_confidence: use the five-level confidence scale instead of the standard label.
    current_year: the reference year for ages.
    """

    first_name: str = "prenom"
    declared_sex: str | None = None
    declared_age: str | None = None
    guess_sex: bool = True
    customer_key: str = "id"
    shrink: bool = False
    shrink_by: str | None = None
    graded_confidence: bool = False
    current_year: int = field(default_factory=lambda: date.today().year)

    def needed_columns(self) -> list[str]:
        names = (
            self.first_name,
            self.declared_sex,
            self.declared_age,
            self.customer_key,
        )
        return [name for name in names if name is not None]


def geocode_join_key(column: str) -> Column:
    """Cast the customer-to-geocode join key to a string, so 7 matches '7' but not '007'."""
    return as_column(column).cast("string")


def attach_geocodes(
    customers: DataFrame, geocoded: DataFrame, customer_key: str = "id"
) -> DataFrame:
    """Left join customers to geocoded rows on ``geocode_join_key``, keeping every match."""
    client_id_column, *code_columns = GEOCODE_LINK_COLUMNS
    require_columns(geocoded, GEOCODE_LINK_COLUMNS, "the geocoded table")
    keyed = customers.withColumn("_client", geocode_join_key(customer_key)).drop(
        *code_columns
    )
    geocodes = geocoded.select(
        geocode_join_key(client_id_column).alias("_client"), *code_columns
    )
    return left_join_skewed(keyed, geocodes, "_client").drop("_client")


def with_estimated_age(
    geocoded: DataFrame,
    census: DataFrame,
    first_names: DataFrame,
    current_year: int,
    first_name: str = "prenom",
) -> DataFrame:
    """Add the area-based ``e_age_geo``, the name-based ``e_age_prenom``, their average ``e_age`` and its source."""
    estimates = with_name_age(
        with_area_age(geocoded, census), first_names, current_year, quoted(first_name)
    )
    blended_age = person.average_age_estimates("e_age_geo", "e_age_prenom")
    return estimates.withColumns(
        {"e_age": blended_age, "e_top_age_ok": person.age_source(blended_age)}
    )


def with_declared_age(customers: DataFrame, column: str) -> DataFrame:
    """Add the same columns as ``with_estimated_age``, using the declared age as is for every row."""
    null_age = F.lit(None).cast("double")
    return customers.withColumns(
        {
            "e_age_geo": null_age,
            "e_age_prenom": null_age,
            "e_age": F.nanvl(as_column(column).try_cast("double"), null_age),
            "e_top_age_ok": F.lit(person.AGE_DECLARED),
        }
    )


def _shrink_halfway(column: str, mean: Column) -> Column:
    return (F.col(column) + mean) / 2


def shrink_to_global_mean(df: DataFrame, column: str) -> DataFrame:
    """Shrink each value halfway towards the column mean."""
    return df.withColumn(
        column, _shrink_halfway(column, df.agg(F.avg(column)).scalar())
    )


def shrink_to_group_mean(df: DataFrame, column: str, group_column: str) -> DataFrame:
    """Shrink each value halfway towards its group mean; rows with a null group key get null.

    The means are aggregated and joined back, since a window would put each group in one task.
    """
    keyed = df.withColumn("_group", as_column(group_column))
    means = keyed.groupBy("_group").agg(F.avg(column).alias("_mean"))
    shrunk = join_aggregate(keyed, means, "_group").withColumn(
        column, _shrink_halfway(column, F.col("_mean"))
    )
    return shrunk.drop("_group", "_mean")


def with_age_and_sex(
    customers: DataFrame,
    geocoded: DataFrame,
    census: DataFrame | None,
    first_names: DataFrame | None,
    options: AgeSexOptions,
) -> DataFrame:
    """Add age and sex estimates to the customer columns, including ``e_age_raw``, the age before shrinkage.

    The two lookup tables are not needed if ages are declared. Shrinkage materializes the DataFrame once to
    compute the means, so drop unneeded customer columns first.
    """
    require_columns(customers, options.needed_columns(), "the customer file")
    df = attach_geocodes(customers, geocoded, options.customer_key)

    sex = (
        as_column(options.declared_sex).cast("string")
        if options.declared_sex
        else F.lit(UNDECLARED_SEX)
    )
    estimated_sex = (
        person.estimate_sex(sex, as_column(options.first_name))
        if options.guess_sex
        else F.lit(None)
    )
    df = df.withColumns({"sexe": sex, "e_sexe": estimated_sex.cast("string")})

    if options.declared_age:
        df = with_declared_age(df, options.declared_age)
    else:
        df = with_estimated_age(
            df, census, first_names, options.current_year, options.first_name
        )
    df = df.withColumn("e_age_raw", F.col("e_age"))
    age = F.col("e_age")
    if options.shrink:
        df = materialize(df, "estimates")
        if options.shrink_by and options.shrink_by.lower() in map(
            str.lower, df.columns
        ):
            df = shrink_to_group_mean(df, "e_age", options.shrink_by)
        else:
            df = shrink_to_global_mean(df, "e_age")
        # Floating-point means depend on summation order. Snap ages near x.5 to x.5 to keep rounding deterministic.
        midpoint = F.floor(age) + 0.5
        age = F.when(F.abs(age - midpoint) <= 1e-9, midpoint).otherwise(age)

    if options.graded_confidence:
        confidence = person.graded_confidence("e_age_geo", "e_age_prenom")
    else:
        confidence = person.confidence("e_top_age_ok", "e_age_geo", "e_age_prenom")
    return df.withColumns(
        {
            "e_annee_naissance": person.birth_year(age, options.current_year),
            "e_p_5ans": F.lit(NOMINAL_P_5ANS),
            "indice_conf_age": confidence,
        }
    )


def estimate_age_sex(
    customers: DataFrame,
    geocoded: DataFrame,
    census: DataFrame | None,
    first_names: DataFrame | None,
    options: AgeSexOptions | None = None,
) -> DataFrame:
    """Return each customer's estimated sex, age, birth year and confidence as ``AGE_SEX_COLUMNS``.

    The output has one row per row of ``attach_geocodes``. Columns missing from the customer file are null.
    """
    options = options or AgeSexOptions()
    columns_to_keep = {
        name.lower()
        for name in (
            *AGE_SEX_COLUMNS,
            *options.needed_columns(),
            options.shrink_by or "",
        )
    }
    projected = customers.select(
        [quoted(name) for name in customers.columns if name.lower() in columns_to_keep]
    )
    df = with_age_and_sex(projected, geocoded, census, first_names, options)
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in AGE_SEX_COLUMNS
        if name not in existing_columns
    }
    return df.withColumns(
        {**missing_columns, "prenom": as_column(options.first_name)}
    ).select(*AGE_SEX_COLUMNS)
