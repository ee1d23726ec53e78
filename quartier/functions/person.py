"""Rule-based sex and age estimation.

These heuristics are deliberately simple. ``quartier.models`` provides trained models that are much more accurate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartier.functions.base import ColumnOrName, as_column

# Titles classified as male (exact match).
MALE_TITLES = ("M.", "Mr", "Monsieur")

# Values of e_top_age_ok, the age source flag.
AGE_DECLARED = 1
AGE_ESTIMATED = 2
AGE_UNKNOWN = 3

# Values of indice_conf_age, from highest to lowest confidence.
VERY_HIGH = "Confiance ++"
HIGH = "Confiance +"
MEDIUM = "Confiance"
LOW = "Confiance -"
VERY_LOW = "Confiance --"

# Reporting age bands and their inclusive upper bounds. The first band has an exclusive lower bound of 0.
AGE_BANDS = {"<20": 20, "20-40": 40, "40-60": 60, "60-80": 80, "80+": 100}

# Declared ages outside this range are placeholders or birth years.
MIN_AGE = 1
MAX_AGE = 110


def has_male_title(title: ColumnOrName) -> Column:
    return F.coalesce(as_column(title).isin(*MALE_TITLES), F.lit(False))


def sex_from_title(title: ColumnOrName) -> Column:
    """Return 'Homme' for a male title and 'Femme' for anything else, including null."""
    return F.when(has_male_title(title), "Homme").otherwise("Femme")


def sex_from_first_name(first_name: ColumnOrName, male: str = "H") -> Column:
    """Return 'F' if the first name ends in "a", otherwise ``male``. Null or empty names return null."""
    last_letter = F.right(first_name, F.lit(1))
    return F.when(last_letter.isin("a", "A"), "F").when(last_letter != "", male)


def estimate_sex(declared: ColumnOrName, first_name: ColumnOrName) -> Column:
    """Return a declared 'H' or 'F', or infer sex from the first name. Male is 'M' if inferred and 'H' if declared."""
    declared = as_column(declared)
    return F.when(declared.isin("H", "F"), declared).otherwise(
        sex_from_first_name(first_name, male="M")
    )


def declared_sex(sex: ColumnOrName) -> Column:
    """Normalize a declared sex to 'H' or 'F', returning null for unrecognized values."""
    sex = as_column(sex)
    return F.when(sex.isin("H", "h", "M", "m"), "H").when(sex.isin("F", "f"), "F")


def plausible_age(age: ColumnOrName) -> Column:
    """Return the declared age if it is in the valid range, otherwise null."""
    age = as_column(age)
    return F.when(age.between(MIN_AGE, MAX_AGE), age)


def average_age_estimates(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Average two age estimates, ignoring nulls."""
    return F.coalesce((as_column(first) + as_column(second)) / 2, first, second)


def age_source(estimate: ColumnOrName) -> Column:
    return F.when(F.isnull(estimate), AGE_UNKNOWN).otherwise(AGE_ESTIMATED)


def round_age(age: ColumnOrName) -> Column:
    """Round an age to whole years using half-even rounding."""
    return F.rint(age).try_cast("int")


def birth_year(age: ColumnOrName, current_year: int) -> Column:
    """Derive the birth year from an age. A null age is treated as 0 and yields the current year."""
    return F.try_subtract(F.lit(current_year), F.coalesce(round_age(age), F.lit(0)))


def age_in_year(year_of_birth: ColumnOrName, year: int) -> Column:
    return F.try_subtract(F.lit(year), year_of_birth)


def age_band(age: ColumnOrName) -> Column:
    """Return the ``AGE_BANDS`` label for an age, or null if it is out of range."""
    age = as_column(age)
    band = F.when(age <= 0, None)
    for label, upper_bound in AGE_BANDS.items():
        band = band.when(age <= upper_bound, label)
    return band


def _agreement_confidence(first: ColumnOrName, second: ColumnOrName) -> Column:
    abs_diff = F.abs(as_column(first) - as_column(second))
    return F.when(abs_diff < 5, VERY_HIGH).when(abs_diff < 10, HIGH).otherwise(MEDIUM)


def count_sources(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Count how many of the two estimates are non-null."""
    return F.isnotnull(first).cast("int") + F.isnotnull(second).cast("int")


def confidence(
    source: ColumnOrName, first: ColumnOrName, second: ColumnOrName
) -> Column:
    """Return the standard confidence label: agreement-based for estimates, fixed for unknown and declared ages."""
    source = as_column(source)
    return (
        F.when(source == AGE_ESTIMATED, _agreement_confidence(first, second))
        .when(source == AGE_UNKNOWN, LOW)
        .otherwise(VERY_LOW)
    )


def graded_confidence(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the five-level confidence label, ranking a single estimate below two that disagree."""
    n_sources = count_sources(first, second)
    return (
        F.when(n_sources == 2, _agreement_confidence(first, second))
        .when(n_sources == 1, LOW)
        .otherwise(VERY_LOW)
    )
