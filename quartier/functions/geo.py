"""Column expressions for French geographic codes.

A commune (municipality) has a five-character INSEE code prefixed with its department code. An IRIS (neighbourhood)
adds a four-character suffix, and ``codgeo`` is the full nine-character code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartier.functions.base import ColumnOrName, as_column

COMMUNE_CODE_LENGTH = 5
AREA_CODE_LENGTH = 9

# Values of c_qualite_iris, the match grade. Lower is better.
GRADE_IRIS = 1
GRADE_COMMUNE = 2
GRADE_UNMATCHED = 8

# IRIS suffix for a commune with no subdivisions, also used when the neighbourhood is unknown.
NO_IRIS = "0000"


def pad_commune_code(code: ColumnOrName) -> Column:
    """Restore the leading zero of a four-character commune code. Codes of other lengths are unchanged."""
    code_str = as_column(code).cast("string")
    return F.when(F.length(code_str) == 4, F.concat(F.lit("0"), code_str)).otherwise(
        code_str
    )


def iris_suffix(code_iris: ColumnOrName) -> Column:
    """Extract the neighbourhood suffix from an IRIS code."""
    return F.coalesce(F.right(code_iris, F.lit(4)), F.lit(NO_IRIS))


def match_grade(c_insee: ColumnOrName, code_iris: ColumnOrName) -> Column:
    """Grade an address match as neighbourhood-level, commune-level or unmatched."""
    return (
        F.when(F.isnull(c_insee), GRADE_UNMATCHED)
        .when(F.isnull(code_iris), GRADE_COMMUNE)
        .otherwise(GRADE_IRIS)
    )


def area_code(c_insee: ColumnOrName, c_iris: ColumnOrName) -> Column:
    """Build an address's ``codgeo``. Never null: a missing commune code yields only the IRIS suffix."""
    return F.concat_ws("", c_insee, c_iris)


def is_full_area_code(codgeo: ColumnOrName) -> Column:
    return F.length(codgeo) == 9


def commune_of(codgeo: ColumnOrName) -> Column:
    return F.substring(codgeo, 1, 5)


def dept_of(code: ColumnOrName) -> Column:
    """Extract the department code from a commune or area code."""
    return F.substring(code, 1, 2)


def postal_dept(postcode: ColumnOrName) -> Column:
    """Return the first two digits of a postcode zero-padded to five digits, or null if it is out of range."""
    postcode = as_column(postcode)
    return F.when(
        postcode.between(1000, 99999), dept_of(F.lpad(postcode.cast("string"), 5, "0"))
    )
