"""Column expressions for splitting CSV records into fields and parsing fields into typed values."""

from __future__ import annotations

from decimal import MAX_EMAX, MAX_PREC, MIN_EMIN, ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, StringType

from quartier.functions.base import ColumnOrName, as_column

# Strings parsed as null, whether quoted or not.
MISSING_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

# Validate numbers with a regex, because a cast would also accept strings such as '12F' or 'Infinity'.
INTEGER = r"\A *[+-]?[0-9]+ *\z"
NUMBER = r"\A *[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = f'"{_INSIDE_QUOTES}"'
_FIELD_AND_COMMA = rf"({_QUOTED}[^,]*+|[^,]*+),"
_VALID_FIELD = rf'(?:{_QUOTED}(?=,|\r*\z)|(?:"(?:[^"\n]++|"")*+")?+[^,\n]*+)'
_VALID_RECORD = rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\r*\z"

# Expanding a larger exponent to fixed-point notation would produce an excessively long string.
_MAX_EXPANSION_LENGTH = 1000


def has_odd_quotes(text: ColumnOrName) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))) % 2 == 1


def has_valid_line_breaks(record: ColumnOrName) -> Column:
    """Check that every line break in a record is inside a fully quoted field."""
    return as_column(record).rlike(_VALID_RECORD)


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf'\A"({_INSIDE_QUOTES})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into fields. Quoted fields may contain commas, line breaks and doubled quotes."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    has_quotes = as_column(record).contains('"')
    return F.when(has_quotes, F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def typed_value(field: str, data_type: DataType) -> Column:
    """Parse a field as the given string or numeric type, returning null if it is missing or invalid for the type.

    ``field`` is a SQL expression, which keeps query planning fast for files with hundreds of columns.
    """
    if isinstance(data_type, StringType):
        return F.expr(f"if({field} IN {MISSING_VALUES}, NULL, {field})")
    cast_expr = f"try_cast({field} AS {data_type.simpleString()})"
    if isinstance(data_type, DecimalType):
        # Short-circuit to zero: exactly rescaling a value such as 1e-999999999 would take minutes.
        cast_expr = f"if(double({field}) = 0, CAST(0 AS {data_type.simpleString()}), {cast_expr})"
    pattern = INTEGER if isinstance(data_type, IntegralType) else NUMBER
    return F.expr(f"if({field} RLIKE r'{pattern}', {cast_expr}, NULL)")


def number_as_text(field: str, scale: int) -> Column:
    """Format an arbitrary-precision number with ``scale`` decimal places, returning null for non-numeric input.

    Ties round away from zero. Only numbers with an exponent above 1000 keep their original notation.
    """
    quantum = Decimal(10) ** -scale
    max_exponent = _MAX_EXPANSION_LENGTH

    @F.arrow_udf("string")
    def format_numbers(values: pa.Array) -> pa.Array:
        context = Context(MAX_PREC, ROUND_HALF_UP, MIN_EMIN, MAX_EMAX, traps=[])

        def to_fixed_point(text: str) -> str:
            number = context.create_decimal(text)
            if number and (
                number.is_infinite() or number.as_tuple().exponent > max_exponent
            ):
                return text
            return format(context.quantize(number, quantum), "zf")

        return pa.array(
            [value and to_fixed_point(value.strip()) for value in values.to_pylist()],
            pa.string(),
        )

    return format_numbers(F.expr(f"if({field} RLIKE r'{NUMBER}', {field}, NULL)"))


def null_if_missing(field: str) -> Column:
    """Replace missing-value markers with null. ``field`` is a SQL expression."""
    return typed_value(field, StringType())


def whole_number(value: ColumnOrName) -> Column:
    """Cast a number or string to a 32-bit integer, returning null unless the conversion is exact."""
    digits = F.regexp_extract(
        as_column(value).cast("string"), r"\A *([+-]?[0-9]+)(\.0*)? *\z", 1
    )
    return digits.try_cast("int")
