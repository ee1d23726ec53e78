"""Write CSV exports for downstream tools and read them back without corrupting values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, NumericType, StructType

from quartier.functions.base import as_column
from quartier.toolkit import files

_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}

# Cap the file size: multiline CSV is not splittable, so each file is read by a single task.
ROWS_PER_FILE = 1_000_000


def _cast_matches_csv_writer(data_type: DataType) -> bool:
    """Return whether the type is numeric and casting it to string matches the CSV writer's output.

    The writer uses scientific notation for small decimals with a scale above 6, whereas a cast may not.
    """
    return isinstance(data_type, NumericType) and getattr(data_type, "scale", 0) <= 6


def cast_numbers_to_strings(df: DataFrame, but: str) -> DataFrame:
    """Cast numeric columns other than ``but`` to strings, where the cast matches the ``write_csv`` format.

    Number formatting dominates export cost. Casting a lookup table before the join formats values once per key.
    """
    numeric_cols = [
        field.name
        for field in df.schema
        if _cast_matches_csv_writer(field.dataType) and field.name.lower() != but
    ]
    return df.withColumns(
        {name: as_column(name).cast("string") for name in numeric_cols}
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with CSV files, each with a header. Nulls and empty strings become empty fields."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(files.check_overwritable(df.sparkSession, folder))


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, treating empty fields as null. Fail if a header or value does not match the schema."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(files.literal_path(folder))
