"""Access to the input tables by logical name."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.toolkit.concurrency import run_concurrently

TABLE_NAMES = {
    "customers": "table_entree",
    "contacts": "fichier_tnp",
    "movements": "mouvements",
    "csv_files": "csv_files",
    "csv_records": "csv_records",
    "postcodes": "refcp",
    "neighbourhoods": "ref_iris",
    "census": "tbrefgeo",
    "indicators": "maj_references",
    "first_names": "table_prenoms",
    "regions": "dept_region",
    "children": "enfants",
    "coefficients": "coeff_age",
    "classes": "ref_classes",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which holds one Parquet file or folder per table."""
    return f"{data_dir}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Exports use NaN for missing values, but Spark would propagate it through averages."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return (
        df.withColumns(
            {name: F.when(~F.isnan(df[name]), df[name]) for name in float_columns}
        )
        if float_columns
        else df
    )


class Tables:
    """Lazily loads each table in ``TABLE_NAMES`` on first access, as in ``tables.customers``.

    ``name_overrides`` maps logical names to physical table names, for example ``customers="clients_2024"``.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        **name_overrides: str,
    ):
        unknown = sorted(name_overrides.keys() - TABLE_NAMES.keys())
        if unknown:
            raise ValueError(
                f"unknown tables {unknown}; choose from {sorted(TABLE_NAMES)}"
            )
        self.spark = spark
        self._read = read_table
        self._names = TABLE_NAMES | name_overrides

    @classmethod
    def in_folder(
        cls, spark: SparkSession, data_dir: str, **name_overrides: str
    ) -> Tables:
        return cls(
            spark,
            lambda name: spark.read.parquet(table_path(data_dir, name)),
            **name_overrides,
        )

    def open(self, *logical_names: str) -> list[DataFrame]:
        """Load several tables concurrently, since each requires a file listing and a Parquet footer read."""
        run_concurrently(
            self.spark,
            [
                partial(getattr, self, name)
                for name in logical_names
                if name not in vars(self)
            ],
        )
        return [getattr(self, name) for name in logical_names]

    def __getattr__(self, part: str) -> DataFrame:
        if part not in TABLE_NAMES:
            raise AttributeError(part)
        table = nan_to_null(self._read(self._names[part]))
        setattr(self, part, table)
        return table
