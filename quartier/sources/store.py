"""A database of Parquet tables stored under one root location."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartier.sources.csv_export import write_csv
from quartier.toolkit import files
from quartier.toolkit.scratch import make_scratch_folder

# Read files in a table's subfolders without inferring partition columns from the folder names.
_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def identifier(name: str) -> str:
    """Return a catalog-safe identifier. Table names come from file names, which may contain any character."""
    if re.fullmatch(r"[a-z0-9][a-z0-9_]{0,59}", name):
        return name
    return f"t_{re.sub(r'[^a-z0-9]', '_', name.lower())[:40]}_{_short_hash(name)}"


class Store:
    """Tables stored under ``location`` and registered in a Spark catalog database.

    The files are the source of truth: a later session with an empty catalog rediscovers the tables. Without a
    location, the store uses scratch space and lasts only for the lifetime of the application.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self._keeps_old_rows = True
        self.location = files.qualify_path(
            spark, location or make_scratch_folder(spark, "store")
        )
        self.database = identifier(database or f"quartier_{_short_hash(self.location)}")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {{folder}}",
            folder=self.path("tables"),
        )

    def path(self, *parts: str) -> str:
        return "/".join([self.location, *parts])

    def table_path(self, name: str) -> str:
        return self.path("tables", identifier(name))

    def staging_path(self, name: str) -> str:
        return self.path("staging", identifier(name))

    def _catalog_name(self, name: str) -> str:
        return f"`{self.database}`.`{identifier(name)}`"

    def _is_complete(self, folder: str) -> bool:
        return files.exists(self.spark, f"{folder}/_SUCCESS")

    def _register(self, name: str, schema: StructType | None = None) -> None:
        folder = self.table_path(name)
        self.spark.catalog.createTable(
            self._catalog_name(name),
            folder,
            "parquet",
            schema,
            **_RECURSIVE_READ_OPTIONS,
        )

    def _write(self, name: str, df: DataFrame) -> None:
        folder = files.check_overwritable(self.spark, self.table_path(name))
        df.write.saveAsTable(
            self._catalog_name(name),
            "parquet",
            "overwrite",
            path=folder,
            **_RECURSIVE_READ_OPTIONS,
        )

    def _install_staged(self, name: str) -> None:
        self._write(
            name, self.spark.read.parquet(files.literal_path(self.staging_path(name)))
        )

    def exists(self, name: str) -> bool:
        """Return whether the table exists, recovering an interrupted overwrite and registering the table if needed."""
        if not self._is_complete(self.table_path(name)) and self._is_complete(
            self.staging_path(name)
        ):
            self._install_staged(name)
        if self.spark.catalog.tableExists(self._catalog_name(name)):
            return True
        if not self._is_complete(self.table_path(name)):
            return False
        self._register(name)
        return True

    def read(self, name: str, columns: Sequence[str] = ("*",)) -> DataFrame:
        if not self.exists(name):
            raise LookupError(f"no table '{name}' in {self.location}")
        return self._current(name).select(*columns)

    def _current(self, name: str) -> DataFrame:
        # Refresh the cached file listing, since a stream or another session may have replaced the files.
        self.spark.catalog.refreshTable(self._catalog_name(name))
        return self.spark.table(self._catalog_name(name))

    def create_if_absent(self, name: str, schema: StructType) -> None:
        """Create an empty table if none exists. An existing table keeps its schema and rows."""
        if not self.exists(name):
            files.make_folder(self.spark, self.table_path(name))
            self._register(name, schema)

    @contextmanager
    def staged(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> Iterator[str]:
        """Write ``df`` to the table's staging folder and yield its path. The folder is deleted only on success."""
        cleanup = files.write_parquet_with_cleanup(
            df, self.staging_path(name), partition_by
        )
        yield self.staging_path(name)
        cleanup()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, including its schema, and return the stored rows.

        Existing data is kept until the new data is fully staged, so ``df`` may read from the table and a failure
        causes no data loss. See ``rebuilding`` for the exception.
        """
        # Staging also cleans up any staged data left by an interrupted run.
        if self.exists(name) and (
            self._keeps_old_rows or files.exists(self.spark, self.staging_path(name))
        ):
            with self.staged(name, df):
                self._install_staged(name)
        else:
            self._write(name, df)
        return self._current(name)

    @contextmanager
    def rebuilding(self) -> Iterator[None]:
        """Let ``replace`` skip staging within this context, so that it writes the data once instead of twice.

        Use this when the existing data is no longer needed and the new data comes from other tables. After a
        failure, the table that was being written no longer exists.
        """
        previous, self._keeps_old_rows = self._keeps_old_rows, False
        try:
            yield
        finally:
            self._keeps_old_rows = previous

    def append(self, name: str, df: DataFrame) -> None:
        """Append all rows or none, matching columns by name. Missing columns are null; extra columns raise an error."""
        input_columns = {column.lower() for column in df.columns}
        missing_fields = (
            field
            for field in self.read(name).schema
            if field.name.lower() not in input_columns
        )
        aligned = df.withColumns(
            {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
        )
        aligned.write.saveAsTable(self._catalog_name(name), "parquet", "append")

    def append_numbered(self, name: str, df: DataFrame) -> None:
        """Append rows with a 1-based ``id``, offsetting it by the table's current maximum ID."""
        existing = self.read(name)
        max_id = existing.agg(F.max("id")).first()[0] if existing.inputFiles() else None
        self.append(name, df.withColumn("id", F.col("id") + (max_id or 0)))

    def export_csv(self, name: str) -> str:
        """Write a stored table as CSV, replacing any earlier export, and return the folder."""
        folder = self.path("csv", identifier(name))
        write_csv(self.read(name), folder)
        return folder
