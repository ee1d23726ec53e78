"""Pipeline steps for ingesting a drop folder and for writing and reading tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.operators.demographics import GEOCODE_LINK_COLUMNS
from quartier.plans.enrichment import GEOCODED_TABLE, create_enrichment
from quartier.plans.geocoding import GEOCODES_TABLE, get_best_geocodes
from quartier.plans.ingestion import cells, load_archive, sound_files, union_all
from quartier.plans.inputs import Inputs
from quartier.sources import ingest
from quartier.sources.csv_export import read_csv
from quartier.sources.store import Store
from quartier.toolkit.literal import create_literal_df


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field of every valid CSV file as a raw string, before type casting."""
    valid_files = sound_files(spark, data_dir)
    tables = (
        (file.table_name, [column.name for column in file.columns], file.text_rows())
        for file in valid_files
    )
    return cells(spark, tables)


def surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate ID and raw record for each row of each loaded table."""
    valid_files = sound_files(spark, data_dir)
    record_dfs = (
        file.records.select(F.lit(file.table_name), "id", "text")
        for file in valid_files
    )
    return union_all(
        spark, record_dfs, "table_name string, id bigint, record_text string"
    )


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header field of the valid files to its normalized column name."""
    name_mappings = [
        (file.table_name, column.header, column.name)
        for file in sound_files(spark, data_dir)
        for column in file.columns
    ]
    return create_literal_df(
        spark, name_mappings, "table_name string, header string, column_name string"
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's inferred SQL type and a storage type wide enough for its values."""
    manifest_df = ingest.manifest(spark, sound_files(spark, data_dir))
    return manifest_df.select("table_name", "column_name", "sql_type", "stored_type")


def create_if_absent(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the drop folder's tables if they do not exist in the store, and return their columns and types."""
    store = Store(spark, output)
    ingest.save_manifest(store, sound_files(spark, data_dir))
    ingest.create_tables(store)
    columns = [
        (name, *column)
        for name in ingest.manifest_tables(store)
        for column in store.read(name).dtypes
    ]
    return create_literal_df(
        spark, columns, "table_name string, column_name string, stored_type string"
    )


def load_and_report_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload the drop folder, overwriting the stored tables, and return each table's row count or load error."""
    store = Store(spark, output)
    load_archive(Inputs.in_folder(spark, data_dir), store, replace=True)
    return ingest.read_status(store).select("table_name", "status", "n_rows", "error")


def table_scan(
    spark: SparkSession, data_dir: str, part: str = "customers"
) -> DataFrame:
    """Return one full input table as it is provided to the jobs."""
    return getattr(Inputs.in_folder(spark, data_dir), part)


def table_scan_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the geocoded customers and read back only the columns required for age estimation."""
    enrichment = create_enrichment(spark, data_dir, output)
    enrichment.geocode_customers(export=False)
    return enrichment.store.read(GEOCODED_TABLE, GEOCODE_LINK_COLUMNS)


def table_replace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the customers, then overwrite that table with their best geocodes, which have a different schema."""
    inputs = Inputs.in_folder(spark, data_dir)
    store = Store(spark, output)
    customers_df = store.replace(GEOCODES_TABLE, inputs.customers)
    return store.replace(
        GEOCODES_TABLE, get_best_geocodes(customers_df, inputs.best_match)
    )


def csv_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the geocoded customers to CSV and read them back."""
    enrichment = create_enrichment(spark, data_dir, output)
    schema = enrichment.geocode_customers(export=False).schema
    return read_csv(spark, enrichment.store.export_csv(GEOCODED_TABLE), schema)
