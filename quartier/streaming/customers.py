"""Streaming jobs for incoming customers and their raw CSV records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.functions import person
from quartier.functions.base import ratio
from quartier.operators import intake
from quartier.operators.areas import with_indicators
from quartier.operators.profile import with_best_age_and_sex
from quartier.plans.inputs import DATA_YEAR, Inputs
from quartier.sources.keyed_table import KeyedTable
from quartier.sources.schemas import CSV_RECORD_SCHEMA, CUSTOMER_SCHEMA
from quartier.sources.store import Store
from quartier.sources.tables import TABLE_NAMES, table_path
from quartier.streaming.runner import run_available_now, read_stream
from quartier.toolkit import files
from quartier.toolkit.concurrency import run_concurrently

ENRICHED_COLUMNS = (
    "id",
    "id_client",
    "c_insee",
    "c_qualite_iris",
    "codgeo",
    "e_age",
    "indice_conf_age",
    "sex",
    "rev",
)

_TOTALS_SCHEMA = "file_name string, verdict string, n_records bigint, first_record_id bigint, last_record_id bigint"


def ingest_records(
    records: DataFrame, file_listing: DataFrame, store: Store
) -> DataFrame:
    """Validate a stream of CSV records and return the running totals per file and ``verdict``.

    Valid records are appended to ``streams/customers`` in the store and invalid ones to ``streams/quarantine``.
    Each micro-batch overwrites its own partition, so replays are idempotent.
    """
    totals = KeyedTable(store, "intake_totals", _TOTALS_SCHEMA, "file_name")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        validated = intake.validate_records(batch, file_listing)

        def write_partition(table_name: str, df: DataFrame) -> DataFrame:
            folder = store.path("streams", table_name, f"batch_no={batch_id}")
            df.write.mode("overwrite").parquet(folder)
            return store.spark.read.schema(df.schema).parquet(
                files.literal_path(folder)
            )

        writes = [
            partial(
                write_partition, "customers", intake.get_accepted_records(validated)
            ),
            partial(
                write_partition, "quarantine", intake.get_rejected_records(validated)
            ),
        ]
        accepted, rejected = run_concurrently(batch.sparkSession, writes)
        written = accepted.withColumn("verdict", F.lit(intake.OK)).unionByName(
            rejected, allowMissingColumns=True
        )
        increments = written.selectExpr(
            "file_name", "verdict", "1", "record_id", "record_id"
        )
        agg_exprs = [
            F.sum("n_records").alias("n_records"),
            F.min("first_record_id").alias("first_record_id"),
            F.max("last_record_id").alias("last_record_id"),
        ]
        totals.update(
            batch_id,
            increments,
            lambda existing: existing.union(increments)
            .groupBy("file_name", "verdict")
            .agg(*agg_exprs),
        )

    run_available_now(
        records.writeStream.foreachBatch(process_batch), store, "record_intake"
    )
    return totals.read()


def append_enriched(
    customers: DataFrame, lookups: Inputs, store: Store, current_year: int
) -> DataFrame:
    """Enrich a customer stream, append it to ``streams/enriched_customers`` in the store and return that table.

    The query is stateless and uses only stream-static joins; the file sink commits each row exactly once.
    """
    profiles = with_best_age_and_sex(
        lookups.best_match(customers), lookups.census, lookups.first_names, current_year
    )
    enriched = with_indicators(profiles, lookups.indicators, ["rev"]).select(
        *ENRICHED_COLUMNS
    )
    folder = store.path("streams", "enriched_customers")
    run_available_now(
        enriched.writeStream.format("parquet").option("path", folder),
        store,
        "enriched_customers",
    )
    return store.spark.read.schema(enriched.schema).parquet(files.literal_path(folder))


def maintain_commune_stats(
    customers: DataFrame, lookups: Inputs, store: Store
) -> DataFrame:
    """Update the ``commune_stats`` table from a customer stream. The state holds one row per commune."""
    geocoded = with_indicators(
        lookups.best_match(customers).where("c_insee IS NOT NULL"),
        lookups.indicators,
        ["rev"],
    )
    is_male = person.has_male_title("civilite")
    stats = geocoded.groupBy("c_insee").agg(
        F.count("*").alias("n_customers"),
        F.count_if(~is_male).alias("femme"),
        F.count_if(is_male).alias("homme"),
        ratio(F.sum("rev"), F.count("rev")).alias("mean_rev"),
    )
    table_name = "commune_stats"
    store.create_if_absent(table_name, stats.schema)

    def overwrite_stats(latest_stats: DataFrame, _batch_id: int) -> None:
        store.replace(table_name, latest_stats)

    run_available_now(
        stats.writeStream.outputMode("complete").foreachBatch(overwrite_stats),
        store,
        table_name,
    )
    return store.read(table_name)


def _read_customer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(
        spark, table_path(data_dir, TABLE_NAMES["customers"]), CUSTOMER_SCHEMA
    )


def stream_record_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and load incoming customer CSV records, quarantining invalid ones and keeping running totals."""
    records = read_stream(
        spark, table_path(data_dir, TABLE_NAMES["csv_records"]), CSV_RECORD_SCHEMA
    )
    return ingest_records(
        records, Inputs.in_folder(spark, data_dir).csv_files, Store(spark, output)
    )


def stream_enrich_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich incoming customers with geocode, age, sex and area income, appending each exactly once."""
    lookups = Inputs.in_folder(spark, data_dir)
    return append_enriched(
        _read_customer_stream(spark, data_dir), lookups, Store(spark, output), DATA_YEAR
    )


def stream_commune_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each commune's customer count, counts by sex and mean area income as customers arrive."""
    lookups = Inputs.in_folder(spark, data_dir)
    return maintain_commune_stats(
        _read_customer_stream(spark, data_dir), lookups, Store(spark, output)
    )
