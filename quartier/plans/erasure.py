"""Erase clients from a store's customer table and all derived data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartier.operators.demographics import AgeSexOptions, geocode_join_key
from quartier.operators.history import get_closed_clients
from quartier.plans.enrichment import Enrichment, RunSettings
from quartier.plans.inputs import DATA_YEAR
from quartier.sources.store import Store
from quartier.sources.tables import TABLE_NAMES, Tables
from quartier.toolkit.joins import join_aggregate
from quartier.toolkit.scratch import materialize, scratch_scope

CUSTOMER_TABLE = TABLE_NAMES["customers"]


def enrich_and_keep(
    store: Store, customers: DataFrame, lookups: Tables, settings: RunSettings
) -> DataFrame:
    """Write the customers to ``CUSTOMER_TABLE``, enrich them, and return the rows of all stored reports."""
    enrichment = Enrichment(
        store.replace(CUSTOMER_TABLE, customers), lookups, store, settings
    )
    enrichment.run(side_by_side=True)
    return enrichment.all_reports()


@scratch_scope()
def erase_clients(
    store: Store, clients: DataFrame, lookups: Tables, settings: RunSettings
) -> DataFrame:
    """Erase each ``id_client`` in ``clients`` from a store populated by ``enrich_and_keep``; return the new reports.

    Keys are matched exactly, and rows without a key are retained. An erased row may have supplied the geocode for
    other customers and contributes to every mean, so all results are recomputed from the remaining rows. No copy
    of the old results remains in the store or in scratch space. If interrupted, rerun the erasure.
    """
    keyed_df = store.read(CUSTOMER_TABLE).withColumn(
        "_client", geocode_join_key(settings.layout.roles.id_client or "id")
    )
    erasure_keys_df = clients.select(
        geocode_join_key("id_client").alias("_client")
    ).distinct()
    remaining_df = join_aggregate(keyed_df, erasure_keys_df, "_client", "anti")
    enrichment = Enrichment(
        store.replace(CUSTOMER_TABLE, remaining_df.drop("_client")),
        lookups,
        store,
        settings,
    )
    with store.rebuilding():
        enrichment.run(side_by_side=True)
    return enrichment.all_reports()


def client_erasure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich all customers, erase those closed in the change feed, and return report metrics before and after."""
    tables = Tables.in_folder(spark, data_dir)
    store = Store(spark, output)
    settings = RunSettings(AgeSexOptions(current_year=DATA_YEAR))
    before_df = materialize(
        enrich_and_keep(store, tables.customers, tables, settings), "reports"
    )
    after_df = erase_clients(
        store, get_closed_clients(tables.movements), tables, settings
    )
    join_keys = ["sheet", "label", "series"]
    before_df = before_df.selectExpr(*join_keys, "value AS value_before")
    after_df = after_df.selectExpr(*join_keys, "value AS value_after")
    return before_df.join(after_df, join_keys, "full")
