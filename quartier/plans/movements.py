"""Jobs that process the client change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.functions.base import utc_month
from quartier.operators import history
from quartier.operators.geocode import BestMatch
from quartier.plans.inputs import Inputs
from quartier.sources.keyed_table import KeyedTable
from quartier.sources.store import Store
from quartier.toolkit.joins import join_lookup
from quartier.toolkit.scratch import materialize, scratch_scope


def _get_latest_per_client(df: DataFrame) -> DataFrame:
    """Return the latest row per client by event time, breaking ties by highest movement ID."""
    values = F.struct([name for name in df.columns if name != "id_client"])
    latest = F.max_by(values, F.struct("event_ts", "last_mvt_id")).alias("latest")
    return df.groupBy("id_client").agg(latest).select("id_client", "latest.*")


class ClientRegister:
    """Maintains the ``clients`` table of active, geocoded clients from the change feed.

    Each row reflects the client's latest movement by event time, regardless of batch order. The ``closures`` table
    keeps each client's latest closure as a tombstone, so a late-arriving movement cannot reactivate a closed client.
    Batches are identified by a content hash; one that was already merged is skipped without scanning the table.
    """

    _DETAILS = ("prenom", "nom", "lieu_dit", "cp", "ville")
    _GEOCODE = ("c_insee", "c_qualite_iris", "codgeo")
    _CLIENT_SCHEMA = """
        id_client string, prenom string, nom string, lieu_dit string, cp int, ville string, c_insee string,
        c_qualite_iris int, codgeo string, last_mvt_id bigint, event_ts timestamp
    """
    _CLOSURE_SCHEMA = "id_client string, last_mvt_id bigint, event_ts timestamp"

    def __init__(self, store: Store, best_match: BestMatch):
        self._best_match = best_match
        self._clients = KeyedTable(store, "clients", self._CLIENT_SCHEMA, "id_client")
        self._closures = KeyedTable(
            store, "closures", self._CLOSURE_SCHEMA, "id_client"
        )

    def _merge(self, batch_id: str, changes_df: DataFrame) -> None:
        """Merge materialized changes (one per client), keeping each client's latest row unless it is a closure."""

        def apply_changes(existing_df: DataFrame) -> DataFrame:
            closures_df = self._closures.read_buckets_of(changes_df).withColumn(
                "closes", F.lit(True)
            )
            base_df = existing_df.withColumn("closes", F.lit(False)).unionByName(
                closures_df, allowMissingColumns=True
            )
            return _get_latest_per_client(
                base_df.unionByName(changes_df, allowMissingColumns=True)
            ).where("NOT closes")

        self._clients.update(batch_id, changes_df, apply_changes)

    @scratch_scope()
    def start_from(self, customers_df: DataFrame) -> None:
        """Seed the table once with each client's last record in a customer file. Movements take precedence."""
        if not self._clients.has_applied("start"):
            by_client = customers_df.where("id_client IS NOT NULL").groupBy("id_client")
            df = by_client.agg(
                F.max_by(F.struct(*self._DETAILS), "id").alias("last")
            ).select("id_client", "last.*")
            seed_df = materialize(
                self._best_match(df).select(
                    "id_client", *self._DETAILS, *self._GEOCODE
                ),
                "clients",
            )

            def insert_new_clients(existing_df: DataFrame) -> DataFrame:
                known_ids_df = existing_df.select("id_client").union(
                    self._closures.read().select("id_client")
                )
                return existing_df.unionByName(
                    join_lookup(seed_df, known_ids_df, "id_client", "anti"),
                    allowMissingColumns=True,
                )

            self._clients.update("start", seed_df, insert_new_clients)

    @scratch_scope()
    def merge(self, movements_df: DataFrame) -> None:
        """Merge one batch of movements."""
        events_df = movements_df.withColumns(
            {"closes": history.is_closure(), "last_mvt_id": F.col("mvt_id")}
        )
        events_df = events_df.select(
            "id_client", *self._DETAILS, "last_mvt_id", "event_ts", "closes"
        )
        latest_df = _get_latest_per_client(events_df.where("id_client IS NOT NULL"))
        changes_df = materialize(
            self._best_match(latest_df).select(*latest_df.columns, *self._GEOCODE),
            "changes",
        )
        if not (
            batch_id := changes_df.agg(
                F.hex(F.bit_xor(F.xxhash64("last_mvt_id")))
            ).first()[0]
        ):
            return
        closures_df = changes_df.where("closes").select(
            "id_client", "last_mvt_id", "event_ts"
        )
        self._closures.update(
            batch_id,
            closures_df,
            lambda df: _get_latest_per_client(df.union(closures_df)),
        )
        self._merge(batch_id, changes_df)

    @scratch_scope()
    def replay(self, movements_df: DataFrame) -> None:
        """Merge a backlog in batches, one per UTC month of receipt. The backlog is partitioned in a single pass."""
        df = materialize(
            movements_df.withColumn("month", utc_month("recu_ts")),
            "backlog",
            partition_by=["month"],
        )
        for (month,) in sorted(df.select("month").distinct().collect()):
            self.merge(df.where(F.col("month") == month))

    def clients(self) -> DataFrame:
        """Return the active clients, each with the ID and event time of their latest movement, if any."""
        return self._clients.read()


def geocode_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the geocoded clients, merge the monthly batches of changes into them, and return the result."""
    inputs = Inputs.in_folder(spark, data_dir)
    register = ClientRegister(Store(spark, output), inputs.best_match)
    register.start_from(inputs.customers)
    register.replay(inputs.movements)
    return register.clients().drop("event_ts")


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each client's address history, with one validity interval per period of residence in an area."""
    inputs = Inputs.in_folder(spark, data_dir)
    return history.build_address_history(inputs.movements, inputs.best_match).drop(
        "next"
    )


def move_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate relocations by origin and destination department, with the associated change in area income."""
    inputs = Inputs.in_folder(spark, data_dir)
    return history.compute_move_flows(
        history.build_address_history(inputs.movements, inputs.best_match),
        inputs.indicators,
    )


def month_end_client_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the change feed's active clients per department at each month end, with inflows and outflows."""
    inputs = Inputs.in_folder(spark, data_dir)
    last_month = inputs.movements.agg(utc_month(F.max("event_ts"))).scalar()
    return history.count_month_end_clients(
        history.build_address_history(inputs.movements, inputs.best_match), last_month
    )
