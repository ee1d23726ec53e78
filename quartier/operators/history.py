"""Build client address history from the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartier.functions import geo
from quartier.functions.base import or_unknown, utc_month
from quartier.operators.areas import get_area_indicators
from quartier.operators.geocode import BestMatch
from quartier.toolkit.joins import join_lookup
from quartier.toolkit.ordering import SLICE_COLUMN, with_range_slices

# The mvt_type of a client closure. Any other type, including null, is an upsert of the client's details.
CLOSURE = "S"


def is_closure() -> Column:
    return F.col("mvt_type").eqNullSafe(CLOSURE)


def get_closed_clients(movements: DataFrame) -> DataFrame:
    """Return each ``id_client`` whose latest movement by event time is a closure."""
    is_closed = F.max_by(is_closure(), F.struct("event_ts", "mvt_id")).alias(
        "is_closed"
    )
    clients = (
        movements.where("id_client IS NOT NULL").groupBy("id_client").agg(is_closed)
    )
    return clients.where("is_closed").select("id_client")


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge consecutive intervals in the same area, per client and range slice.

    An interval with a non-null ``next`` has already ended and is not merged with the following one.
    """
    window = Window.partitionBy("id_client", SLICE_COLUMN).orderBy(
        "valid_from", "first_mvt_id"
    )
    same_area = F.lag("codgeo").over(window).eqNullSafe(F.col("codgeo"))
    extends_previous = same_area & F.lag(F.isnull("next"), 1, False).over(window)
    next_interval = F.lead(F.struct("valid_from", "c_insee", "codgeo")).over(window)
    return (
        intervals.withColumns(
            {"starts": ~extends_previous, "next": F.coalesce("next", next_interval)}
        )
        .withColumn(
            "run",
            F.count_if("starts").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("id_client", SLICE_COLUMN, "run", "codgeo")
        .agg(
            F.expr("min(struct(valid_from, first_mvt_id, c_insee)) AS first"),
            F.expr("max_by(next, struct(valid_from, first_mvt_id)) AS next"),
            F.sum("n_movements").alias("n_movements"),
        )
        .select(
            "id_client", SLICE_COLUMN, "run", "codgeo", "first.*", "next", "n_movements"
        )
    )


def build_address_history(movements: DataFrame, best_match: BestMatch) -> DataFrame:
    """Build each client's intervals of continuous residence in one area, by event time.

    Redelivered movements are deduplicated. ``valid_to`` is when the client moved or was closed, and ``next`` is
    the destination. The feed may be heavily skewed towards one client, so intervals are first merged within
    evenly sized range slices. Only the first and last intervals of a slice can cross its boundaries, so only
    those are merged in a second pass.
    """
    is_open = ~is_closure()
    address_events = best_match(movements.where("id_client IS NOT NULL")).select(
        "id_client",
        F.col("event_ts").alias("valid_from"),
        F.col("mvt_id").alias("first_mvt_id"),
        F.when(is_open, F.col("c_insee")).alias("c_insee"),
        F.when(is_open, F.col("codgeo")).alias("codgeo"),
    )
    intervals = with_range_slices(
        address_events.distinct(), ["id_client", "valid_from", "first_mvt_id"]
    ).selectExpr(
        "*",
        "if(false, struct(valid_from, c_insee, codgeo), NULL) AS next",
        "1L AS n_movements",
    )
    partially_merged = _merge_adjacent_intervals(intervals).withColumn(
        SLICE_COLUMN, F.expr(f"if(run = 1 OR next IS NULL, -1, {SLICE_COLUMN})")
    )
    return (
        _merge_adjacent_intervals(partially_merged)
        .where("codgeo IS NOT NULL")
        .withColumn("valid_to", F.col("next.valid_from"))
        .select(
            "first_mvt_id",
            "id_client",
            "codgeo",
            "c_insee",
            "valid_from",
            "valid_to",
            "n_movements",
            "next",
        )
    )


def compute_move_flows(address_history: DataFrame, indicators: DataFrame) -> DataFrame:
    """Aggregate direct moves between communes by department pair, with the mean area income before and after."""
    moves = address_history.where("c_insee != next.c_insee").select(
        "id_client",
        geo.dept_of("c_insee").alias("from_dept"),
        geo.dept_of("next.c_insee").alias("to_dept"),
        F.col("codgeo").alias("from_area"),
        F.col("next.codgeo").alias("to_area"),
    )
    incomes = get_area_indicators(indicators, ["rev"]).selectExpr(
        "codgeo", "double(rev)"
    )
    moves = join_lookup(moves, incomes.toDF("from_area", "rev_before"), "from_area")
    moves = join_lookup(moves, incomes.toDF("to_area", "rev_after"), "to_area")
    return moves.groupBy("from_dept", "to_dept").agg(
        F.count("*").alias("n_moves"),
        F.count_distinct("id_client").alias("n_clients"),
        F.expr("avg(if(rev_after IS NULL, NULL, rev_before)) AS mean_rev_before"),
        F.expr("avg(if(rev_before IS NULL, NULL, rev_after)) AS mean_rev_after"),
    )


def count_month_end_clients(
    address_history: DataFrame, last_month: Column
) -> DataFrame:
    """Count active clients, arrivals and departures per department at each UTC month end up to ``last_month``.

    Each interval contributes one arrival and, once ended, one departure, regardless of duration; the active count
    is their net running total. A client's departure and arrival in the same department and month cancel out.
    """
    deltas = address_history.select(
        "id_client",
        or_unknown(geo.dept_of("c_insee")).alias("dept"),
        F.expr("stack(2, valid_from, 1, valid_to, -1) AS (instant, step)"),
    )
    flows = (
        deltas.where("instant IS NOT NULL")
        .groupBy("id_client", "dept", utc_month("instant").alias("month"))
        .agg(F.sum("step").alias("net"))
        .groupBy("dept", "month")
        .agg(
            F.expr("count_if(net > 0) AS arrivals"),
            F.expr("count_if(net < 0) AS departures"),
        )
    )
    dept_window = Window.partitionBy("dept").orderBy("month")
    return (
        flows.withColumns(
            {
                "n_active": F.sum(F.expr("arrivals - departures")).over(dept_window),
                "holds_until": F.add_months(F.lead("month").over(dept_window), -1),
            }
        )
        .withColumn("holds_until", F.coalesce("holds_until", last_month))
        .withColumn(
            "months_later",
            F.explode(F.expr("sequence(0, int(months_between(holds_until, month)))")),
        )
        .selectExpr(
            "add_months(month, months_later) AS month_start",
            "dept",
            "n_active",
            "if(months_later = 0, arrivals, 0) AS n_in",
            "if(months_later = 0, departures, 0) AS n_out",
        )
        .where("n_active > 0 OR n_out > 0")
    )
