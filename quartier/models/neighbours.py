"""Approximate nearest neighbour search with an inverted file (IVF) index (Sivic and Zisserman 2003).

A sample of the points is used as centroids. Each point is assigned to the cell of its nearest centroid, and its
search probes only the cells of its few nearest centroids. The UDFs are nested so that they are serialised by
value, and executors do not need this package installed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartier.toolkit.joins import join_aggregate, repartition_by_keys
from quartier.toolkit.scratch import frees_scratch, materialize

PROBED_CELLS = 16
# Cells are split into tiles, each with at most roughly this many members and this many probes.
TILE_POINTS = 20_000

# Maximum number of distances that a task holds in memory at once.
_DISTANCES_PER_BLOCK = 2**20


def _with_nearest_cells(distinct_points: DataFrame, n_probed: int) -> DataFrame:
    """Add ``cells``, the nearest centroid indices, closest first. Uses about 2 sqrt(n) centroids for n points."""
    n_centroids = 2 * math.isqrt(distinct_points.count()) + n_probed
    centroids = np.array(
        [
            row.point
            for row in distinct_points.orderBy(F.xxhash64("point")).take(n_centroids)
        ]
    )
    step = _DISTANCES_PER_BLOCK // n_centroids + 1

    def assign_cells(batches):
        for block in (
            batch[start : start + step]
            for batch in batches
            for start in range(0, batch.num_rows, step)
        ):
            points = (
                block["point"]
                .flatten()
                .to_numpy()
                .reshape(block.num_rows, centroids.shape[1])
            )
            distance_scores = (centroids**2).sum(axis=1) - 2 * np.einsum(
                "pd,cd->pc", points, centroids
            )
            yield block.append_column(
                "cells",
                pa.array(np.argsort(distance_scores, axis=1)[:, :n_probed].tolist()),
            )

    return distinct_points.mapInArrow(
        assign_cells, f"{distinct_points.schema.toDDL()}, cells array<bigint>"
    )


def _assign_tiles(indexed_points: DataFrame, tile_points: int) -> DataFrame:
    """Split each cell into a grid of tiles, so that every probe-member pair appears in exactly one tile."""
    probes = indexed_points.select(
        "place", "point", F.posexplode("cells").alias("rank", "cell")
    )
    grid_shape = [
        F.ceil(count / tile_points)
        for count in (F.count_if(F.col("rank") == 0), F.count("*"))
    ]
    grid = join_aggregate(
        probes,
        probes.groupBy("cell").agg(*grid_shape).toDF("cell", "height", "width"),
        "cell",
    )
    bucket = "pmod(place, {})".format
    replicate = "explode(sequence(0L, {} - 1))".format
    member_rows = grid.selectExpr(
        "*",
        f"{bucket('height')} AS y",
        f"{replicate('width')} AS x",
        "true AS is_member",
    )
    probe_rows = grid.selectExpr(
        "*", f"{replicate('height')} AS y", f"{bucket('width')} AS x", "false"
    )
    return member_rows.where("rank = 0").union(probe_rows)


def _search_tiles(tiles: DataFrame, n_nearest: int) -> DataFrame:
    """Find the nearest members (``other``) of each probe (``place``) within each tile, including self-matches."""
    block_size = _DISTANCES_PER_BLOCK

    def search_tile(tile: pa.Table) -> pa.Table:
        point_ids = tile["place"].to_numpy()
        is_member = tile["is_member"].to_numpy()
        points = (
            tile["point"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(point_ids), -1)
        )
        members = np.flatnonzero(is_member)
        probes = np.flatnonzero(~is_member)
        top_k = min(n_nearest, len(members))
        neighbour_ids, distances = [], []
        for block in np.array_split(
            points[probes], 1 + len(probes) * len(members) // block_size
        ):
            diffs = block[:, None, :] - points[members]
            squared_distances = np.einsum("pmd,pmd->pm", diffs, diffs)
            nearest = np.argsort(squared_distances, axis=1)[:, :top_k]
            neighbour_ids.append(point_ids[members[nearest]].ravel())
            distances.append(
                np.sqrt(np.take_along_axis(squared_distances, nearest, axis=1)).ravel()
            )
        matches = {
            "other": np.concatenate(neighbour_ids),
            "distance": np.concatenate(distances),
        }
        return pa.table({"place": point_ids[probes].repeat(top_k), **matches})

    grouped = repartition_by_keys(tiles, "cell", "y", "x").groupBy("cell", "y", "x")
    return grouped.applyInArrow(
        search_tile, "place bigint, other bigint, distance double"
    )


@frees_scratch
def nearest_neighbours(
    points: DataFrame,
    key: str,
    k: int = 5,
    probed_cells: int = PROBED_CELLS,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per ``key``: ``neighbour``, rank ``pos`` and exact ``distance``.

    Rows are deduplicated on ``point`` before the search. Keys that share a point are equally near, so only
    ``k`` + 1 of them are kept as candidate neighbours.
    """
    hashed = points.withColumn("place", F.xxhash64("point"))
    distinct_points = materialize(hashed.select("place", "point").distinct(), "places")
    indexed_points = materialize(
        _with_nearest_cells(distinct_points, max(probed_cells, k + 1)), "cells"
    )
    matches = _search_tiles(_assign_tiles(indexed_points, tile_points), k + 1)

    def top_n(df: DataFrame, n: int, partition_by: str, *order_by: str) -> DataFrame:
        ranked = df.withColumn(
            "pos",
            F.row_number().over(Window.partitionBy(partition_by).orderBy(*order_by)),
        )
        return ranked.where(F.col("pos") <= n)

    nearest_points = top_n(matches, k + 1, "place", "distance", "other").drop("pos")
    top_keys = top_n(hashed, k + 1, "place", key).select(
        F.col("place").alias("other"), F.col(key).alias("neighbour")
    )
    candidates = hashed.join(nearest_points.join(top_keys, "other"), "place").where(
        F.col(key) != F.col("neighbour")
    )
    return top_n(candidates, k, key, "distance", "neighbour").select(
        key, "neighbour", "pos", "distance"
    )
