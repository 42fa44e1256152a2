"""Geospatial nearest-neighbour search with no distance limit and no cross join.

Places are indexed in a hierarchical 3D grid. The search runs from the coarsest level to the finest,
pruning for each point the cells that cannot contain a place as near as the best one found so far.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, sqrt, struct

from riverstage.functions.geo import cartesian_km, great_circle_km
from riverstage.operators.joins import choose_lookup_join
from riverstage.scratch import materialize

# Cell edge length per grid level, starting with a single cell that contains the Earth.
CELL_SIZES_KM = (16384, 2048, 256, 32, 4, 0.5)
# Pruning tolerance: keeps places that may tie once distances are rounded to millimetres.
MARGIN_KM = 0.001
AXES = ("x", "y", "z")


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """Return each point's ``code`` with its nearest place's ``nearest_code`` and ``distance_km``.

    Both tables have ``code``, ``lat`` and ``lon``; rows without coordinates are ignored. Distances
    are compared in whole millimetres, and ties go to the lowest code.
    """
    unique_places = places.groupBy("lat", "lon").agg(F.min("code").alias("code"))
    targets = materialize(_to_cartesian(unique_places, "place"))
    # No lookup below is larger than the finest cells and the places combined.
    finest_cells = _summarise_grid_cells(targets, *CELL_SIZES_KM[-2:])
    join = choose_lookup_join(
        finest_cells.unionByName(targets, allowMissingColumns=True)
    )
    point, place = col("point"), col("place")

    def euclidean_norm(offsets: list[Column]) -> Column:
        return sqrt(sum(offset * offset for offset in offsets))

    sample_distance = euclidean_norm(
        [col("sample")[axis] - point[axis] for axis in AXES]
    )
    clamped = {
        axis: least(greatest(point[axis], f"min_{axis}"), f"max_{axis}")
        for axis in AXES
    }
    bbox_distance = euclidean_norm([clamped[axis] - point[axis] for axis in AXES])
    frontier = _to_cartesian(points, "point").withColumn(
        "parent", _grid_cell(point, CELL_SIZES_KM[0])
    )
    for parent_km, cell_km in pairwise(CELL_SIZES_KM):
        frontier = materialize(
            join(
                frontier,
                _summarise_grid_cells(targets, parent_km, cell_km),
                ["parent"],
                ["point"],
                "inner",
            )
            .withColumn(
                "reach", F.min(sample_distance).over(Window.partitionBy("point.code"))
            )
            .filter(bbox_distance <= col("reach") + MARGIN_KM)
            .select("point", col("cube").alias("parent"))
        )

    places_by_cell = targets.withColumn("parent", _grid_cell(place, CELL_SIZES_KM[-1]))
    distance = great_circle_km(point["lat"], point["lon"], place["lat"], place["lon"])
    nearest = F.min(
        struct(F.round(distance, 6), place["code"].alias("code"), distance.alias("km"))
    )
    return (
        join(frontier, places_by_cell, ["parent"], ["point"], "inner")
        .groupBy("point.code")
        .agg(nearest["code"].alias("nearest_code"), nearest["km"].alias("distance_km"))
    )


def _to_cartesian(df: DataFrame, output_col: str) -> DataFrame:
    lat, lon = (col(axis).cast("double").alias(axis) for axis in ("lat", "lon"))
    position = [
        coord.alias(axis)
        for axis, coord in zip(AXES, cartesian_km(lat, lon), strict=True)
    ]
    with_coords = df.dropna(subset=["lat", "lon"])
    return with_coords.select(struct("code", lat, lon, *position).alias(output_col))


def _grid_cell(position: Column, cell_km: float) -> Column:
    offset_km = CELL_SIZES_KM[0] / 2
    return struct(
        *[floor((position[axis] + offset_km) / cell_km).alias(axis) for axis in AXES]
    )


def _summarise_grid_cells(
    targets: DataFrame, parent_km: float, cell_km: float
) -> DataFrame:
    """Return each non-empty cell with its parent, its places' bounding box and a sample place."""
    place = col("place")
    cells = targets.groupBy(
        _grid_cell(place, parent_km).alias("parent"),
        _grid_cell(place, cell_km).alias("cube"),
    )
    return cells.agg(
        F.min(struct(*[place[axis].alias(axis) for axis in AXES])).alias("sample"),
        *[F.min(place[axis]).alias(f"min_{axis}") for axis in AXES],
        *[F.max(place[axis]).alias(f"max_{axis}") for axis in AXES],
    )
