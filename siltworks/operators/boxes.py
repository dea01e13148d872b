"""Spatial join of points to bounding boxes, implemented as an equi-join on grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame

from siltworks.operators.joins import many_to_many_join

# A grid of level n has cells of 4**n degrees: from about 2 metres to a quarter of the globe.
FINEST_LEVEL, COARSEST_LEVEL = -8, 3
# Coordinates are clamped to this bound, so out-of-range boxes still cover only a few cells.
GRID_EDGE_DEGREES = 180


def join_points_to_boxes(
    points: DataFrame, boxes: DataFrame, point_id: str, box_id: str
) -> DataFrame:
    """Join points (`latitude`, `longitude`) to the boxes that contain them, boundaries included.

    Boxes must have finite `south`, `north`, `west` and `east`. On each axis, a box uses the grid
    level whose cells are just smaller than its extent, so boxes of any size cover only a few cells
    and produce few false-positive candidates. Points are indexed only at levels used by some box.
    """
    boxes = boxes.selectExpr(
        "*",
        f"{_grid_level_sql('south', 'north')} AS _lat_level",
        f"{_grid_level_sql('west', 'east')} AS _lng_level",
    )
    # Safe to collect: at most one row per pair of levels.
    level_pairs = boxes.select("_lat_level", "_lng_level").distinct().collect() or [
        (0, 0)
    ]
    level_pairs_sql = ", ".join(
        f"struct({lat} AS _lat_level, {lng} AS _lng_level)" for lat, lng in level_pairs
    )

    lat_cells_sql = f"sequence({_grid_cell_sql('south', '_lat_level')}, {_grid_cell_sql('north', '_lat_level')})"
    lng_cells_sql = f"sequence({_grid_cell_sql('west', '_lng_level')}, {_grid_cell_sql('east', '_lng_level')})"
    box_cells = boxes.selectExpr(
        "*", f"explode({lat_cells_sql}) AS _lat_cell"
    ).selectExpr("*", f"explode({lng_cells_sql}) AS _lng_cell")
    point_cells = (
        points.where("latitude IS NOT NULL AND longitude IS NOT NULL")
        .selectExpr("*", f"inline(array({level_pairs_sql}))")
        .selectExpr(
            "*",
            f"{_grid_cell_sql('latitude', '_lat_level')} AS _lat_cell",
            f"{_grid_cell_sql('longitude', '_lng_level')} AS _lng_cell",
        )
    )
    join_keys = ["_lat_level", "_lng_level", "_lat_cell", "_lng_cell"]
    return (
        many_to_many_join(point_cells, box_cells, join_keys, point_id, box_id)
        .where("double(latitude) BETWEEN south AND north")
        .where("double(longitude) BETWEEN west AND east")
        .drop(*join_keys)
    )


def _clamp_sql(coordinate: str) -> str:
    return f"least(greatest(double({coordinate}), -{GRID_EDGE_DEGREES}), {GRID_EDGE_DEGREES})"


def _grid_level_sql(low: str, high: str) -> str:
    extent = f"greatest({_clamp_sql(high)} - {_clamp_sql(low)}, pow(4, {FINEST_LEVEL}))"
    return f"int(least(floor(log(4, {extent})), {COARSEST_LEVEL}))"


def _grid_cell_sql(coordinate: str, level: str) -> str:
    return f"floor({_clamp_sql(coordinate)} / pow(4, {level}))"
