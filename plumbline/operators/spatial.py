"""Point-in-polygon as an equi-join on grid cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    log,
    sequence,
    struct,
    when,
)

from plumbline.functions.geometry import (
    contains_point,
    is_finite,
    is_polygon,
    ring_edges,
)
from plumbline.operators.joins import lookup, materialize_for_lookups

_GRID_STEP = 4.0
_MIN_EXTENT = 1e-9
_CELL_KEYS = ["_grid", "_column", "_row"]


def containing_polygons(
    points: DataFrame, polygons: DataFrame, keys: Sequence[str], polygon_id: str
) -> DataFrame:
    """Count the polygons that strictly contain each point and return the one with the smallest id.

    ``points`` has one row per ``keys`` with ``x`` and ``y``; ``polygons`` has one per ``polygon_id``
    with a ``ring``. The result has ``keys``, ``matches`` and the first match's columns except ``ring``.
    Invalid rings and coordinates never match.

    Each polygon's bounding box is indexed at the grid level whose cell size is 25% to 100% of its
    extent, so it covers at most 25 cells regardless of its size. Each point probes one cell per
    level in use, and edges are joined only for polygons whose bounding box contains the point.
    """
    attribute_columns = [
        name for name in polygons.columns if name not in (polygon_id, "ring")
    ]
    valid_polygons = polygons.filter(is_polygon("ring"))
    boxes = _bounding_boxes(valid_polygons, polygon_id)
    # Cell sizes are powers of four within the range of a double, so there are few levels to collect.
    grid_levels = sorted(
        row["_grid"] for row in boxes.select("_grid").distinct().collect()
    ) or [0]
    polygon_cells = boxes.withColumn(
        "_column", _explode_cell_range("_west", "_east")
    ).withColumn("_row", _explode_cell_range("_south", "_north"))

    x, y = col("x"), col("y")
    points = materialize_for_lookups(points.select(*keys, x, y), polygons)
    point_cells = points.select(
        *keys, x, y, explode(lit(grid_levels)).alias("_grid")
    ).withColumns(
        {
            "_column": when(is_finite(x), _cell_index(x)),
            "_row": when(is_finite(y), _cell_index(y)),
        }
    )
    in_box = x.between(col("_west"), col("_east")) & y.between(
        col("_south"), col("_north")
    )
    # Also keep each point's rows at the first grid level, so points without candidates are not dropped.
    candidates = (
        lookup(point_cells, polygon_cells, _CELL_KEYS, spread_by=keys)
        .filter(in_box | (col("_grid") == grid_levels[0]))
        .select(*keys, x, y, when(in_box, col(polygon_id)).alias(polygon_id))
    )
    polygon_edges = valid_polygons.select(
        polygon_id, *attribute_columns, ring_edges("ring").alias("_edges")
    )
    match = when(contains_point("_edges", x, y), struct(polygon_id, *attribute_columns))
    return (
        lookup(
            materialize_for_lookups(candidates, polygons),
            polygon_edges,
            [polygon_id],
            spread_by=keys,
        )
        .select(*keys, match.alias("_match"))
        .groupBy(*keys)
        .agg(
            count("_match").cast("int").alias("matches"),
            F.min("_match").alias("_first"),
        )
        .select(*keys, "matches", "_first.*")
    )


def _cell_index(coordinate: Column) -> Column:
    return floor(coordinate / F.pow(_GRID_STEP, "_grid"))


def _explode_cell_range(min_column: str, max_column: str) -> Column:
    return explode(sequence(_cell_index(col(min_column)), _cell_index(col(max_column))))


def _bounding_boxes(polygons: DataFrame, polygon_id: str) -> DataFrame:
    boxes = polygons.select(
        polygon_id,
        array_min("ring.x").alias("_west"),
        array_max("ring.x").alias("_east"),
        array_min("ring.y").alias("_south"),
        array_max("ring.y").alias("_north"),
    )
    width = col("_east") - col("_west")
    height = col("_north") - col("_south")
    extent = greatest(width, height, lit(_MIN_EXTENT))
    return boxes.withColumn("_grid", floor(log(_GRID_STEP, extent)).cast("int"))
