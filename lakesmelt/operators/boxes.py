"""2D bounding boxes, represented as structs of ``west``, ``east``, ``south`` and ``north``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _make_box(west: Column, east: Column, south: Column, north: Column) -> Column:
    return F.struct(
        west.alias("west"),
        east.alias("east"),
        south.alias("south"),
        north.alias("north"),
    )


def point_bounding_box() -> Column:
    """Return a zero-size bounding box at the row's ``east`` and ``north`` coordinates."""
    return _make_box(F.col("east"), F.col("east"), F.col("north"), F.col("north"))


def enclosing_box(box: Column) -> Column:
    """Aggregate boxes into their minimum bounding box."""
    return _make_box(
        F.min(box["west"]), F.max(box["east"]), F.min(box["south"]), F.max(box["north"])
    )


def euclidean_norm(dx: Column, dy: Column) -> Column:
    """Return the Euclidean norm of ``(dx, dy)``. Unlike ``hypot``, it is monotonic in each component's magnitude."""
    return F.sqrt(dx * dx + dy * dy)


def min_box_distance(box_a: Column, box_b: Column) -> Column:
    """Return the minimum distance between a point in ``box_a`` and a point in ``box_b``."""
    dx = F.greatest(
        box_a["west"] - box_b["east"], box_b["west"] - box_a["east"], F.lit(0.0)
    )
    dy = F.greatest(
        box_a["south"] - box_b["north"], box_b["south"] - box_a["north"], F.lit(0.0)
    )
    return euclidean_norm(dx, dy)


def max_box_distance(box_a: Column, box_b: Column) -> Column:
    """Return the maximum distance between a point in ``box_a`` and a point in ``box_b``."""
    dx = F.greatest(box_a["east"] - box_b["west"], box_b["east"] - box_a["west"])
    dy = F.greatest(box_a["north"] - box_b["south"], box_b["north"] - box_a["south"])
    return euclidean_norm(dx, dy)
