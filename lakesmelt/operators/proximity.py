"""Single-linkage clustering of 2D points with a distance threshold.

A grid avoids comparing all pairs of points. Cells are small enough that all points in a cell share a cluster,
so only connectivity between nearby cells needs testing. A few sample points (witnesses) per cell resolve this
for sparse cells and most dense ones. When both the samples and the bounding boxes are inconclusive, the two
cells are split into quadrants and tested again, which keeps the result exact.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions.numbers import grid_index
from lakesmelt.operators.boxes import (
    point_bounding_box,
    enclosing_box,
    min_box_distance,
)
from lakesmelt.operators.graphs import label_components
from lakesmelt.operators.ranking import top_n_per_key
from lakesmelt.workspace import materialise

WITNESSES_PER_TILE = 8

# At this ratio, a cell's diagonal is shorter than the radius, and points within the radius are at most two cells apart.
_CELL_SIDE_PER_RADIUS = 0.64
# Visit each pair of cells at most two apart only once, starting from the western or southern cell.
_FORWARD_NEIGHBOUR_OFFSETS = [
    offset for offset in product(range(-2, 3), repeat=2) if offset > (0, 0)
]


def group_by_proximity(
    points: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    """Group points that are transitively connected by distances of at most ``radius``.

    ``points`` must have unique ``keys`` and finite ``east`` and ``north``. Returns the keys, the group's
    smallest key as the struct ``first_member``, and the ``group_size``.
    """
    cell_size = radius * _CELL_SIDE_PER_RADIUS
    members = points.select(
        F.struct(*keys).alias("member"),
        "east",
        "north",
        _grid_cell(cell_size).alias("cell"),
    )
    members = materialise(members, "spots")
    edges = _find_connected_cells(
        members.select("cell", "east", "north").distinct(), cell_size, radius
    )
    labelled = label_components(
        members.select("member", "cell"), "member", "cell", edges
    )
    return labelled.select("member.*", "first_member", "group_size")


def _grid_cell(cell_size: float) -> Column:
    return F.struct(
        grid_index(F.col("east"), cell_size).alias("x"),
        grid_index(F.col("north"), cell_size).alias("y"),
    )


def _build_tiles(points: DataFrame, tile_size: float) -> DataFrame:
    """Return one ``tile`` struct per non-empty grid square, with its bounding box, point count and sample points."""
    keys = ["cell", "parent", "square"]
    tiled = points.withColumns(
        {
            "parent": _grid_cell(2 * tile_size),
            "square": _grid_cell(tile_size),
            "box": point_bounding_box(),
        }
    )
    extents = tiled.groupBy(*keys).agg(
        enclosing_box(F.col("box")).alias("box"), F.count("*").alias("size")
    )
    samples = (
        top_n_per_key(tiled, keys, [F.xxhash64("east", "north")], WITNESSES_PER_TILE)
        .groupBy(*keys)
        .agg(F.collect_list("box").alias("witnesses"))
    )
    return extents.join(samples, keys).select(F.struct("*").alias("tile"))


def _find_connected_cells(
    points: DataFrame, tile_size: float, radius: float
) -> DataFrame:
    """Return an edge for each pair of cells with points at most ``radius`` apart."""
    edge_batches = []
    pairs = _adjacent_pairs(_build_tiles(points, tile_size))
    while True:
        classified = materialise(_classify_tile_pairs(pairs, radius), "cell-pairs")
        edges = classified.filter("touching").select("source", "target").distinct()
        edge_batches.append(edges)
        unresolved = classified.filter(~F.col("touching")).join(
            edges, ["source", "target"], "left_anti"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, edge_batches)
        cells_to_split = unresolved.select(
            F.explode(F.array("source", "target")).alias("cell")
        ).distinct()
        tile_size /= 2
        pairs = _subdivide_pairs(
            unresolved,
            _build_tiles(points.join(cells_to_split, "cell", "left_semi"), tile_size),
        )


def _adjacent_pairs(tiles: DataFrame) -> DataFrame:
    x, y = F.col("tile.cell.x"), F.col("tile.cell.y")
    neighbours = F.array(
        *[
            F.struct((x + dx).alias("x"), (y + dy).alias("y"))
            for dx, dy in _FORWARD_NEIGHBOUR_OFFSETS
        ]
    )
    left_tiles = tiles.select(
        F.col("tile").alias("one"), F.explode(neighbours).alias("cell")
    )
    return left_tiles.join(
        tiles.select(F.col("tile").alias("other"), "tile.cell"), "cell"
    )


def _subdivide_pairs(unresolved: DataFrame, quadrants: DataFrame) -> DataFrame:
    pairs = unresolved
    for cell_key, side in (("source", "one"), ("target", "other")):
        square_key = f"{side}_square"
        child_tiles = quadrants.select(
            F.col("tile.cell").alias(cell_key),
            F.col("tile.parent").alias(square_key),
            F.col("tile").alias(side),
        )
        pairs = pairs.join(child_tiles, [cell_key, square_key])
    return pairs


def _classify_tile_pairs(pairs: DataFrame, radius: float) -> DataFrame:
    """Flag tile pairs with samples within ``radius`` as ``touching``, and drop pairs proven to be too far apart."""

    def is_near(left: Column, right: Column) -> Column:
        return min_box_distance(left, right) <= radius

    is_connected = F.exists(
        "one.witnesses", lambda a: F.exists("other.witnesses", lambda b: is_near(a, b))
    )
    has_unsampled_points = F.greatest("one.size", "other.size") > WITNESSES_PER_TILE
    return pairs.filter(
        is_near(F.col("one.box"), F.col("other.box"))
        & (has_unsampled_points | is_connected)
    ).select(
        F.col("one.cell").alias("source"),
        F.col("other.cell").alias("target"),
        F.col("one.square").alias("one_square"),
        F.col("other.square").alias("other_square"),
        is_connected.alias("touching"),
    )
