"""Exact k-nearest-neighbour join for 2D points, with no distance limit.

Candidates are sorted along a space-filling curve and packed into an R-tree with equal-count nodes, as in Kamel
and Faloutsos, "On Packing R-trees" (1993). All query points descend the tree together, one join per level, and
each prunes the bounding boxes that cannot contain one of its neighbours. Boxes adapt to point density, so
queries in dense areas and queries far outside the data both visit only a few boxes per level.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmelt.functions.numbers import signed_log
from lakesmelt.operators.boxes import (
    point_bounding_box,
    enclosing_box,
    max_box_distance,
    min_box_distance,
)
from lakesmelt.operators.joins import join_null_safe
from lakesmelt.operators.ranking import top_n_per_key
from lakesmelt.operators.sequencing import with_position

FAN_OUT = 16

_CURVE_BITS = 31
# A node with FAN_OUT children takes about 2 kB, so a level with this many nodes is safe to broadcast.
_MAX_BROADCAST_BOXES = 16_384


def nearest_neighbours(
    query_points: DataFrame,
    query_keys: Sequence[str],
    candidates: DataFrame,
    candidate_keys: Sequence[str],
    k: int,
) -> DataFrame:
    """Return the ``k`` nearest candidates for each query point, with both sides' keys and the ``distance``.

    Both sides must have unique keys and finite ``east`` and ``north``. Ties go to the smaller candidate key.
    """
    # Among candidates with identical coordinates, only the first ``k`` by key can be nearest neighbours.
    eligible = top_n_per_key(candidates, ["east", "north"], candidate_keys, k)
    eligible = eligible.select(*candidate_keys, "east", "north")
    entries = with_position(eligible, [_z_order_index(), "east", "north"]).select(
        (F.col("position") - 1).alias("node"),
        point_bounding_box().alias("box"),
        *candidate_keys,
    )
    root_entries, levels = _build_rtree(entries, k)

    queries = query_points.select(
        *query_keys, point_bounding_box().alias("here"), F.lit(math.inf).alias("reach")
    )
    frontier = queries.select("*", F.inline(_as_literal(root_entries)))
    for level in levels:
        pruned = _prune_frontier(frontier, query_keys).select(*queries.columns, "node")
        children = join_null_safe(pruned, level, ["node"], "inner").select(
            *queries.columns, F.inline("members")
        )
        frontier = children.filter(_min_distance_to_box() <= F.col("reach"))

    distances = frontier.select(
        *query_keys, *candidate_keys, _min_distance_to_box().alias("distance")
    )
    return top_n_per_key(distances, query_keys, ["distance", *candidate_keys], k).drop(
        "position"
    )


def _min_distance_to_box() -> Column:
    return min_box_distance(F.col("here"), F.col("box"))


def _z_order_index() -> Column:
    """Return a point's Z-order index. Coordinates are log-scaled so that any finite value fits."""
    log_bound = 710.0
    z_index = F.lit(0).cast("bigint")
    for axis, name in enumerate(("east", "north")):
        quantised = F.floor(
            (signed_log(F.col(name)) + log_bound) / (2 * log_bound) * 2**_CURVE_BITS
        )
        # Parsing binary digits as base 4 moves them to every second bit, ready for interleaving.
        spread_bits = F.conv(F.bin(quantised), 4, 10).cast("bigint")
        z_index = z_index.bitwiseOR(F.shiftleft(spread_bits, axis))
    return z_index


def _build_rtree(entries: DataFrame, k: int) -> tuple[DataFrame, list[DataFrame]]:
    """Return up to ``FAN_OUT`` root entries and the top-down levels mapping each ``node`` to its ``members``.

    Each node also stores its ``core``: the smallest box in its subtree that contains at least ``k`` candidates.
    """
    box, core = F.col("box"), F.col("core")
    levels, node_count = [], entries.count()
    entry_columns = entries.columns
    nodes = entries.withColumns({"size": F.lit(1), "core": F.when(F.lit(k == 1), box)})
    while node_count > FAN_OUT:
        node_count = math.ceil(node_count / FAN_OUT)
        parents = nodes.groupBy(F.expr(f"node div {FAN_OUT}").alias("node"))
        level = parents.agg(F.collect_list(F.struct(*entry_columns)).alias("members"))
        levels.insert(
            0, F.broadcast(level) if node_count <= _MAX_BROADCAST_BOXES else level
        )
        nodes = parents.agg(
            F.sum("size").alias("size"),
            enclosing_box(box).alias("box"),
            F.min_by(core, max_box_distance(core, core)).alias("core"),
        ).withColumn("core", F.coalesce(core, F.when(F.col("size") >= k, box)))
        entry_columns = ["node", "box", "core"]
    return nodes.select(*entry_columns), levels


def _as_literal(df: DataFrame) -> Column:
    rows_json = df.agg(F.to_json(F.collect_list(F.struct(*df.columns)))).first()[0]
    return F.from_json(F.lit(rows_json), f"array<{df.schema.simpleString()}>")


def _prune_frontier(frontier: DataFrame, query_keys: Sequence[str]) -> DataFrame:
    """Keep the boxes within each query's ``reach``, the search radius guaranteed to contain enough candidates."""
    radius = F.least("reach", max_box_distance(F.col("here"), F.col("core")))
    bounds = frontier.select(
        *query_keys,
        "here",
        "node",
        radius.alias("reach"),
        _min_distance_to_box().alias("closest"),
    )
    return bounds.withColumn(
        "reach", F.min("reach").over(Window.partitionBy(*query_keys))
    ).filter("closest <= reach")
