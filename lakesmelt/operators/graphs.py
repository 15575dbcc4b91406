"""Connected components, shortest paths and value propagation over a ``source``/``target`` edge list.

On a chain, each algorithm needs a number of iterations logarithmic in the chain's length. Every iteration is
materialised to shared storage, so neither long chains nor executor loss force a full recomputation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesmelt.operators.joins import lookup_join
from lakesmelt.session import get_shuffle_partitions
from lakesmelt.storage import delete_materialised
from lakesmelt.workspace import materialise, materialise_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``group``, the smallest node in its component. That smallest node is omitted.

    In each iteration, every node hooks onto its smallest neighbour and the resulting trees are contracted to their
    roots, following Shiloach and Vishkin, "An O(log n) Parallel Connectivity Algorithm" (1982). Parents are chosen
    by aggregation, so the edges of a high-degree node never all end up in one task.
    """
    components = None
    remaining, edge_count = materialise_with_count(_normalise_edges(edges), "links")
    while components is None or edge_count:
        parents = remaining.groupBy(F.col("target").alias("node")).agg(
            F.min("source").alias("group")
        )
        roots = materialise(_compress_paths(parents), "roots")
        components = (
            roots
            if components is None
            else _replace_with_parent(components, "group", roots).unionByName(roots)
        )
        contracted = _replace_with_parent(
            _replace_with_parent(remaining, "source", roots), "target", roots
        )
        previous, (remaining, edge_count) = remaining, materialise_with_count(
            _normalise_edges(contracted), "links"
        )
        delete_materialised(previous)
    return components


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point each node at its root. Only internal nodes are iterated, quadrupling the jump length each time."""
    internal = parents.join(
        parents.select(F.col("group").alias("node")).distinct(), "node", "left_semi"
    )
    internal, count = materialise_with_count(internal, "hooks")
    while (
        count
        and not internal.join(
            internal.select(F.col("node").alias("group")), "group", "left_semi"
        ).isEmpty()
    ):
        ancestors = internal
        for _ in range(3):
            ancestors = _replace_with_parent(ancestors, "group", internal)
        previous = internal
        internal = materialise(ancestors, "hooks")
        delete_materialised(previous)
    return _replace_with_parent(parents, "group", internal)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its smaller to its larger node, and deduplicate."""
    endpoints = ("source", "target")
    non_loop_edges = edges.filter(F.col("source") != F.col("target"))
    return non_loop_edges.select(
        F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
    ).distinct()


def _replace_with_parent(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    parent_lookup = parents.select(
        F.col("node").alias(column), F.col("group").alias("_to")
    )
    return (
        df.join(parent_lookup, column, "left")
        .withColumn(column, F.coalesce("_to", column))
        .drop("_to")
    )


def label_components(
    members: DataFrame, member_key: str, node_key: str, edges: DataFrame
) -> DataFrame:
    """Add ``first_member``, the smallest ``member_key`` in each row's connected component, and ``group_size``.

    ``node_key`` maps each row of ``members`` to one graph node, which may have no edges.
    """
    components = connected_components(edges).withColumnsRenamed(
        {"node": node_key, "group": "_group"}
    )
    labelled = members.join(components, node_key, "left").withColumn(
        "_group", F.coalesce("_group", node_key)
    )
    labelled = materialise(labelled, "groups")
    sizes = labelled.groupBy("_group").agg(
        F.min(member_key).alias("first_member"), F.count("*").alias("group_size")
    )
    # Most members are singletons, so excluding them keeps the lookup table small.
    non_singletons = materialise(sizes.filter(F.col("group_size") > 1), "sizes")
    defaults = {
        "first_member": F.coalesce("first_member", member_key),
        "group_size": F.coalesce("group_size", F.lit(1)),
    }
    return (
        lookup_join(labelled, non_singletons, ["_group"])
        .withColumns(defaults)
        .drop("_group")
    )


def build_edges_by_shared_values(
    df: DataFrame, node_key: str, match_columns: Sequence[str]
) -> DataFrame:
    """Connect all nodes with equal ``match_columns`` values, using at most one edge per row instead of all pairs.

    Nodes that share a value are salted into buckets. Each node links to its bucket's minimum, and those link to
    the overall minimum, so a heavily skewed value is never processed in a single task.
    """
    salt = F.pmod(F.xxhash64(node_key), F.lit(get_shuffle_partitions(df.sparkSession)))
    salted = df.select(
        *match_columns, F.col(node_key).alias("source"), salt.alias("_salt")
    )
    to_bucket_min = salted.withColumn(
        "target", F.min("source").over(Window.partitionBy(*match_columns, "_salt"))
    )
    bucket_minima = to_bucket_min.filter(F.col("source") == F.col("target"))
    to_overall_min = bucket_minima.withColumn(
        "target", F.min("source").over(Window.partitionBy(*match_columns))
    )
    edges = to_bucket_min.unionByName(to_overall_min).select("source", "target")
    return edges.filter(F.col("source") != F.col("target"))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` along directed edges from each ``source`` to every other reachable ``target``.

    Once all paths of up to n hops are known, any longer shortest path of up to 2n hops is a path of exactly
    n hops followed by a known path, so each iteration doubles n.
    """
    not_self_loop = F.col("source") != F.col("target")
    direct_edges = edges.select("source", "target").filter(not_self_loop).distinct()
    paths, frontier_count = materialise_with_count(
        direct_edges.withColumn("hops", F.lit(1)), "paths"
    )
    max_hops = 1
    while frontier_count:
        prefixes = paths.filter(F.col("hops") == max_hops).select(
            "source", F.col("target").alias("via")
        )
        suffixes = paths.select(
            F.col("source").alias("via"),
            "target",
            (F.col("hops") + max_hops).alias("hops"),
        )
        # A hub joins every incoming path to every outgoing path, so spread the incoming ones to avoid skew.
        prefixes = prefixes.repartition(
            get_shuffle_partitions(edges.sparkSession), "source"
        )
        extended = (
            lookup_join(prefixes, suffixes, ["via"], "inner")
            .drop("via")
            .filter(not_self_loop)
        )
        shortest = (
            paths.unionByName(extended)
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
        max_hops *= 2
        previous, (paths, frontier_count) = paths, materialise_with_count(
            shortest, "paths", F.col("hops") == max_hops
        )
        delete_materialised(previous)
    return paths


def propagate_upstream_max(edges: DataFrame, values: DataFrame) -> DataFrame:
    """For each ``node`` in ``values``, return the maximum ``value`` over itself and all its upstream nodes.

    Values propagate along the edges until convergence, so no iteration holds more rows than nodes plus edges.
    Each node also keeps one shortcut to an upstream node (pointer jumping). The jump length doubles every iteration
    and resets once it could span all edges, to pick up values that entered a chain from a side branch.
    """
    edges, edge_count = materialise_with_count(
        edges.filter(F.col("source") != F.col("target")).distinct(), "links"
    )
    initial_shortcuts = edges.groupBy(F.col("target").alias("node")).agg(
        F.min("source").alias("shortcut")
    )
    current = materialise(values, "values")
    changes = 1
    jump_length = 1
    while changes:
        state = (
            current
            if jump_length > 1
            else current.select("node", "value").join(initial_shortcuts, "node", "left")
        )
        messages = edges.join(
            state.select(F.col("node").alias("source"), "value"), "source"
        )
        neighbour_max = messages.groupBy(F.col("target").alias("node")).agg(
            F.max("value").alias("direct")
        )
        shortcut_state = state.select("node", "value", "shortcut").toDF(
            "shortcut", "distant", "farther"
        )
        max_value = F.greatest("value", "direct", "distant")
        candidates = state.join(neighbour_max, "node", "left").join(
            shortcut_state, "shortcut", "left"
        )
        updated = candidates.select("node", max_value, "farther", "value").toDF(
            "node", "value", "shortcut", "old"
        )
        previous, (current, changes) = current, materialise_with_count(
            updated, "values", F.col("value") > F.col("old")
        )
        delete_materialised(previous)
        jump_length = 2 * jump_length if 2 * jump_length <= edge_count else 1
    return current.select("node", "value")
