"""Tests comparing operators with brute-force results on skewed data, where one key has at least a third of the rows."""

import math
import re
import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from lakesmelt.operators import cleaning, graphs, series
from lakesmelt.operators.clustering import fit_clusters
from lakesmelt.operators.joins import lookup_join
from lakesmelt.operators.nearest import nearest_neighbours
from lakesmelt.operators.proximity import group_by_proximity
from lakesmelt.operators.ranking import sort_rows
from lakesmelt.operators.sequencing import (
    as_of_join,
    exact_median,
    with_sequence_columns,
    with_position,
)
from tests.comparison import (
    assert_same_rows,
    find_connected_components,
    physical_plan,
    collect_rows,
)
from tests.sessions import watching_writes

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

START = datetime(1969, 11, 1)


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("limit", [2**20, 0], ids=["broadcast", "salted"])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join(spark, limit, how):
    facts = [(1 if i % 2 else [None, 2, 3, 4, 5][i % 5], i) for i in range(600)]
    dimension = [(1, "one"), (1, "again"), (None, "none"), (2, "two"), (9, "unused")]
    joined_df = lookup_join(
        spark.createDataFrame(facts, "key bigint, note bigint"),
        spark.createDataFrame(dimension, "key int, note string"),
        ["key"],
        how,
        limit,
    )
    unmatched = [None] if how == "left" else []
    expected = [
        (*fact, note)
        for fact in facts
        for note in [n for key, n in dimension if key == fact[0]] or unmatched
    ]
    assert joined_df.columns == ["key", "note_x", "note_y"]
    assert re.search(r"\w+Join", physical_plan(joined_df))[0] == (
        "BroadcastHashJoin" if limit else "SortMergeJoin"
    )
    assert_same_rows(joined_df, expected)


def test_salted_join_spreads_skewed_fact_key(spark):
    facts_df = spark.range(70_000, numPartitions=14).select(
        F.expr("if(id % 10 < 9, 0, id)").alias("key")
    )
    dimension_df = spark.range(70_000).select(F.col("id").alias("key"), "id")
    assert (
        get_max_partition_fraction(
            lookup_join(facts_df, dimension_df, ["key"], broadcast_limit=0)
        )
        < 0.5
    )
    assert lookup_join(
        facts_df.limit(0), dimension_df, ["key"], broadcast_limit=0
    ).isEmpty()


def test_salted_join_spreads_skewed_dimension_key(spark):
    facts_df = spark.range(-2, 3).select(F.col("id").alias("key"))
    dimension_df = spark.range(70_000, numPartitions=14).select(
        F.expr("if(id % 10 < 9, 0, id)").alias("key"), "id"
    )
    joined_df = lookup_join(facts_df, dimension_df, ["key"], broadcast_limit=0)
    assert get_max_partition_fraction(joined_df) < 0.5
    assert_same_rows(
        joined_df.groupBy("key").count(),
        [(-2, 1), (-1, 1), (0, 63_000), (1, 1), (2, 1)],
    )


def test_with_position_spreads_ties_across_partitions(spark):
    df = spark.range(9000, numPartitions=9).select(
        F.expr("if(id % 10 < 9, 50, id % 100)").alias("value")
    )
    numbered_df = with_position(df, ["value"])
    values = sorted(value for (value,) in df.collect())
    assert collect_rows(numbered_df) == [
        (value, position) for position, value in enumerate(values, start=1)
    ]
    assert get_max_partition_fraction(numbered_df) < 0.3


def test_as_of_join_propagates_state_across_partitions(spark):
    states = [(1, None, 0), (1, 50, 2), (1, 50, 1), (2, 10, 3), (None, 5, 4), (4, 0, 5)]
    facts = [
        (i, 1 if i % 2 else [None, 2, 3][i % 3], i % 100 or None) for i in range(900)
    ]

    def get_serial_as_of(key, time):
        matches = [
            (ts or 0, serial)
            for k, ts, serial in states
            if k == key and (ts is None or ts <= (time or -1))
        ]
        return max(matches)[1] if matches else None

    joined_df = as_of_join(
        spark.createDataFrame(facts, "number int, key int, time int"),
        spark.createDataFrame(states, "key int, time int, serial int"),
        ["key"],
        "time",
        ["serial"],
    )
    assert_same_rows(
        joined_df.select("number", "state.serial"),
        [(fact[0], get_serial_as_of(*fact[1:])) for fact in facts],
    )


def test_sequence_columns_and_medians_across_partitions(spark):
    rng = Random(2)
    keys = [
        rng.choice([None, "hot", "hot", str(rng.randrange(40))]) for _ in range(500)
    ]
    rows = [(key, time, rng.randrange(9) / 2) for time, key in enumerate(keys)]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, time int, value double"
    )
    groups = defaultdict(list)
    for key, time, value in rows:
        groups[key].append((time, value))

    expected = []
    for members in groups.values():
        padded = [(None, None), *members, (None, None)]
        for position, (time, _) in enumerate(members, start=1):
            expected.append(
                (
                    time,
                    position,
                    len(members),
                    padded[position - 1][1],
                    padded[position + 1][0],
                )
            )
    sequenced_df = with_sequence_columns(df, ["key"], ["time"], ["value"])
    assert_same_rows(
        sequenced_df.select(
            "time", "position", "group_size", "previous.value", "following.time"
        ),
        expected,
    )
    assert_same_rows(
        exact_median(df, ["key"], "value"),
        [
            (key, len(members), statistics.median(value for _, value in members))
            for key, members in groups.items()
        ],
    )


@pytest.fixture
def hourly(spark):
    """Return hourly series that cross several block boundaries, with and without gaps, as a dict and a DataFrame."""
    rng = Random(4)
    fill_rates = {"whole": 1.0, "gappy": 0.8, "sparse": 0.25}
    values = {
        key: {
            hour: float(rng.randrange(-9, 9))
            for hour in range(3 * series.BLOCK_HOURS)
            if rng.random() < fill_rate
        }
        for key, fill_rate in fill_rates.items()
    }
    rows = [
        (key, at_hour(hour), value)
        for key, readings in values.items()
        for hour, value in readings.items()
    ]
    return values, spark.createDataFrame(
        rows, "key string, time timestamp_ntz, value double"
    )


def at_hour(hour):
    return START + timedelta(hours=hour)


def test_rolling_totals(hourly):
    values, df = hourly
    expected = []
    for key, readings in values.items():
        for hour, value in readings.items():
            window_values = [
                readings[h] for h in range(hour - 23, hour + 1) if h in readings
            ]
            expected.append(
                (key, at_hour(hour), value, sum(window_values), len(window_values))
            )
    assert_same_rows(
        series.rolling_totals(df, ["key"], "time", "value", [24]), expected
    )


def test_gap_filling(hourly):
    values, df = hourly
    expected = [(*row, False) for row in collect_rows(df)]
    for key, readings in values.items():
        for start, end in pairwise(readings):
            slope = (readings[end] - readings[start]) / (end - start)
            gap_hours = range(start + 1, end) if end - start <= 7 else []
            expected += [
                (key, at_hour(hour), readings[start] + slope * (hour - start), True)
                for hour in gap_hours
            ]
    assert_same_rows(series.fill_gaps(df, ["key"], "time", "value", 7), expected)


def test_consecutive_runs(hourly):
    values, df = hourly
    expected = []
    for key, readings in values.items():
        for _, run in groupby(
            enumerate(readings),
            key=lambda indexed_hour: indexed_hour[1] - indexed_hour[0],
        ):
            hours = [hour for _, hour in run]
            argmin = min(hours, key=readings.get)
            expected.append(
                (
                    key,
                    at_hour(hours[0]),
                    at_hour(hours[-1]),
                    len(hours),
                    readings[argmin],
                    at_hour(argmin),
                )
            )
    assert_same_rows(
        series.find_consecutive_runs(df, ["key"], "time", "value"), expected
    )


@pytest.mark.parametrize(
    "chain", [range(200), Random(6).sample(range(200), 200)], ids=["sorted", "shuffled"]
)
def test_connected_components_of_chain_star_and_isolated_nodes(spark, chain):
    rows = [
        (node, f"link {i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(node, "hub") for node in range(200, 500)] + [(500, "own")]
    edges_df = graphs.build_edges_by_shared_values(
        spark.createDataFrame(rows, "id bigint, value string"), "id", ["value"]
    )
    assert edges_df.count() < len(rows)
    expected = [
        (n, 0, 200) if n < 200 else (n, 200, 300) if n < 500 else (n, n, 1)
        for n in range(505)
    ]
    assert_same_rows(
        graphs.label_components(spark.range(505), "id", "id", edges_df), expected
    )


def test_upstream_max_propagates_along_long_chain_with_bounded_writes(spark):
    edges = [
        *pairwise(range(300)),
        (299, 298),
        (400, 150),
        (401, 400),
        (5, 5),
        (None, 5),
    ]
    values = {**{node: node for node in range(300)}, 0: 1000, 400: 1, 401: 2000, 500: 7}
    row_counts = []
    with watching_writes(lambda df: row_counts.append(df.count())):
        result_df = graphs.propagate_upstream_max(
            spark.createDataFrame(edges, "source int, target int"),
            spark.createDataFrame(list(values.items()), "node int, value int"),
        )
    assert dict(collect_rows(result_df)) == {
        node: 7 if node == 500 else 1000 if node < 150 else 2000 for node in values
    }
    assert len(row_counts) < 30 and max(row_counts) <= len(edges)


def test_shortest_paths_with_cycles_and_shortcuts(spark):
    edges = [*pairwise(range(25)), (24, 10), (3, 7), (5, 5), (0, 1)]
    expected = []
    for source in range(25):
        hops, frontier = {source: 0}, [source]
        for node in frontier:
            for target in {end for start, end in edges if start == node} - set(hops):
                hops[target] = hops[node] + 1
                frontier.append(target)
        expected += [(source, target, count) for target, count in hops.items() if count]
    assert_same_rows(
        graphs.shortest_paths(spark.createDataFrame(edges, "source int, target int")),
        expected,
    )


def make_coordinates_df(spark, points, key):
    return spark.createDataFrame(
        [(n, *point) for n, point in enumerate(points)],
        f"{key} int, east double, north double",
    )


def distance(point_a, point_b):
    return math.sqrt(
        sum((a - b) * (a - b) for a, b in zip(point_a, point_b, strict=True))
    )


@pytest.mark.parametrize(("size", "count"), [(1500, 1), (1500, 4), (300, 20), (3, 4)])
def test_nearest_neighbours(spark, size, count):
    rng = Random(8)

    def random_point():
        scale = rng.choice([0, 1e-3, 1, 1000, 1000, 1e7])
        return 5000.0 + rng.randint(-20, 20) * scale, rng.randint(-20, 20) * float(
            scale
        )

    candidates = [random_point() for _ in range(size)]
    queries = [*(random_point() for _ in range(200)), (1e12, -1e12)]
    expected = [
        (query_id, candidate_id, dist)
        for query_id, query in enumerate(queries)
        for dist, candidate_id in sorted(
            (distance(query, point), n) for n, point in enumerate(candidates)
        )[:count]
    ]
    result_df = nearest_neighbours(
        make_coordinates_df(spark, queries, "seeker"),
        ["seeker"],
        make_coordinates_df(spark, candidates, "id"),
        ["id"],
        count,
    )
    assert_same_rows(result_df, expected)


def test_proximity_groups_are_exact_when_representative_points_are_inconclusive(spark):
    rng = Random(9)
    points = [(rng.uniform(-600, -100), rng.uniform(-600, 600)) for _ in range(120)] + [
        (-300.0, 0.0)
    ] * 200
    # Both pairs of dense diagonals have bounding boxes within the radius, but only one pair has points within it.
    for north, bridge_points in ((0.0, []), (640.0, [(70.5, 642.0)])):
        points += [(step / 4, north + step / 4) for step in range(0, 120, 2)]
        points += [(75 + step / 4, north + step / 4) for step in range(0, 80, 2)]
        points += bridge_points
    points += [
        (5000.0, 0.0),
        (5030.0, 40.0),
        (5030.0, 90.001),
        (1e300, 0.0),
        (1e300, 45.0),
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(points)), 2)
        if distance(points[a], points[b]) <= 50
    ]
    expected = [
        (node, min(group), len(group))
        for node, group in find_connected_components(range(len(points)), edges).items()
    ]
    assert {60, 40, 101} <= {size for _, _, size in expected}
    result_df = group_by_proximity(
        make_coordinates_df(spark, points, "id"), ["id"], 50.0
    )
    assert_same_rows(result_df.select("id", "first_member.id", "group_size"), expected)


@pytest.mark.parametrize(
    ("values", "clusters"),
    [([0.1] * 40 + [1.0, 2.0, 3.0, 9.0], 5), ([0.1] * 9 + [2.0], 2), ([4.0], 1)],
)
def test_no_cluster_is_empty_given_enough_distinct_rows(spark, values, clusters):
    nearly_constant = [
        (value, math.nextafter(7.0, i)) for i, value in enumerate(values)
    ]
    df = spark.createDataFrame(nearly_constant, "value double, constant double")
    model = fit_clusters(df, ["value", "constant"], 5, start_order=["value"])
    assert df.select(model.nearest()["cluster"]).distinct().count() == clusters


def test_fit_clusters_raises_when_not_converged(spark):
    df = spark.range(200).selectExpr("exp(id / 10) AS value")
    with pytest.raises(RuntimeError, match="not settled"):
        fit_clusters(df, ["value"], 5, ["value"], max_steps=2)


def test_parse_time_column_allows_names_differing_only_in_case(spark):
    df = spark.createDataFrame([("202603290200", 1)], "Date string, n int")
    parsed_df = cleaning.parse_time_column(df, "Date", "date")
    assert parsed_df.columns == ["n", "date"]
    assert collect_rows(parsed_df) == [(1, datetime(2026, 3, 29, 2))]


def test_drop_columns_raises_on_missing_column(spark):
    with pytest.raises(KeyError, match="ID"):
        cleaning.drop_columns(spark.range(1), ["ID"])


def test_drop_null_keys_also_drops_nan(spark):
    df = spark.createDataFrame([(math.nan,), (None,), (1.0,)], "key double")
    assert collect_rows(cleaning.drop_null_keys(df, ["key"])) == [(1.0,)]


def test_nulls_sort_first_or_last(spark):
    df = spark.createDataFrame([("b",), (None,), ("B",)], "name string")
    assert collect_rows(sort_rows(df, ["name"])) == [(None,), ("B",), ("b",)]
    assert collect_rows(sort_rows(df, ["name"], nulls_last=True)) == [
        ("B",),
        ("b",),
        (None,),
    ]
