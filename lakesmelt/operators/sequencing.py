"""Scalable row numbering, lag/lead, as-of joins and medians for groups of any size.

A window function processes each group in a single task. These operators instead range-partition the rows by
sort order, run windows within each partition, and combine the results using small per-partition summaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmelt.operators.joins import join_null_safe
from lakesmelt.workspace import create_reliable_checkpoint


def _range_partition_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort ``df``, adding the partition id ``_slice`` and a ``_row`` id consecutive within it.

    The input partition id breaks ties, so identical rows can still span several partitions. Range boundaries
    are sampled, so the result is checkpointed to keep them stable across readers and retries.
    """
    partitioned = df.withColumn("_split", F.spark_partition_id()).repartitionByRange(
        *order_by, "_split"
    )
    ordered = partitioned.drop("_split").sortWithinPartitions(*order_by)
    return create_reliable_checkpoint(
        ordered.withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort ``df`` by ``order_by`` and add a 1-based global ``position``. The order is preserved on write."""
    partitioned = _range_partition_rows(df, order_by)
    partition_stats = (
        partitioned.groupBy("_slice").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    next_position = 1
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_position - first_row_id
        next_position += row_count
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_slice")]
    return partitioned.select(*df.columns, (F.col("_row") + offset).alias("position"))


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Add row number, group size, lag and lead columns per key, ordered by ``order_by``.

    Adds a 1-based ``position``, ``group_size``, and the structs ``previous`` and ``following``. The structs
    hold the ``order_by`` and ``value_cols`` columns of the adjacent rows, and are null at group boundaries.
    """
    partitioned = _range_partition_rows(df, [*keys, *order_by])
    values = F.struct(*order_by, *value_cols)
    segment_keys = ["_slice", *keys]

    segments = partitioned.groupBy(*segment_keys).agg(
        F.count("*").alias("size"),
        F.min_by(values, "_row").alias("first"),
        F.max_by(values, "_row").alias("last"),
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundaries = segments.select(
        *segment_keys,
        "size",
        (F.sum("size").over(group_window) - F.col("size")).alias("_rows_before"),
        F.sum("size").over(full_group_window).alias("_group_size"),
        F.lag("last").over(group_window).alias("_before"),
        F.lead("first").over(group_window).alias("_after"),
    )
    # Only a partition's first and last key can span partitions, so this broadcasts at most two rows per partition.
    split_groups = F.broadcast(
        boundaries.filter(F.col("size") < F.col("_group_size")).drop("size")
    )

    local_window = Window.partitionBy(*segment_keys).orderBy("_row")
    segment_size = F.count("*").over(
        local_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return join_null_safe(partitioned, split_groups, segment_keys, "left").select(
        *df.columns,
        (F.zeroifnull("_rows_before") + F.row_number().over(local_window)).alias(
            "position"
        ),
        F.coalesce("_group_size", segment_size).alias("group_size"),
        F.coalesce(F.lag(values).over(local_window), "_before").alias("previous"),
        F.coalesce(F.lead(values).over(local_window), "_after").alias("following"),
    )


def as_of_join(
    facts: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Join each fact to the latest ``states`` row for its key at or before ``time_col``, as the struct ``state``.

    ``tiebreakers`` orders states with equal timestamps. A state with a null timestamp is valid from the start, and
    a fact with a null timestamp matches only such states. Keys are compared null-safely. Both sides are unioned
    and sorted, which avoids generating every fact-state pair.
    """
    state_rows = states.select(
        *keys,
        time_col,
        F.lit(False).alias("_is_fact"),
        *tiebreakers,
        F.struct("*").alias("state"),
    )
    fact_rows = facts.select(
        *keys, time_col, F.lit(True).alias("_is_fact"), F.struct("*").alias("_fact")
    )
    partitioned = _range_partition_rows(
        state_rows.unionByName(fact_rows, allowMissingColumns=True),
        [*keys, time_col, "_is_fact", *tiebreakers],
    )

    # Only a partition's last state can carry over to later partitions, so one row per partition is enough.
    last_state = F.max_by("state", F.when(~F.col("_is_fact"), F.col("_row"))).alias(
        "last"
    )
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = (
        partitioned.groupBy("_slice")
        .agg(last_state)
        .select("_slice", F.last("last", True).over(preceding_window).alias("_carried"))
    )
    carryover = carryover.withColumns({key: F.col("_carried")[key] for key in keys})

    local_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = join_null_safe(
        partitioned, F.broadcast(carryover), ["_slice", *keys], "left"
    )
    forward_filled = joined.withColumn(
        "state", F.coalesce(F.last("state", True).over(local_window), "_carried")
    )
    return forward_filled.filter("_is_fact").select("_fact.*", "state")


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``group_size`` and exact ``median`` per key. ``value_col`` must not contain nulls.

    Spark's built-in ``median`` would buffer all values of a group in a single task's memory.
    """
    ranked = with_sequence_columns(df.select(*keys, value_col), keys, [value_col])
    is_median_row = F.abs(2 * F.col("position") - F.col("group_size") - 1) <= 1
    return (
        ranked.filter(is_median_row)
        .groupBy(*keys, "group_size")
        .agg(F.avg(value_col).alias("median"))
    )
