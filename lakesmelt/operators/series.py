"""Operators for hourly time series with one value per key and whole hour.

Windows are partitioned by key and fixed-size block of hours, so a long series is spread across many tasks.
Lookback rows from earlier blocks are replicated into each block that needs them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesmelt.functions.times import to_epoch_hour, from_epoch_hour

BLOCK_HOURS = 1024


def _assign_overlapping_blocks(
    series: DataFrame, time_col: str, lookback_hours: int
) -> DataFrame:
    """Assign each row a ``_block`` and replicate it, flagged ``_copy``, to blocks starting within the lookback."""
    hour = F.col("_hour")
    source_block = F.floor(hour / BLOCK_HOURS)
    blocks = F.sequence(source_block, F.floor((hour + lookback_hours) / BLOCK_HOURS))
    return (
        series.withColumn("_hour", to_epoch_hour(F.col(time_col)))
        .withColumn("_block", F.explode(blocks))
        .withColumn("_copy", F.col("_block") != source_block)
    )


def rolling_totals(
    series: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    window_sizes: Sequence[int],
) -> DataFrame:
    """Add a rolling ``sum_<n>h`` and ``count_<n>h`` for each window size of n hours, including the current hour."""
    block_window = Window.partitionBy(*keys, "_block").orderBy("_hour")
    totals = {}
    for window_size in window_sizes:
        rolling_window = block_window.rangeBetween(1 - window_size, 0)
        totals[f"sum_{window_size}h"] = F.sum(value_col).over(rolling_window)
        totals[f"count_{window_size}h"] = F.count(value_col).over(rolling_window)
    aggregated = _assign_overlapping_blocks(
        series, time_col, max(window_sizes) - 1
    ).withColumns(totals)
    return aggregated.filter(~F.col("_copy")).select(*series.columns, *totals)


def fill_gaps(
    series: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    max_step_hours: int,
) -> DataFrame:
    """Linearly interpolate between values at most ``max_step_hours`` apart, flagging the new rows as ``filled``."""
    block_window = Window.partitionBy(*keys, "_block").orderBy("_hour")
    step = F.col("_step")
    hours_back = F.col("_back")
    current_value = F.col(value_col)
    lagged = _assign_overlapping_blocks(series, time_col, max_step_hours).withColumns(
        {
            "_step": F.col("_hour") - F.lag("_hour").over(block_window),
            "_earlier": F.lag(value_col).over(block_window),
        }
    )
    missing_hours = F.when(step <= max_step_hours, step - 1).otherwise(0)
    exploded = lagged.filter(~F.col("_copy")).withColumn(
        "_back", F.explode(F.sequence(F.lit(0), missing_hours))
    )
    interpolated_value = current_value * (1 - hours_back / step) + F.col("_earlier") * (
        hours_back / step
    )
    return exploded.select(
        *keys,
        from_epoch_hour(F.col("_hour") - hours_back).alias(time_col),
        F.when(hours_back == 0, current_value)
        .otherwise(interpolated_value)
        .alias(value_col),
        (hours_back > 0).alias("filled"),
    )


def find_consecutive_runs(
    series: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Find all maximal runs of consecutive hours per key (gaps and islands).

    Returns ``first_time``, ``last_time``, ``hours``, ``lowest_value`` and its first occurrence, ``lowest_time``.
    """
    hourly = _assign_overlapping_blocks(series, time_col, 0)
    # The hour minus the row number is constant within a run, so it serves as the run id.
    run_id = F.col("_hour") - F.row_number().over(
        Window.partitionBy(*keys, "_block").orderBy("_hour")
    )
    segments = (
        hourly.withColumn("_run", run_id)
        .groupBy(*keys, "_block", "_run")
        .agg(
            F.min("_hour").alias("first"),
            F.max("_hour").alias("last"),
            F.min(F.struct(value_col, time_col)).alias("lowest"),
        )
    )

    first, last = F.col("first"), F.col("last")
    at_block_boundary = (F.pmod(first, BLOCK_HOURS) == 0) | (
        F.pmod(last + 1, BLOCK_HOURS) == 0
    )
    # Only segments at a block boundary can be merged; every other segment gets its own window partition.
    grouped = segments.withColumn("_alone", F.when(~at_block_boundary, first))
    run_id = last - F.sum(last - first + 1).over(
        Window.partitionBy(*keys, "_alone").orderBy("first")
    )
    runs = (
        grouped.withColumn("_run", run_id)
        .groupBy(*keys, "_alone", "_run")
        .agg(
            F.min(first).alias("first"),
            F.max(last).alias("last"),
            F.min("lowest").alias("lowest"),
        )
    )
    return runs.select(
        *keys,
        from_epoch_hour(first).alias("first_time"),
        from_epoch_hour(last).alias("last_time"),
        (last - first + 1).alias("hours"),
        F.col("lowest")[value_col].alias("lowest_value"),
        F.col("lowest")[time_col].alias("lowest_time"),
    )
