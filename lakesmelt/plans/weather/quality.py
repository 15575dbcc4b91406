"""Data quality checks for forecast files and rows, including checks against the catalogue and locations."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions.columns import evaluate_once
from lakesmelt.functions.numbers import finite_or_null, is_finite
from lakesmelt.functions.times import minutes, parse_compact_time
from lakesmelt.operators.joins import lookup_join
from lakesmelt.plans.weather.forecasts import (
    get_latest_hourly_forecasts,
    has_null_key,
    parameter_value,
)
from lakesmelt.plans.weather.loads import LATE_THRESHOLD_MINUTES
from lakesmelt.plans.weather.points import POINT_KEYS
from lakesmelt.session import bind_to_session, tune_for_row_count
from lakesmelt.sources.forecast_names import FeedNamingScheme, with_issue
from lakesmelt.tables.table import Table
from lakesmelt.workspace import materialise


def check_deliveries(
    feed: DataFrame,
    catalogue: DataFrame,
    run_dates: Sequence[date],
    naming: FeedNamingScheme,
) -> DataFrame:
    """Reconcile landed files against expected files. Each daily run fetches the previous day's issue."""
    expected = naming.expected_files(
        catalogue, [day - timedelta(days=1) for day in run_dates]
    ).select("source_file", F.date_add("issue_day", 1).alias("run_date"), "parameter")
    landed = feed.groupBy("source_file").agg(
        F.count("*").alias("row_count"), F.min("landed_at").alias("first_landed_at")
    )
    status = (
        F.when(F.col("row_count") == 0, "missing")
        .when(F.col("run_date").isNull(), "unexpected")
        .when(F.col("first_landed_at").cast("date") >= F.col("run_date"), "late")
        .otherwise("ok")
    )
    return (
        expected.join(landed, "source_file", "full")
        .fillna({"row_count": 0})
        .withColumn("status", status)
    )


def compute_file_quality(feed: DataFrame) -> DataFrame:
    """Count invalid, duplicate and late rows, and conflicting slots, per file.

    A slot is a (point, time) key among a file's valid rows and should have exactly one row. There are
    therefore about as many groups as rows, so shuffle parallelism is tuned to the row count.
    """
    feed = bind_to_session(feed, tune_for_row_count(feed.sparkSession, feed.count()))
    value = F.col("forecast_value")
    deadline = (F.min("landed_at") + minutes(LATE_THRESHOLD_MINUTES)).alias("due")
    file_deadlines = materialise(feed.groupBy("source_file").agg(deadline), "deadlines")
    key_stats = (
        lookup_join(feed, file_deadlines, ["source_file"])
        .groupBy(
            "source_file", *POINT_KEYS, "date_text", is_finite(value).alias("has_value")
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("landed_at") > F.col("due")).alias("late_rows"),
            (F.min(value) < F.max(value)).alias("conflicting"),
        )
        .withColumn(
            "has_date",
            evaluate_once(parse_compact_time(F.col("date_text")).isNotNull()),
        )
    )
    is_valid = ~has_null_key() & F.col("has_date") & F.col("has_value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return key_stats.groupBy("source_file").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(has_null_key()).alias("null_key_rows"),
        count_rows_where(~F.col("has_date")).alias("bad_date_rows"),
        count_rows_where(~F.col("has_value")).alias("missing_value_rows"),
        F.count_if(is_valid).alias("slot_count"),
        (count_rows_where(is_valid) - F.count_if(is_valid)).alias("surplus_rows"),
        F.count_if(is_valid & F.col("conflicting")).alias("conflict_slots"),
        F.sum("late_rows").alias("late_rows"),
    )


def with_rejection_reason(
    feed: DataFrame, catalogue: DataFrame, points: DataFrame
) -> DataFrame:
    """Add a ``reason`` column naming the first validation rule each row fails, or null if the row is valid."""
    # If the catalogue has duplicate entries for a parameter, values must fall within all of their ranges.
    valid_ranges = catalogue.groupBy(F.col("parameter_code").alias("parameter")).agg(
        F.max(finite_or_null(F.col("valid_min"))).alias("lowest"),
        F.min(finite_or_null(F.col("valid_max"))).alias("highest"),
        F.lit(True).alias("is_listed"),
    )
    known_points = (
        points.select(*POINT_KEYS).distinct().withColumn("is_located", F.lit(True))
    )
    enriched = lookup_join(
        with_issue(lookup_join(feed, known_points, POINT_KEYS)),
        valid_ranges,
        ["parameter"],
    )

    value = F.col("forecast_value")
    reason = (
        F.when(F.col("parameter").isNull(), "bad_file_name")
        .when(F.col("is_listed").isNull(), "unknown_parameter")
        .when(has_null_key(), "missing_key")
        .when(parse_compact_time(F.col("date_text")).isNull(), "bad_date")
        .when(~is_finite(value), "missing_value")
        .when((value < F.col("lowest")) | (value > F.col("highest")), "out_of_range")
        .when(F.col("is_located").isNull(), "unknown_point")
    )
    return enriched.select(*feed.columns, evaluate_once(reason).alias("reason"))


def quarantine_rows(
    validated: DataFrame, accepted_table: Table, rejected_table: Table
) -> None:
    """Split the output of ``with_rejection_reason`` and overwrite the accepted and rejected tables."""
    is_valid = F.col("reason").isNull()
    rejected_table.overwrite(validated.filter(~is_valid))
    accepted_table.overwrite(validated.filter(is_valid).drop("reason"))


def audit_join_keys(feed: DataFrame, points: DataFrame) -> DataFrame:
    """Report the gold join's match status and row count for each key in either table, without running the join."""
    tagged_keys = feed.select(
        *POINT_KEYS, F.lit(True).alias("is_forecast")
    ).unionByName(points.select(*POINT_KEYS, F.lit(False).alias("is_forecast")))
    counts = tagged_keys.groupBy(*POINT_KEYS).agg(
        F.count_if("is_forecast").alias("forecast_rows"),
        F.count_if(~F.col("is_forecast")).alias("location_rows"),
    )
    forecast_count = F.col("forecast_rows")
    location_count = F.col("location_rows")
    status = (
        F.when(forecast_count == 0, "unused")
        .when(location_count == 0, "orphan")
        .when(location_count > 1, "multiplied")
        .otherwise("matched")
    )
    return counts.withColumns(
        {
            "gold_rows": forecast_count * F.greatest(location_count, F.lit(1)),
            "status": status,
        }
    )


def compare_hourly_with_daily(feed: DataFrame, tolerance: float = 2.25) -> DataFrame:
    """Check daily min and max temperatures against the hourly values for each point and day with all 24 hours."""

    def daily_value(parameter: str) -> Column:
        return F.max(F.when(F.hour("date") == 0, parameter_value(parameter)))

    daily_stats = (
        get_latest_hourly_forecasts(feed, ["temp_h", "tmin_d", "tmax_d"])
        .groupBy(*POINT_KEYS, F.col("date").cast("date").alias("valid_day"))
        .agg(
            F.count(parameter_value("temp_h")).alias("hours"),
            F.min(parameter_value("temp_h")).alias("hourly_min"),
            F.max(parameter_value("temp_h")).alias("hourly_max"),
            daily_value("tmin_d").alias("daily_min"),
            daily_value("tmax_d").alias("daily_max"),
        )
    )
    low, high = F.col("daily_min"), F.col("daily_max")
    deviation = F.greatest(
        F.abs(low - F.col("hourly_min")), F.abs(high - F.col("hourly_max"))
    )
    is_consistent = F.when(
        low.isNotNull() & high.isNotNull(), (low <= high) & (deviation <= tolerance)
    )
    return (
        daily_stats.filter(F.col("hours") == 24)
        .drop("hours")
        .withColumn("consistent", is_consistent)
    )
