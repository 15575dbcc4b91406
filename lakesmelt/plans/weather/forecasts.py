"""Cleaning, deduplication and enrichment of the forecast feed.

A feed row has the point keys, ``date_text``, ``forecast_value``, ``source_file`` and ``landed_at``. Forecast issues
overlap and rows may be resent or corrected, so reports first deduplicate to one value per point and time.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions.columns import any_of, evaluate_once
from lakesmelt.functions.numbers import is_finite, nan_to_null
from lakesmelt.functions.times import is_full_hour, parse_compact_time
from lakesmelt.operators.cleaning import drop_null_keys, parse_time_column
from lakesmelt.operators.joins import join_null_safe, lookup_join
from lakesmelt.operators.ranking import keep_max_per_key
from lakesmelt.plans.weather.points import POINT_KEYS
from lakesmelt.sources.datasets import SCHEMAS
from lakesmelt.sources.forecast_names import (
    matches_parameter,
    extract_parameter,
    with_issue,
    with_issue_time,
)

FEED_SCHEMA = SCHEMAS["raw_forecasts"]
HOURLY_PARAMETERS = ("temp_h", "rain_h", "wind_h", "gust_h", "wdir_h")
DAILY_PARAMETERS = ("tmin_d", "tmax_d", "rain_d")

FORECAST_KEYS = [*POINT_KEYS, "parameter", "date"]
_DEDUP_ORDER = ("issued_at", "landed_at", "forecast_value")


def has_null_key() -> Column:
    """Return whether any point key is null."""
    return any_of(F.col(key).isNull() for key in POINT_KEYS)


def parameter_value(parameter: str) -> Column:
    """Return the forecast value for rows matching ``parameter``, and null otherwise."""
    return F.when(F.col("parameter") == parameter, F.col("forecast_value"))


def lead_days() -> Column:
    """Return the lead time in calendar days from the issue date to the forecast date."""
    return F.datediff(F.col("date").cast("date"), F.col("issued_at").cast("date"))


def clean_forecasts(feed: DataFrame) -> DataFrame:
    """Build a silver row for every feed row, with issue columns and a parsed ``date``, each null if malformed."""
    value = nan_to_null(F.col("forecast_value")).alias("forecast_value")
    forecasts_df = with_issue(feed).select(
        "parameter", "issued_at", *POINT_KEYS, value, "date_text"
    )
    return parse_time_column(forecasts_df, "date_text", "date")


def denormalise(
    forecasts: DataFrame, points: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Build the gold rows by left joining each forecast to all location rows for its point.

    Rows are clustered by point, across tasks if there are many points, so the repeated location columns compress
    well. Pass the target table's ``partition_by`` to avoid a second sort on write.
    """
    joined_df = lookup_join(forecasts, points, POINT_KEYS, gather_within=partition_by)
    return joined_df.sortWithinPartitions(*partition_by, *POINT_KEYS)


def filter_valid_forecasts(
    feed: DataFrame, parameters: Sequence[str] | None = None
) -> DataFrame:
    """Return the feed rows with non-null point keys, a finite value, and a valid file name and timestamp."""
    source_file = F.col("source_file")
    filtered_df = drop_null_keys(feed, POINT_KEYS).filter(
        is_finite(F.col("forecast_value"))
    )
    if parameters is not None:
        filtered_df = filtered_df.filter(
            any_of(
                matches_parameter(source_file, parameter) for parameter in parameters
            )
        )
    parsed_df = with_issue_time(filtered_df).withColumn(
        "date", evaluate_once(parse_compact_time(F.col("date_text")))
    )
    valid_df = drop_null_keys(parsed_df, ["issued_at", "date"]).withColumn(
        "parameter", extract_parameter(source_file)
    )
    return valid_df.select(*FORECAST_KEYS, "forecast_value", "issued_at", "landed_at")


def newest_per_slot(forecasts: DataFrame) -> DataFrame:
    """Keep the latest issue per point, parameter and date. Break ties by latest ``landed_at``, then highest value."""
    return keep_max_per_key(forecasts, FORECAST_KEYS, _DEDUP_ORDER)


def get_latest_forecasts(
    feed: DataFrame, parameters: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest valid forecast per point, parameter and date."""
    return newest_per_slot(filter_valid_forecasts(feed, parameters))


def get_latest_hourly_forecasts(
    feed: DataFrame, parameters: Sequence[str]
) -> DataFrame:
    """Return the latest forecasts whose timestamps fall on the hour."""
    return get_latest_forecasts(feed, parameters).filter(is_full_hour(F.col("date")))


def get_latest_per_issue(
    feed: DataFrame, parameters: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest valid forecast per point, parameter and date within each issue."""
    return keep_max_per_key(
        filter_valid_forecasts(feed, parameters),
        [*FORECAST_KEYS, "issued_at"],
        _DEDUP_ORDER[1:],
    )


def join_point_attributes(
    forecasts: DataFrame, points: DataFrame, how: Literal["inner", "left"] = "inner"
) -> DataFrame:
    """Join deduplicated forecasts to a DataFrame with one row per point.

    Deduplication has already reduced hot keys to one row per parameter and date, so unlike ``denormalise`` this
    needs no skew detection pass. If a time series is still very long, Spark splits the skewed join partition.
    """
    return join_null_safe(forecasts, points, POINT_KEYS, how)
