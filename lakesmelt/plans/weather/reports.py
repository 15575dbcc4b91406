"""Time series reports on the forecasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakesmelt.operators.ranking import top_n_per_key
from lakesmelt.operators.series import fill_gaps, rolling_totals, find_consecutive_runs
from lakesmelt.plans.weather.forecasts import (
    DAILY_PARAMETERS,
    HOURLY_PARAMETERS,
    FORECAST_KEYS,
    get_latest_hourly_forecasts,
    get_latest_forecasts,
    get_latest_per_issue,
    lead_days,
    parameter_value,
    join_point_attributes,
)
from lakesmelt.plans.weather.points import POINT_KEYS, point_locations

# Wind direction is circular and the icon code is categorical, so numeric differences are meaningless.
UNORDERED_PARAMETERS = ("wdir_h", "icon_d")
COMPASS_POINTS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]

_MIN_WIND_VECTOR_LENGTH = 1e-9


def pivot_parameters(
    feed: DataFrame, points: DataFrame, parameters: Sequence[str] = HOURLY_PARAMETERS
) -> DataFrame:
    """Pivot to one row per point and date, with a column for each parameter and the point's coordinates."""
    pivoted = (
        get_latest_forecasts(feed, parameters)
        .groupBy(*POINT_KEYS, "date")
        .agg(
            *[
                F.max(parameter_value(parameter)).alias(parameter)
                for parameter in parameters
            ]
        )
    )
    return join_point_attributes(pivoted, point_locations(points), "left")


def aggregate_by_local_day(
    feed: DataFrame, time_zone: str = "Europe/Zurich"
) -> DataFrame:
    """Aggregate hourly temperature and rain by point and day in ``time_zone``, including 23- and 25-hour DST days."""
    local_day = (
        F.convert_timezone(F.lit("UTC"), F.lit(time_zone), "date")
        .cast("date")
        .alias("local_day")
    )
    temperature = parameter_value("temp_h")
    rain = parameter_value("rain_h")
    return (
        get_latest_hourly_forecasts(feed, ["temp_h", "rain_h"])
        .groupBy(*POINT_KEYS, local_day)
        .agg(
            F.count(temperature).alias("temp_hours"),
            F.min(temperature).alias("temp_min"),
            F.max(temperature).alias("temp_max"),
            F.avg(temperature).alias("temp_mean"),
            F.count(rain).alias("rain_hours"),
            F.sum(rain).alias("rain_total"),
        )
    )


def aggregate_daily_wind(feed: DataFrame) -> DataFrame:
    """Compute mean wind speed and prevailing direction per point and day, using hours that have both values.

    Directions are averaged as vectors, so 350 and 10 degrees give north rather than south. ``steadiness`` is 1
    if the direction is constant and 0 if the vectors cancel out, in which case the direction is null.
    """
    hourly_wind = (
        get_latest_hourly_forecasts(feed, ["wind_h", "wdir_h"])
        .groupBy(*POINT_KEYS, "date")
        .agg(
            F.max(parameter_value("wind_h")).alias("speed"),
            F.radians(F.max(parameter_value("wdir_h"))).alias("angle"),
        )
    )
    speed = F.col("speed")
    east = F.avg(speed * F.sin("angle"))
    north = F.avg(speed * F.cos("angle"))
    steadiness = F.try_divide(F.hypot(east, north), F.avg(speed))
    direction = F.lit(COMPASS_POINTS)[
        F.pmod(F.floor(F.degrees(F.atan2(east, north)) / 45 + 0.5), F.lit(8))
    ]
    return (
        hourly_wind.filter((speed >= 0) & F.col("angle").isNotNull())
        .groupBy(*POINT_KEYS, F.col("date").cast("date").alias("valid_day"))
        .agg(
            F.count("*").alias("wind_hours"),
            F.avg(speed).alias("mean_speed"),
            F.when(steadiness > _MIN_WIND_VECTOR_LENGTH, direction).alias(
                "prevailing_direction"
            ),
            steadiness.alias("steadiness"),
        )
    )


def compute_rolling_rain(feed: DataFrame) -> DataFrame:
    """Compute rolling 3- and 24-hour rain totals per point and hour, and the value count of the 24-hour window."""
    totals = rolling_totals(
        get_latest_hourly_forecasts(feed, ["rain_h"]),
        POINT_KEYS,
        "date",
        "forecast_value",
        [3, 24],
    )
    return totals.select(
        *POINT_KEYS,
        "date",
        F.col("sum_3h").alias("rain_3h"),
        F.col("sum_24h").alias("rain_24h"),
        F.col("count_24h").alias("hours_24h"),
    )


def find_frost_spells(feed: DataFrame) -> DataFrame:
    """Find runs of consecutive hours below 0 degrees for each point. A missing hour ends a run."""
    frost_hours = get_latest_hourly_forecasts(feed, ["temp_h"]).filter(
        F.col("forecast_value") < 0
    )
    return find_consecutive_runs(
        frost_hours, POINT_KEYS, "date", "forecast_value"
    ).withColumnsRenamed(
        {
            "first_time": "first_date",
            "last_time": "last_date",
            "hours": "frost_hours",
            "lowest_time": "lowest_date",
        }
    )


def interpolate_temperature_gaps(feed: DataFrame, max_gap_hours: int = 7) -> DataFrame:
    """Fill gaps in hourly temperatures by interpolating between values at most ``max_gap_hours`` hours apart."""
    return fill_gaps(
        get_latest_hourly_forecasts(feed, ["temp_h"]),
        POINT_KEYS,
        "date",
        "forecast_value",
        max_gap_hours,
    )


def _issue_window() -> WindowSpec:
    """Return a window per forecast key, ordered by issue time. Assumes input deduplicated to one row per issue."""
    return Window.partitionBy(*FORECAST_KEYS).orderBy("issued_at")


def compute_revisions(feed: DataFrame) -> DataFrame:
    """Return each issue after the first per forecast key, with the previous value and the ``change`` from it."""
    with_previous = get_latest_per_issue(feed).select(
        *FORECAST_KEYS,
        "issued_at",
        "forecast_value",
        F.lag("issued_at").over(_issue_window()).alias("previous_issued_at"),
        F.lag("forecast_value").over(_issue_window()).alias("previous_value"),
    )
    revisions = with_previous.filter(F.col("previous_issued_at").isNotNull())
    return revisions.withColumn(
        "change", F.col("forecast_value") - F.col("previous_value")
    )


def compute_error_by_lead(feed: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE of earlier issues against the final issue, per parameter and lead time in days."""
    unbounded_window = _issue_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def from_final_issue(column_name: str) -> Column:
        return F.last(column_name).over(unbounded_window)

    issue_errors = (
        get_latest_per_issue(feed)
        .filter(~F.col("parameter").isin(*UNORDERED_PARAMETERS))
        .select(
            "parameter",
            lead_days().alias("lead_days"),
            (F.col("forecast_value") - from_final_issue("forecast_value")).alias(
                "error"
            ),
            (F.col("issued_at") < from_final_issue("issued_at")).alias("is_early"),
        )
    )
    error = F.col("error")
    return (
        issue_errors.filter("is_early")
        .groupBy("parameter", "lead_days")
        .agg(
            F.count("*").alias("pair_count"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
            F.sqrt(F.avg(error * error)).alias("rms_error"),
        )
    )


def rank_daily_extremes(
    feed: DataFrame, points: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` warmest, coldest and wettest points of each day, with their names."""
    value = F.col("forecast_value")
    sort_key = F.when(F.col("parameter") == "tmin_d", -value).otherwise(value)
    daily = get_latest_forecasts(feed, DAILY_PARAMETERS)
    top_points = top_n_per_key(
        daily, ["parameter", "date"], [sort_key.desc(), *POINT_KEYS], top_n
    )
    point_names = points.groupBy(*POINT_KEYS).agg(
        F.min("point_name").alias("point_name")
    )
    return top_points.join(point_names, POINT_KEYS, "left").select(
        "parameter", "date", "position", *POINT_KEYS, value, "point_name"
    )
