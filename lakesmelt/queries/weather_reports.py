"""Time-series reporting and model-fitting queries over the forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakesmelt.plans.weather import models, reports
from lakesmelt.queries import sql_parts as sql
from lakesmelt.queries.inputs import read_dataset, read_datasets
from lakesmelt.queries.scratch import scratch_table
from lakesmelt.workspace import generate_temp_path

FIRST_CORRECTED_DAY = date(2026, 3, 30)


def forecast_wide_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the hourly parameters pivoted to one row per point and time, with the point's coordinates."""
    wide_table = scratch_table(spark, "forecast_wide")
    wide_table.overwrite(
        reports.pivot_parameters(
            *read_datasets(spark, data_dir, "raw_forecasts", "raw_points")
        )
    )
    return wide_table.read()


FORECAST_WIDE_GOLD_SQL = f"""
WITH {sql.CURRENT_VALUES}, {sql.LOCATIONS}, wide AS (
    PIVOT current_values ON parameter IN ('temp_h', 'rain_h', 'wind_h', 'gust_h', 'wdir_h')
    USING first(forecast_value) GROUP BY point_id, point_type_id, date)
SELECT * FROM wide LEFT JOIN locations USING (point_id, point_type_id)
WHERE coalesce(temp_h, rain_h, wind_h, gust_h, wdir_h) IS NOT NULL
"""


def forecast_local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly temperature and rainfall by point and calendar day in the Europe/Zurich time zone."""
    return reports.aggregate_by_local_day(
        read_dataset(spark, data_dir, "raw_forecasts")
    )


FORECAST_LOCAL_DAY_SUMMARY_SQL = f"""
WITH {sql.CURRENT_VALUES}, hours AS (
    SELECT *, timezone('Europe/Zurich', timezone('UTC', date))::DATE AS local_day,
           CASE WHEN parameter = 'temp_h' THEN forecast_value END AS temp,
           CASE WHEN parameter = 'rain_h' THEN forecast_value END AS rain
    FROM current_values WHERE parameter IN ('temp_h', 'rain_h') AND minute(date) = 0)
SELECT point_id, point_type_id, local_day, count(temp) AS temp_hours, min(temp) AS temp_min,
       max(temp) AS temp_max, avg(temp) AS temp_mean, count(rain) AS rain_hours, sum(rain) AS rain_total
FROM hours GROUP BY ALL
"""


def forecast_daily_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean wind speed, prevailing direction and steadiness per point and day."""
    return reports.aggregate_daily_wind(read_dataset(spark, data_dir, "raw_forecasts"))


FORECAST_DAILY_WIND_SQL = f"""
WITH {sql.CURRENT_VALUES}, days AS (
    SELECT point_id, point_type_id, date::DATE AS valid_day, count(*) AS wind_hours,
           avg(s.forecast_value) AS mean_speed,
           avg(s.forecast_value * sin(radians(d.forecast_value))) AS east,
           avg(s.forecast_value * cos(radians(d.forecast_value))) AS north
    FROM current_values s JOIN current_values d USING (point_id, point_type_id, date)
    WHERE s.parameter = 'wind_h' AND d.parameter = 'wdir_h' AND minute(date) = 0 AND s.forecast_value >= 0
    GROUP BY ALL
), measured AS (
    SELECT *, sqrt(east ^ 2 + north ^ 2) / nullif(mean_speed, 0) AS steadiness,
           floor((degrees(atan2(east, north)) + 382.5) / 45)::INTEGER % 8 AS sector
    FROM days)
SELECT point_id, point_type_id, valid_day, wind_hours, mean_speed,
       if(steadiness > 1e-9, {reports.COMPASS_POINTS}[sector + 1], NULL) AS prevailing_direction, steadiness
FROM measured
"""


def forecast_rolling_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 3-hour and 24-hour rainfall totals per point and hour."""
    return reports.compute_rolling_rain(read_dataset(spark, data_dir, "raw_forecasts"))


FORECAST_ROLLING_RAIN_SQL = f"""
WITH {sql.CURRENT_VALUES}
SELECT point_id, point_type_id, date,
       sum(forecast_value) OVER (w RANGE INTERVAL 2 HOUR PRECEDING) AS rain_3h,
       sum(forecast_value) OVER (w RANGE INTERVAL 23 HOUR PRECEDING) AS rain_24h,
       count(*) OVER (w RANGE INTERVAL 23 HOUR PRECEDING) AS hours_24h
FROM current_values WHERE parameter = 'rain_h' AND minute(date) = 0
WINDOW w AS (PARTITION BY point_id, point_type_id ORDER BY date)
"""


def forecast_frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each point's runs of consecutive frost hours, with their duration and minimum temperature."""
    return reports.find_frost_spells(read_dataset(spark, data_dir, "raw_forecasts"))


FORECAST_FROST_SPELLS_SQL = f"""
WITH {sql.CURRENT_VALUES}, frost AS (
    SELECT *, date - to_hours(row_number() OVER (PARTITION BY point_id, point_type_id ORDER BY date)) AS spell
    FROM current_values WHERE parameter = 'temp_h' AND minute(date) = 0 AND forecast_value < 0)
SELECT point_id, point_type_id, min(date) AS first_date, max(date) AS last_date, count(*) AS frost_hours,
       min(forecast_value) AS lowest_value, first(date ORDER BY forecast_value, date) AS lowest_date
FROM frost GROUP BY point_id, point_type_id, spell
"""


def forecast_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill short gaps in the hourly temperatures by linear interpolation and flag the filled rows."""
    return reports.interpolate_temperature_gaps(
        read_dataset(spark, data_dir, "raw_forecasts")
    )


FORECAST_GAP_FILL_SQL = f"""
WITH {sql.CURRENT_VALUES}, known AS (
    SELECT *, lead(forecast_value) OVER w AS next_value, date_diff('hour', date, lead(date) OVER w) AS step
    FROM current_values WHERE parameter = 'temp_h' AND minute(date) = 0
    WINDOW w AS (PARTITION BY point_id, point_type_id ORDER BY date))
SELECT point_id, point_type_id, date, forecast_value, false AS filled FROM known
UNION ALL
SELECT point_id, point_type_id, date + to_hours(n), forecast_value + (next_value - forecast_value) * n / step, true
FROM known JOIN range(1, 7) AS hours(n) ON n < step WHERE step <= 7
"""


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each forecast value between consecutive issues."""
    return reports.compute_revisions(read_dataset(spark, data_dir, "raw_forecasts"))


FORECAST_REVISIONS_SQL = f"""
WITH {sql.ISSUED_VALUES}
SELECT point_id, point_type_id, parameter, date, issued_at, forecast_value,
       lag(issued_at) OVER w AS previous_issued_at, lag(forecast_value) OVER w AS previous_value,
       forecast_value - previous_value AS change
FROM issued_values WINDOW w AS (PARTITION BY point_id, point_type_id, parameter, date ORDER BY issued_at)
QUALIFY previous_issued_at IS NOT NULL
"""


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for earlier forecasts against the final issue, per parameter and lead time in days."""
    return reports.compute_error_by_lead(read_dataset(spark, data_dir, "raw_forecasts"))


FORECAST_ERROR_BY_LEAD_SQL = f"""
WITH {sql.ISSUED_VALUES}, errors AS (
    SELECT parameter, (date::DATE - issued_at::DATE)::INTEGER AS lead_days,
           forecast_value - first_value(forecast_value) OVER w AS error
    FROM issued_values WHERE parameter NOT IN ('wdir_h', 'icon_d')
    WINDOW w AS (PARTITION BY point_id, point_type_id, parameter, date ORDER BY issued_at DESC)
    QUALIFY row_number() OVER w > 1)
SELECT parameter, lead_days, count(*) AS pair_count, avg(error) AS bias, avg(abs(error)) AS mean_abs_error,
       sqrt(avg(error * error)) AS rms_error
FROM errors GROUP BY ALL
"""


def forecast_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten warmest, coldest and wettest points per day, with their names."""
    return reports.rank_daily_extremes(
        *read_datasets(spark, data_dir, "raw_forecasts", "raw_points")
    )


FORECAST_DAILY_EXTREMES_SQL = f"""
WITH {sql.CURRENT_VALUES}
SELECT parameter, date, (row_number() OVER (
           PARTITION BY parameter, date
           ORDER BY if(parameter = 'tmin_d', forecast_value, -forecast_value), point_id, point_type_id
       ))::INTEGER AS position,
       point_id, point_type_id, forecast_value,
       (SELECT min(point_name) FROM raw_points p WHERE {sql.point_keys_match("v", "p")}) AS point_name
FROM current_values v WHERE parameter IN ('tmin_d', 'tmax_d', 'rain_d') QUALIFY position <= 10
"""


def forecast_lapse_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the lapse rate at each forecast time by regressing temperature on elevation."""
    return models.fit_lapse_rates(
        *read_datasets(spark, data_dir, "raw_forecasts", "raw_points")
    )


FORECAST_LAPSE_RATE_FIT_SQL = f"""
WITH {sql.CURRENT_VALUES}, {sql.POINTS}, heights AS (
    SELECT point_id, point_type_id, min(height) AS height FROM points WHERE isfinite(height) GROUP BY ALL
), fitted AS (
    SELECT parameter, date, forecast_value, height,
           count(*) OVER w >= 3 AND count(DISTINCT height) OVER w > 1 AS is_determined,
           CASE WHEN is_determined THEN regr_slope(forecast_value, height) OVER w END AS slope,
           CASE WHEN is_determined THEN regr_intercept(forecast_value, height) OVER w END AS intercept
    FROM current_values JOIN heights USING (point_id, point_type_id)
    WHERE parameter IN ('temp_h', 'tmin_d', 'tmax_d') WINDOW w AS (PARTITION BY parameter, date))
SELECT parameter, date, count(*) AS point_count, min(intercept) AS sea_level_value,
       min(slope) * 100 AS change_per_100m,
       sqrt(avg((forecast_value - intercept - slope * height) ^ 2)) AS rms_residual
FROM fitted GROUP BY ALL
"""


def forecast_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-correct early forecasts of daily maxima from ``FIRST_CORRECTED_DAY`` on, using the drift of prior days."""
    feed_df, points_df = read_datasets(spark, data_dir, "raw_forecasts", "raw_points")
    return models.correct_drift(
        feed_df, points_df, FIRST_CORRECTED_DAY, generate_temp_path(spark, "model")
    )


def point_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the points into five climate zones and return each point's zone and mean daily weather."""
    feed_df = read_dataset(spark, data_dir, "raw_forecasts")
    return models.cluster_climate_zones(feed_df, scratch_table(spark, "zone_centres"))
