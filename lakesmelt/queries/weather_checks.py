"""Data quality and monitoring queries for the forecast feed and locations."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lakesmelt.operators.ranking import preview_rows
from lakesmelt.plans.weather import quality, sketches
from lakesmelt.plans.weather.points import POINT_KEYS, check_coordinates
from lakesmelt.queries import sql_parts as sql
from lakesmelt.queries.inputs import DAILY_ISSUE, read_dataset, read_datasets
from lakesmelt.queries.scratch import scratch_table
from lakesmelt.sources.forecast_names import days_between
from lakesmelt.tables.table import Table

RUN_DATES = days_between(date(2026, 3, 26), date(2026, 4, 1))


def parameter_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed files with those expected on ``RUN_DATES`` and report each file's delivery status."""
    forecasts, parameters = read_datasets(
        spark, data_dir, "raw_forecasts", "forecast_parameters"
    )
    return quality.check_deliveries(forecasts, parameters, RUN_DATES, DAILY_ISSUE)


PARAMETER_MANIFEST_CHECK_SQL = f"""
WITH {sql.expected_files([day - timedelta(days=1) for day in RUN_DATES])}, landed AS (
    SELECT source_file, count(*) AS landed_rows, min(landed_at) AS first_landed_at
    FROM raw_forecasts GROUP BY ALL)
SELECT source_file, issue_day + 1 AS run_date, parameter, coalesce(landed_rows, 0) AS row_count, first_landed_at,
       CASE WHEN row_count = 0 THEN 'missing' WHEN run_date IS NULL THEN 'unexpected'
            WHEN first_landed_at >= run_date THEN 'late' ELSE 'ok' END AS status
FROM expected FULL JOIN landed USING (source_file)
"""


def forecast_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate and late rows, and keys with conflicting values, per forecast file."""
    return quality.compute_file_quality(read_dataset(spark, data_dir, "raw_forecasts"))


FORECAST_FILE_QUALITY_SQL = f"""
WITH {sql.FEED}, marked AS (
    SELECT *, landed_at > min(landed_at) OVER (PARTITION BY source_file) + INTERVAL 1 HOUR AS is_late,
           row_number() OVER slot = 1 AS is_first, count(DISTINCT forecast_value) OVER slot > 1 AS conflicts
    FROM feed WINDOW slot AS (PARTITION BY source_file, is_sound, point_id, point_type_id, date_text))
SELECT source_file, count(*) AS row_count, count(*) FILTER (NOT has_keys) AS null_key_rows,
       count(*) FILTER (date IS NULL) AS bad_date_rows,
       count(*) FILTER (NOT {sql.is_finite("forecast_value")}) AS missing_value_rows,
       count(*) FILTER (is_sound AND is_first) AS slot_count,
       count(*) FILTER (is_sound AND NOT is_first) AS surplus_rows,
       count(*) FILTER (is_sound AND is_first AND conflicts) AS conflict_slots,
       count(*) FILTER (is_late) AS late_rows
FROM marked GROUP BY source_file
"""


def forecast_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into accepted and quarantine tables and return the quarantined rows."""
    inputs = read_datasets(
        spark, data_dir, "raw_forecasts", "forecast_parameters", "raw_points"
    )
    quarantine_table = scratch_table(spark, "forecast_quarantine")
    accepted_table = Table(spark, f"{quarantine_table.namespace}.forecast_accepted")
    quality.quarantine_rows(
        quality.with_rejection_reason(*inputs), accepted_table, quarantine_table
    )
    return quarantine_table.read()


FORECAST_ROW_QUARANTINE_SQL = f"""
WITH {sql.FEED}, judged AS (
    SELECT point_id, point_type_id, date_text, forecast_value, source_file, landed_at, CASE
        WHEN parameter IS NULL THEN 'bad_file_name'
        WHEN NOT EXISTS (FROM forecast_parameters WHERE parameter_code = parameter) THEN 'unknown_parameter'
        WHEN NOT has_keys THEN 'missing_key'
        WHEN date IS NULL THEN 'bad_date'
        WHEN NOT {sql.is_finite("forecast_value")} THEN 'missing_value'
        WHEN EXISTS (FROM forecast_parameters WHERE parameter_code = parameter AND (
                 isfinite(valid_min) AND forecast_value < valid_min
                 OR isfinite(valid_max) AND forecast_value > valid_max)) THEN 'out_of_range'
        WHEN NOT EXISTS (FROM raw_points p WHERE {sql.point_keys_match("f", "p")}) THEN 'unknown_point'
        END AS reason
    FROM feed f)
SELECT * FROM judged WHERE reason IS NOT NULL
"""


def forecast_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each point key in the gold join as matched, multiplied (fan-out), orphan or unused."""
    return quality.audit_join_keys(
        *read_datasets(spark, data_dir, "raw_forecasts", "raw_points")
    )


FORECAST_JOIN_AUDIT_SQL = f"""
WITH f AS (SELECT point_id, point_type_id, count(*) AS n FROM raw_forecasts GROUP BY ALL),
     p AS (SELECT point_id, point_type_id, count(*) AS n FROM raw_points GROUP BY ALL)
SELECT coalesce(f.point_id, p.point_id) AS point_id, coalesce(f.point_type_id, p.point_type_id) AS point_type_id,
       coalesce(f.n, 0) AS forecast_rows, coalesce(p.n, 0) AS location_rows,
       coalesce(f.n, 0) * coalesce(p.n, 1) AS gold_rows,
       CASE WHEN f.n IS NULL THEN 'unused' WHEN p.n IS NULL THEN 'orphan'
            WHEN p.n > 1 THEN 'multiplied' ELSE 'matched' END AS status
FROM f FULL JOIN p ON {sql.point_keys_match("f", "p")}
"""


def forecast_hourly_daily_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check daily minimum and maximum temperatures against the hourly values for each point and complete day."""
    return quality.compare_hourly_with_daily(
        read_dataset(spark, data_dir, "raw_forecasts")
    )


FORECAST_HOURLY_DAILY_CHECK_SQL = f"""
WITH {sql.CURRENT_VALUES}, days AS (
    SELECT point_id, point_type_id, date::DATE AS valid_day,
           min(forecast_value) AS hourly_min, max(forecast_value) AS hourly_max
    FROM current_values WHERE parameter = 'temp_h' AND minute(date) = 0 GROUP BY ALL HAVING count(*) = 24)
SELECT d.*, low.forecast_value AS daily_min, high.forecast_value AS daily_max,
       CASE WHEN daily_min + daily_max IS NOT NULL THEN daily_min <= daily_max
            AND abs(daily_min - hourly_min) <= 2.25 AND abs(daily_max - hourly_max) <= 2.25 END AS consistent
FROM days d
LEFT JOIN current_values low ON {sql.point_keys_match("d", "low")} AND low.parameter = 'tmin_d' AND low.date = valid_day
LEFT JOIN current_values high
  ON {sql.point_keys_match("d", "high")} AND high.parameter = 'tmax_d' AND high.date = valid_day
"""


def point_coordinate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each location's LV95 coordinates are within bounds and consistent with its WGS84 coordinates."""
    return check_coordinates(read_dataset(spark, data_dir, "raw_points"))


POINT_COORDINATE_CHECK_SQL = f"""
WITH {sql.POINTS}, expected AS (
    SELECT *, (east - 2600000) / 1000000 AS y, (north - 1200000) / 1000000 AS x,
           2.6779094 + 4.728982 * y + 0.791484 * y * x + 0.1306 * y * x ^ 2 - 0.0436 * y ^ 3 AS lon_units,
           16.9023892 + 3.238272 * x - 0.270978 * y ^ 2 - 0.002528 * x ^ 2 - 0.0447 * y ^ 2 * x
               - 0.014 * x ^ 3 AS lat_units
    FROM points)
SELECT point_id, point_type_id, east, north, CASE
    WHEN NOT is_located THEN 'no_position'
    WHEN north BETWEEN 2480000 AND 2840000 AND east BETWEEN 1070000 AND 1300000 THEN 'swapped'
    WHEN NOT (east BETWEEN 2480000 AND 2840000 AND north BETWEEN 1070000 AND 1300000) THEN 'outside'
    WHEN NOT ({sql.is_finite("lon")} AND {sql.is_finite("lat")}) THEN 'no_degrees'
    WHEN abs(lon - lon_units / 0.36) > 0.001 OR abs(lat - lat_units / 0.36) > 0.001 THEN 'mismatch'
    ELSE 'ok' END AS status
FROM expected
"""


def forecast_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 forecast rows in a deterministic order."""
    sort_columns = [
        "source_file",
        *POINT_KEYS,
        "date_text",
        "forecast_value",
        "landed_at",
    ]
    return preview_rows(read_dataset(spark, data_dir, "raw_forecasts"), sort_columns)


FORECAST_PREVIEW_SQL = """
SELECT (row_number() OVER (
           ORDER BY source_file, point_id, point_type_id, date_text, forecast_value, landed_at
       ))::INTEGER AS position, *
FROM raw_forecasts ORDER BY position LIMIT 20
"""


def forecast_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate value quantiles per file to reveal distribution shifts or corrupt forecasts."""
    return sketches.estimate_file_quantiles(
        read_dataset(spark, data_dir, "raw_forecasts")
    )


def forecast_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per parameter and issue day, then estimate point coverage from the sketches."""
    summary_table = scratch_table(spark, "coverage_summaries")
    summary_table.replace(
        sketches.coverage_summaries(read_dataset(spark, data_dir, "raw_forecasts"))
    )
    return sketches.estimate_coverage(summary_table.read())


def forecast_heavy_points_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's heavy-hitter points with their estimated row counts."""
    return sketches.find_skewed_points(read_dataset(spark, data_dir, "raw_forecasts"))


def forecast_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows for a deterministic 10% sample of the points."""
    return sketches.sample_points(read_dataset(spark, data_dir, "raw_forecasts"))
