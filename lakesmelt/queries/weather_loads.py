"""Queries that load and maintain the weather tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.functions.numbers import is_finite
from lakesmelt.operators.cleaning import parse_time_column
from lakesmelt.operators.geometry import decode_points, geometry_as_hex
from lakesmelt.plans.weather import loads
from lakesmelt.plans.weather.forecasts import (
    FORECAST_KEYS,
    clean_forecasts,
    denormalise,
)
from lakesmelt.plans.weather.jobs import RawZone, WeatherJobs, count_incomplete_rows
from lakesmelt.plans.weather.points import POINT_KEYS, clean_points
from lakesmelt.queries import sql_parts as sql
from lakesmelt.queries.inputs import DAILY_ISSUE, FEED, read_dataset
from lakesmelt.queries.scratch import scratch_table, scratch_table_name, scratch_topic
from lakesmelt.sources.csv_files import land_csv
from lakesmelt.sources.forecast_files import WEATHER_DIALECT, land_forecast_files
from lakesmelt.sources.forecast_names import days_between
from lakesmelt.streaming.feeds import split_by_arrival
from lakesmelt.tables.catalog import create_temp_namespace
from lakesmelt.tables.compaction import compact, get_file_statistics
from lakesmelt.tables.table import Table
from lakesmelt.workspace import materialise, generate_temp_path

ISSUE_DAYS = days_between(date(2026, 3, 25), date(2026, 3, 31))
RELOADED_DAYS = (date(2026, 3, 26), date(2026, 3, 29))


def _land_points(spark: SparkSession, data_dir: str) -> RawZone:
    raw_zone = RawZone(generate_temp_path(spark, "raw"))
    land_csv(
        read_dataset(spark, data_dir, "raw_points"), raw_zone.points, WEATHER_DIALECT
    )
    return raw_zone


def _create_weather_jobs(spark: SparkSession) -> WeatherJobs:
    """Create the jobs in a temporary namespace. Empty feeds are allowed, as there is no data to overwrite."""
    return WeatherJobs(
        spark, create_temp_namespace(spark, "weather"), feed=FEED, allow_empty=True
    )


def point_csv_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the points job on a Latin-1 CSV file and return the silver table with hex-encoded geometry."""
    jobs = _create_weather_jobs(spark)
    jobs.refresh_points(_land_points(spark, data_dir).points)
    return geometry_as_hex(jobs.points_silver.read())


POINT_CSV_TO_SILVER_SQL = f"""
WITH {sql.POINTS}
SELECT point_id, point_type_id, {sql.through_latin1_csv("point_name")} AS point_name,
       {sql.through_latin1_csv("postal_code")} AS postal_code, {sql.without_nan("height")} AS point_height_masl,
       {sql.without_nan("east")} AS point_coordinates_lv95_east,
       {sql.without_nan("north")} AS point_coordinates_lv95_north, geometry_hex
FROM points
"""


def forecast_csv_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the points and forecast jobs on Latin-1 CSV files and return the gold table with hex-encoded geometry."""
    raw_zone = _land_points(spark, data_dir)
    land_forecast_files(read_dataset(spark, data_dir, "raw_forecasts"), raw_zone.folder)
    jobs = _create_weather_jobs(spark)
    jobs.refresh_points(raw_zone.points)
    jobs.refresh_forecasts(raw_zone.folder)
    return geometry_as_hex(jobs.forecast_gold.read().drop("issue_day"))


FORECAST_CSV_TO_GOLD_SQL = f"""
WITH {sql.FEED}
SELECT parameter, issued_at, f.point_id, f.point_type_id, {sql.without_nan("forecast_value")} AS forecast_value,
       date, p.* EXCLUDE (point_id, point_type_id)
FROM feed f LEFT JOIN ({POINT_CSV_TO_SILVER_SQL}) p ON {sql.point_keys_match("f", "p")}
WHERE parameter IS NOT NULL
"""


def weather_refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all six weather tables in one run and return their row counts and null counts."""
    raw_zone = _land_points(spark, data_dir)
    land_csv(
        read_dataset(spark, data_dir, "forecast_parameters"),
        raw_zone.parameters,
        WEATHER_DIALECT,
    )
    land_forecast_files(read_dataset(spark, data_dir, "raw_forecasts"), raw_zone.folder)
    reports = _create_weather_jobs(spark).refresh_all(
        raw_zone, scratch_topic(spark), "first"
    )
    return count_incomplete_rows([Table(spark, report.name) for report in reports])


WEATHER_REFRESH_ALL_SQL = f"""
WITH {sql.FEED}, {sql.POINTS}, silver AS (SELECT * FROM feed WHERE parameter IS NOT NULL)
SELECT 'parameters_bronze' AS table_name, count(*) AS row_count,
       NULL::BIGINT AS null_date_rows, NULL::BIGINT AS null_geometry_rows
FROM forecast_parameters
UNION ALL SELECT 'points_bronze', count(*), NULL, NULL FROM points
UNION ALL SELECT 'points_silver', count(*), NULL, count(*) FILTER (NOT is_located) FROM points
UNION ALL SELECT 'forecast_bronze', count(*), NULL, NULL FROM silver
UNION ALL SELECT 'forecast_silver', count(*), count(*) FILTER (date IS NULL), NULL FROM silver
UNION ALL SELECT 'forecast_gold', count(*), count(*) FILTER (date IS NULL), count(*) FILTER (geometry_hex IS NULL)
FROM silver f LEFT JOIN points p ON {sql.point_keys_match("f", "p")}
"""


def forecast_multi_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the forecast files, ingest those the parameter catalogue expects on ``ISSUE_DAYS``, and return the rows."""
    raw_dir = generate_temp_path(spark, "raw")
    land_forecast_files(read_dataset(spark, data_dir, "raw_forecasts"), raw_dir)
    bronze = loads.issue_day_table(spark, scratch_table_name(spark, "forecast_long"))
    loads.ingest_days(
        bronze,
        raw_dir,
        read_dataset(spark, data_dir, "forecast_parameters"),
        ISSUE_DAYS,
        DAILY_ISSUE,
    )
    date_text = F.col("Date").alias("date_text")
    return bronze.read().select(
        "parameter", "issued_at", *POINT_KEYS, date_text, "forecast_value"
    )


FORECAST_MULTI_INGEST_SQL = f"""
WITH {sql.expected_files(ISSUE_DAYS)}
SELECT parameter, issue_day + INTERVAL 10 HOUR AS issued_at, point_id, point_type_id,
       {sql.through_latin1_csv("date_text")} AS date_text, {sql.without_nan("forecast_value")} AS forecast_value
FROM raw_forecasts JOIN expected USING (source_file)
"""


def forecast_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every feed row to silver with its issue metadata and forecast time parsed, and return the table."""
    silver = scratch_table(spark, "forecast_silver")
    silver.overwrite(clean_forecasts(read_dataset(spark, data_dir, "raw_forecasts")))
    silver.report()
    return silver.read()


FORECAST_SILVER_CLEAN_SQL = f"""
WITH {sql.FEED}
SELECT parameter, issued_at, point_id, point_type_id, {sql.without_nan("forecast_value")} AS forecast_value, date
FROM feed
"""


def forecast_gold_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed with each point's binary geometry, then read it back with the geometry decoded."""
    feed_df = parse_time_column(
        read_dataset(spark, data_dir, "raw_forecasts"), "date_text", "date"
    )
    points_df = clean_points(read_dataset(spark, data_dir, "raw_points"))
    gold = scratch_table(spark, "forecast_gold")
    forecasts_df = feed_df.select(*POINT_KEYS, "source_file", "date", "forecast_value")
    gold.overwrite(denormalise(forecasts_df, points_df.select(*POINT_KEYS, "geometry")))
    gold.report()
    return decode_points(gold.read())


FORECAST_GOLD_DECODE_SQL = f"""
WITH {sql.FEED}, {sql.POINTS}
SELECT f.point_id, f.point_type_id, source_file, date, forecast_value,
       CASE WHEN is_located THEN east END AS east, CASE WHEN is_located THEN north END AS north,
       CASE WHEN is_located THEN 'EPSG:2056' END AS crs
FROM feed f LEFT JOIN points p ON {sql.point_keys_match("f", "p")}
"""


def forecast_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed batch by batch into a table of the latest value per point, parameter and forecast time."""
    table = loads.current_table(spark, scratch_table_name(spark, "forecast_current"))
    for batch_df in split_by_arrival(
        read_dataset(spark, data_dir, "raw_forecasts"), "landed_at"
    ):
        loads.upsert_current_forecasts(table, batch_df)
    return table.read().select(
        *FORECAST_KEYS, "forecast_value", "issued_at", "landed_at"
    )


FORECAST_CURRENT_UPSERT_SQL = f"""
WITH {sql.CURRENT_VALUES}
SELECT point_id, point_type_id, parameter, date, forecast_value, issued_at, landed_at FROM current_values
"""


def forecast_day_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the on-time rows, backfill ``RELOADED_DAYS`` in full, and count the rows per issue day and parameter."""
    feed_df = read_dataset(spark, data_dir, "raw_forecasts")
    table = loads.issue_day_table(spark, scratch_table_name(spark, "forecast_by_issue"))
    loads.write_on_time_rows(table, feed_df)
    loads.backfill_days(table, feed_df, RELOADED_DAYS)
    return loads.count_by_issue_day(table.read())


FORECAST_DAY_BACKFILL_SQL = f"""
WITH {sql.FEED}, issued AS (
    SELECT *, issued_at::DATE AS issue_day, landed_at > issued_at + INTERVAL 1 HOUR AS is_late FROM feed)
SELECT issue_day, parameter, count(*) AS row_count, count(*) FILTER (is_late) AS late_rows,
       max(landed_at) AS last_landed_at
FROM issued WHERE NOT is_late OR issue_day IN {sql.date_list(RELOADED_DAYS)} GROUP BY ALL
"""


def forecast_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as hourly files, compact the table, and count its rows and files per landing day."""
    table = loads.landing_day_table(
        spark, scratch_table_name(spark, "forecast_by_landing")
    )
    loads.write_by_landing_hour(table, read_dataset(spark, data_dir, "raw_forecasts"))

    def count_files(alias: str) -> DataFrame:
        return get_file_statistics(table).select(
            "landing_day", F.col("files").alias(alias)
        )

    files_before_df = materialise(count_files("files_before"), "files")
    compact(table)
    row_counts_df = (
        table.read()
        .groupBy("landing_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_finite(F.col("forecast_value"))).alias("value_count"),
            F.count_distinct("source_file").alias("source_files"),
        )
    )
    return row_counts_df.join(files_before_df, "landing_day").join(
        count_files("files_after"), "landing_day"
    )
