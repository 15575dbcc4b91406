"""Queries that replay the forecast feed through the streaming jobs, with a restart between batches."""

from pyspark.sql import DataFrame, SparkSession

from lakesmelt.operators.cleaning import LINEAGE_COLUMNS
from lakesmelt.operators.geometry import geometry_as_hex
from lakesmelt.plans.weather.points import POINT_KEYS, clean_points
from lakesmelt.queries import sql_parts as sql
from lakesmelt.queries.inputs import FEED, read_dataset
from lakesmelt.queries.scratch import scratch_table
from lakesmelt.sources.forecast_files import FORECAST_TYPES, land_forecast_files
from lakesmelt.streaming import forecasts
from lakesmelt.streaming.feeds import StreamingJob, get_replay_state_partitions, replay
from lakesmelt.tables.catalog import create_temp_namespace
from lakesmelt.tables.loads import BATCH_COLUMNS, LOAD_COLUMN
from lakesmelt.workspace import generate_temp_path


def _replay_feed(
    spark: SparkSession, data_dir: str, job: StreamingJob, **options: int
) -> DataFrame:
    return replay(
        read_dataset(spark, data_dir, "raw_forecasts"), "landed_at", job, **options
    )


def incremental_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch's new files to the bronze table and return the table."""
    bronze = scratch_table(spark, "forecast_bronze")
    return _replay_feed(
        spark,
        data_dir,
        lambda feed, checkpoint: forecasts.ingest_new_files(
            feed.folder, bronze, checkpoint
        ),
    ).drop(*BATCH_COLUMNS)


INCREMENTAL_FILE_INGEST_SQL = "SELECT * FROM raw_forecasts"


def incremental_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the forecasts as Latin-1 CSV files in two batches, ingest each on arrival, and return the bronze table."""
    raw_dir = generate_temp_path(spark, "raw")
    checkpoint = generate_temp_path(spark, "progress")
    bronze = scratch_table(spark, "forecast_bronze")
    for batch_df in forecasts.split_by_issue_time(
        read_dataset(spark, data_dir, "raw_forecasts")
    ):
        land_forecast_files(batch_df, raw_dir)
        forecasts.ingest_new_csv_files(raw_dir, bronze, checkpoint, FEED)
    bronze_df = bronze.read().select(
        *FORECAST_TYPES, "issued_at", "parameter", *LINEAGE_COLUMNS
    )
    return bronze_df.withColumnRenamed("Date", "date_text")


INCREMENTAL_CSV_INGEST_SQL = f"""
WITH {sql.FEED}
SELECT point_id, point_type_id, {sql.through_latin1_csv("date_text")} AS date_text,
       {sql.without_nan("forecast_value")} AS forecast_value, issued_at, parameter
FROM feed WHERE parameter IS NOT NULL
"""


def stream_forecast_denormalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each batch, join it to the points, append it to the gold table, and return the table."""
    namespace = create_temp_namespace(spark, "weather")
    points = clean_points(read_dataset(spark, data_dir, "raw_points")).select(
        *POINT_KEYS, "point_name", "geometry"
    )
    gold_df = _replay_feed(
        spark,
        data_dir,
        lambda feed, checkpoint: forecasts.stream_to_gold(
            feed.stream(), points, namespace, checkpoint
        ),
    )
    return geometry_as_hex(gold_df.drop(LOAD_COLUMN))


STREAM_FORECAST_DENORMALISE_SQL = f"""
WITH {sql.FEED}, {sql.POINTS}
SELECT parameter, issued_at, f.point_id, f.point_type_id, {sql.without_nan("forecast_value")} AS forecast_value,
       date, point_name, geometry_hex
FROM feed f LEFT JOIN points p ON {sql.point_keys_match("f", "p")}
"""


def stream_forecast_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total rows, invalid rows and maximum delay per parameter over 1-hour windows sliding by 15 minutes."""
    namespace = create_temp_namespace(spark, "weather")
    metrics_df = _replay_feed(
        spark,
        data_dir,
        lambda feed, checkpoint: forecasts.stream_arrival_metrics(
            feed.stream(), namespace, checkpoint
        ),
        state_partitions=get_replay_state_partitions(spark),
    )
    return metrics_df.drop("window_month")


STREAM_FORECAST_ARRIVAL_WINDOWS_SQL = f"""
WITH {sql.FEED}
SELECT time_bucket(INTERVAL 15 MINUTE, landed_at) - to_minutes(15 * back) AS window_start, parameter,
       count(*) AS row_count, count(*) FILTER (NOT is_sound) AS faulty_rows,
       floor(max(epoch_us(landed_at) - epoch_us(issued_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM feed, range(4) AS steps(back) GROUP BY ALL
"""


def stream_gust_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active storm warnings per point and day after processing all forecast issues and corrections."""
    namespace = create_temp_namespace(spark, "weather")
    warnings_df = _replay_feed(
        spark,
        data_dir,
        lambda feed, checkpoint: forecasts.stream_storm_warnings(
            feed.stream(), namespace, checkpoint
        ),
    )
    return warnings_df.select(
        *POINT_KEYS, "valid_day", "storm_values", "first_date", "last_date", "peak_gust"
    )


STREAM_GUST_WARNINGS_SQL = f"""
WITH {sql.CURRENT_VALUES}
SELECT point_id, point_type_id, date::DATE AS valid_day, count(*) AS storm_values, min(date) AS first_date,
       max(date) AS last_date, max(forecast_value) AS peak_gust
FROM current_values WHERE parameter = 'gust_h' AND forecast_value >= 70 GROUP BY ALL
"""
