"""Queries that run a single transformation step in isolation to show its effect on the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.functions import text
from lakesmelt.operators import cleaning, ranking
from lakesmelt.operators.geometry import geometry_as_hex
from lakesmelt.plans.customers.layers import (
    REQUIRED_COLUMNS,
    SUMMARY_KEYS,
    clean_customers,
    summarise_revenue,
)
from lakesmelt.plans.events import SUCCESS, build_completion_messages
from lakesmelt.plans.weather.forecasts import denormalise
from lakesmelt.plans.weather.points import clean_points
from lakesmelt.queries import sql_parts as sql
from lakesmelt.queries.inputs import read_dataset, read_datasets


def _read_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "raw_customers")


def ingest_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ingestion timestamp and source file columns to the customer export."""
    return cleaning.add_lineage(
        _read_raw_customers(spark, data_dir), F.col("_metadata.file_path")
    )


INGEST_LINEAGE_SQL = "SELECT * FROM raw_customers"


def stage_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the customer updates and add the same audit timestamp to every row."""
    return cleaning.add_audit_timestamp(
        clean_customers(read_dataset(spark, data_dir, "customer_updates")),
        "_cleaned_at",
    )


STAGE_STAMP_SQL = sql.cleaned_customers("customer_updates")


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop customer rows with a null id, name or email."""
    return cleaning.drop_null_keys(
        _read_raw_customers(spark, data_dir), REQUIRED_COLUMNS
    )


DROP_NULL_KEYS_SQL = "SELECT * FROM raw_customers WHERE id IS NOT NULL AND name IS NOT NULL AND email IS NOT NULL"


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast customer age to integer and revenue to double. Malformed values become null."""
    return cleaning.cast_columns(
        _read_raw_customers(spark, data_dir), {"age": "int", "revenue": "double"}
    )


CAST_COLUMNS_SQL = f"""
SELECT * REPLACE ({sql.parse_integer_part("age")} AS age, {sql.number("revenue")} AS revenue) FROM raw_customers
"""


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null revenue with 0 in the typed customer export. Null ages stay null."""
    return cleaning.fill_nulls(cast_columns(spark, data_dir), {"revenue": 0.0})


FILL_NULLS_SQL = (
    f"SELECT * REPLACE (coalesce(revenue, 0) AS revenue) FROM ({CAST_COLUMNS_SQL})"
)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the source file and landing timestamp columns from the forecast feed."""
    return cleaning.drop_columns(
        read_dataset(spark, data_dir, "raw_forecasts"), ["source_file", "landed_at"]
    )


DROP_COLUMNS_SQL = "SELECT * EXCLUDE (source_file, landed_at) FROM raw_forecasts"


def normalise_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase customer emails and trim leading and trailing spaces."""
    return _read_raw_customers(spark, data_dir).withColumn(
        "email", text.normalise_text(F.col("email"))
    )


NORMALISE_TEXT_SQL = (
    "SELECT * REPLACE (lower(trim(email, ' ')) AS email) FROM raw_customers"
)


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year and month of each valid signup date to the customer export."""
    return cleaning.add_date_parts(
        _read_raw_customers(spark, data_dir), "signup_date", "signup"
    )


DATE_PARTS_SQL = f"""
SELECT *, year({sql.parse_iso_date("signup_date")})::INTEGER AS signup_year,
       month({sql.parse_iso_date("signup_date")})::INTEGER AS signup_month
FROM raw_customers
"""


def parse_compact_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the forecast feed's yyyyMMddHHmm string column with a timezone-naive timestamp."""
    return cleaning.parse_time_column(
        read_dataset(spark, data_dir, "raw_forecasts"), "date_text", "date"
    )


PARSE_COMPACT_TIMESTAMP_SQL = f"""
SELECT * EXCLUDE date_text, {sql.parse_compact_time("date_text")} AS date FROM raw_forecasts
"""


def point_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations with a hex-encoded point geometry in place of longitude and latitude."""
    return geometry_as_hex(clean_points(read_dataset(spark, data_dir, "raw_points")))


POINT_GEOMETRY_SQL = f"""
WITH {sql.POINTS}
SELECT point_id, point_type_id, point_name, postal_code, point_height_masl, point_coordinates_lv95_east,
       point_coordinates_lv95_north, geometry_hex
FROM points
"""


def denormalise_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join forecasts to all matching locations, using null-safe equality on the point keys."""
    return denormalise(*read_datasets(spark, data_dir, "raw_forecasts", "raw_points"))


DENORMALISE_LEFT_JOIN_SQL = f"""
SELECT f.*, p.* EXCLUDE (point_id, point_type_id)
FROM raw_forecasts f LEFT JOIN raw_points p ON {sql.point_keys_match("f", "p")}
"""


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by country and signup year directly from the export, without writing intermediate tables."""
    return summarise_revenue(clean_customers(_read_raw_customers(spark, data_dir)))


GROUP_SUMMARY_SQL = (
    f"WITH {sql.SILVER_CUSTOMERS} SELECT {sql.REVENUE_SUMMARY} FROM silver GROUP BY ALL"
)


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the revenue summary by country and signup year, nulls first."""
    return ranking.sort_rows(group_summary(spark, data_dir), SUMMARY_KEYS)


SORT_ROWS_SQL = (
    f"{GROUP_SUMMARY_SQL} ORDER BY country NULLS FIRST, signup_year NULLS FIRST"
)


def completion_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a completion message for each successful run, with the key and JSON value decoded to strings."""
    messages = build_completion_messages(
        read_dataset(spark, data_dir, "flow_runs").filter(F.col("run_state") == SUCCESS)
    )
    return messages.withColumns(
        {name: text.decode_utf8(F.col(name)) for name in ("msg_key", "msg_value")}
    )


COMPLETION_EVENT_SQL = f"WITH {sql.EXPECTED_COMPLETIONS} SELECT dag_id, run_id, msg_key, msg_value FROM announcements"
