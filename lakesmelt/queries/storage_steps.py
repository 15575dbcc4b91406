"""Queries that run a single read or write step in isolation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lakesmelt.plans.customers.layers import EXPORT_DIALECT
from lakesmelt.plans.weather.loads import with_issue_day
from lakesmelt.plans.weather.points import POINT_TYPES
from lakesmelt.queries import sql_parts as sql
from lakesmelt.queries.inputs import DAILY_ISSUE, read_dataset, read_datasets
from lakesmelt.queries.scratch import scratch_table
from lakesmelt.sources.csv_dialect import CsvDialect
from lakesmelt.sources.csv_files import land_csv, read_csv
from lakesmelt.sources.forecast_files import WEATHER_DIALECT
from lakesmelt.workspace import collect_names, generate_temp_path


def _csv_round_trip(
    df: DataFrame, dialect: CsvDialect, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    path = generate_temp_path(df.sparkSession, "raw")
    land_csv(df, path, dialect)
    return read_csv(df.sparkSession, path, dialect, column_types)


def csv_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer updates to CSV and read them back. The only change is that empty strings become null."""
    updates = read_dataset(spark, data_dir, "customer_updates")
    return _csv_round_trip(updates, EXPORT_DIALECT, dict(updates.dtypes))


CSV_LAND_SQL = """
SELECT update_seq, id, nullif(COLUMNS(* EXCLUDE (update_seq, id, exported_at)), ''), exported_at
FROM customer_updates
"""


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the locations from CSV with full schema inference, which parses postal codes as numbers."""
    return _csv_round_trip(read_dataset(spark, data_dir, "raw_points"), CsvDialect())


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the locations with postal codes as strings to preserve leading zeros, inferring all other types."""
    return _csv_round_trip(
        read_dataset(spark, data_dir, "raw_points"),
        CsvDialect(),
        {"postal_code": "string"},
    )


def csv_scan_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the locations from a semicolon-delimited Latin-1 file, treating markers such as NA as null."""
    return _csv_round_trip(
        read_dataset(spark, data_dir, "raw_points"), WEATHER_DIALECT, POINT_TYPES
    )


_ROUND_TRIP_SQL_BY_TYPE = {
    "string": sql.through_latin1_csv,
    "double": sql.without_nan,
    "bigint": str,
}
CSV_SCAN_DIALECT_SQL = f"""
SELECT {", ".join(f"{_ROUND_TRIP_SQL_BY_TYPE[dtype](name)} AS {name}" for name, dtype in POINT_TYPES.items())} FROM raw_points
"""


def parameter_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected file for each catalogue parameter and each issue day in the feed."""
    forecasts, parameters = read_datasets(
        spark, data_dir, "raw_forecasts", "forecast_parameters"
    )
    issue_days = (
        with_issue_day(forecasts.select("source_file").distinct())
        .select("issue_day")
        .distinct()
    )
    return DAILY_ISSUE.expected_files(parameters, collect_names(issue_days))


PARAMETER_MANIFEST_SQL = f"""
WITH {sql.FEED}, days AS (SELECT DISTINCT issued_at::DATE AS day FROM feed WHERE issued_at IS NOT NULL)
SELECT DISTINCT strftime(day, '%Y%m%d/locfc.demo.%Y%m%d1000.') || parameter_code || '.csv' AS source_file,
       parameter_code AS parameter, day + INTERVAL 10 HOUR AS issued_at, day AS issue_day
FROM forecast_parameters, days WHERE parameter_code IS NOT NULL
"""


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flow runs to a catalog table and read them back."""
    table = scratch_table(spark, "flow_runs")
    table.append(read_dataset(spark, data_dir, "flow_runs"))
    return table.read()


TABLE_SCAN_SQL = "SELECT * FROM flow_runs"


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from the customer updates, then replace its data and schema with the narrower export."""
    table = scratch_table(spark, "customers")
    for dataset in ("customer_updates", "raw_customers"):
        table.replace(read_dataset(spark, data_dir, dataset))
        table.set_properties({"source": dataset})
    return table.read()


TABLE_REPLACE_SQL = "SELECT * FROM raw_customers"


def table_replace_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flow runs to a table partitioned by run state and read them back."""
    runs = read_dataset(spark, data_dir, "flow_runs")
    table = scratch_table(spark, "flow_runs", ("run_state",))
    table.replace(runs)
    return table.read().select(*runs.columns)


TABLE_REPLACE_PARTITIONED_SQL = (
    "SELECT * REPLACE (nullif(run_state, '') AS run_state) FROM flow_runs"
)
