"""Queries on the CSV files uploaded to the raw zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.operators.cleaning import LINEAGE_COLUMNS
from lakesmelt.operators.joins import union_all
from lakesmelt.plans import uploads
from lakesmelt.plans.customers.layers import EXPORT_TYPES
from lakesmelt.plans.imports import ImportRules, import_datasets
from lakesmelt.plans.weather.parameter_tables import refresh_parameter_tables
from lakesmelt.queries.inputs import read_dataset, read_datasets
from lakesmelt.queries.scratch import scratch_table_name
from lakesmelt.sources.csv_dialect import CsvDialect
from lakesmelt.sources.csv_uploads import get_latest_uploads, uploads_to_csv_files
from lakesmelt.sources.literals import literal_rows
from lakesmelt.streaming.feeds import FileSource, replay
from lakesmelt.streaming.uploads import sync_uploads
from lakesmelt.tables.catalog import create_temp_namespace
from lakesmelt.tables.table import Table

RAW_BUCKET = "s3://raw-data/"
DATASET_TYPES = {
    "points": {
        "point_id": "bigint",
        "point_type_id": "bigint",
        "point_name": "string",
        "postal_code": "string",
        "point_height_masl": "double",
        "district": "string",
    },
    "forecasts": {"Date": "string"},
}
SECOND_RUN_START = "2026-03-01"

_LONG_FORECAST_SCHEMA = """
    parameter string, point_id bigint, point_type_id bigint, date timestamp_ntz, forecast_value double,
    quality string"""


def bronze_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the latest files into one bronze table per dataset and return the points table."""
    files = read_dataset(spark, data_dir, "csv_objects")
    files = files.withColumn("object_key", F.concat(F.lit(RAW_BUCKET), "object_key"))
    # Empty loads are safe here because the tables are new and have no rows to overwrite.
    rules = {
        dataset: ImportRules(types, allow_empty=True)
        for dataset, types in DATASET_TYPES.items()
    }
    reports = import_datasets(
        files, create_temp_namespace(spark, "raw"), rules, ImportRules(allow_empty=True)
    )
    return spark.table(reports["points"].table.name).select(
        *DATASET_TYPES["points"], *LINEAGE_COLUMNS
    )


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload's encoding, header and record structure before loading."""
    return uploads.validate_files(read_dataset(spark, data_dir, "csv_objects"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each readable upload from all its records."""
    return uploads.infer_file_schemas(read_dataset(spark, data_dir, "csv_objects"))


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that change a dataset's header and flag those that require recreating its table."""
    return uploads.detect_header_changes(read_dataset(spark, data_dir, "csv_objects"))


def csv_reupload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes in each re-upload so that refreshes can skip unchanged files."""
    return uploads.diff_reuploads(read_dataset(spark, data_dir, "csv_objects"))


def csv_forecast_positional_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest forecast uploads into a typed long-format table, by position since value column names vary."""
    return uploads.read_forecast_uploads(read_dataset(spark, data_dir, "csv_objects"))


def forecast_parameter_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the parameter tables from the early uploads, then from all uploads, and union the silver tables."""
    files, parameters = read_datasets(
        spark, data_dir, "csv_objects", "forecast_parameters"
    )
    namespace = create_temp_namespace(spark, "weather")
    for run_files in (
        files.filter(
            F.col("modified_at") < F.lit(SECOND_RUN_START).cast("timestamp_ntz")
        ),
        files,
    ):
        latest_uploads = get_latest_uploads(run_files).filter(
            F.col("dataset") == "forecasts"
        )
        csv_files = uploads_to_csv_files(
            latest_uploads, CsvDialect(missing_words=("",))
        )
        result = refresh_parameter_tables(
            csv_files, parameters, namespace, allow_empty=True
        )
    empty_df = literal_rows(spark, [], _LONG_FORECAST_SCHEMA)

    def to_long_format(parameter: str, silver: DataFrame) -> DataFrame:
        # Silver column order: keys, value (named after the parameter), any extra columns, parsed timestamp.
        quality = (
            silver["quality"]
            if "quality" in silver.columns[3:]
            else F.lit(None).cast("string")
        )
        return silver.select(
            F.lit(parameter), silver[0], silver[1], "date", silver[2], quality
        ).toDF(*empty_df.columns)

    long_dfs = [
        to_long_format(parameter, spark.table(report.name))
        for parameter, report in result.silver.items()
    ]
    return union_all([empty_df, *long_dfs])


def csv_changed_file_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the uploads and return the bronze customer records. Each re-upload replaces that file's rows."""
    table_name = scratch_table_name(spark, "bronze_customers")

    def sync_customer_files(source: FileSource, checkpoint_dir: str) -> Table:
        customer_files = source.stream().filter(F.col("dataset") == "customers")
        return sync_uploads(
            customer_files, list(EXPORT_TYPES), table_name, checkpoint_dir
        )

    return replay(
        read_dataset(spark, data_dir, "csv_objects"), "upload_id", sync_customer_files
    ).drop("modified_day")
