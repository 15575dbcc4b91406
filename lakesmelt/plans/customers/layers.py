"""Customer tables and transformations for the bronze (raw), silver (cleaned) and gold (summary) layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.functions.text import normalise_text
from lakesmelt.operators.cleaning import (
    LINEAGE_COLUMNS,
    add_date_parts,
    cast_columns,
    drop_null_keys,
    fill_nulls,
    nullify_missing,
)
from lakesmelt.sources.csv_files import CsvDialect
from lakesmelt.tables.table import Table

# Treat only empty strings as missing: NA is a valid country code in this export.
EXPORT_DIALECT = CsvDialect(missing_words=("",))
EXPORT_TYPES = {
    "id": "bigint",
    "name": "string",
    "email": "string",
    "age": "string",
    "country": "string",
    "revenue": "string",
    "signup_date": "string",
}
REQUIRED_COLUMNS = ("id", "name", "email")
SUMMARY_KEYS = ["country", "signup_year"]
CLEANED_AT = "_cleaned_at"
AGGREGATED_AT = "_aggregated_at"


def bronze_table(spark: SparkSession, namespace: str) -> Table:
    """Return the table holding the raw export and its lineage columns."""
    return Table(spark, f"{namespace}.bronze_customers")


def silver_table(spark: SparkSession, namespace: str) -> Table:
    """Return the cleaned customers table, partitioned by signup year and month."""
    return Table(
        spark, f"{namespace}.silver_customers", ("signup_year", "signup_month")
    )


def gold_table(spark: SparkSession, namespace: str) -> Table:
    """Return the revenue summary table, partitioned by country."""
    return Table(spark, f"{namespace}.gold_customer_summary", ("country",))


def filter_identified_customers(export: DataFrame) -> DataFrame:
    """Return the export rows that have an id, a name and an email."""
    return drop_null_keys(export, REQUIRED_COLUMNS, EXPORT_DIALECT.missing_words)


def cast_customer_columns(export: DataFrame) -> DataFrame:
    """Cast age and revenue and add the signup year and month. Malformed values become null; no rows are dropped."""
    nullified = nullify_missing(export, EXPORT_DIALECT.missing_words)
    return add_date_parts(
        cast_columns(nullified, {"age": "int", "revenue": "double"}),
        "signup_date",
        "signup",
    )


def clean_customers(export: DataFrame) -> DataFrame:
    """Clean the export for silver without deduplicating rows or ids. Null revenue becomes 0; null age stays null."""
    typed = cast_customer_columns(
        filter_identified_customers(export.drop(*LINEAGE_COLUMNS))
    )
    return fill_nulls(typed, {"revenue": 0.0}).withColumn(
        "email", normalise_text(F.col("email"))
    )


def summarise_revenue(customers: DataFrame) -> DataFrame:
    """Aggregate the gold customer count, revenue and age metrics by country and signup year, including null keys."""
    return customers.groupBy(*SUMMARY_KEYS).agg(
        F.count("id").alias("customer_count"),
        F.zeroifnull(F.sum("revenue")).alias("total_revenue"),
        F.avg("revenue").alias("avg_revenue"),
        F.avg("age").alias("avg_age"),
        F.max("revenue").alias("max_revenue"),
        F.min("revenue").alias("min_revenue"),
    )
