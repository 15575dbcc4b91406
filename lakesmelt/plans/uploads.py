"""Validation and parsing of uploaded CSV files before they are loaded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions.columns import evaluate_once
from lakesmelt.functions.numbers import parse_integer, parse_number
from lakesmelt.functions.times import parse_compact_time
from lakesmelt.operators.inference import narrowest_type
from lakesmelt.operators.sequencing import with_sequence_columns
from lakesmelt.sources.csv_uploads import (
    VERSION_ORDER,
    explode_records,
    field_at,
    get_latest_uploads,
    explode_valid_records,
    parse_uploads,
    filter_readable,
    record_field_counts,
)

# Columns that look numeric but hold codes or timestamps.
TEXT_COLUMNS = ("Date", "postal_code")


def validate_files(uploads: DataFrame) -> DataFrame:
    """Return each upload's ``status`` and, if readable, counts of records shorter or longer than its header."""
    field_counts = F.col("widths")
    column_count = F.when(F.col("problem").isNull(), F.size("header"))
    parsed_df = parse_uploads(uploads).withColumn(
        "widths", evaluate_once(record_field_counts())
    )
    counts_df = parsed_df.withColumns(
        {
            "column_count": column_count,
            "record_count": F.array_size(field_counts).cast("bigint"),
            "short_records": F.array_size(
                F.filter(field_counts, lambda count: count < column_count)
            ).cast("bigint"),
            "long_records": F.array_size(
                F.filter(field_counts, lambda count: count > column_count)
            ).cast("bigint"),
        }
    )
    structure_status = (
        F.when(F.col("record_count") == 0, "header_only")
        .when(F.col("short_records") + F.col("long_records") > 0, "ragged")
        .otherwise("ok")
    )
    status = F.coalesce("problem", structure_status).alias("status")
    return counts_df.select(
        "upload_id",
        "object_key",
        status,
        "column_count",
        "record_count",
        "short_records",
        "long_records",
    )


def infer_file_schemas(
    uploads: DataFrame, text_columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Return the inferred type and the storage type of each column in each readable file."""
    readable_df = filter_readable(parse_uploads(uploads))
    # Append a record with one empty field. It adds no values but keeps header-only files in the result.
    padded_df = readable_df.withColumn("lines", F.array_append("lines", '""'))
    cells_df = explode_valid_records(padded_df).select(
        "*", F.posexplode("header").alias("index", "column_name")
    )
    value = F.col("value")
    column_stats_df = (
        cells_df.withColumn("value", evaluate_once(field_at(F.col("index"))))
        .groupBy("upload_id", (F.col("index") + 1).alias("position"), "column_name")
        .agg(
            narrowest_type(value).alias("inferred_type"),
            (F.count_if(value.isNull()) - 1).alias("missing_count"),
            F.count(value).alias("value_count"),
        )
    )
    stored_type = F.when(F.col("column_name").isin(*text_columns), "string").otherwise(
        F.col("inferred_type")
    )
    return column_stats_df.select(
        "upload_id",
        "position",
        "column_name",
        "inferred_type",
        stored_type.alias("stored_type"),
        "missing_count",
        "value_count",
    )


def detect_header_changes(uploads: DataFrame) -> DataFrame:
    """Return the uploads whose header differs from that of their dataset's previous readable file."""
    headers_df = filter_readable(parse_uploads(uploads)).select(
        "dataset", *VERSION_ORDER, "header"
    )
    new_header = F.col("header")
    old_header = F.col("previous.header")

    def format_difference(left: Column, right: Column) -> Column:
        return F.array_join(F.array_sort(F.array_except(left, right)), ",")

    drift_df = with_sequence_columns(
        headers_df, ["dataset"], VERSION_ORDER, ["header"]
    ).filter(new_header != old_header)
    return drift_df.select(
        "upload_id",
        "dataset",
        F.col("previous.upload_id").alias("previous_upload_id"),
        format_difference(new_header, old_header).alias("added"),
        format_difference(old_header, new_header).alias("removed"),
        (format_difference(new_header, old_header) != "").alias("needs_recreate"),
    )


def diff_reuploads(uploads: DataFrame) -> DataFrame:
    """Count the unchanged, added and removed records of each readable re-upload, including duplicates."""
    headers_df = filter_readable(parse_uploads(uploads)).select(
        "object_key", *VERSION_ORDER, "header"
    )
    versions_df = with_sequence_columns(
        headers_df, ["object_key"], VERSION_ORDER, ["header"]
    ).filter("group_size > 1")

    # Each file is the new side of its own diff and the old side of the next version's diff.
    def build_side(comparison_id: Column, is_new: bool) -> Column:
        return F.struct(
            comparison_id.alias("comparison"), F.lit(is_new).alias("is_new")
        )

    reupload_id = F.when(F.col("previous").isNotNull(), F.col("upload_id"))
    sides = F.array(
        build_side(reupload_id, True), build_side(F.col("following.upload_id"), False)
    )
    sides_df = versions_df.select(
        "upload_id",
        F.filter(sides, lambda side: side.comparison.isNotNull()).alias("sides"),
    )
    records_df = explode_records(
        parse_uploads(uploads.join(sides_df, "upload_id"))
    ).select("fields", F.inline("sides"))

    new_count, old_count = F.col("new"), F.col("old")
    counts_df = records_df.groupBy("comparison", "fields").agg(
        F.count_if("is_new").alias("new"), F.count_if(~F.col("is_new")).alias("old")
    )
    metrics = {
        "unchanged_records": F.least(new_count, old_count),
        "added_records": new_count - F.least(new_count, old_count),
        "removed_records": old_count - F.least(new_count, old_count),
    }
    totals_df = counts_df.groupBy(F.col("comparison").alias("upload_id")).agg(
        *[F.sum(expr).alias(name) for name, expr in metrics.items()]
    )
    return (
        versions_df.filter(F.col("previous").isNotNull())
        .join(totals_df, "upload_id", "left")
        .select(
            "upload_id",
            "object_key",
            F.col("previous.upload_id").alias("previous_upload_id"),
            (F.col("header") != F.col("previous.header")).alias("header_changed"),
            *[F.zeroifnull(name).alias(name) for name in metrics],
        )
    )


def read_forecast_uploads(uploads: DataFrame, dataset: str = "forecasts") -> DataFrame:
    """Read the latest forecast files in long format. Fields are positional; the fourth header names the parameter."""
    readable_df = filter_readable(
        parse_uploads(get_latest_uploads(uploads).filter(F.col("dataset") == dataset))
    )
    return explode_valid_records(readable_df).select(
        "object_key",
        F.get("header", 3).alias("parameter"),
        parse_integer(field_at(0)).alias("point_id"),
        parse_integer(field_at(1)).alias("point_type_id"),
        parse_compact_time(field_at(2)).alias("date"),
        parse_number(field_at(3)).alias("forecast_value"),
    )
