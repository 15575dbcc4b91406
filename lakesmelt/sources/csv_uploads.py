"""Parse CSV files stored as rows: a binary ``body`` with a per-file ``csv_sep`` and ``csv_encoding``.

This suits a raw zone with many small files whose dialects and headers differ. An ``object_key`` may be
uploaded multiple times; its versions are ordered by ``modified_at``, then ``upload_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.functions.columns import evaluate_once
from lakesmelt.functions.csv_text import (
    CsvSyntax,
    has_bad_quoting,
    is_bad_header,
    is_valid_separator,
)
from lakesmelt.functions.text import decode_utf8, missing_to_null
from lakesmelt.operators.joins import broadcast_if_small
from lakesmelt.operators.ranking import keep_max_per_key
from lakesmelt.sources.csv_dialect import CsvDialect
from lakesmelt.sources.csv_files import CsvFiles, with_overlong_records
from lakesmelt.workspace import materialise

VERSION_ORDER = ("modified_at", "upload_id")


def read_uploads(
    spark: SparkSession,
    paths: str | Sequence[str],
    separator: str = ",",
    encoding: str = "utf-8",
) -> DataFrame:
    """Read the files at ``paths`` as upload rows. Each file must be under 2 GB."""
    files_df = spark.read.format("binaryFile").load(
        paths if isinstance(paths, str) else list(paths)
    )
    return files_df.select(
        F.xxhash64("path", "modificationTime").alias("upload_id"),
        F.col("path").alias("object_key"),
        F.col("modificationTime").alias("modified_at"),
        F.lit(separator).alias("csv_sep"),
        F.lit(encoding).alias("csv_encoding"),
        F.col("content").alias("body"),
    )


def get_latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the latest version of each object key.

    Versions are compared once, using only their metadata. File contents are not shuffled unless the superseded
    upload IDs, usually the minority, are too many to broadcast.
    """
    versions_df = uploads_df.select("object_key", *VERSION_ORDER)
    latest_ids_df = keep_max_per_key(versions_df, ["object_key"], VERSION_ORDER).select(
        "upload_id"
    )
    superseded_ids_df = materialise(
        versions_df.select("upload_id").join(latest_ids_df, "upload_id", "left_anti"),
        "superseded",
    )
    return uploads_df.join(
        broadcast_if_small(superseded_ids_df), "upload_id", "left_anti"
    )


def _text() -> Column:
    body = F.col("body")
    encoding = F.col("csv_encoding")
    utf8 = F.regexp_replace(decode_utf8(body), r"\A\x{FEFF}", "")
    return F.when(encoding == "utf-8", utf8).when(
        encoding == "latin-1", F.decode(body, "ISO-8859-1")
    )


def parse_uploads(uploads_df: DataFrame, syntax: CsvSyntax = CsvSyntax()) -> DataFrame:
    """Replace ``body`` with the parsed ``header``, the record ``lines`` and a ``problem`` error code.

    ``problem`` is ``bad_encoding``, ``empty``, ``malformed``, or null for a readable file.
    """
    separator, text, lines, header = map(F.col, ("csv_sep", "_text", "lines", "header"))
    # Fall back to a comma if the separator is invalid, so that empty files are still reported as empty.
    effective_separator = F.when(is_valid_separator(separator), separator).otherwise(
        ","
    )
    parsed_df = (
        uploads_df.withColumn("_text", _text())
        .withColumn(
            "lines", evaluate_once(syntax.split_lines(text, effective_separator))
        )
        .withColumn(
            "header",
            evaluate_once(syntax.split_fields(F.get(lines, 0), effective_separator)),
        )
    )
    problem = (
        F.when(lines.isNull(), "bad_encoding")
        .when(F.size(lines) == 0, "empty")
        .when(
            ~is_valid_separator(separator)
            | has_bad_quoting(lines)
            | is_bad_header(header),
            "malformed",
        )
    )
    records = F.slice(lines, 2, F.size(lines))
    return parsed_df.withColumns({"problem": problem, "lines": records}).drop(
        "body", "_text"
    )


def split_uploads(
    uploads_df: DataFrame, dialect: CsvDialect, *passthrough_columns: str
) -> DataFrame:
    """Parse each upload into one ``CsvFiles.parts`` row, retaining ``passthrough_columns``."""
    records = F.transform(
        "lines", lambda line: dialect.syntax.split_fields(line, F.col("csv_sep"))
    )
    parsed_df = parse_uploads(uploads_df, dialect.syntax)
    split_df = parsed_df.withColumn(
        "records", evaluate_once(F.when(F.col("problem").isNull(), records))
    )
    parts_df = split_df.select(
        F.col("object_key").alias("file"),
        "problem",
        "header",
        "records",
        *passthrough_columns
    )
    return with_overlong_records(
        parts_df.withColumn("widths", F.transform("records", F.size))
    )


def uploads_to_csv_files(
    uploads_df: DataFrame, dialect: CsvDialect = CsvDialect()
) -> CsvFiles:
    """Parse and materialise uploads as ``CsvFiles``. Per-upload separators and encodings override the dialect's."""
    return CsvFiles.of_parts(
        materialise(split_uploads(uploads_df, dialect), "uploads"), dialect
    )


def filter_readable(parsed_df: DataFrame) -> DataFrame:
    """Return the files that were parsed without errors."""
    return parsed_df.filter(F.col("problem").isNull())


def explode_records(files_df: DataFrame) -> DataFrame:
    """Explode readable files into one row per record, with a ``fields`` array."""
    lines_df = files_df.withColumn("_line", F.explode("lines")).drop("lines")
    fields = CsvSyntax().split_fields(F.col("_line"), F.col("csv_sep"))
    return lines_df.withColumn("fields", evaluate_once(fields)).drop("_line")


def record_field_counts() -> Column:
    """Return the field count of each record in a parsed file, or null if the file is unreadable."""
    field_counts = F.transform(
        "lines", lambda line: F.size(CsvSyntax().split_fields(line, F.col("csv_sep")))
    )
    return F.when(F.col("problem").isNull(), field_counts)


def explode_valid_records(files_df: DataFrame) -> DataFrame:
    """Explode records, dropping those with more fields than the header because their column mapping is ambiguous."""
    return explode_records(files_df).filter(F.size("fields") <= F.size("header"))


def field_at(index: int | Column) -> Column:
    """Return the field at zero-based ``index``, or null if it is absent or a missing-value marker."""
    return missing_to_null(F.get("fields", index))


def field_by_name(name: str) -> Column:
    """Return the field with this exact header name, or null if it is absent or a missing-value marker."""
    return field_at(F.array_position("header", name).cast("int") - 1)
