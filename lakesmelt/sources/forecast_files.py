"""Read and write the forecast feed's raw zone: one CSV file per parameter and issue, in daily directories.

Each file has the two point key columns, ``Date``, a value column named after the parameter, and optional extra
columns. A directory of part files is treated as a single file.
"""

import logging
import uuid
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt import storage
from lakesmelt.functions.columns import quote_identifier
from lakesmelt.operators.cleaning import SOURCE_FILE, add_lineage, cast_columns
from lakesmelt.session import run_concurrently, execute
from lakesmelt.sources.csv_dialect import CsvDialect
from lakesmelt.sources.csv_files import CsvFiles, Header, open_files
from lakesmelt.sources.forecast_names import (
    FeedNamingScheme,
    is_day_folder,
    matches_parameter,
)
from lakesmelt.workspace import collect_names

log = logging.getLogger(__name__)

WEATHER_DIALECT = CsvDialect(separator=";", encoding="latin-1", infinities=True)
LEADING_TYPES = {"point_id": "bigint", "point_type_id": "bigint", "Date": "string"}
VALUE_COLUMN = "forecast_value"
FORECAST_TYPES = {**LEADING_TYPES, VALUE_COLUMN: "double"}

# Non-feed names that are still safe to use: no path traversal, hidden-file prefix or glob characters.
_SAFE_NAME_PATTERN = r"\A[0-9]{8}/(?![._])[^/\\:*?\[\]{}\p{Cntrl}]+\z"
_MAX_NAME_BYTES = len("yyyyMMdd/") + 255
_FALLBACK_FILE_NAME = "unnamed/rows.csv"


def list_landed_files(
    spark: SparkSession, raw_folder: str, days: Sequence[date] | None = None
) -> list[str]:
    """List the file names in the directories for ``days`` (default: all days), using Spark's parallel listing."""
    if not storage.exists(spark, raw_folder):
        raise FileNotFoundError(f"The raw folder {raw_folder} does not exist")
    folders = set(filter(is_day_folder, storage.list_names(spark, raw_folder)))
    if days is not None:
        folders &= {f"{day:%Y%m%d}" for day in days}
    paths = [storage.escape_glob(f"{raw_folder}/{folder}") for folder in folders]
    file_uris = (
        spark.read.format("binaryFile")
        .load(paths, recursiveFileLookup=True)
        .inputFiles()
    )
    return sorted(set(to_relative_names(spark, raw_folder, file_uris)))


def to_relative_names(
    spark: SparkSession, raw_folder: str, file_uris: Sequence[str]
) -> list[str]:
    """Convert file URIs to names relative to the raw zone. Part files resolve to their logical file's name."""
    depth = _path_depth(spark, raw_folder)
    return [
        "/".join(unquote(urlparse(uri).path).split("/")[depth + 1 : depth + 3])
        for uri in file_uris
    ]


def report_skipped_files(
    names: Sequence[str], naming_scheme: FeedNamingScheme
) -> list[str]:
    """Log and return the ``names`` that do not match the feed's naming scheme."""
    skipped = sorted({name for name in names if not naming_scheme.parameter_of(name)})
    if skipped:
        log.warning(
            "Skipped %d files whose names do not match %s, such as %s",
            len(skipped),
            naming_scheme,
            skipped[:5],
        )
    return skipped


def open_named_files(
    spark: SparkSession, raw_folder: str, names: Sequence[str], dialect: CsvDialect
) -> CsvFiles:
    """Open the raw zone files with the given relative ``names``."""
    return open_files(
        spark, [storage.escape_glob(f"{raw_folder}/{name}") for name in names], dialect
    )


def rename_value_column(files: CsvFiles) -> CsvFiles:
    """Rename the first column other than the keys and ``Date`` to ``forecast_value``, unless that already exists."""

    def rename_header(header: Header) -> Header:
        parameter = (
            VALUE_COLUMN
            if VALUE_COLUMN in header
            else next((name for name in header if name not in LEADING_TYPES), None)
        )
        return tuple(VALUE_COLUMN if name == parameter else name for name in header)

    return files.renamed(rename_header)


def issue_columns(
    spark: SparkSession, raw_folder: str, naming_scheme: FeedNamingScheme
) -> dict[str, Column]:
    """Return expressions that derive ``parameter``, ``issued_at`` and ``issue_day`` from ``_source_file``."""
    depth = storage.qualify_path(spark, raw_folder).rstrip("/").count("/")
    issued_at, encoded = naming_scheme.parts_of(
        F.substring_index(F.substring_index(SOURCE_FILE, "/", depth + 3), "/", -1)
    )
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    parameter = F.when(encoded.contains("%"), decoded).otherwise(encoded)
    return {
        "parameter": parameter,
        "issued_at": issued_at,
        "issue_day": issued_at.cast("date"),
    }


def forecast_rows(
    files: CsvFiles, raw_folder: str, naming_scheme: FeedNamingScheme
) -> DataFrame:
    """Read validly named ``files``, adding issue and lineage columns. ``Date`` and extra columns remain strings.

    Unreadable files, overlong records and files missing the key or ``Date`` columns are skipped and logged.
    """
    if files.unreadable_files or files.overlong_records:
        log_args = (
            files.unreadable_files,
            files.overlong_records,
            files.left_out().take(5),
        )
        log.warning(
            "Left out %d unreadable files and %d overlong records, such as %s",
            *log_args,
        )
    has_required_columns = set(LEADING_TYPES).issubset
    if invalid_headers := [
        header for header in files.headers if not has_required_columns(header)
    ]:
        log.warning(
            "Left out the files with %d other headers, such as %s",
            len(invalid_headers),
            invalid_headers[0],
        )
    files, issue_exprs = rename_value_column(
        files.only(has_required_columns)
    ), issue_columns(files.spark, raw_folder, naming_scheme)
    raw_df = files.text(files.column_names(list(FORECAST_TYPES), list(issue_exprs)))
    return add_lineage(
        cast_columns(raw_df, FORECAST_TYPES, files.dialect.parsers).withColumns(
            issue_exprs
        ),
        F.col(SOURCE_FILE),
    )


def land_forecast_files(
    df: DataFrame, raw_folder: str, dialect: CsvDialect = WEATHER_DIALECT
) -> None:
    """Write forecast rows to the raw zone under their ``source_file`` names, which must not already exist.

    Each name becomes a directory with one part file per input split, without a shuffle. Spark uses the same header
    for all files in a write, so each parameter is written separately, with its file names as a scan filter. A
    well-formed name that the file system rejects raises an error. Rows whose name is both malformed and unsafe as
    a path are written to ``unnamed/rows.csv``.
    """
    spark = df.sparkSession
    source_file = F.col("source_file")
    default_scheme = FeedNamingScheme()
    storage.make_folder(spark, raw_folder)
    is_safe = source_file.rlike(_SAFE_NAME_PATTERN) & (
        F.octet_length(source_file) <= _MAX_NAME_BYTES
    )
    target_name = F.when(
        is_safe | source_file.rlike(default_scheme.pattern), source_file
    ).otherwise(_FALLBACK_FILE_NAME)
    names = sorted(
        set(collect_names(df.select(source_file).distinct().select(target_name)))
    )
    if existing_names := set(names).intersection(list_landed_files(spark, raw_folder)):
        raise FileExistsError(f"{raw_folder} already holds {min(existing_names)}")
    names_by_parameter = defaultdict(list)
    for name in names:
        names_by_parameter[default_scheme.parameter_of(name)].append(name)

    def write_parameter_files(parameter: str | None) -> None:
        file_names = names_by_parameter[parameter]
        output_df = (
            df.withColumn("source_file", target_name)
            if _FALLBACK_FILE_NAME in file_names
            else df
        )
        value_header = (
            VALUE_COLUMN
            if parameter in (None, "source_file", *map(str.lower, LEADING_TYPES))
            else parameter
        )
        output_df = (
            output_df.filter(matches_parameter(source_file, parameter))
            if parameter
            else output_df
        )
        _write_to_folders(
            output_df.filter(source_file.isin(file_names)),
            value_header,
            raw_folder,
            file_names,
            dialect,
        )

    run_concurrently(spark, write_parameter_files, names_by_parameter, at_once=8)


def _write_to_folders(
    df: DataFrame,
    value_header: str,
    raw_folder: str,
    names: list[str],
    dialect: CsvDialect,
) -> None:
    """Write to all directories in ``names`` at once by registering them as partitions of a temporary external table."""
    spark = df.sparkSession
    table = f"spark_catalog.default.lakesmelt_landing_{uuid.uuid4().hex}"
    columns = ", ".join(
        f"{quote_identifier(name)} {data_type}"
        for name, data_type in {**LEADING_TYPES, value_header: "double"}.items()
    )
    options = {**dialect.spark_options(), "lineSep": "\n"}
    options_sql = ", ".join(
        f"{key} = :v{index}" for index, key in enumerate(options, start=1)
    )
    table_ddl = f"({columns}, source_file string) USING csv PARTITIONED BY (source_file) OPTIONS ({options_sql})"
    partitions = [
        f"PARTITION (source_file = :v{2 * index}) LOCATION :v{2 * index + 1}"
        for index in range(len(names))
    ]
    root = storage.qualify_path(spark, raw_folder)
    with storage.temporary_folder(spark, root, "_incoming") as staging_folder:
        execute(
            spark,
            f"CREATE TABLE {table} {table_ddl} LOCATION :v0",
            [staging_folder, *map(str, options.values())],
        )
        try:
            partition_args = [
                value for name in names for value in (name, f"{root}/{name}")
            ]
            execute(
                spark, f"ALTER TABLE {table} ADD {' '.join(partitions)}", partition_args
            )
            date_text = dialect.encodable(F.col("date_text"))
            df.select(
                "point_id", "point_type_id", date_text, VALUE_COLUMN, "source_file"
            ).write.insertInto(table)
        finally:
            spark.sql(f"DROP TABLE {table}")


def _path_depth(spark: SparkSession, folder: str) -> int:
    """Return the depth of ``folder`` below the file system root."""
    path = storage.qualify_path(spark, folder).rstrip("/")
    return path.count("/") - 2 * ("://" in path)
