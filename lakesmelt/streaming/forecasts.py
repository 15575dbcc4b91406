"""Streaming jobs for the forecast feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmelt import storage
from lakesmelt.functions.numbers import is_finite
from lakesmelt.functions.times import (
    truncate_to_month,
    parse_compact_time,
    interval_to_seconds,
)
from lakesmelt.operators.cleaning import INGESTED_AT, add_audit_timestamp
from lakesmelt.plans.weather.forecasts import (
    FEED_SCHEMA,
    clean_forecasts,
    denormalise,
    has_null_key,
    newest_per_slot,
)
from lakesmelt.plans.weather.loads import get_latest_with_valid_day, current_table
from lakesmelt.plans.weather.points import POINT_KEYS
from lakesmelt.session import TEXT_SPLIT_BYTES, with_small_splits
from lakesmelt.sources.csv_dialect import CsvDialect
from lakesmelt.sources.csv_files import to_escaped_paths, open_files
from lakesmelt.sources.forecast_files import (
    WEATHER_DIALECT,
    forecast_rows,
    to_relative_names,
    report_skipped_files,
)
from lakesmelt.sources.forecast_names import (
    FeedNamingScheme,
    matches_parameter,
    with_issue,
)
from lakesmelt.streaming.feeds import FileSource, split_by_arrival
from lakesmelt.streaming.sinks import append_stream, for_each_batch, upsert_aggregates
from lakesmelt.tables.loads import (
    append_batch,
    append_load,
    prepare_batch_table,
    get_load_partitioned_table,
)
from lakesmelt.tables.merge import staged_merge
from lakesmelt.tables.table import Table
from lakesmelt.workspace import collect_names, materialise

STORM_GUST_THRESHOLD = 70.0
FILES_PER_BATCH = 50_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def split_by_issue_time(feed_df: DataFrame, num_batches: int = 2) -> list[DataFrame]:
    """Split ``feed_df`` into ``num_batches`` batches of whole files by issue time, with malformed file names first.

    Names are parsed once per file rather than per row, and each batch is a file name filter that can be pushed down.
    """
    files_df = materialise(
        with_issue(feed_df.select("source_file").distinct()), "files"
    )
    names_per_batch = [
        collect_names(batch_df.select("source_file"))
        for batch_df in split_by_arrival(files_df, "issued_at", num_batches)
    ]
    storage.delete_materialised(files_df)
    file_col = F.col("source_file")
    return [
        feed_df.filter(
            file_col.isin(names) | file_col.isNull()
            if None in names
            else file_col.isin(names)
        )
        for names in names_per_batch
    ]


def ingest_new_files(raw_folder: str, bronze: Table, checkpoint_dir: str) -> Table:
    """Incrementally append new Parquet files from ``raw_folder`` to the bronze table."""
    feed_df = FileSource(bronze.spark, raw_folder, FEED_SCHEMA).stream()
    append_stream(add_audit_timestamp(feed_df, INGESTED_AT), bronze, checkpoint_dir)
    return bronze


def ingest_new_csv_files(
    raw_folder: str,
    bronze: Table,
    checkpoint_dir: str,
    naming_scheme: FeedNamingScheme = FeedNamingScheme(),
    dialect: CsvDialect = WEATHER_DIALECT,
) -> Table:
    """Like ``ingest_new_files``, but for a raw zone that holds the original forecast CSV files.

    Only file paths are streamed. Each micro-batch then uses the batch reader, which can split a file across tasks.
    """
    spark = bronze.spark

    def read_files(file_uris: list[str]) -> DataFrame:
        session = with_small_splits(spark, TEXT_SPLIT_BYTES)
        return forecast_rows(
            open_files(session, to_escaped_paths(file_uris), dialect),
            raw_folder,
            naming_scheme,
        )

    def write_batch(paths_df: DataFrame, batch_id: int) -> None:
        uris = collect_names(paths_df)
        names_by_uri = dict(
            zip(uris, to_relative_names(spark, raw_folder, uris), strict=True)
        )
        skipped = set(report_skipped_files(list(names_by_uri.values()), naming_scheme))
        append_batch(
            bronze,
            read_files(
                [uri for uri, name in names_by_uri.items() if name not in skipped]
            ),
            batch_id,
        )

    reader = spark.readStream.format("binaryFile").options(
        recursiveFileLookup=True, maxFilesPerTrigger=FILES_PER_BATCH
    )
    files_df = reader.schema(_FILE_SCHEMA).load(
        f"{storage.escape_glob(raw_folder)}/{'[0-9]' * 8}"
    )
    prepare_batch_table(bronze, read_files([]))
    for_each_batch(files_df.select("_metadata.file_path"), checkpoint_dir, write_batch)
    return bronze


def stream_to_gold(
    feed_df: DataFrame, points_df: DataFrame, namespace: str, checkpoint_dir: str
) -> Table:
    """Join new feed rows to the silver ``points_df`` and append them to the gold table."""
    gold = get_load_partitioned_table(
        feed_df.sparkSession, f"{namespace}.forecast_gold_live"
    )

    def write_batch(forecasts_df: DataFrame, batch_id: int) -> None:
        append_load(gold, denormalise(forecasts_df, points_df), batch_id)

    for_each_batch(clean_forecasts(feed_df), checkpoint_dir, write_batch)
    return gold


def stream_arrival_metrics(
    feed_df: DataFrame,
    namespace: str,
    checkpoint_dir: str,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> Table:
    """Maintain the row count, faulty row count and maximum delay per parameter and sliding ``landed_at`` window."""
    is_faulty = (
        has_null_key()
        | ~is_finite(F.col("forecast_value"))
        | parse_compact_time(F.col("date_text")).isNull()
    )
    arrivals_df = with_issue(feed_df).select(
        "parameter",
        "landed_at",
        is_faulty.alias("is_faulty"),
        (F.col("landed_at") - F.col("issued_at")).alias("delay"),
    )
    metrics_df = arrivals_df.groupBy(
        F.window("landed_at", window_duration, slide_duration).start.alias(
            "window_start"
        ),
        "parameter",
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if("is_faulty").alias("faulty_rows"),
        F.floor(interval_to_seconds(F.max("delay")))
        .cast("bigint")
        .alias("max_delay_seconds"),
    )
    metrics_table = Table(
        feed_df.sparkSession, f"{namespace}.forecast_arrivals", ("window_month",)
    )
    with_month_df = metrics_df.withColumn(
        "window_month", truncate_to_month(F.col("window_start"))
    )
    upsert_aggregates(
        with_month_df,
        metrics_table,
        ["window_start", "parameter"],
        "row_count",
        checkpoint_dir,
    )
    return metrics_table


def storm_warnings(
    gusts_df: DataFrame, threshold: float = STORM_GUST_THRESHOLD
) -> DataFrame:
    """Return one warning per point and day on which a current gust forecast reaches ``threshold``."""
    return (
        gusts_df.filter(F.col("forecast_value") >= threshold)
        .groupBy(*POINT_KEYS, "valid_day")
        .agg(
            F.count("*").alias("storm_values"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.max("forecast_value").alias("peak_gust"),
        )
    )


def stream_storm_warnings(
    feed_df: DataFrame,
    namespace: str,
    checkpoint_dir: str,
    threshold: float = STORM_GUST_THRESHOLD,
) -> Table:
    """Sync storm warnings with the latest gust forecasts, deleting warnings that no longer apply.

    Gusts below the threshold are stored too, so that an older, late-arriving forecast cannot raise a stale warning.
    """
    gusts_table = current_table(feed_df.sparkSession, f"{namespace}.current_gusts")
    warnings_table = Table(
        feed_df.sparkSession, f"{namespace}.storm_warnings", gusts_table.partition_by
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with staged_merge(
            gusts_table,
            get_latest_with_valid_day(batch_df, ["gust_h"]),
            newest_per_slot,
        ) as pending:
            warnings_table.overwrite_partitions(
                storm_warnings(pending.after, threshold), pending.partitions
            )

    for_each_batch(
        feed_df.filter(matches_parameter(F.col("source_file"), "gust_h")),
        checkpoint_dir,
        upsert_batch,
    )
    return warnings_table
