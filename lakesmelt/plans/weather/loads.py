"""Incremental loads of the forecast feed: partition overwrites, backfills and upserts."""

import logging
import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.functions.times import minutes
from lakesmelt.operators.cleaning import drop_null_keys
from lakesmelt.plans.weather.forecasts import (
    get_latest_forecasts,
    newest_per_slot,
    filter_valid_forecasts,
)
from lakesmelt.session import TASK_ROWS, bind_to_session, tune_for_row_count
from lakesmelt.sources.csv_dialect import CsvDialect
from lakesmelt.sources.forecast_files import (
    WEATHER_DIALECT,
    forecast_rows,
    list_landed_files,
    open_named_files,
    report_skipped_files,
)
from lakesmelt.sources.forecast_names import FeedNamingScheme, is_issued_on, with_issue
from lakesmelt.sources.literals import literal_rows
from lakesmelt.tables.merge import merge
from lakesmelt.tables.table import Table, as_read
from lakesmelt.tables.writers import Partition
from lakesmelt.workspace import collect_names

log = logging.getLogger(__name__)

LATE_THRESHOLD_MINUTES = 60


def issue_day_table(
    spark: SparkSession, name: str, compression: str | None = None
) -> Table:
    """Return a forecast table partitioned by ``issue_day``."""
    return Table(spark, name, ("issue_day",), compression)


def current_table(spark: SparkSession, name: str) -> Table:
    """Return a table of current forecasts partitioned by ``valid_day``.

    An issue covers only the next few days, so a load touches only those partitions.
    """
    return Table(spark, name, ("valid_day",))


def landing_day_table(spark: SparkSession, name: str) -> Table:
    """Return a table of feed rows partitioned by ``landing_day``."""
    return Table(spark, name, ("landing_day",))


def _day_partitions(days: Sequence[date]) -> list[Partition]:
    return [(day.isoformat(),) for day in set(days)]


def ingest_days(
    bronze_table: Table,
    raw_folder: str,
    catalogue: DataFrame,
    days: Sequence[date],
    naming_scheme: FeedNamingScheme,
    dialect: CsvDialect = WEATHER_DIALECT,
    *,
    allow_empty: bool = False,
) -> DataFrame:
    """Overwrite the partitions for ``days`` with the files the catalogue expects, and return the missing files.

    Raises if the raw folder is missing. A day with no input rows keeps its existing data unless ``allow_empty`` is set.
    """
    spark = bronze_table.spark
    expected_df = naming_scheme.expected_files(catalogue, days)
    landed_files = list_landed_files(spark, raw_folder, days)
    landed_df = literal_rows(
        spark, [(name,) for name in landed_files], "source_file string"
    )
    matched_files = collect_names(
        landed_df.join(expected_df, "source_file", "left_semi")
    )
    report_skipped_files(sorted({*landed_files} - {*matched_files}), naming_scheme)
    forecasts_df = forecast_rows(
        open_named_files(spark, raw_folder, matched_files, dialect),
        raw_folder,
        naming_scheme,
    )
    if bronze_table.exists():
        bronze_table.add_columns(dict(forecasts_df.dtypes))
    if allow_empty:
        bronze_table.overwrite_partitions(forecasts_df, _day_partitions(days), as_read)
    else:
        bronze_table.overwrite_filled_partitions(forecasts_df, as_read)

    missing_df = expected_df.join(landed_df, "source_file", "left_anti")
    missing_count, example_file = missing_df.agg(
        F.count("*"), F.min("source_file")
    ).first()
    if missing_count:
        log.warning(
            "%d expected files are absent, such as %s", missing_count, example_file
        )
    return missing_df


def with_issue_day(feed: DataFrame) -> DataFrame:
    """Add ``parameter``, ``issued_at`` and ``issue_day``, dropping rows with an invalid file name."""
    valid_df = drop_null_keys(with_issue(feed), ["issued_at"])
    return valid_df.withColumn("issue_day", F.col("issued_at").cast("date"))


def is_late() -> Column:
    """Return whether a row arrived too late for the load that follows its issue time."""
    return F.col("landed_at") > F.col("issued_at") + minutes(LATE_THRESHOLD_MINUTES)


def write_on_time_rows(table: Table, feed: DataFrame) -> None:
    """Replace the table with the on-time rows. They arrive grouped by issue, so no shuffle is needed."""
    table.replace(with_issue_day(feed).filter(~is_late()), as_read)


def backfill_days(table: Table, feed: DataFrame, days: Sequence[date]) -> None:
    """Overwrite the partitions for ``days`` with all feed rows issued on them. Other partitions are unchanged."""
    backfill_df = feed.filter(is_issued_on(F.col("source_file"), days))
    table.overwrite_partitions(
        with_issue_day(backfill_df), _day_partitions(days), as_read
    )


def count_by_issue_day(forecasts: DataFrame) -> DataFrame:
    """Return the row count, late row count and latest ``landed_at`` per issue day and parameter."""
    return forecasts.groupBy("issue_day", "parameter").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_late()).alias("late_rows"),
        F.max("landed_at").alias("last_landed_at"),
    )


def get_latest_with_valid_day(
    feed: DataFrame, parameters: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest forecasts in ``feed`` with the forecast date added as ``valid_day``."""
    return _with_valid_day(get_latest_forecasts(feed, parameters))


def _with_valid_day(forecasts: DataFrame) -> DataFrame:
    return forecasts.withColumn("valid_day", F.col("date").cast("date"))


def upsert_current_forecasts(table: Table, feed: DataFrame) -> None:
    """Upsert a batch into the current forecasts. A late-arriving older issue never replaces a newer one.

    Incoming and existing rows are deduplicated together in one shuffle sized for their combined row count.
    """
    session = tune_for_row_count(
        table.spark, feed.count() + (table.read().count() if table.exists() else 0)
    )
    updates_df = _with_valid_day(filter_valid_forecasts(bind_to_session(feed, session)))
    merge(replace(table, spark=session), updates_df, newest_per_slot)
    table.spark.catalog.refreshTable(table.name)


def write_by_landing_hour(table: Table, feed: DataFrame) -> None:
    """Replace the table with ``feed`` using the file layout of hourly loads: no file spans two landing hours.

    Each hour of the day gets its own shuffle partitions, in proportion to its row count.
    """
    landing_hour = F.hour("landed_at")
    partition_counts = [1] * 24
    for hour, row_count in feed.groupBy(landing_hour).count().collect():
        partition_counts[hour] = math.ceil(row_count / TASK_ROWS)
    offset = F.lit(list(accumulate(partition_counts, initial=0)))[landing_hour]
    partition_id = offset + F.pmod(
        F.hash(*feed.columns, F.spark_partition_id()),
        F.lit(partition_counts)[landing_hour],
    )

    def repartition_by_hour(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_task", partition_id)
            .repartitionById(sum(partition_counts), "_task")
            .drop("_task")
        )

    table.replace(
        feed.withColumn("landing_day", F.col("landed_at").cast("date")),
        repartition_by_hour,
    )
