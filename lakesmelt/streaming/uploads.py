"""Streaming ingestion from a raw folder where files can be updated as well as added."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmelt.operators.joins import lookup_join
from lakesmelt.operators.ranking import keep_max_per_key
from lakesmelt.sources.csv_uploads import (
    VERSION_ORDER,
    field_by_name,
    explode_valid_records,
    parse_uploads,
    filter_readable,
)
from lakesmelt.storage import staged_copy
from lakesmelt.streaming.sinks import for_each_batch
from lakesmelt.tables.merge import PendingMerge, staged_merge
from lakesmelt.tables.table import Table


def sync_uploads(
    uploads_df: DataFrame, columns: Sequence[str], table_name: str, checkpoint_dir: str
) -> Table:
    """Sync ``columns`` from the latest readable version of each file to the bronze table ``table_name``.

    ``<table_name>_files`` tracks those versions, including ones with no records, so an older version that
    arrives late never restores deleted rows.
    """
    spark = uploads_df.sparkSession
    bronze = Table(spark, table_name, ("modified_day",))
    versions_table = Table(spark, f"{table_name}_files", bronze.partition_by)

    def get_latest_versions(files_df: DataFrame) -> DataFrame:
        return keep_max_per_key(files_df, ["object_key"], VERSION_ORDER)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with staged_copy(spark, batch_df, "uploads") as (_, files_df):
            incoming_df = files_df.select("object_key", *VERSION_ORDER, "modified_day")
            with staged_merge(
                versions_table,
                incoming_df,
                get_latest_versions,
                moving_keys=["object_key"],
            ) as pending:
                _replace_records(bronze, files_df, columns, pending)

    readable_df = filter_readable(parse_uploads(uploads_df)).withColumn(
        "modified_day", F.col("modified_at").cast("date")
    )
    for_each_batch(readable_df, checkpoint_dir, upsert_batch)
    return bronze


def _replace_records(
    bronze: Table, files_df: DataFrame, columns: Sequence[str], pending: PendingMerge
) -> None:
    """Rewrite the affected day partitions, retaining rows of still-current file versions and adding the new ones."""
    current_ids_df = pending.after.select("upload_id")
    new_records_df = explode_valid_records(
        files_df.join(current_ids_df, "upload_id", "left_semi")
    ).select(
        "object_key",
        "upload_id",
        *[field_by_name(column).alias(column) for column in columns],
        "modified_day",
    )
    new_records_df = bronze.fitted(new_records_df)
    bronze.recover()
    retained_ids_df = current_ids_df.join(files_df, "upload_id", "left_anti")
    retained_df = lookup_join(
        bronze.read().filter(bronze.within(pending.partitions)),
        retained_ids_df,
        ["upload_id"],
        "inner",
    )
    bronze.rewrite_partitions(
        retained_df.unionByName(new_records_df), pending.partitions
    )
