"""Compaction of the small files that frequent loads leave in a partitioned table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmelt import storage
from lakesmelt.session import derive_session
from lakesmelt.sources.literals import literal_rows
from lakesmelt.tables.catalog import describe_table, is_in_plugin_catalog
from lakesmelt.tables.table import Layout, Table
from lakesmelt.tables.writers import Partition

log = logging.getLogger(__name__)

# Each file is written by a single task, whose shuffle read is several times the file size.
TARGET_FILE_BYTES = 64 * 2**20

# Each task writes to a single partition, but Spark still sorts its rows unless concurrent writers are enabled.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 2}


def get_file_statistics(table: Table) -> DataFrame:
    """Return the number of data ``files`` and their total size in ``bytes`` for each partition."""
    first_rows_df = table.read().filter(F.col("_metadata.row_index") == 0)
    files_df = first_rows_df.select(*table.partition_by, "_metadata.file_size")
    return files_df.groupBy(*table.partition_by).agg(
        F.count("*").alias("files"), F.zeroifnull(F.sum("file_size")).alias("bytes")
    )


def compact(
    table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> list[Partition]:
    """Compact partitions that have more files than their size requires, and return those partitions.

    The data is unchanged, even if the rewrite is interrupted and ``compact`` is rerun. Raises ``ValueError`` for
    tables that maintain their own file manifest: streaming file sink tables and tables in plugin catalogs.
    """
    if _has_file_sink_metadata(table):
        raise ValueError(
            f"{table.name} keeps its own list of files, which only its writer may change"
        )
    spark = table.spark
    table = Table.from_catalog(derive_session(spark, _UNSORTED_WRITE_CONF), table.name)
    table.recover()
    target_file_count = F.ceil(F.col("bytes") / target_file_bytes)
    fragmented_df = (
        get_file_statistics(table)
        .filter(F.col("files") > target_file_count)
        .select(table.partition_name(), target_file_count)
    )
    files_per_partition = {
        tuple(partition): num_files for partition, num_files in fragmented_df.collect()
    }
    partitions = list(files_per_partition)
    if partitions:
        df = table.read().filter(table.within(partitions))
        table.rewrite_partitions(
            df, partitions, _build_compaction_layout(table, files_per_partition)
        )
    spark.catalog.refreshTable(table.name)
    log.info("Compacted %d partitions of %s", len(partitions), table.name)
    return partitions


def _has_file_sink_metadata(table: Table) -> bool:
    if is_in_plugin_catalog(table.spark, table.name):
        return True
    return storage.exists(
        table.spark,
        f"{describe_table(table.spark, table.name)['location']}/_spark_metadata",
    )


def _build_compaction_layout(
    table: Table, files_per_partition: dict[Partition, int]
) -> Layout:
    task_ranges, num_tasks = [], 0
    for partition, num_files in files_per_partition.items():
        task_ranges.append((partition, num_tasks, num_files))
        num_tasks += num_files
    # Safe to broadcast: one row per partition, and the catalog already holds the partition list in memory.
    task_ranges_df = F.broadcast(
        literal_rows(
            table.spark, task_ranges, "_partition array<string>, _first int, _files int"
        )
    )

    def repartition_by_task(df: DataFrame) -> DataFrame:
        numbered_df = df.withColumn("_number", F.monotonically_increasing_id())
        joined_df = numbered_df.join(
            task_ranges_df, table.partition_name() == F.col("_partition")
        )
        task_id = F.col("_first") + (F.col("_number") % F.col("_files")).cast("int")
        assigned_df = joined_df.withColumn("_task", task_id).drop(
            "_number", *task_ranges_df.columns
        )
        return assigned_df.repartitionById(num_tasks, "_task").drop("_task")

    return repartition_by_task
