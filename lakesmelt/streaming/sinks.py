"""Streaming sinks that write to tables using the ``availableNow`` trigger.

A table is tied to its checkpoint directory: to reprocess from scratch, use both a new table and a new checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lakesmelt.operators.ranking import keep_max_per_key
from lakesmelt.sources.literals import literal_rows
from lakesmelt.tables.loads import append_batch, prepare_batch_table
from lakesmelt.tables.merge import merge
from lakesmelt.tables.table import Table


def _create_available_now_writer(
    stream_df: DataFrame, checkpoint_dir: str
) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    )


def append_stream(stream_df: DataFrame, table: Table, checkpoint_dir: str) -> None:
    """Append new rows to ``table`` exactly once. It remains a regular table that other jobs can compact."""
    prepare_batch_table(table, literal_rows(table.spark, [], stream_df.schema.toDDL()))
    for_each_batch(
        stream_df,
        checkpoint_dir,
        lambda batch_df, batch_id: append_batch(table, batch_df, batch_id),
    )


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each new micro-batch and its ID. The last batch may be replayed after a restart."""
    _create_available_now_writer(stream_df, checkpoint_dir).foreachBatch(
        process_batch
    ).start().awaitTermination()


def upsert_aggregates(
    aggregates_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    version_col: str,
    checkpoint_dir: str,
) -> None:
    """Upsert the results of a streaming aggregation into ``table``.

    ``version_col`` must be an aggregate that increases with every update of a row, so it identifies the latest version.
    The number of state partitions is fixed on the first run by the shuffle partition count of the stream's session.
    """

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        merge(table, updates_df, lambda df: keep_max_per_key(df, keys, [version_col]))

    _create_available_now_writer(aggregates_df, checkpoint_dir).outputMode(
        "update"
    ).foreachBatch(upsert_batch).start().awaitTermination()
