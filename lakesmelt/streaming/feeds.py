"""File-based streaming sources, and utilities for replaying a stored table as a stream."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesmelt import storage
from lakesmelt.session import get_shuffle_partitions, with_shuffle_partitions
from lakesmelt.tables.table import Table
from lakesmelt.workspace import generate_temp_path


@dataclass(frozen=True)
class FileSource:
    """A landing folder for Parquet files with a declared ``schema``.

    If ``state_partitions`` is set, the stream runs in a separate session with that many shuffle partitions.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    state_partitions: int | None = None

    def deliver(self, rows: DataFrame) -> None:
        """Append ``rows`` to the folder as new Parquet files."""
        rows.write.mode("append").parquet(self.folder)

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Read the folder as a stream. ``max_bytes_per_batch`` splits a large backlog into several micro-batches."""
        storage.make_folder(self.spark, self.folder)
        spark = (
            with_shuffle_partitions(self.spark, self.state_partitions)
            if self.state_partitions
            else self.spark
        )
        reader = spark.readStream.schema(self.schema)
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return reader.parquet(self.folder)


# Takes a source and a checkpoint directory, processes the new data and returns the target table.
StreamingJob = Callable[[FileSource, str], Table]


def create_temp_source(
    rows: DataFrame, state_partitions: int | None = None
) -> FileSource:
    """Create an empty temporary file source with the schema of ``rows``."""
    return FileSource(
        rows.sparkSession,
        generate_temp_path(rows.sparkSession, "feed"),
        rows.schema,
        state_partitions,
    )


def split_by_arrival(
    rows: DataFrame, arrival_col: str, num_batches: int = 2
) -> list[DataFrame]:
    """Split ``rows`` into ``num_batches`` similarly sized batches in arrival order, with null arrival times first."""
    percentiles = F.lit([i / num_batches for i in range(1, num_batches)]).cast(
        "array<double>"
    )
    # Collect as strings so that timezone-naive timestamps are not affected by the driver's time zone.
    cutoffs = rows.agg(
        F.percentile_approx(arrival_col, percentiles).cast("array<string>")
    ).first()[0]
    cutoffs = cutoffs or [None] * (num_batches - 1)
    arrival = F.col(arrival_col)
    after_cutoffs = [
        arrival.isNotNull()
        & (arrival > F.lit(cutoff).cast(rows.schema[arrival_col].dataType))
        for cutoff in cutoffs
    ]
    bounds = pairwise([F.lit(True), *after_cutoffs, F.lit(False)])
    return [rows.filter(after_start & ~after_end) for after_start, after_end in bounds]


def get_replay_state_partitions(spark: SparkSession) -> int:
    """Return a small partition count for short-lived replay state, since every partition commits in every batch."""
    return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def replay(
    rows: DataFrame,
    arrival_col: str,
    job: StreamingJob,
    num_batches: int = 2,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay ``rows`` through a streaming ``job`` in arrival order and return the contents of its target table.

    The job is restarted after each batch lands, with the same source and checkpoint directory.
    """
    source = create_temp_source(rows, state_partitions)
    checkpoint_dir = generate_temp_path(rows.sparkSession, "progress")
    for batch_df in split_by_arrival(rows, arrival_col, num_batches):
        source.deliver(batch_df)
        table = job(source, checkpoint_dir)
    return replace(table, spark=rows.sparkSession).read()
