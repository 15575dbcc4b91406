"""Idempotent appends and schema-checked overwrites for loading tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.tables.schemas import SchemaMismatchError
from lakesmelt.tables.table import Table, as_read

log = logging.getLogger(__name__)

LOAD_COLUMN = "load_no"
BATCH_COLUMNS = _BATCH, _BATCH_GROUP = "_batch", "_batch_group"

_BATCHES_PER_GROUP = 100


def get_load_partitioned_table(spark: SparkSession, name: str) -> Table:
    """Return a handle to the table ``name``, partitioned by load ID."""
    return Table(spark, name, (LOAD_COLUMN,))


def has_load(table: Table, load_id: int) -> bool:
    """Return whether the load is committed. The catalog lists a partition only once all its files are written."""
    return (
        table.exists()
        and not table.read().filter(F.col(LOAD_COLUMN) == load_id).isEmpty()
    )


def append_load(table: Table, df: DataFrame, load_id: int) -> bool:
    """Append ``df`` as load ``load_id`` unless that load already exists, and return whether it was written.

    Files left by an interrupted attempt at the same load are overwritten. Other loads are unaffected.
    """
    if table.partition_by != (LOAD_COLUMN,):
        raise ValueError(f"{table.name} must be partitioned by {LOAD_COLUMN} alone")
    if has_load(table, load_id):
        log.info("%s already holds load %d", table.name, load_id)
        return False
    table.overwrite_filled_partitions(
        df.withColumn(LOAD_COLUMN, F.lit(load_id)), as_read
    )
    return True


def prepare_batch_table(table: Table, template_df: DataFrame) -> Table:
    """Create ``table`` or add missing columns from ``template_df``, and return a handle ready for ``append_batch``."""
    batch_table = Table(table.spark, table.name, (_BATCH_GROUP,))
    if batch_table.exists():
        batch_table.add_columns(dict(template_df.dtypes))
    batch_table.fitted(_add_batch_columns(template_df, 0))
    return batch_table


def append_batch(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append ``df`` as batch ``batch_id``, replacing any rows written by an earlier attempt at that batch.

    Unlike loads, consecutive batches share a partition so that compaction can merge their files.
    """
    batch_table = prepare_batch_table(table, df)
    group_id = batch_id // _BATCHES_PER_GROUP
    existing_df = batch_table.read().filter(F.col(_BATCH_GROUP) == group_id)
    other_batches_df = existing_df.filter(F.col(_BATCH) != batch_id)
    batch_df = _add_batch_columns(df, batch_id)
    if other_batches_df.isEmpty():
        batch_table.overwrite_filled_partitions(batch_df, as_read)
    elif existing_df.filter(F.col(_BATCH) == batch_id).isEmpty():
        batch_table.append(batch_df, as_read)
    else:
        batch_table.rewrite_partitions(
            other_batches_df.unionByName(batch_df, allowMissingColumns=True),
            [(str(group_id),)],
        )


def _add_batch_columns(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumns(
        {
            _BATCH: F.lit(batch_id).cast("bigint"),
            _BATCH_GROUP: F.lit(batch_id // _BATCHES_PER_GROUP),
        }
    )


def try_overwrite(table: Table, df: DataFrame) -> bool:
    """Overwrite ``table`` if ``df`` is compatible with its schema, and return whether it was overwritten."""
    try:
        table.overwrite(df)
    except SchemaMismatchError as error:
        log.warning("Load refused. %s", error)
        return False
    return True
