"""Temporary tables and topics for query output, stored in the shared workspace."""

from pyspark.sql import SparkSession

from lakesmelt.sources.topics import FileTopic
from lakesmelt.tables.catalog import create_temp_namespace
from lakesmelt.tables.table import Table
from lakesmelt.workspace import generate_temp_path


def scratch_table_name(spark: SparkSession, name: str) -> str:
    """Create a temporary namespace and return ``name`` qualified with it."""
    return f"{create_temp_namespace(spark, 'lake')}.{name}"


def scratch_table(
    spark: SparkSession, name: str, partition_by: tuple[str, ...] = ()
) -> Table:
    """Return a table handle in a new temporary namespace, without creating the table."""
    return Table(spark, scratch_table_name(spark, name), partition_by)


def scratch_topic(spark: SparkSession) -> FileTopic:
    """Return an empty file-backed topic at a temporary path."""
    return FileTopic(spark, generate_temp_path(spark, "topic"))
