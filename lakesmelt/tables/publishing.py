"""Publish the tables of a namespace to another catalog."""

from pyspark.sql import SparkSession

from lakesmelt.session import run_concurrently
from lakesmelt.tables.catalog import create_namespace, list_table_names
from lakesmelt.tables.table import PROPERTY_PREFIX, Table, TableReport, as_read


class CopyMismatchError(RuntimeError):
    """Raised when a published table's schema or row count differs from its source."""


def publish_namespace(
    spark: SparkSession, source_namespace: str, catalog: str, namespace: str
) -> list[TableReport]:
    """Copy every table in ``source_namespace`` to ``catalog.namespace``, replacing existing ones, and verify each copy.

    Copies keep their schema, partitioning and non-internal properties, and use the target catalog's table format.
    No shuffle is needed because the source data is already grouped by partition.
    """
    target_namespace = f"{catalog}.{namespace}"
    create_namespace(spark, target_namespace)

    def publish_table(name: str) -> TableReport:
        source = Table.from_catalog(spark, f"{source_namespace}.{name}")
        properties = {
            key: value
            for key, value in source.properties().items()
            if not key.startswith(PROPERTY_PREFIX)
        }
        target = Table(spark, f"{target_namespace}.{name}", source.partition_by)
        target.replace(source.read(), as_read, properties=properties)
        expected = source.report()
        actual = target.report()
        if _format_report(actual) != _format_report(expected):
            raise CopyMismatchError(
                f"{target.name} has {_format_report(actual)}, but {source.name} has {_format_report(expected)}"
            )
        return actual

    return run_concurrently(
        spark, publish_table, list_table_names(spark, source_namespace)
    )


def _format_report(report: TableReport) -> str:
    return f"{report.row_count} rows of {report.schema.simpleString()}"
