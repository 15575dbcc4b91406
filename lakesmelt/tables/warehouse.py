"""Re-register tables written by earlier processes when running without a metastore."""

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from lakesmelt import storage
from lakesmelt.functions.columns import quote_identifier
from lakesmelt.tables.catalog import create_namespace, describe_table
from lakesmelt.workspace import get_shared_folder

log = logging.getLogger(__name__)


def register_warehouse(spark: SparkSession, prefix: str = "") -> None:
    """Register the warehouse's table folders in a new in-memory catalog, for namespaces that start with ``prefix``.

    Spark infers schemas and partitions from the files. Table properties are not restored, and tables without
    files are skipped. This is a no-op for persistent catalogs.
    """
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        return
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    folders = [
        name for name in storage.list_names(spark, warehouse) if name.endswith(".db")
    ]
    locations = {"default": warehouse} | {
        name.removesuffix(".db"): f"{warehouse}/{name}" for name in folders
    }
    for namespace, location in locations.items():
        if namespace.startswith(prefix):
            _register_namespace(spark, quote_identifier(namespace), location)


def _register_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create each table in a temp folder and repoint it, as Spark cannot create a managed table over existing files."""
    create_namespace(spark, namespace)
    with storage.temporary_folder(
        spark, get_shared_folder(spark), "empty-tables"
    ) as temp_location:
        spark.sql(f"ALTER NAMESPACE {namespace} SET LOCATION ?", args=[temp_location])
        for name in filter(str.isidentifier, storage.list_names(spark, location)):
            _register_table(spark, f"{namespace}.{name}", f"{location}/{name}")
        spark.sql(f"ALTER NAMESPACE {namespace} SET LOCATION ?", args=[location])


def _register_table(spark: SparkSession, name: str, location: str) -> None:
    temp_table = f"{name}__found"
    try:
        spark.sql(
            f"CREATE TABLE {temp_table} USING parquet OPTIONS (mergeSchema true) LOCATION ?",
            args=[location],
        )
    except AnalysisException as error:
        log.info("Found no table in %s: %s", location, error.getCondition())
        return
    spark.sql(f"CREATE TABLE {name} LIKE {temp_table}")
    spark.sql(f"DROP TABLE {temp_table}")
    spark.sql(f"ALTER TABLE {name} SET LOCATION ?", args=[location])
    if describe_table(spark, name)["partition_columns"]:
        spark.catalog.recoverPartitions(name)
