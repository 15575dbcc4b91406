"""Catalog helpers for managing namespaces and inspecting their tables."""

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.functions.columns import quote_identifier
from lakesmelt.operators.joins import union_all
from lakesmelt.sources.literals import literal_rows
from lakesmelt.workspace import generate_temp_path

SESSION_CATALOG = "spark_catalog"

_BUILT_IN = "builtin"
_INVENTORY_SCHEMA = "namespace_name string, table_name string, column_count int, column_names string, row_count bigint"


def get_namespace(spark: SparkSession, table_name: str) -> str:
    """Return the namespace of ``table_name``, including any catalog, or the current namespace if unqualified."""
    return table_name.rpartition(".")[0] or spark.catalog.currentDatabase()


def is_in_plugin_catalog(spark: SparkSession, table_name: str) -> bool:
    """Return whether ``table_name`` resolves to a catalog plugin configured as ``spark.sql.catalog.<name>``."""

    def get_implementation(catalog: str) -> str | None:
        return spark.conf.get(
            f"spark.sql.catalog.{catalog}",
            _BUILT_IN if catalog == SESSION_CATALOG else None,
        )

    qualifier, dot, _ = table_name.partition(".")
    implementation = get_implementation(qualifier) if dot else None
    return (
        implementation or get_implementation(spark.catalog.currentCatalog())
    ) != _BUILT_IN


def create_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create the namespace if it does not exist, at ``location`` or by default in the warehouse directory."""
    statement = f"CREATE NAMESPACE IF NOT EXISTS {name}"
    if location:
        spark.sql(f"{statement} LOCATION ?", args=[location])
    else:
        spark.sql(statement)


def generate_temp_prefix() -> str:
    """Generate a unique namespace prefix for a run."""
    return f"run_{uuid.uuid4().hex[:12]}_"


def create_temp_namespace(
    spark: SparkSession, label: str, prefix: str | None = None
) -> str:
    """Create a new, empty namespace in the shared folder and return its name."""
    name = (prefix or generate_temp_prefix()) + label
    create_namespace(spark, name, generate_temp_path(spark, label))
    return name


def list_tables_by_namespace(
    spark: SparkSession, prefix: str = ""
) -> dict[str, list[str]]:
    """Return the table names for each namespace that starts with ``prefix``."""
    namespaces = [
        name
        for (name,) in spark.sql("SHOW NAMESPACES").collect()
        if name.startswith(prefix)
    ]
    return {namespace: list_table_names(spark, namespace) for namespace in namespaces}


def list_table_names(spark: SparkSession, namespace: str) -> list[str]:
    """Return the table names in ``namespace``, excluding temporary views."""
    return [
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {namespace}").collect()
        if not row.isTemporary
    ]


def describe_table(spark: SparkSession, name: str) -> dict:
    """Return a table's catalog metadata, such as its ``provider``, ``location`` and ``partition_columns``."""
    ((description,),) = spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()
    return {"partition_columns": [], **json.loads(description)}


def set_properties(
    spark: SparkSession, table_name: str, properties: Mapping[str, str]
) -> None:
    """Set the given table properties."""
    for key, value in properties.items():
        spark.sql(
            f"ALTER TABLE {table_name} SET TBLPROPERTIES (? = ?)", args=[key, value]
        )


def build_table_inventory(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return one row per table, with its columns and exact row count, for namespaces that start with ``prefix``.

    The prefix is stripped from namespace names. An empty namespace yields one row with all other columns null.
    """
    inventory_dfs, empty_namespace_rows = [], []
    for namespace, tables in list_tables_by_namespace(spark, prefix).items():
        label = namespace.removeprefix(prefix)
        inventory_dfs += [
            _build_inventory_row(
                spark.table(f"{namespace}.{quote_identifier(name)}"), label, name
            )
            for name in tables
        ]
        if not tables:
            empty_namespace_rows.append((label, None, None, None, None))
    return union_all(
        [literal_rows(spark, empty_namespace_rows, _INVENTORY_SCHEMA), *inventory_dfs]
    )


def _build_inventory_row(df: DataFrame, namespace: str, table_name: str) -> DataFrame:
    return df.agg(
        F.lit(namespace).alias("namespace_name"),
        F.lit(table_name).alias("table_name"),
        F.lit(len(df.columns)).alias("column_count"),
        F.lit(",".join(df.columns)).alias("column_names"),
        F.count("*").alias("row_count"),
    )
