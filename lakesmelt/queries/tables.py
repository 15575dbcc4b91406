"""Queries that write, describe and maintain tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.operators.joins import union_all
from lakesmelt.operators.profiling import profile_columns, profile_tables
from lakesmelt.queries.inputs import read_dataset, read_datasets
from lakesmelt.queries.scratch import scratch_table, scratch_table_name
from lakesmelt.session import run_concurrently
from lakesmelt.tables.catalog import (
    SESSION_CATALOG,
    create_temp_namespace,
    generate_temp_prefix,
    build_table_inventory,
)
from lakesmelt.tables.loads import (
    append_load,
    get_load_partitioned_table,
    try_overwrite,
)
from lakesmelt.tables.publishing import publish_namespace
from lakesmelt.tables.table import Table

SECOND_LOAD_START = "2026-03-01"
PROFILED_TABLES = (
    "raw_customers",
    "raw_points",
    "raw_forecasts",
    "forecast_parameters",
)
NAMESPACES = {
    "crm": ("raw_customers", "customer_updates", "order_payloads"),
    "weather": ("raw_forecasts", "raw_points", "forecast_parameters"),
    "staging": (),
}
PUBLISHED_TABLES = {
    "raw_forecasts": ("point_type_id",),
    "raw_points": (),
    "raw_customers": (),
}
FORMAT_PROPERTY = "write.format.default"


def table_overwrite_or_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three loads: the updates create the table, the export overwrites its rows and the points are rejected."""
    table = scratch_table(spark, "customers")
    for df in read_datasets(
        spark, data_dir, "customer_updates", "raw_customers", "raw_points"
    ):
        try_overwrite(table, df)
    return table.read()


TABLE_OVERWRITE_OR_CREATE_SQL = """
SELECT NULL::BIGINT AS update_seq, *, NULL::TIMESTAMP AS exported_at FROM raw_customers
"""


def table_recreate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer export, then drop and recreate the table when it rejects the updates' wider schema."""
    customers, updates = read_datasets(
        spark, data_dir, "raw_customers", "customer_updates"
    )
    table = scratch_table(spark, "customers")
    table.overwrite(customers)
    if not try_overwrite(table, updates):
        table.overwrite(updates, drop_if_exists=True)
    return table.read()


TABLE_RECREATE_SQL = "SELECT * FROM customer_updates"


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the order payloads in two loads, repeating the second to demonstrate idempotency."""
    payloads = read_dataset(spark, data_dir, "order_payloads")
    is_first_load = F.col("received_at") < F.lit(SECOND_LOAD_START).cast(
        "timestamp_ntz"
    )
    table = get_load_partitioned_table(
        spark, scratch_table_name(spark, "order_payloads")
    )
    for load_number, predicate in (
        (1, is_first_load),
        (2, ~is_first_load),
        (2, ~is_first_load),
    ):
        append_load(table, payloads.filter(predicate), load_number)
    return table.read()


TABLE_APPEND_SQL = f"SELECT *, if(received_at < '{SECOND_LOAD_START}', 1, 2) AS load_no FROM order_payloads"


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw tables to their ``NAMESPACES`` and return the catalog inventory for those namespaces."""
    prefix, tables = generate_temp_prefix(), {}
    for label, table_names in NAMESPACES.items():
        namespace = create_temp_namespace(spark, label, prefix)
        tables |= {name: Table(spark, f"{namespace}.{name}") for name in table_names}
    run_concurrently(
        spark,
        lambda name: tables[name].replace(read_dataset(spark, data_dir, name)),
        tables,
    )
    return build_table_inventory(spark, prefix)


CATALOG_INVENTORY_SQL = " UNION ALL ".join(
    [
        f"""
        SELECT '{namespace}' AS namespace_name, '{name}' AS table_name, count(*)::INTEGER AS column_count,
               string_agg(name, ',' ORDER BY cid) AS column_names, (SELECT count(*) FROM {name}) AS row_count
        FROM pragma_table_info('{name}')"""
        for namespace, table_names in NAMESPACES.items()
        for name in table_names
    ]
    + ["SELECT 'staging', NULL, NULL, NULL, NULL"]
)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and exact row, null and distinct counts for each column in ``PROFILED_TABLES``."""
    return profile_tables(
        {name: read_dataset(spark, data_dir, name) for name in PROFILED_TABLES}
    )


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, name AS column_name, cid + 1 AS position,
           CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                     WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(type) END AS data_type,
           row_count, row_count - filled[cid + 1] AS null_count, different[cid + 1] AS distinct_count
    FROM pragma_table_info('{name}'), (SELECT count(*) AS row_count FROM {name}),
         (SELECT [*COLUMNS(*)] AS filled FROM (SELECT count(COLUMNS(*)) FROM {name})),
         (SELECT [*COLUMNS(*)] AS different FROM (SELECT count(DISTINCT COLUMNS(*)) FROM {name}))"""
    for name in PROFILED_TABLES
)


def catalog_namespace_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a namespace of ``PUBLISHED_TABLES`` over a stale copy and profile the published columns."""
    source, target = (
        create_temp_namespace(spark, label) for label in ("source", "target")
    )

    def write_source_table(name: str) -> None:
        table = Table(spark, f"{source}.{name}", PUBLISHED_TABLES[name])
        table.replace(
            read_dataset(spark, data_dir, name), properties={FORMAT_PROPERTY: "parquet"}
        )

    def describe_table(table: Table) -> DataFrame:
        return profile_columns(table.read(), count_distinct=False).select(
            F.lit(table.name.rpartition(".")[2]).alias("table_name"),
            "column_name",
            "data_type",
            F.col("column_name").isin(*table.partition_by).alias("is_partition"),
            F.lit(table.properties().get(FORMAT_PROPERTY))
            .cast("string")
            .alias("default_format"),
            "row_count",
            "null_count",
        )

    run_concurrently(spark, write_source_table, PUBLISHED_TABLES)
    Table(spark, f"{target}.raw_customers").replace(
        read_dataset(spark, data_dir, "customer_updates")
    )
    reports = publish_namespace(spark, source, SESSION_CATALOG, target)
    return union_all(
        [describe_table(Table.from_catalog(spark, report.name)) for report in reports]
    )


CATALOG_NAMESPACE_PUBLISH_SQL = f"""
SELECT table_name, column_name, data_type,
       (table_name, column_name) = ('raw_forecasts', 'point_type_id') AS is_partition, 'parquet' AS default_format,
       row_count, null_count
FROM ({TABLE_PROFILE_SQL}) WHERE table_name IN {list(PUBLISHED_TABLES)}
"""
