"""Table writers for Spark's session catalog and for catalog plugins."""

import secrets
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import count
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from lakesmelt import storage
from lakesmelt.functions.columns import all_of, any_of, named, quote_identifier
from lakesmelt.session import execute
from lakesmelt.tables.catalog import describe_table, get_namespace, set_properties

# Partition column values as strings. An unpartitioned table has a single partition, ().
Partition = tuple[str | None, ...]
# Callback run after all new rows are computed and before existing data changes. It raises to reject the write.
Audit = Callable[[], None]


@dataclass(frozen=True)
class ParquetWriter:
    """Writes Parquet tables in Spark's session catalog.

    Spark truncates these tables before overwriting them, so a full refresh writes to a staging table and
    swaps it in only after the write completes.
    """

    spark: SparkSession
    name: str
    partition_by: tuple[str, ...]
    compression: str | None = None

    def create(
        self, df: DataFrame, properties: Mapping[str, str], audit: Audit | None
    ) -> None:
        """Create the table from ``df``. No table is left behind on failure."""
        writer = self._files(df)
        namespace = self.spark.catalog.getDatabase(get_namespace(self.spark, self.name))
        table_path = (
            f"{unquote(namespace.locationUri)}/{self.name.rpartition('.')[2].lower()}"
        )
        existing_files = storage.list_names(self.spark, table_path)
        if existing_files and all(map(storage.is_hidden, existing_files)):
            # A killed or empty initial load left no data, but Spark needs an explicit path to reuse the directory.
            writer = writer.option("path", table_path).mode("overwrite")
        writer.saveAsTable(self.name)
        try:
            if audit:
                audit()
            set_properties(self.spark, self.name, properties)
        except Exception:
            self._drop()
            raise

    def replace(
        self, df: DataFrame, properties: Mapping[str, str], audit: Audit | None
    ) -> None:
        """Replace the existing table with one built from ``df`` and ``properties``."""
        metadata = describe_table(self.spark, self.name)
        staging = self._sibling("incoming")
        staging.create(df, properties, audit)
        if metadata["type"] == "MANAGED":
            self._change_places(staging)
        else:
            writer = self._files(self.spark.table(staging.name)).option(
                "path", metadata["location"]
            )
            writer.saveAsTable(self.name, mode="overwrite")
            set_properties(self.spark, self.name, properties)
            staging._drop()

    def overwrite(self, df: DataFrame, audit: Audit | None) -> None:
        """Overwrite all rows, preserving the table definition. ``df`` must match the table schema."""
        metadata = describe_table(self.spark, self.name)
        staging = replace(
            self._sibling("incoming"), partition_by=tuple(metadata["partition_columns"])
        )
        staging.create(df, metadata.get("table_properties", {}), audit)
        if (
            metadata["type"],
            metadata.get("provider"),
            metadata.get("bucket_columns"),
        ) == ("MANAGED", "parquet", None):
            self._change_places(staging)
        else:
            self._insert(
                self.spark.table(staging.name),
                "OVERWRITE",
                "partitionOverwriteMode",
                "static",
            )
            staging._drop()

    def append(self, df: DataFrame) -> None:
        """Append ``df``, which must match the table schema."""
        # With the default attempt ID, Hadoop would also commit task files left behind by a killed append.
        self._insert(
            df, "INTO", "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        metadata = describe_table(self.spark, self.name)
        # With any other format or partitioning, this could overwrite data outside the intended partitions.
        if (metadata.get("provider"), metadata["partition_columns"]) != (
            "parquet",
            list(self.partition_by),
        ):
            raise ValueError(
                f"{self.name} is not a Parquet table partitioned by {list(self.partition_by)}"
            )
        self._insert(df, "OVERWRITE", "partitionOverwriteMode", "dynamic")

    def drop_partitions(self, partitions: Sequence[Partition]) -> None:
        """Drop ``partitions`` from the table."""
        param_ids = count()
        specs = [
            ", ".join(
                f"{quote_identifier(name)} = :v{next(param_ids)}"
                for name in self.partition_by
            )
            for _ in partitions
        ]
        statement = f"ALTER TABLE {self.name} DROP IF EXISTS " + ", ".join(
            f"PARTITION ({spec})" for spec in specs
        )
        execute(
            self.spark,
            statement,
            [value for partition in partitions for value in partition],
        )

    def _files(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format("parquet").partitionBy(*self.partition_by)
        return (
            writer.option("compression", self.compression)
            if self.compression
            else writer
        )

    def _insert(self, df: DataFrame, mode: str, option: str, value: object) -> None:
        statement = f"INSERT {mode} {self.name} WITH ('{option}' = '{value}') BY NAME SELECT * FROM {{rows}}"
        df.sparkSession.sql(statement, rows=df)
        if df.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self.name)

    def _sibling(self, label: str) -> Self:
        return replace(self, name=f"{self.name}__{label}_{secrets.token_hex(6)}")

    def _change_places(self, staging: Self) -> None:
        backup = self._sibling("outgoing")
        self._rename(backup.name)
        try:
            staging._rename(self.name)
        except Exception:
            backup._rename(self.name)
            raise
        backup._drop()

    def _rename(self, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} RENAME TO {new_name.rpartition('.')[2]}"
        )
        if describe_table(self.spark, new_name)["partition_columns"]:
            # The in-memory catalog loses track of partitions whose paths need escaping.
            self.spark.sql(f"REPAIR TABLE {new_name} SYNC PARTITIONS")

    def _drop(self) -> None:
        self.spark.sql(f"DROP TABLE {self.name}")


@dataclass(frozen=True)
class PluginWriter:
    """Writes through a catalog plugin in its native table format. Each write is a single commit."""

    spark: SparkSession
    name: str
    partition_by: tuple[str, ...]

    def replace(
        self, df: DataFrame, properties: Mapping[str, str], audit: Audit | None
    ) -> None:
        """Create or replace the table with the schema and rows of ``df`` and the given ``properties``."""
        writer = _run_pre_write_audit(df, audit).writeTo(self.name)
        if self.partition_by:
            writer = writer.partitionedBy(*map(named, self.partition_by))
        for key, value in properties.items():
            writer = writer.tableProperty(key, value)
        writer.createOrReplace()

    create = replace

    def overwrite(self, df: DataFrame, audit: Audit | None) -> None:
        """Overwrite all rows with ``df``, which must match the table schema."""
        _run_pre_write_audit(df, audit).writeTo(self.name).overwrite(F.lit(True))

    def append(self, df: DataFrame) -> None:
        """Append ``df``, which must match the table schema."""
        df.writeTo(self.name).append()

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        df.writeTo(self.name).overwritePartitions()

    def drop_partitions(self, partitions: Sequence[Partition]) -> None:
        """Delete all rows in ``partitions``."""
        table_df = self.spark.table(self.name)

        def build_equality_filter(name: str, value: str | None) -> Column:
            return named(name).eqNullSafe(
                F.lit(value).cast(table_df.schema[name].dataType)
            )

        partition_filter = any_of(
            all_of(map(build_equality_filter, self.partition_by, partition))
            for partition in partitions
        )
        table_df.limit(0).writeTo(self.name).overwrite(partition_filter)


def _run_pre_write_audit(df: DataFrame, audit: Audit | None) -> DataFrame:
    """Run the audit in a separate pass before the write, because catalog plugins commit as part of the write."""
    if audit:
        df.write.format("noop").mode("overwrite").save()
        audit()
    return df
