"""A catalog table handle with read, write and partition rewrite operations."""

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesmelt.functions.columns import named, quote_identifier
from lakesmelt.functions.text import empty_to_null
from lakesmelt.session import (
    PARQUET_SPLIT_BYTES,
    read_in_small_splits,
    get_shuffle_partitions,
)
from lakesmelt.storage import staged_copy
from lakesmelt.tables.catalog import (
    create_namespace,
    is_in_plugin_catalog,
    get_namespace,
    set_properties,
)
from lakesmelt.tables.schemas import conform_to_schema
from lakesmelt.tables.writers import Audit, ParquetWriter, Partition, PluginWriter
from lakesmelt.workspace import collect_names

log = logging.getLogger(__name__)

# Distributes rows across write tasks.
Layout = Callable[[DataFrame], DataFrame]

# Prefix of the internal properties in which jobs store table-specific state.
PROPERTY_PREFIX = "lakesmelt."
_PENDING_REWRITE_PROPERTY = f"{PROPERTY_PREFIX}pending_rewrite"


def as_read(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. This layout avoids a shuffle when the input is already grouped by partition."""
    return rows


@dataclass(frozen=True)
class TableReport:
    """A table's schema and row count after a load."""

    name: str
    schema: StructType
    row_count: int


@dataclass(frozen=True)
class Table:
    """A handle to ``[catalog.]namespace.table``. The table and its namespace are created on the first write.

    Concurrent writers are not supported. A failed full refresh leaves the existing rows intact. Changes derived from
    the table's own rows go through ``rewrite_partitions``, which can recover from an interruption at any point.

    ``compression`` is the Parquet codec for tables created in Spark's built-in catalog. It defaults to the session's.
    """

    spark: SparkSession
    name: str
    partition_by: tuple[str, ...] = ()
    compression: str | None = None

    @classmethod
    def from_catalog(cls, spark: SparkSession, name: str) -> Self:
        """Return a handle to an existing table, reading its partition columns from the catalog."""
        return cls(
            spark,
            name,
            tuple(
                column.name
                for column in spark.catalog.listColumns(name)
                if column.isPartition
            ),
        )

    @property
    def namespace(self) -> str:
        """The table's namespace, or the session's current namespace if the name is unqualified."""
        return get_namespace(self.spark, self.name)

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Refresh cached metadata and read the table, so that writes from other sessions are visible."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read_in_small_splits(self, split_bytes: int = PARQUET_SPLIT_BYTES) -> DataFrame:
        """Read the table in small input splits, for narrow rows that will be sorted within each task."""
        return read_in_small_splits(
            self.spark, lambda session: Table(session, self.name).read(), split_bytes
        )

    def report(self) -> TableReport:
        """Log and return the table's schema and row count."""
        return self._reported(self.read().count())

    def fitted(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the table's schema, first recovering the table or creating it empty if it is missing."""
        if self.exists():
            self.recover()
        else:
            create_namespace(self.spark, self.namespace)
            self._writer().create(rows.limit(0), {}, None)
        return conform_to_schema(rows, self.read().schema, self.name)

    def replace(
        self,
        rows: DataFrame,
        layout: Layout | None = None,
        *,
        properties: Mapping[str, str] | None = None,
        audit: Audit | None = None,
    ) -> TableReport:
        """Create or replace the table with the data and schema of ``rows``, unless ``audit`` rejects them."""
        create_namespace(self.spark, self.namespace)
        write = self._writer().replace if self.exists() else self._writer().create
        return self._refresh(
            rows,
            layout,
            lambda observed_df: write(observed_df, properties or {}, audit),
        )

    def overwrite(
        self,
        rows: DataFrame,
        layout: Layout | None = None,
        *,
        drop_if_exists: bool = False,
        audit: Audit | None = None,
    ) -> TableReport:
        """Overwrite all rows, keeping the existing schema unless ``drop_if_exists`` is set.

        Raises ``SchemaMismatchError`` before overwriting any data if ``rows`` has an incompatible schema.
        """
        if drop_if_exists or not self.exists():
            return self.replace(rows, layout, audit=audit)
        return self._refresh(
            self.fitted(rows),
            layout,
            lambda observed_df: self._writer().overwrite(observed_df, audit),
        )

    def append(self, rows: DataFrame, layout: Layout | None = None) -> None:
        """Append ``rows`` without modifying existing rows."""
        self._writer().append((layout or self._by_partition)(self.fitted(rows)))

    def add_columns(self, column_types: Mapping[str, str]) -> None:
        """Add any missing columns. Existing rows are not rewritten and read as null in the new columns."""
        existing_columns = self.read().columns
        missing = [
            f"{quote_identifier(name)} {dtype}"
            for name, dtype in column_types.items()
            if name not in existing_columns
        ]
        if missing:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({', '.join(missing)})"
            )

    def set_properties(self, properties: Mapping[str, str]) -> None:
        """Set the given table properties in the catalog."""
        set_properties(self.spark, self.name, properties)

    def properties(self) -> dict[str, str]:
        """Return the table properties."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def partition_name(self) -> Column:
        """Return a row's partition values as an array column. Spark writes empty strings to the null partition."""
        values = [
            empty_to_null(named(name).cast("string")) for name in self.partition_by
        ]
        return F.array(*values).cast("array<string>")

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partitions of ``rows``. Only partition values are collected, one row per partition."""
        partitions_df = (
            rows.select(*map(named, self.partition_by))
            .distinct()
            .select(self.partition_name())
        )
        return [tuple(values) for values in collect_names(partitions_df)]

    def within(self, partitions: Sequence[Partition]) -> Column:
        """Return a predicate that matches rows in ``partitions`` and supports partition pruning."""
        partitions_col = F.from_json(
            F.lit(json.dumps(list(partitions))), "array<array<string>>"
        )
        return F.array_contains(partitions_col, self.partition_name())

    def overwrite_filled_partitions(
        self, rows: DataFrame, layout: Layout | None = None
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._writer().overwrite_partitions(
            (layout or self._by_partition)(self.fitted(rows))
        )

    def overwrite_partitions(
        self,
        rows: DataFrame,
        partitions: Sequence[Partition],
        layout: Layout | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, which must belong to them and must not be read from this table.

        Listed partitions that receive no rows are dropped. All other partitions are unaffected.
        """
        self._swap(self.fitted(rows), partitions, layout or self._by_partition)

    def drop_partitions(self, partitions: Sequence[Partition]) -> None:
        """Remove ``partitions`` from the table."""
        if self.partition_by and partitions:
            self._writer().drop_partitions(partitions)

    def rewrite_partitions(
        self,
        rows: DataFrame,
        partitions: Sequence[Partition],
        layout: Layout | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``rows`` derived from this same table."""
        with self.staged_rewrite(rows, partitions, layout):
            pass

    @contextmanager
    def staged_rewrite(
        self,
        rows: DataFrame,
        partitions: Sequence[Partition],
        layout: Layout | None = None,
    ) -> Iterator[DataFrame]:
        """Stage ``rows``, yield the staged copy, and overwrite ``partitions`` with it when the block completes.

        Spark swaps partitions one at a time, so an interruption could leave some empty. A table property therefore
        points to the staged copy during the swap, which lets ``recover`` finish the rewrite.
        """
        with staged_copy(self.spark, self.fitted(rows), "rewrite") as (
            staging_dir,
            staged_df,
        ):
            yield staged_df
            self.set_properties(
                {
                    _PENDING_REWRITE_PROPERTY: json.dumps(
                        {"folder": staging_dir, "partitions": partitions}
                    )
                }
            )
            self._finish_rewrite(staged_df, partitions, layout)

    def recover(self) -> None:
        """Finish an interrupted rewrite. Writes do this automatically; call it before reading rows to rewrite."""
        pending_json = self.properties().get(_PENDING_REWRITE_PROPERTY)
        if pending_json:
            log.warning("Finishing an interrupted rewrite of %s", self.name)
            rewrite = json.loads(pending_json)
            staged_df = self.spark.read.parquet(rewrite["folder"])
            self._finish_rewrite(
                staged_df, [tuple(values) for values in rewrite["partitions"]], None
            )

    def _finish_rewrite(
        self,
        staged_df: DataFrame,
        partitions: Sequence[Partition],
        layout: Layout | None,
    ) -> None:
        self._swap(staged_df, partitions, layout or self._by_ranges)
        self.spark.sql(
            f"ALTER TABLE {self.name} UNSET TBLPROPERTIES ('{_PENDING_REWRITE_PROPERTY}')"
        )

    def _swap(
        self, rows: DataFrame, partitions: Sequence[Partition], layout: Layout
    ) -> None:
        observation = Observation()
        partition_names = F.collect_set(self.partition_name()).alias("names")
        self._writer().overwrite_partitions(
            layout(rows).observe(observation, partition_names)
        )
        written_partitions = set(map(tuple, observation.get["names"]))
        self.drop_partitions(
            [
                partition
                for partition in partitions
                if partition not in written_partitions
            ]
        )

    def _writer(self) -> ParquetWriter | PluginWriter:
        if is_in_plugin_catalog(self.spark, self.name):
            return PluginWriter(self.spark, self.name, self.partition_by)
        return ParquetWriter(self.spark, self.name, self.partition_by, self.compression)

    def _refresh(
        self, rows: DataFrame, layout: Layout | None, write: Callable[[DataFrame], None]
    ) -> TableReport:
        observation = Observation()
        write(
            (layout or self._by_partition)(rows).observe(
                observation, F.count("*").alias("rows")
            )
        )
        return self._reported(observation.get["rows"])

    def _reported(self, row_count: int) -> TableReport:
        report = TableReport(self.name, self.read().schema, row_count)
        log.info(
            "%s holds %d rows of %s", self.name, row_count, report.schema.simpleString()
        )
        return report

    def _by_partition(self, rows: DataFrame) -> DataFrame:
        """Apply the default layout: rebalance to write few files per partition, splitting large ones across tasks."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _by_ranges(self, rows: DataFrame) -> DataFrame:
        """Rebalance staged rows by range, as they are cheap to sample. Keeps all tasks busy on small partitions."""
        if not self.partition_by:
            return rows
        with_split_df = rows.withColumn("_split", F.spark_partition_id())
        return with_split_df.repartitionByRange(
            get_shuffle_partitions(self.spark), *self.partition_by, "_split"
        ).drop("_split")
