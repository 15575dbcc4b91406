"""Spark session setup and tuning for the jobs, which also run on any caller-provided session."""

import math
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

# Spark splits its input by on-disk size. Splits of these sizes hold up to about two million narrow rows.
PARQUET_SPLIT_BYTES = 8 * 2**20
TEXT_SPLIT_BYTES = 48 * 2**20
# Target row count per shuffle partition, and the approximate shuffle size of that many narrow rows.
TASK_ROWS = 1_000_000
TASK_SHUFFLE_BYTES = 16 * 2**20

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_OPEN_COST = "spark.sql.files.openCostInBytes"
_MERGED_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Split skewed join partitions even at the cost of an extra shuffle: one key may hold a third of a table.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A forecast row takes about four bytes in Parquet, so even a small file is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Each load task writes to only a few daily partitions, so concurrent writers let it skip the sort.
    _OPEN_WRITERS: "10",
}


def build_session(
    app_name: str = "lakesmelt",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session; ``settings`` take precedence over ``DEFAULT_SETTINGS``."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def get_conf_bytes(spark: SparkSession, key: str, default: str, unit: str = "b") -> int:
    """Return a size setting such as ``16m`` in bytes. A value without a suffix is interpreted in ``unit``."""
    number, suffix = re.match(
        "([0-9]+)([bkmgtp]?)", (spark.conf.get(key, None) or default).strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(suffix or unit)


def derive_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Create a session with the catalog and config of ``spark``, overridden by ``settings``. ``spark`` is unchanged."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if initial_conf.get(key) != value:
            try:
                session.conf.set(key, value)
            except AnalysisException as error:
                # A second getOrCreate leaves application-level configs in a session; they cannot be set at runtime.
                if key in settings or not error.getCondition().startswith(
                    "CANNOT_MODIFY"
                ):
                    raise
    if session.catalog.currentCatalog() != spark.catalog.currentCatalog():
        session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    if session.catalog.currentDatabase() != spark.catalog.currentDatabase():
        session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return session


def bind_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind ``rows`` to execute with the config of ``session``. Input file splits are not affected."""
    if rows.sparkSession is session:
        return rows
    view_name = f"lakesmelt_{uuid.uuid4().hex}"
    # Dropping a view uncaches equivalent plans. A unique column keeps it from matching the caller's cached plans.
    rows.withColumn(view_name, F.lit(0)).createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).drop(view_name)
    finally:
        session.catalog.dropGlobalTempView(view_name)


def with_shuffle_partitions(spark: SparkSession, count: int) -> SparkSession:
    """Derive a session from ``spark`` with ``count`` shuffle partitions."""
    return derive_session(spark, {_SHUFFLE_PARTITIONS: count})


def with_small_splits(
    spark: SparkSession, split_bytes: int = PARQUET_SPLIT_BYTES
) -> SparkSession:
    """Derive a session in which each task reads at most ``split_bytes``, or one Parquet row group."""
    return derive_session(spark, _small_split_settings(spark, split_bytes))


def tune_for_text_loads(spark: SparkSession) -> SparkSession:
    """Derive a session with small text splits, in which a task can write to a few partitions without sorting."""
    max_writers = int(spark.conf.get(_OPEN_WRITERS)) or DEFAULT_SETTINGS[_OPEN_WRITERS]
    return derive_session(
        spark,
        _small_split_settings(spark, TEXT_SPLIT_BYTES) | {_OPEN_WRITERS: max_writers},
    )


def read_in_small_splits(
    spark: SparkSession,
    read: Callable[[SparkSession], DataFrame],
    split_bytes: int = PARQUET_SPLIT_BYTES,
) -> DataFrame:
    """Run ``read`` with small splits, for highly compressed Parquet where a default split has too many rows to sort."""
    return bind_to_session(read(with_small_splits(spark, split_bytes)), spark)


def tune_for_row_count(spark: SparkSession, row_count: int) -> SparkSession:
    """Return a session tuned to shuffle ``row_count`` rows using more partitions rather than larger ones."""
    if row_count <= 2 * TASK_ROWS:
        return spark
    shuffle_settings = {
        _SHUFFLE_PARTITIONS: max(
            get_shuffle_partitions(spark), math.ceil(row_count / TASK_ROWS)
        ),
        _MERGED_BYTES: min(
            get_conf_bytes(spark, _MERGED_BYTES, "64m"), TASK_SHUFFLE_BYTES
        ),
    }
    return derive_session(
        spark, shuffle_settings | _small_split_settings(spark, PARQUET_SPLIT_BYTES)
    )


def _small_split_settings(spark: SparkSession, split_bytes: int) -> dict[str, int]:
    return {
        _SPLIT_BYTES: min(get_conf_bytes(spark, _SPLIT_BYTES, "128m"), split_bytes),
        _OPEN_COST: min(get_conf_bytes(spark, _OPEN_COST, "4m"), split_bytes // 64),
    }


def execute(spark: SparkSession, statement: str, values: Sequence[object]) -> None:
    """Execute a SQL statement, binding ``values`` to the named parameters ``:v0``, ``:v1`` and so on.

    Spark 4.1 binds arguments incorrectly when a statement has more than four positional (``?``) parameters.
    """
    spark.sql(
        statement, args={f"v{index}": value for index, value in enumerate(values)}
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 4,
) -> list[Result]:
    """Run ``job`` on independent ``items`` in up to ``at_once`` threads, so small jobs do not leave executors idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
