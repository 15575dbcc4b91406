"""Unions, null-safe joins, and the lookup join used to build gold tables from silver."""

import math
from collections.abc import Sequence
from itertools import chain
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from lakesmelt.functions.columns import all_of, named
from lakesmelt.session import (
    TASK_ROWS,
    bind_to_session,
    get_shuffle_partitions,
    get_conf_bytes,
    tune_for_row_count,
)
from lakesmelt.workspace import collect_names

BROADCAST_LIMIT_BYTES = 32 * 2**20

_BYTES_PER_FIELD = 16
# Building a broadcast holds two to three copies of its rows in memory.
_HEAP_PER_BROADCAST = 8
# Minimum fact-to-dimension size ratio that justifies broadcasting a large dimension to every executor.
_FACTS_PER_BROADCAST = 4
# Maximum number of hot keys to salt. Any other key accounts for at most 0.1% of the rows.
_SALTED_KEYS = 1000
# Salt buckets are hash-partitioned, so several may land in one task. Smaller buckets balance the load.
_PIECES_PER_TASK = 4
# With this few keys, a task has 100 fact rows per key under any partitioning, and the values fit a Parquet dictionary.
_FEW_KEYS = TASK_ROWS // 100
# Above this many dimension rows per key, join fan-out could overload a task that holds all the key's fact rows.
_FEW_MATCHES = 4


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Union all ``parts`` by column name, filling missing columns with null."""
    # Union as a balanced tree: a sequential union makes planning time quadratic in the number of parts.
    middle = len(parts) // 2
    if not middle:
        return parts[0]
    return union_all(parts[:middle]).unionByName(
        union_all(parts[middle:]), allowMissingColumns=True
    )


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"],
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but treat null keys as equal.

    Unless one side is broadcast, both sides are shuffled, even if one was just grouped by ``keys``.
    Adaptive query execution needs these shuffles to split skewed partitions.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        named(key).eqNullSafe(named(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def measured_bytes(rows: DataFrame) -> int:
    """Estimate the decoded in-memory size of ``rows`` in bytes from their actual values."""

    def estimate_field_bytes(field: StructField) -> Column:
        if isinstance(field.dataType, (StringType, BinaryType)):
            content = named(field.name)
        elif isinstance(field.dataType, AtomicType):
            content = F.lit("")
        else:
            content = F.to_json(named(field.name))
        return F.zeroifnull(F.octet_length(content)).cast("bigint") + _BYTES_PER_FIELD

    return rows.agg(F.sum(sum(map(estimate_field_bytes, rows.schema)))).first()[0] or 0


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if the measured size is within ``max_bytes``, otherwise a sort-merge join hint."""
    return (
        F.broadcast(rows) if measured_bytes(rows) <= max_bytes else rows.hint("merge")
    )


def broadcast_capacity(spark: SparkSession) -> int:
    """Return the largest broadcast size, in ``measured_bytes``, that fits on the driver and every executor."""
    is_local = spark.sparkContext.master.split("[")[0] == "local"
    memory_keys = (
        ["spark.driver.memory"]
        if is_local
        else ["spark.driver.memory", "spark.executor.memory"]
    )
    min_heap_bytes = min(get_conf_bytes(spark, key, "1g", "m") for key in memory_keys)
    max_result_bytes = (
        get_conf_bytes(spark, "spark.driver.maxResultSize", "1g") or 2**31
    )
    return min(min_heap_bytes // _HEAP_PER_BROADCAST, max_result_bytes // 2, 2**30)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner"] = "left",
    broadcast_limit: int | None = None,
    *,
    gather_within: Sequence[str] | None = None,
) -> DataFrame:
    """Join each fact row to every dimension row with the same key. A left join keeps unmatched fact rows.

    The join is null-safe. Non-key columns present on both sides get the suffixes ``_x`` and ``_y``.

    If the dimension's measured size is within ``broadcast_limit``, it is broadcast and the facts are not shuffled.
    Otherwise a shuffle join is used, with hot keys on either side salted across tasks. Without a limit,
    the dimension is broadcast if it is small, or if it fits in memory and is much smaller than the facts.

    If the result will be written out, pass its partition columns (possibly empty) as ``gather_within``. Large fact
    tables with many keys are then repartitioned even for a broadcast join, so each dimension row lands in few files.
    """
    overlapping_columns = [
        name for name in facts.columns if name in dimension.columns and name not in keys
    ]
    facts = facts.withColumnsRenamed(
        {name: f"{name}_x" for name in overlapping_columns}
    )
    dimension = dimension.withColumnsRenamed(
        {name: f"{name}_y" for name in overlapping_columns}
    )
    size = measured_bytes(dimension)
    should_broadcast = (
        _is_worth_broadcasting(size, facts)
        if broadcast_limit is None
        else size <= broadcast_limit
    )
    if not should_broadcast:
        return _salted_join(facts, dimension, keys, how)
    if gather_within is not None and dimension.count() > _FEW_KEYS:
        facts = _range_partition_facts(facts, dimension, keys, gather_within)
    return join_null_safe(facts, F.broadcast(dimension), keys, how)


def _is_worth_broadcasting(size: int, facts: DataFrame) -> bool:
    if size <= BROADCAST_LIMIT_BYTES:
        return True
    if size > broadcast_capacity(facts.sparkSession):
        return False
    return (
        size * _FACTS_PER_BROADCAST
        <= facts.count() * len(facts.columns) * _BYTES_PER_FIELD
    )


def _range_partition_facts(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str],
) -> DataFrame:
    """Range-partition ``facts`` by ``partition_by`` and then key hash, with about ``TASK_ROWS`` rows per partition.

    A range boundary may fall within a key, so a hot key spans several partitions. High fan-out keys stay spread out.
    """
    num_partitions = math.ceil(facts.count() / TASK_ROWS)
    if num_partitions <= 1:
        return facts
    key_hash = _key_hash(facts, keys)
    match_counts = (
        dimension.groupBy(key_hash.alias("hash"))
        .count()
        .filter(F.col("count") > _FEW_MATCHES)
    )
    fan_out_hashes = collect_names(
        match_counts.orderBy(F.desc("count"), "hash").limit(_SALTED_KEYS).select("hash")
    )
    range_key = F.when(
        key_hash.isin(fan_out_hashes), F.xxhash64(key_hash, "_split")
    ).otherwise(key_hash)
    num_partitions = max(
        num_partitions, facts.sparkSession.sparkContext.defaultParallelism
    )
    tagged = facts.withColumn("_split", F.spark_partition_id())
    return tagged.repartitionByRange(
        num_partitions, *map(named, partition_by), range_key, "_split"
    ).drop("_split")


def _key_hash(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join ``keys`` consistently on both sides, even if their data types differ."""
    return F.xxhash64(
        *[named(key).try_cast(facts.schema[key].dataType) for key in keys]
    )


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner"],
) -> DataFrame:
    """Join with each side's hot keys salted by input partition and the other side's rows replicated per bucket.

    Each task sorts its share of the facts, so large fact tables are joined in a session with more shuffle partitions.
    """
    facts = bind_to_session(
        facts, tune_for_row_count(facts.sparkSession, facts.count())
    )
    key_hash = _key_hash(facts, keys)
    fact_buckets = _salt_buckets_per_key(facts, key_hash)
    # At most _SALTED_KEYS hot keys. They are listed by value, not hash, so a fact row with one is guaranteed a match.
    bucket_counts = dimension.select(
        *map(named, keys), _salt_buckets_per_key(dimension, key_hash).alias("_pieces")
    )
    hot_keys = F.broadcast(bucket_counts.filter(F.col("_pieces") > 1).distinct())
    dimension_buckets = F.coalesce("_pieces", F.lit(1))

    def add_salts(
        rows: DataFrame, own_spec: tuple[str, Column], other_spec: tuple[str, Column]
    ) -> DataFrame:
        (own_salt, own_buckets), (other_salt, other_buckets) = own_spec, other_spec
        salted = join_null_safe(rows, hot_keys, keys, "left").withColumn(
            own_salt, F.spark_partition_id() % own_buckets
        )
        return salted.withColumn(
            other_salt, F.explode(F.sequence(F.lit(0), other_buckets - 1))
        )

    salts = {"_fact_salt": fact_buckets, "_dimension_salt": dimension_buckets}
    left = add_salts(facts, *salts.items())
    right = (
        add_salts(dimension, *reversed(salts.items()))
        .drop("_pieces")
        .withColumn("_matched", F.lit(True))
    )
    # Without the hint, the planner would use the compressed size and might still broadcast the dimension.
    joined = join_null_safe(left, right.hint("merge"), [*keys, *salts], how)
    # Drop replicated fact rows that hit an empty salt bucket, since their key has a match in another bucket.
    return joined.filter(F.col("_matched") | F.col("_pieces").isNull()).drop(
        "_matched", "_pieces", *salts
    )


def _salt_buckets_per_key(rows: DataFrame, key_hash: Column) -> Column:
    """Return the number of salt buckets for a row's key, sizing each bucket to a fraction of an average task.

    Hot keys are found with an approximate top-k sketch over the key columns, which avoids shuffling the rows.
    """
    top_keys = F.call_function("approx_top_k", key_hash, F.lit(_SALTED_KEYS))
    row_count, key_counts = rows.agg(F.count("*"), top_keys).first()
    rows_per_bucket = max(
        row_count / get_shuffle_partitions(rows.sparkSession) / _PIECES_PER_TASK, 1
    )
    bucket_counts = {
        key: math.ceil(count / rows_per_bucket)
        for key, count in key_counts
        if count > rows_per_bucket
    }
    if not bucket_counts:
        return F.lit(1)
    lookup = F.create_map(*map(F.lit, chain.from_iterable(bucket_counts.items()))).cast(
        "map<bigint, int>"
    )
    return F.coalesce(F.try_element_at(lookup, key_hash), F.lit(1))
