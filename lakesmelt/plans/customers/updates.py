"""Incremental processing of customer change exports, as an alternative to a full refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.operators.cleaning import add_audit_timestamp
from lakesmelt.operators.joins import join_null_safe
from lakesmelt.operators.ranking import keep_max_per_key
from lakesmelt.operators.sequencing import with_sequence_columns
from lakesmelt.plans.customers.layers import (
    AGGREGATED_AT,
    CLEANED_AT,
    EXPORT_DIALECT,
    EXPORT_TYPES,
    SUMMARY_KEYS,
    clean_customers,
    summarise_revenue,
)
from lakesmelt.sources.csv_files import read_csv
from lakesmelt.tables.merge import PendingMerge, staged_merge
from lakesmelt.tables.table import Table
from lakesmelt.workspace import materialise

UPDATE_TYPES = {"exported_at": "timestamp_ntz", "update_seq": "bigint"}
UPDATE_ORDER = tuple(UPDATE_TYPES)
TRACKED_COLUMNS = ("email", "country", "revenue")


def read_updates(spark: SparkSession, source: str) -> DataFrame:
    """Read a CSV export of changed customers: full rows with an arrival sequence number and export timestamp."""
    return read_csv(spark, source, EXPORT_DIALECT, EXPORT_TYPES | UPDATE_TYPES)


def apply_updates(updates: DataFrame, silver: Table, gold: Table | None = None) -> None:
    """Upsert ``updates`` into silver and, if ``gold`` is given, recompute those customers' old and new groups.

    The latest update for an id replaces all rows with that id. Silver stores that update's ``exported_at`` and
    ``update_seq``, so stale or replayed updates have no effect.
    """
    silver.add_columns(UPDATE_TYPES)
    changes = add_audit_timestamp(
        keep_max_per_key(clean_customers(updates), ["id"], UPDATE_ORDER), CLEANED_AT
    )
    with staged_merge(
        silver, changes, _get_latest_per_id, moving_keys=["id"]
    ) as pending:
        if gold:
            _recompute_gold_groups(gold, silver, pending)


def _get_latest_per_id(customers: DataFrame) -> DataFrame:
    is_update = F.col("update_seq").isNotNull()
    # Break ties between duplicates of an update by keeping the one cleaned first.
    updates = customers.filter(is_update).withColumn(
        "_seniority", -F.unix_micros(CLEANED_AT)
    )
    latest_updates = keep_max_per_key(
        updates, ["id"], [*UPDATE_ORDER, "_seniority"]
    ).drop("_seniority")
    unchanged = join_null_safe(
        customers.filter(~is_update), latest_updates.select("id"), ["id"], "left_anti"
    )
    return unchanged.unionByName(latest_updates)


def _recompute_gold_groups(gold: Table, silver: Table, pending: PendingMerge) -> None:
    old_rows = join_null_safe(
        pending.before, pending.changes.select("id"), ["id"], "left_semi"
    )
    affected_groups = materialise(
        old_rows.unionByName(pending.changes).select(*SUMMARY_KEYS).distinct(), "groups"
    )

    # A gold group covers a full year, so also read the month partitions that the merge does not rewrite.
    year = F.col("signup_year")
    affected_years = {
        partition[silver.partition_by.index("signup_year")]
        for partition in pending.partitions
    }
    in_affected_years = year.cast("string").isin(affected_years - {None}) | (
        year.isNull() & F.lit(None in affected_years)
    )
    unchanged_silver = silver.read().filter(
        in_affected_years & ~silver.within(pending.partitions)
    )
    group_rows = join_null_safe(
        unchanged_silver.unionByName(pending.after),
        affected_groups,
        SUMMARY_KEYS,
        "left_semi",
    )

    gold.recover()
    gold_partitions = gold.partitions_of(affected_groups)
    unchanged_gold = join_null_safe(
        gold.read().filter(gold.within(gold_partitions)),
        affected_groups,
        SUMMARY_KEYS,
        "left_anti",
    )
    gold.rewrite_partitions(
        unchanged_gold.unionByName(
            add_audit_timestamp(summarise_revenue(group_rows), AGGREGATED_AT)
        ),
        gold_partitions,
    )


def build_customer_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a customer's email, country and revenue."""
    states = clean_customers(updates).select(
        "id", *UPDATE_ORDER, F.struct(*TRACKED_COLUMNS).alias("tracked")
    )
    states = keep_max_per_key(states, ["id", "exported_at"], ["update_seq"])
    sequenced = with_sequence_columns(states, ["id"], ["exported_at"], ["tracked"])
    changes = sequenced.filter(~F.col("tracked").eqNullSafe(F.col("previous.tracked")))
    return with_sequence_columns(
        changes.select("id", "exported_at", "tracked"), ["id"], ["exported_at"]
    ).select(
        "id",
        F.col("position").cast("int").alias("version_no"),
        "tracked.*",
        F.col("exported_at").alias("valid_from"),
        F.col("following.exported_at").alias("valid_to"),
    )
