"""Streaming jobs that consume the event topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions.times import minutes, interval_to_seconds
from lakesmelt.plans.events import (
    RUN_KEYS,
    SUCCESS,
    completions,
    last_refreshes,
    parse_messages,
)
from lakesmelt.storage import staged_copy
from lakesmelt.streaming.sinks import append_stream, for_each_batch, upsert_aggregates
from lakesmelt.tables.loads import LOAD_COLUMN, append_load, get_load_partitioned_table
from lakesmelt.tables.merge import merge
from lakesmelt.tables.table import Table
from lakesmelt.workspace import collect_names

# A completion message is on time from EARLY_MINUTES before to LATE_MINUTES after the end of its run.
EARLY_MINUTES, LATE_MINUTES = 1, 15

_COUNT_COLUMNS = ("run_count", "repeat_messages")


def consume_messages(messages: DataFrame, namespace: str, progress: str) -> Table:
    """Append one typed row per new message, including messages that cannot be parsed."""
    events_table = Table(messages.sparkSession, f"{namespace}.topic_events")
    append_stream(parse_messages(messages), events_table, progress)
    return events_table


def follow_freshness(messages: DataFrame, namespace: str, progress: str) -> Table:
    """Upsert the latest refresh run and timestamp for each table referenced in the messages."""
    freshness_table = Table(messages.sparkSession, f"{namespace}.table_freshness")
    upsert_aggregates(
        last_refreshes(messages),
        freshness_table,
        ["table_name"],
        "message_count",
        progress,
    )
    return freshness_table


def follow_completion_counts(
    messages: DataFrame, namespace: str, progress: str, buckets: int = 32
) -> Table:
    """Maintain counts of completed runs and duplicate messages per flow and date of each run's earliest message.

    Every reported run is persisted, so duplicates are detected however late they arrive. Runs are hash-partitioned
    by key into ``buckets`` buckets, a count that must not change. A batch reads only its own buckets and rewrites none.
    """
    spark = messages.sparkSession
    runs_table = Table(spark, f"{namespace}.announced_runs", ("bucket",))
    counts_table = Table(spark, f"{namespace}.completion_counts", ("completed_day",))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_runs_df = batch_df.groupBy(*RUN_KEYS).agg(
            F.count("*").alias("messages"),
            F.min("msg_time").cast("date").alias("day"),
            F.lit(batch_id).cast("bigint").alias("batch"),
            F.pmod(F.xxhash64(*RUN_KEYS), F.lit(buckets)).alias("bucket"),
        )
        with staged_copy(spark, runs_table.fitted(batch_runs_df), "announced") as (
            _,
            batch_runs_df,
        ):
            deltas_df = compute_count_deltas(
                batch_runs_df,
                get_previous_run_state(runs_table, batch_runs_df, batch_id),
            )
            merge(counts_table, deltas_df, lambda df: _apply_count_deltas(df, batch_id))
            runs_table.append(batch_runs_df)

    for_each_batch(
        completions(messages).select(*RUN_KEYS, "msg_time"), progress, process_batch
    )
    return counts_table


def get_previous_run_state(
    runs_table: Table, batch_runs_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return ``old_messages`` and ``old_day`` before ``batch_id`` for each previously seen run in the batch."""
    history_df = runs_table.read().filter(
        runs_table.within(runs_table.partitions_of(batch_runs_df))
        & (F.col("batch") < batch_id)
    )
    # Deduplicate because a batch replayed after a restart may have been appended twice.
    matched_df = history_df.join(batch_runs_df, RUN_KEYS, "left_semi").distinct()
    return matched_df.groupBy(*RUN_KEYS).agg(
        F.sum("messages").alias("old_messages"), F.min("day").alias("old_day")
    )


def compute_count_deltas(
    batch_runs_df: DataFrame, previous_state_df: DataFrame
) -> DataFrame:
    """Compute a batch's count deltas: retract each run from its previous date, if any, and add it to its earliest."""
    run_deltas_df = batch_runs_df.join(previous_state_df, RUN_KEYS, "left").selectExpr(
        "dag_id",
        """stack(2, least(day, old_day), 1L, messages + zeroifnull(old_messages) - 1, old_day, -1L, 1 - old_messages)
           AS (completed_day, run_count, repeat_messages)""",
    )
    agg_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    deltas_df = (
        run_deltas_df.dropna(subset="completed_day")
        .groupBy("dag_id", "completed_day")
        .agg(*agg_exprs)
    )
    return deltas_df.withColumn("counted_through", F.lit(None).cast("bigint"))


def _apply_count_deltas(df: DataFrame, batch_id: int) -> DataFrame:
    """Apply deltas idempotently, skipping stored counts whose ``counted_through`` already covers this batch."""
    is_applied = F.col("counted_through") >= batch_id
    agg_exprs = [
        F.coalesce(F.max(F.when(is_applied, F.col(name))), F.sum(name)).alias(name)
        for name in _COUNT_COLUMNS
    ]
    totals_df = df.groupBy("dag_id", "completed_day").agg(
        *agg_exprs, F.lit(batch_id).cast("bigint").alias("counted_through")
    )
    return totals_df.filter(F.col("run_count") > 0)


def match_runs(
    runs: DataFrame, messages: DataFrame, namespace: str, progress: str
) -> Table:
    """Append each match between a successful run and an on-time completion message, in either arrival order.

    A run that is unmatched on arrival is appended with nulls; ``get_current_matches`` filters out that row once a
    match arrives. A stream-stream join would have to drop late rows or keep unbounded state for both streams.
    Instead, both are stored partitioned by day, and each batch reads only the partitions it could match.
    """
    history_table = Table(
        runs.sparkSession, f"{namespace}.runs_and_messages", ("day", LOAD_COLUMN)
    )
    matches_table = get_load_partitioned_table(
        runs.sparkSession, f"{namespace}.run_matches"
    )
    successful_runs_df = runs.filter(
        (F.col("run_state") == SUCCESS) & F.col("ended_at").isNotNull()
    )
    completions_df = completions(messages).select(
        *RUN_KEYS, F.col("msg_time").alias("time"), "msg_partition", "msg_offset"
    )
    combined_df = completions_df.unionByName(
        successful_runs_df.select(*RUN_KEYS, F.col("ended_at").alias("time")),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_columns = {
            "day": F.col("time").cast("date"),
            LOAD_COLUMN: F.lit(batch_id),
        }
        history_table.overwrite_filled_partitions(
            batch_df.withColumns(partition_columns)
        )
        append_load(
            matches_table, find_new_matches(history_table.read(), batch_id), batch_id
        )

    for_each_batch(combined_df, progress, process_batch)
    return matches_table


def find_new_matches(history_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the new run-message matches from batch ``batch_id``, plus its runs that are still unmatched."""
    event_time = F.col("time")
    is_new = F.col(LOAD_COLUMN) == batch_id
    is_run = F.col("msg_offset").isNull()
    tolerance = minutes(max(EARLY_MINUTES, LATE_MINUTES))
    candidate_days = F.explode(
        F.array(event_time - tolerance, event_time + tolerance)
        .cast("array<date>")
        .cast("array<string>")
    )
    candidates_df = history_df.filter(
        F.col("day")
        .cast("string")
        .isin(
            collect_names(history_df.filter(is_new).select(candidate_days).distinct())
        )
    )

    runs_df = candidates_df.filter(is_run).select(
        *RUN_KEYS, event_time.alias("ended_at"), is_new.alias("is_new_run")
    )
    completions_df = candidates_df.filter(~is_run).withColumnsRenamed(
        {key: f"sent_{key}" for key in RUN_KEYS}
    )
    delay = event_time - F.col("ended_at")
    key_conditions = [F.col(key) == F.col(f"sent_{key}") for key in RUN_KEYS]
    return (
        runs_df.join(
            completions_df,
            [
                *key_conditions,
                delay.between(minutes(-EARLY_MINUTES), minutes(LATE_MINUTES)),
            ],
            "left",
        )
        .filter(F.col("is_new_run") | is_new)
        .select(
            *RUN_KEYS,
            "msg_partition",
            "msg_offset",
            "ended_at",
            interval_to_seconds(delay).cast("double").alias("delay_seconds"),
        )
    )


def get_current_matches(matches_table: Table) -> DataFrame:
    """Return all matches so far, plus one row with null message columns for each run that is still unmatched."""
    df = matches_table.read().drop(LOAD_COLUMN)
    matched_df = df.filter(F.col("msg_offset").isNotNull())
    unmatched_df = df.filter(F.col("msg_offset").isNull())
    return matched_df.unionByName(
        unmatched_df.join(
            matched_df.select(*RUN_KEYS).distinct(), RUN_KEYS, "left_anti"
        )
    )
