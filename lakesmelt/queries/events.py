"""Queries on the flow runs and their completion events."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.plans import events, flows
from lakesmelt.queries import sql_parts as sql
from lakesmelt.queries.inputs import read_dataset, read_datasets
from lakesmelt.queries.scratch import scratch_topic
from lakesmelt.streaming import events as streams
from lakesmelt.streaming.feeds import (
    get_replay_state_partitions,
    replay,
    create_temp_source,
    split_by_arrival,
)
from lakesmelt.tables.catalog import create_temp_namespace
from lakesmelt.tables.loads import BATCH_COLUMNS
from lakesmelt.tables.table import Table
from lakesmelt.workspace import generate_temp_path


def _replay_topic(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, str, str], Table],
    **options: int,
) -> DataFrame:
    namespace = create_temp_namespace(spark, "events")
    messages = read_dataset(spark, data_dir, "topic_messages")
    return replay(
        messages,
        "msg_offset",
        lambda source, checkpoint: job(source.stream(), namespace, checkpoint),
        **options,
    )


def completion_event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish missing completion events for successful runs to a copy of the topic and return the new messages."""
    topic = scratch_topic(spark)
    topic.mirror(read_dataset(spark, data_dir, "topic_messages"))
    first_new_offset = topic.next_offset()
    events.publish_run_completions(topic, read_dataset(spark, data_dir, "flow_runs"))
    return events.with_payload(
        topic.read().filter(F.col("msg_offset") >= first_new_offset)
    ).select(
        "payload.dag_id",
        "payload.run_id",
        F.col("msg_key").cast("string"),
        F.col("msg_value").cast("string"),
        "payload.event",
        "payload.logical_date",
        *[
            F.col(f"payload.tables.{layer}").alias(f"{layer}_table")
            for layer in events.LAYERS
        ],
        "payload.status",
    )


COMPLETION_EVENT_PUBLISH_SQL = f"""
WITH {sql.COMPLETIONS}, {sql.EXPECTED_COMPLETIONS} SELECT * FROM announcements ANTI JOIN completions USING (dag_id, run_id)
"""


def completion_event_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic from the earliest offset into a table with one typed row per message."""
    return _replay_topic(spark, data_dir, streams.consume_messages).drop(*BATCH_COLUMNS)


COMPLETION_EVENT_CONSUME_SQL = rf"""
WITH {sql.COMPLETIONS}
SELECT msg_partition, msg_offset, m.msg_time, try(decode(msg_key)) AS msg_key,
       dag_id IS NOT NULL AS is_completion, dag_id, run_id,
       CASE WHEN regexp_full_match(
                logical_text, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)')
            THEN timezone('UTC', TRY_CAST(logical_text AS TIMESTAMPTZ)) END AS logical_date,
       bronze_table, silver_table, gold_table, status
FROM topic_messages m LEFT JOIN completions USING (msg_partition, msg_offset)
"""


def run_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each successful run has exactly one completion event and that other runs have none."""
    return events.reconcile_runs(
        *read_datasets(spark, data_dir, "flow_runs", "topic_messages")
    )


RUN_EVENT_RECONCILIATION_SQL = f"""
WITH {sql.COMPLETIONS}
SELECT dag_id, run_id, run_state, count(msg_time) AS message_count, min(msg_time) AS first_msg_time, CASE
    WHEN run_state IS NULL THEN 'unknown_run'
    WHEN run_state <> 'success' THEN if(message_count > 0, 'not_successful', 'ok')
    WHEN message_count = 0 THEN 'unannounced' WHEN message_count > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM (FROM flow_runs FULL JOIN completions USING (dag_id, run_id)) GROUP BY dag_id, run_id, run_state
"""


def flow_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed runs, failures since the last success and unusually slow runs per flow."""
    return flows.flow_health(read_dataset(spark, data_dir, "flow_runs"))


FLOW_RUN_HEALTH_SQL = """
WITH timed AS (
    SELECT *, CASE WHEN run_state = 'success' AND ended_at >= started_at
                   THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 END AS seconds,
           median(seconds) OVER flow AS median_seconds,
           max(started_at) FILTER (run_state = 'success') OVER flow AS last_success_at
    FROM flow_runs WINDOW flow AS (PARTITION BY dag_id))
SELECT dag_id, last_success_at, median_seconds, count(*) AS run_count,
       count(*) FILTER (run_state = 'failed') AS failed_runs,
       count(*) FILTER (run_state = 'failed' AND (last_success_at IS NULL OR started_at > last_success_at))
           AS failures_since_success,
       count(*) FILTER (seconds > 2 * median_seconds) AS slow_runs
FROM timed GROUP BY ALL
"""


def table_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of table lineage from the completion events."""
    return events.downstream_tables(read_dataset(spark, data_dir, "topic_messages"))


TABLE_LINEAGE_CLOSURE_SQL = f"""
WITH RECURSIVE {sql.COMPLETIONS}, links(source, target) AS (
    SELECT bronze_table, silver_table FROM completions UNION SELECT silver_table, gold_table FROM completions
), paths(source, target, hops) USING KEY (source, target) AS (
    SELECT source, target, 1 FROM links WHERE source <> target
    UNION ALL
    SELECT DISTINCT p.source, l.target, p.hops + 1 FROM paths p JOIN links l ON p.target = l.source
    WHERE p.source <> l.target
      AND NOT EXISTS (FROM recurring.paths r WHERE r.source = p.source AND r.target = l.target))
SELECT source AS upstream_table, target AS downstream_table, hops FROM paths
"""


def stream_completion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and count completed runs and duplicate messages per flow and day."""
    counts = _replay_topic(spark, data_dir, streams.follow_completion_counts)
    return counts.select("dag_id", "completed_day", "run_count", "repeat_messages")


STREAM_COMPLETION_COUNTS_SQL = f"""
WITH {sql.COMPLETIONS}, runs AS (
    SELECT dag_id, run_id, min(msg_time)::DATE AS completed_day, count(*) - 1 AS repeats
    FROM completions GROUP BY ALL)
SELECT dag_id, completed_day, count(*) AS run_count, sum(repeats)::BIGINT AS repeat_messages FROM runs GROUP BY ALL
"""


def stream_table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the run and timestamp of each table's latest refresh."""
    return _replay_topic(
        spark,
        data_dir,
        streams.follow_freshness,
        state_partitions=get_replay_state_partitions(spark),
    )


STREAM_TABLE_FRESHNESS_SQL = f"""
WITH {sql.COMPLETIONS}, mentions AS (
    SELECT *, unnest(list_distinct([bronze_table, silver_table, gold_table])) AS table_name FROM completions)
SELECT table_name, dag_id, run_id, msg_time AS refreshed_at, count(*) OVER w AS message_count
FROM mentions WINDOW w AS (PARTITION BY table_name)
QUALIFY row_number() OVER (w ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
"""


def table_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that are stale because a direct or transitive upstream table was refreshed more recently."""
    return events.stale_tables(read_dataset(spark, data_dir, "topic_messages"))


TABLE_STALENESS_SQL = f"""
WITH refreshes AS ({STREAM_TABLE_FRESHNESS_SQL})
SELECT t.table_name, t.dag_id, t.refreshed_at,
       last(s.table_name ORDER BY s.refreshed_at, s.table_name) AS newest_source,
       max(s.refreshed_at) AS source_refreshed_at
FROM ({TABLE_LINEAGE_CLOSURE_SQL})
JOIN refreshes t ON t.table_name = downstream_table JOIN refreshes s ON s.table_name = upstream_table
WHERE s.refreshed_at > t.refreshed_at GROUP BY ALL
"""


def stream_run_event_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay runs and messages as streams and join each successful run to its on-time completion messages."""
    runs, messages = read_datasets(spark, data_dir, "flow_runs", "topic_messages")
    namespace = create_temp_namespace(spark, "events")
    checkpoint = generate_temp_path(spark, "progress")
    run_source = create_temp_source(runs)
    message_source = create_temp_source(messages)
    batches = zip(
        split_by_arrival(runs, "ended_at"),
        split_by_arrival(messages, "msg_offset"),
        strict=True,
    )
    for new_runs, new_messages in batches:
        run_source.deliver(new_runs)
        message_source.deliver(new_messages)
        matches = streams.match_runs(
            run_source.stream(), message_source.stream(), namespace, checkpoint
        )
    return streams.get_current_matches(matches)


STREAM_RUN_EVENT_MATCH_SQL = f"""
WITH {sql.COMPLETIONS}
SELECT r.dag_id, r.run_id, msg_partition, msg_offset, ended_at,
       (epoch_us(msg_time) - epoch_us(ended_at)) / 1e6 AS delay_seconds
FROM flow_runs r LEFT JOIN completions m ON r.dag_id = m.dag_id AND r.run_id = m.run_id
 AND msg_time BETWEEN ended_at - INTERVAL 1 MINUTE AND ended_at + INTERVAL 15 MINUTE
WHERE run_state = 'success' AND ended_at IS NOT NULL
"""
