"""Completion events: keyed JSON messages that notify downstream consumers when a run has finished."""

from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesmelt.functions.columns import evaluate_once
from lakesmelt.functions.json_text import parse_string_fields
from lakesmelt.functions.text import decode_utf8
from lakesmelt.functions.times import format_iso_utc, parse_offset_time
from lakesmelt.operators.graphs import propagate_upstream_max, shortest_paths
from lakesmelt.sources.literals import literal_rows
from lakesmelt.sources.topics import Topic
from lakesmelt.workspace import materialise

# The message format that consumers of the topic rely on.
COMPLETION_EVENT = "PIPELINE_COMPLETE"
SUCCESS = "success"
RUN_KEYS = ["dag_id", "run_id"]
LAYERS = ("bronze", "silver", "gold")
PAYLOAD_SCHEMA = (
    "event string, dag_id string, run_id string, logical_date string, "
    "tables struct<bronze: string, silver: string, gold: string>, status string"
)


@dataclass(frozen=True)
class FinishedRun:
    """A successful run of the flow ``dag_id`` and its output tables. Timestamps are UTC wall-clock times."""

    dag_id: str
    run_id: str
    bronze_table: str | None
    silver_table: str | None
    gold_table: str | None
    logical_date: datetime | None = None
    data_interval_start: datetime | None = None

    def as_rows(self, spark: SparkSession) -> DataFrame:
        """Return the run as a single-row DataFrame."""
        schema = (
            "dag_id string, run_id string, bronze_table string, silver_table string, gold_table string, "
            "logical_date timestamp_ntz, data_interval_start timestamp_ntz, run_state string"
        )
        return literal_rows(spark, [(*astuple(self), SUCCESS)], schema)


def build_completion_messages(runs: DataFrame) -> DataFrame:
    """Return each run's keys with the UTF-8 ``msg_key`` and ``msg_value`` of its completion message."""
    payload = F.struct(
        F.lit(COMPLETION_EVENT).alias("event"),
        *RUN_KEYS,
        format_iso_utc(F.coalesce("logical_date", "data_interval_start")).alias(
            "logical_date"
        ),
        F.struct(*[F.col(f"{layer}_table").alias(layer) for layer in LAYERS]).alias(
            "tables"
        ),
        F.lit(SUCCESS).alias("status"),
    )
    return runs.select(
        *RUN_KEYS,
        F.col("dag_id").cast("binary").alias("msg_key"),
        F.to_json(payload, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
    )


def with_payload(messages: DataFrame) -> DataFrame:
    """Add the parsed ``payload`` struct, which is null unless the message value is a single UTF-8 JSON object."""
    payload = parse_string_fields(
        decode_utf8(F.col("msg_value")), StructType.fromDDL(PAYLOAD_SCHEMA)
    )
    return messages.withColumn("payload", evaluate_once(payload))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into a typed row. The run columns are null unless ``is_completion`` is true."""
    payload = F.col("payload")
    is_completion = (
        payload["event"].eqNullSafe(COMPLETION_EVENT)
        & payload["dag_id"].isNotNull()
        & payload["run_id"].isNotNull()
    )
    fields = {
        "dag_id": payload["dag_id"],
        "run_id": payload["run_id"],
        "logical_date": parse_offset_time(payload["logical_date"]),
        **{f"{layer}_table": payload["tables"][layer] for layer in LAYERS},
        "status": payload["status"],
    }
    return with_payload(messages).select(
        "msg_partition",
        "msg_offset",
        "msg_time",
        decode_utf8(F.col("msg_key")).alias("msg_key"),
        is_completion.alias("is_completion"),
        *[F.when(is_completion, value).alias(name) for name, value in fields.items()],
    )


def completions(messages: DataFrame) -> DataFrame:
    """Parse ``messages`` and return only the completion events."""
    return parse_messages(messages).filter("is_completion").drop("is_completion")


def publish_run_completions(topic: Topic, runs: DataFrame) -> None:
    """Publish a completion message for each successful run that does not already have one in the topic."""
    published = completions(topic.read()).select(*RUN_KEYS).distinct()
    pending = runs.filter(F.col("run_state") == SUCCESS).join(
        published, RUN_KEYS, "left_anti"
    )
    topic.publish(build_completion_messages(pending))


def get_run_messages(topic: Topic, dag_id: str, run_id: str) -> DataFrame:
    """Return the completion messages for a single run."""
    dag_messages = topic.read().filter(F.col("msg_key") == F.lit(dag_id.encode()))
    return completions(dag_messages).filter(
        (F.col("dag_id") == dag_id) & (F.col("run_id") == run_id)
    )


def publish_run_completion(spark: SparkSession, topic: Topic, run: FinishedRun) -> None:
    """Publish the completion message for ``run``, unless an earlier attempt already published it."""
    if get_run_messages(topic, run.dag_id, run.run_id).isEmpty():
        topic.publish(build_completion_messages(run.as_rows(spark)))


def reconcile_runs(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile runs with completion messages, flagging missing, duplicate and unexpected messages in ``status``."""
    published = (
        completions(messages)
        .groupBy(*RUN_KEYS)
        .agg(
            F.count("*").alias("message_count"),
            F.min("msg_time").alias("first_msg_time"),
        )
    )
    joined = (
        runs.select(*RUN_KEYS, "run_state")
        .join(published, RUN_KEYS, "full")
        .fillna({"message_count": 0})
    )
    state = F.col("run_state")
    count = F.col("message_count")
    status = (
        F.when(state.isNull(), "unknown_run")
        .when((state != SUCCESS) & (count > 0), "not_successful")
        .when((state == SUCCESS) & (count == 0), "unannounced")
        .when(count > 1, "repeated")
        .otherwise("ok")
    )
    return joined.withColumn("status", status)


def table_lineage_edges(messages: DataFrame) -> DataFrame:
    """Extract the direct ``source`` to ``target`` table lineage edges from each completion message."""
    return completions(messages).selectExpr(
        "stack(2, bronze_table, silver_table, silver_table, gold_table) AS (source, target)"
    )


def downstream_tables(messages: DataFrame) -> DataFrame:
    """Return every upstream/downstream table pair, with the shortest path length in ``hops``."""
    return shortest_paths(table_lineage_edges(messages)).toDF(
        "upstream_table", "downstream_table", "hops"
    )


def last_refreshes(messages: DataFrame) -> DataFrame:
    """Return the latest run and refresh time for each table referenced in the completion messages."""
    table_names = F.array_distinct(
        F.array_compact(F.array(*[f"{layer}_table" for layer in LAYERS]))
    )
    latest_message = F.max(
        F.struct("msg_time", "msg_partition", "msg_offset", *RUN_KEYS)
    )
    return (
        completions(messages)
        .withColumn("table_name", F.explode(table_names))
        .groupBy("table_name")
        .agg(
            *[latest_message[key].alias(key) for key in RUN_KEYS],
            latest_message["msg_time"].alias("refreshed_at"),
            F.count("*").alias("message_count"),
        )
    )


def stale_tables(messages: DataFrame) -> DataFrame:
    """Return tables last refreshed before an upstream table, with the flow to rerun and the newest upstream table."""
    refreshes = materialise(
        last_refreshes(messages).select("table_name", "dag_id", "refreshed_at"),
        "refreshes",
    )
    nodes = refreshes.select(
        F.col("table_name").alias("node"),
        F.struct("refreshed_at", "table_name").alias("value"),
    )
    latest_upstream = propagate_upstream_max(
        table_lineage_edges(messages), nodes
    ).withColumnRenamed("node", "table_name")
    return (
        refreshes.join(latest_upstream, "table_name")
        .filter(F.col("value.refreshed_at") > F.col("refreshed_at"))
        .select(
            *refreshes.columns,
            F.col("value.table_name").alias("newest_source"),
            F.col("value.refreshed_at").alias("source_refreshed_at"),
        )
    )
