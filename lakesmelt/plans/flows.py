"""Health metrics for the load jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions.times import interval_to_seconds
from lakesmelt.operators.joins import lookup_join
from lakesmelt.operators.sequencing import exact_median
from lakesmelt.plans.events import SUCCESS
from lakesmelt.workspace import materialise

FAILED = "failed"


def flow_health(runs: DataFrame, slow_factor: float = 2.0) -> DataFrame:
    """Return each flow's median duration and counts of runs, failures, failures since last success and slow runs.

    A successful run is slow if it took more than ``slow_factor`` times the flow's ``median_seconds``.
    """
    succeeded = F.col("run_state") == SUCCESS
    failed = F.col("run_state") == FAILED
    duration = interval_to_seconds(F.col("ended_at") - F.col("started_at")).cast(
        "double"
    )
    run_durations = runs.withColumn(
        "seconds", F.when(succeeded & (duration >= 0), duration)
    )

    medians = exact_median(
        run_durations.dropna(subset="seconds"), ["dag_id"], "seconds"
    ).drop("group_size")
    last_successes = (
        runs.filter(succeeded)
        .groupBy("dag_id")
        .agg(F.max("started_at").alias("last_success_at"))
    )
    baselines = materialise(last_successes.join(medians, "dag_id", "left"), "flows")

    is_after_last_success = F.col("last_success_at").isNull() | (
        F.col("started_at") > F.col("last_success_at")
    )
    return (
        lookup_join(run_durations, baselines, ["dag_id"])
        .groupBy("dag_id", "last_success_at", F.col("median").alias("median_seconds"))
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(failed).alias("failed_runs"),
            F.count_if(failed & is_after_last_success).alias("failures_since_success"),
            F.count_if(F.col("seconds") > slow_factor * F.col("median")).alias(
                "slow_runs"
            ),
        )
    )
