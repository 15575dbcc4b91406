"""Streaming aggregation of order payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmelt.plans.orders import with_totals
from lakesmelt.streaming.sinks import upsert_aggregates
from lakesmelt.tables.table import Table


def stream_daily_totals(
    payloads_df: DataFrame, namespace: str, checkpoint_dir: str
) -> Table:
    """Maintain the payload count, malformed payload count, order count and total order value per day received."""
    totals_df = (
        with_totals(payloads_df)
        .groupBy(F.col("received_at").cast("date").alias("received_day"))
        .agg(
            F.count("*").alias("payload_count"),
            F.count_if(F.col("order_count").isNull()).alias("bad_payloads"),
            F.zeroifnull(F.sum("order_count")).alias("order_count"),
            F.zeroifnull(F.sum("total_order_value")).alias("total_order_value"),
        )
    )
    totals_table = Table(payloads_df.sparkSession, f"{namespace}.daily_order_totals")
    upsert_aggregates(
        totals_df, totals_table, ["received_day"], "payload_count", checkpoint_dir
    )
    return totals_table
