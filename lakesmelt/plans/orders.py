"""Order processing for JSON payloads that map order ids to amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.functions.columns import evaluate_once
from lakesmelt.functions.json_text import parse_number_entries, sum_of_values
from lakesmelt.functions.numbers import format_amount
from lakesmelt.functions.text import empty_to_null
from lakesmelt.functions.times import truncate_to_month
from lakesmelt.operators.sequencing import as_of_join
from lakesmelt.plans.customers.layers import filter_identified_customers
from lakesmelt.tables.merge import merge
from lakesmelt.tables.table import Table


def with_totals(payloads: DataFrame) -> DataFrame:
    """Add each payload's ``order_count`` and ``total_order_value``; both are null if it is malformed."""
    parsed = payloads.withColumn(
        "_orders", evaluate_once(parse_number_entries(F.col("payload")))
    )
    totals = {
        "order_count": F.array_size("_orders").cast("bigint"),
        "total_order_value": sum_of_values(F.col("_orders")),
    }
    return parsed.withColumns(totals).drop("_orders")


def total_per_payload(payloads: DataFrame) -> DataFrame:
    """Return each payload's order count and total, plus the total formatted to two decimal places."""
    formatted_total = format_amount(F.col("total_order_value")).alias("total_text")
    return with_totals(payloads).select(
        "payload_id", "order_count", "total_order_value", formatted_total
    )


def explode_orders(payloads: DataFrame) -> DataFrame:
    """Explode well-formed payloads into one row per order."""
    orders = F.inline(parse_number_entries(F.col("payload"))).alias(
        "order_id", "amount"
    )
    return payloads.select("payload_id", orders, "customer_id", "received_at")


def totals_by_country(payloads: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate well-formed payloads and their orders by customer country and month.

    Both sides are pre-aggregated by customer, so high-volume customers do not skew the join and
    duplicate customer rows do not double-count orders.
    """
    customer_totals = (
        with_totals(payloads)
        .filter(F.col("order_count").isNotNull())
        .groupBy(
            "customer_id", truncate_to_month(F.col("received_at")).alias("order_month")
        )
        .agg(
            F.count("*").alias("payloads"),
            F.sum("order_count").alias("orders"),
            F.sum("total_order_value").alias("value"),
        )
    )
    customer_countries = (
        filter_identified_customers(customers)
        .filter(F.col("country") != "")
        .groupBy(F.col("id").alias("customer_id"))
        .agg(F.min("country").alias("country"))
    )
    return (
        customer_totals.join(customer_countries, "customer_id", "left")
        .groupBy("country", "order_month")
        .agg(
            F.sum("payloads").alias("payload_count"),
            F.count("customer_id").alias("customer_count"),
            F.sum("orders").alias("order_count"),
            F.sum("value").alias("total_order_value"),
        )
    )


def totals_with_customer(
    payloads: DataFrame, export: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each payload's total with the customer's ``name`` and ``country`` as of ``received_at``.

    These come from the latest update exported by then, along with its ``update_seq``, falling back to the full export.
    Export rows are deduplicated by id, keeping the row with the smallest name and country.
    """
    country = empty_to_null(F.col("country")).alias("country")
    customer_id = F.col("id").alias("customer_id")
    min_row = F.min(F.struct("name", country.isNull(), country)).alias("row")
    snapshot = (
        filter_identified_customers(export)
        .groupBy(customer_id)
        .agg(min_row)
        .select("customer_id", "row.name", "row.country")
    )
    changes = filter_identified_customers(updates).select(
        customer_id, "name", country, "update_seq", "exported_at"
    )
    states = changes.unionByName(snapshot, allowMissingColumns=True).withColumnRenamed(
        "exported_at", "received_at"
    )
    totals = with_totals(payloads).select(
        "payload_id", "customer_id", "received_at", "total_order_value"
    )
    enriched = as_of_join(
        totals, states, ["customer_id"], "received_at", ["update_seq"]
    )
    return enriched.select(
        *totals.columns, "state.name", "state.country", "state.update_seq"
    )


def ledger_table(spark: SparkSession, namespace: str) -> Table:
    """Return the ledger table, with one row per order. A load rewrites only its orders' ``first_day`` partitions."""
    return Table(spark, f"{namespace}.order_ledger", ("first_day",))


def merge_into_ledger(ledger: Table, payloads: DataFrame) -> None:
    """Upsert orders into the ledger, keeping the most recently received amount for each order."""
    orders = explode_orders(payloads).withColumn(
        "first_received_at", F.col("received_at")
    )
    merge(
        ledger, _get_latest_orders(orders), _get_latest_orders, moving_keys=["order_id"]
    )


def _get_latest_orders(orders: DataFrame) -> DataFrame:
    latest_orders = orders.groupBy("order_id").agg(
        F.max(F.struct("received_at", "payload_id", "amount", "customer_id")).alias(
            "latest"
        ),
        F.min("first_received_at").alias("first_received_at"),
    )
    first_day = F.col("first_received_at").cast("date").alias("first_day")
    return latest_orders.select("order_id", "latest.*", "first_received_at", first_day)
