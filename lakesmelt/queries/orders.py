"""Queries on the JSON order payloads."""

from pyspark.sql import DataFrame, SparkSession

from lakesmelt.plans import orders
from lakesmelt.queries import sql_parts as sql
from lakesmelt.queries.inputs import read_dataset, read_datasets
from lakesmelt.queries.scratch import scratch_table
from lakesmelt.streaming.feeds import (
    get_replay_state_partitions,
    replay,
    split_by_arrival,
)
from lakesmelt.streaming.orders import stream_daily_totals
from lakesmelt.tables.catalog import create_temp_namespace


def order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's order count, total and formatted total, or nulls if it is malformed."""
    return orders.total_per_payload(read_dataset(spark, data_dir, "order_payloads"))


ORDER_TOTAL_SQL = f"""
WITH {sql.ORDERS}
SELECT payload_id, order_count, total_order_value,
       regexp_replace(printf('%.2f', total_order_value), '^-0.00$', '0.00') AS total_text
FROM order_payloads LEFT JOIN payload_totals USING (payload_id)
"""


def order_amount_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode well-formed payloads into one typed row per order."""
    return orders.explode_orders(read_dataset(spark, data_dir, "order_payloads"))


ORDER_AMOUNT_ROWS_SQL = f"WITH {sql.ORDERS} SELECT * FROM order_rows"


def order_value_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count and value by customer country and month."""
    return orders.totals_by_country(
        *read_datasets(spark, data_dir, "order_payloads", "raw_customers")
    )


ORDER_VALUE_BY_COUNTRY_SQL = f"""
WITH {sql.ORDERS}, {sql.SILVER_CUSTOMERS}, countries AS (
    SELECT id AS customer_id, min(country) AS country FROM silver GROUP BY id)
SELECT country, date_trunc('month', received_at)::DATE AS order_month, count(*) AS payload_count,
       count(DISTINCT customer_id) AS customer_count, sum(order_count)::BIGINT AS order_count,
       sum(total_order_value) AS total_order_value
FROM order_payloads JOIN payload_totals USING (payload_id) LEFT JOIN countries USING (customer_id) GROUP BY ALL
"""


def order_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each payload's total, joined to the customer's attributes as of its arrival time."""
    gold = scratch_table(spark, "orders_with_customer")
    sources = read_datasets(
        spark, data_dir, "order_payloads", "raw_customers", "customer_updates"
    )
    gold.overwrite(orders.totals_with_customer(*sources))
    return gold.read()


ORDER_CUSTOMER_AS_OF_SQL = f"""
WITH {sql.ORDERS}, states AS (
    {sql.cleaned_customers("customer_updates")} UNION ALL BY NAME {sql.cleaned_customers("raw_customers")})
SELECT payload_id, customer_id, received_at, total_order_value, name, country, update_seq
FROM order_payloads LEFT JOIN payload_totals USING (payload_id)
LEFT JOIN states ON id = customer_id AND coalesce(exported_at <= received_at, true)
QUALIFY row_number() OVER (
    PARTITION BY payload_id ORDER BY exported_at DESC NULLS LAST, update_seq DESC, name, country NULLS LAST) = 1
"""


def order_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert payloads batch by batch into a ledger of the latest amount per order, and return the ledger."""
    ledger = orders.ledger_table(spark, create_temp_namespace(spark, "orders"))
    for batch in split_by_arrival(
        read_dataset(spark, data_dir, "order_payloads"), "payload_id"
    ):
        orders.merge_into_ledger(ledger, batch)
    columns = (
        "order_id",
        "amount",
        "customer_id",
        "payload_id",
        "received_at",
        "first_received_at",
    )
    return ledger.read().select(*columns)


ORDER_LEDGER_UPSERT_SQL = f"""
WITH {sql.ORDERS}
SELECT order_id, amount, customer_id, payload_id, received_at,
       min(received_at) OVER (PARTITION BY order_id) AS first_received_at
FROM order_rows QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, payload_id DESC) = 1
"""


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payloads as a stream and return the daily order totals."""
    namespace = create_temp_namespace(spark, "orders")
    payloads = read_dataset(spark, data_dir, "order_payloads")
    return replay(
        payloads,
        "payload_id",
        lambda source, checkpoint: stream_daily_totals(
            source.stream(), namespace, checkpoint
        ),
        state_partitions=get_replay_state_partitions(spark),
    )


STREAM_ORDER_TOTALS_SQL = f"""
WITH {sql.ORDERS}
SELECT received_at::DATE AS received_day, count(*) AS payload_count,
       count(*) FILTER (t.order_count IS NULL) AS bad_payloads,
       coalesce(sum(t.order_count), 0)::BIGINT AS order_count,
       coalesce(sum(t.total_order_value), 0) AS total_order_value
FROM order_payloads LEFT JOIN payload_totals t USING (payload_id) GROUP BY ALL
"""
