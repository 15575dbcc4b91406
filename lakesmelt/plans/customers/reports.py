"""Reports on the cleaned customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesmelt.operators.joins import join_null_safe
from lakesmelt.operators.ranking import ascending, top_n_per_key
from lakesmelt.operators.sequencing import with_position
from lakesmelt.plans.customers.layers import (
    SUMMARY_KEYS,
    summarise_revenue,
    cast_customer_columns,
)

# Indexed by the grouping id of a cube over country and signup year.
_SUBTOTAL_LEVELS = ["country_year", "country", "year", "all"]


def summary_of_known_revenue(export: DataFrame) -> DataFrame:
    """Summarise all export rows without filling null revenue, numbering the groups in key order with nulls last."""
    return with_position(
        summarise_revenue(cast_customer_columns(export)),
        ascending(SUMMARY_KEYS, nulls_last=True),
    )


def revenue_subtotals(customers: DataFrame) -> DataFrame:
    """Summarise revenue at four levels: per country and signup year, per country, per year and overall."""
    level = F.lit(_SUBTOTAL_LEVELS)[F.grouping_id().cast("int")]
    totals = customers.cube(*SUMMARY_KEYS).agg(
        level.alias("level"),
        F.count("*").alias("customer_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("revenue").alias("avg_revenue"),
        F.avg("age").alias("avg_age"),
    )
    return totals.select("level", *[name for name in totals.columns if name != "level"])


def signup_growth(customers: DataFrame) -> DataFrame:
    """Aggregate signups and revenue by country and month, with running totals and prior-year signups.

    Windows run after aggregation, so they process one row per month regardless of a country's customer count.
    """
    monthly_totals = (
        customers.filter(F.col("signup_year").isNotNull())
        .groupBy("country", "signup_year", "signup_month")
        .agg(F.count("*").alias("signups"), F.sum("revenue").alias("revenue"))
    )
    country_window = Window.partitionBy("country").orderBy("month_number")
    return (
        monthly_totals.withColumn(
            "month_number", F.col("signup_year") * 12 + F.col("signup_month")
        )
        .select(
            *monthly_totals.columns,
            F.sum("signups").over(country_window).alias("running_signups"),
            F.sum("revenue").over(country_window).alias("running_revenue"),
            F.sum("signups")
            .over(country_window.rangeBetween(-12, -12))
            .alias("signups_year_before"),
        )
        .fillna({"signups_year_before": 0})
    )


def top_customers(customers: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` ids by revenue per country and signup year, with their share of its positive revenue."""
    revenue = F.col("revenue")
    revenue_per_id = customers.groupBy(*SUMMARY_KEYS, "id").agg(
        F.max(revenue).alias("revenue")
    )
    totals = revenue_per_id.groupBy(*SUMMARY_KEYS).agg(
        F.sum(F.when(revenue > 0, revenue)).alias("total")
    )
    top_ranked = top_n_per_key(revenue_per_id, SUMMARY_KEYS, [revenue.desc(), "id"], n)
    return join_null_safe(top_ranked, totals, SUMMARY_KEYS, "inner").select(
        *SUMMARY_KEYS,
        "position",
        "id",
        revenue,
        (revenue / F.col("total")).alias("share"),
    )


def export_sorted(customers: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with customers as Parquet, globally sorted by country and year in file name order."""
    sort_cols = [*SUMMARY_KEYS, "id", "name"]
    numbered = with_position(customers.select(*sort_cols), ascending(sort_cols))
    numbered.select("position", *sort_cols).write.mode("overwrite").parquet(folder)
