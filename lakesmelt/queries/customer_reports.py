"""Customer reporting queries."""

from pyspark.sql import DataFrame, SparkSession

from lakesmelt.plans.customers import identity, reports
from lakesmelt.plans.customers.layers import clean_customers
from lakesmelt.plans.customers.revenue_model import estimate_revenue
from lakesmelt.queries import sql_parts as sql
from lakesmelt.queries.inputs import read_dataset
from lakesmelt.workspace import generate_temp_path


def _read_clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_customers(read_dataset(spark, data_dir, "raw_customers"))


def customer_summary_zero_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise revenue over all export rows, ignoring missing revenue instead of imputing it."""
    return reports.summary_of_known_revenue(
        read_dataset(spark, data_dir, "raw_customers")
    )


CUSTOMER_SUMMARY_ZERO_SUM_SQL = f"""
SELECT *, row_number() OVER (ORDER BY country NULLS LAST, signup_year NULLS LAST) AS position
FROM (SELECT {sql.REVENUE_SUMMARY} FROM ({sql.typed_customers("raw_customers")}) GROUP BY ALL)
"""


def customer_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned customers in global sort order and return the written rows."""
    output_path = generate_temp_path(spark, "export")
    reports.export_sorted(_read_clean_customers(spark, data_dir), output_path)
    return spark.read.parquet(output_path)


CUSTOMER_SORTED_EXPORT_SQL = f"""
WITH {sql.SILVER_CUSTOMERS}
SELECT row_number() OVER (ORDER BY country NULLS FIRST, signup_year NULLS FIRST, id, name) AS position,
       country, signup_year, id, name
FROM silver
"""


def customer_revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise revenue with subtotals per country and per signup year, and a grand total."""
    return reports.revenue_subtotals(_read_clean_customers(spark, data_dir))


CUSTOMER_REVENUE_SUBTOTALS_SQL = f"""
WITH {sql.SILVER_CUSTOMERS}
SELECT ['country_year', 'country', 'year', 'all'][grouping(country, signup_year) + 1] AS level,
       country, signup_year, count(*) AS customer_count, count(DISTINCT id) AS distinct_ids,
       sum(revenue) AS total_revenue, avg(revenue) AS avg_revenue, avg(age) AS avg_age
FROM silver GROUP BY CUBE (country, signup_year) HAVING count(*) > 0
"""


def customer_signup_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly signups and revenue per country, with running totals and a year-over-year signup comparison."""
    return reports.signup_growth(_read_clean_customers(spark, data_dir))


CUSTOMER_SIGNUP_GROWTH_SQL = f"""
WITH {sql.SILVER_CUSTOMERS}, months AS (
    SELECT country, signup_year, signup_month, count(*) AS signups, sum(revenue) AS revenue
    FROM silver WHERE signup_year IS NOT NULL GROUP BY ALL)
SELECT m.*, (sum(m.signups) OVER w)::BIGINT AS running_signups, sum(m.revenue) OVER w AS running_revenue,
       coalesce(earlier.signups, 0) AS signups_year_before
FROM months m LEFT JOIN months earlier
  ON m.country IS NOT DISTINCT FROM earlier.country
 AND m.signup_year = earlier.signup_year + 1 AND m.signup_month = earlier.signup_month
WINDOW w AS (PARTITION BY m.country ORDER BY m.signup_year, m.signup_month)
"""


def customer_top_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue per country and signup year, with their revenue share."""
    return reports.top_customers(_read_clean_customers(spark, data_dir))


CUSTOMER_TOP_REVENUE_SQL = f"""
WITH {sql.SILVER_CUSTOMERS}, ids AS (
    SELECT country, signup_year, id, max(revenue) AS revenue FROM silver GROUP BY ALL)
SELECT country, signup_year, (row_number() OVER (w ORDER BY revenue DESC, id))::INTEGER AS position,
       id, revenue, revenue / sum(revenue) FILTER (revenue > 0) OVER w AS share
FROM ids WINDOW w AS (PARTITION BY country, signup_year) QUALIFY position <= 10
"""


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids into connected components linked by shared email addresses."""
    return identity.identity_groups(_read_clean_customers(spark, data_dir))


CUSTOMER_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE {sql.SILVER_CUSTOMERS}, links AS (
    SELECT DISTINCT a.id AS one, b.id AS other
    FROM silver a JOIN silver b USING (email) WHERE contains(email, '@')
), reached(id, member) AS (
    SELECT id, id FROM silver UNION SELECT id, other FROM reached JOIN links ON member = one)
SELECT id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY id
"""


def customer_fuzzy_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate signups by fuzzy matching, allowing a typo in name and email."""
    return identity.find_likely_duplicates(_read_clean_customers(spark, data_dir))


def customer_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's revenue from age, country and signup date, and return it with the actual revenue."""
    return estimate_revenue(
        read_dataset(spark, data_dir, "raw_customers"),
        generate_temp_path(spark, "model"),
    )
