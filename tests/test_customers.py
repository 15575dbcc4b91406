"""Tests for the customer job, updates, duplicate detection and the revenue model. All customers are synthetic."""

import json
import math
import statistics
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakesmelt.operators.stored_models import load_latest_model
from lakesmelt.plans.customers import layers
from lakesmelt.plans.customers.identity import find_likely_duplicates
from lakesmelt.plans.customers.reports import export_sorted
from lakesmelt.plans.customers.revenue_model import (
    estimate_revenue,
    build_revenue_examples,
)
from lakesmelt.queries import customer_reports
from lakesmelt.queries.inputs import read_dataset
from tests.comparison import assert_same_rows, find_connected_components, collect_rows

EXPORT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in layers.EXPORT_TYPES.items()
)
EXPORT_ROWS = [
    (1, "Ona Brill", "ONA@x.test", "30", "CH", "100", "2023-01-15"),
    (2, "Tam Oake", "tam@x.test", None, "CH", None, "2023-06-01"),
    (3, "Ida Vell", None, "50", "CH", "70", "2023-06-02"),
    (4, "Rue Marn", "rue@x.test", "41.7", "NA", "5", "soon"),
]
EXPECTED_GOLD_ROWS = [
    ("CH", 2023, 2, 100.0, 50.0, 30.0, 100.0, 0.0),
    ("NA", None, 1, 5.0, 5.0, 41.0, 5.0, 5.0),
]


def summary(gold_table):
    df = gold_table.read().drop("_aggregated_at")
    return df.select("country", *df.drop("country").columns)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_export_is_globally_sorted_in_file_name_order(spark, small_dir, tmp_path):
    customers_df = layers.clean_customers(
        read_dataset(spark, small_dir, "raw_customers")
    )
    export_sorted(customers_df.limit(5), str(tmp_path))
    export_sorted(customers_df, str(tmp_path))
    files = sorted(tmp_path.glob("*.parquet"))
    positions = [
        position
        for path in files
        for position in pq.read_table(path)["position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, customers_df.count() + 1))


def test_duplicates_require_fuzzy_match_on_both_name_and_email(spark):
    signups = [
        (1, "Ona Brill", "o.brill@x.test"),
        (2, "Ona Brlil", "o.bill@x.test"),
        (3, "ONA BRILL", "\to.brill@x.test"),
        (4, "Ona Brill", "someone.else@x.test"),
        (5, "Tam Oake", "o.brill@x.test"),
        (6, "Ida Vell", ""),
        (7, "Ida Vell", ""),
    ]
    duplicates_df = find_likely_duplicates(
        spark.createDataFrame(signups * 2, "id bigint, name string, email string")
    )
    assert_same_rows(
        duplicates_df.select("id", "group_id", "group_size"),
        [(1, 1, 3), (2, 1, 3), (3, 1, 3)],
    )


def test_duplicates_match_brute_force_pairwise_comparison(spark, data_dir):
    def deletion_variants(text):
        normalised = text.strip(" \t\r\n").lower()
        return {
            normalised[:i] + normalised[i + 1 :]
            for i in range(len(normalised) + 1)
            if normalised
        }

    customers_df = layers.clean_customers(
        read_dataset(spark, data_dir, "raw_customers")
    )
    signups = [
        (key, deletion_variants(name), deletion_variants(email))
        for key, name, email in collect_rows(customers_df["id", "name", "email"])
    ]
    edges = [
        (a[0], b[0]) for a, b in combinations(signups, 2) if a[1] & b[1] and a[2] & b[2]
    ]
    components = find_connected_components([signup[0] for signup in signups], edges)
    assert_same_rows(
        customer_reports.customer_fuzzy_duplicates(spark, data_dir).select(
            "id", "group_id", "group_size"
        ),
        [
            (key, min(component), len(component))
            for key, component in components.items()
            if len(component) > 1
        ],
    )


def test_saved_revenue_model_beats_median_baseline_on_test_set(
    spark, medium_dir, tmp_path
):
    export_df = read_dataset(spark, medium_dir, "raw_customers")
    estimates_df = estimate_revenue(export_df, str(tmp_path / "model"))
    rows = estimates_df.collect()
    train_median = statistics.median(
        row.known_revenue for row in rows if row.role == "train"
    )
    test_rows = [row for row in rows if row.role == "test"]
    median_abs_error = statistics.median(
        abs(row.estimated_revenue - row.known_revenue) for row in test_rows
    )
    assert median_abs_error <= 0.9 * statistics.median(
        abs(train_median - row.known_revenue) for row in test_rows
    )
    rescored_df = load_latest_model(spark, str(tmp_path / "model")).transform(
        build_revenue_examples(export_df)
    )
    assert_same_rows(rescored_df.select(*estimates_df.columns), rows)


def test_held_out_revenue_does_not_leak_into_model(spark, small_dir, tmp_path):
    export_df = read_dataset(spark, small_dir, "raw_customers")
    altered_df = export_df.withColumn(
        "revenue", F.when(F.col("id") % 5 == 0, "1e6").otherwise(F.col("revenue"))
    )
    before_df, after_df = (
        estimate_revenue(df, str(tmp_path / "model")) for df in (export_df, altered_df)
    )
    assert_same_rows(
        before_df["id", "estimated_revenue"], after_df["id", "estimated_revenue"]
    )


def test_outlier_and_null_ages_and_dates_get_distinct_estimates(
    spark, small_dir, tmp_path
):
    inputs = [
        ("-1", "2023-01-15"),
        ("130", "2023-01-15"),
        (None, "2023-01-15"),
        ("30", "1960-01-01"),
        ("30", None),
    ]
    rows = [
        (-key, "Eli Dunn", "eli@x.test", age, "CH", None, day)
        for key, (age, day) in enumerate(inputs, start=1)
    ]
    export_df = read_dataset(spark, small_dir, "raw_customers").filter("id > 0")
    estimates_df = estimate_revenue(
        export_df.union(spark.createDataFrame(rows, EXPORT_SCHEMA)), str(tmp_path)
    )
    assert estimates_df.filter("id < 0").select(
        "estimated_revenue"
    ).distinct().count() == len(inputs)


def test_every_customer_gets_a_finite_estimate(spark, data_dir):
    rows = customer_reports.customer_revenue_estimate(spark, data_dir).collect()
    assert (
        len(rows)
        == layers.filter_identified_customers(
            read_dataset(spark, data_dir, "raw_customers")
        ).count()
    )
    assert all(math.isfinite(row.estimated_revenue) for row in rows)


def test_estimate_is_zero_without_training_rows(spark, tmp_path):
    estimates_df = estimate_revenue(
        spark.createDataFrame(EXPORT_ROWS[1:2], EXPORT_SCHEMA), str(tmp_path / "model")
    )
    assert collect_rows(estimates_df) == [(2, "missing", None, 0.0)]
