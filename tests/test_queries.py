"""Test every query against typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lakesmelt.queries.registry import all_queries
from tests.comparison import AUDIT_COLUMNS, assert_matches_sql, physical_plan
from tests.sessions import watching_writes

QUERIES = all_queries()
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
STREAMING_QUERY_PREFIXES = ("stream_", "incremental_", "completion_event_consume")

LINEAGE_COLUMNS = {"_ingested_at": "timestamp", "_source_file": "string"}
AUDIT_COLUMNS_BY_QUERY = {
    "incremental_csv_ingest": LINEAGE_COLUMNS,
    "incremental_file_ingest": {"_ingested_at": "timestamp"},
    "ingest_lineage": LINEAGE_COLUMNS,
    "stage_stamp": {"_cleaned_at": "timestamp"},
}


def assert_scalable(rows):
    plan = physical_plan(rows)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently to save time and verify that they do not interfere with each other."""
    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    query_names = sorted({test.callspec.params["name"] for test in selected_tests})
    # PySpark initializes streaming callbacks lazily and without a lock, so streaming queries run sequentially.
    with watching_writes(assert_scalable), ThreadPoolExecutor(
        3
    ) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        pools = {
            name: (
                stream_pool if name.startswith(STREAMING_QUERY_PREFIXES) else batch_pool
            )
            for name in query_names
        }
        return {
            name: pool.submit(QUERIES[name].run, spark, data_dir)
            for name, pool in pools.items()
        }


@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_query_matches_its_sql(results, data_dir, name):
    result_df = results[name].result()
    assert_matches_sql(result_df, QUERIES[name].sql, data_dir)
    assert_scalable(result_df)
    expected_audit_types = AUDIT_COLUMNS_BY_QUERY.get(name, {})
    assert {
        column: dtype for column, dtype in result_df.dtypes if column in AUDIT_COLUMNS
    } == expected_audit_types
    for column, dtype in expected_audit_types.items():
        distinct_values = [
            value for (value,) in result_df.select(column).distinct().collect()
        ]
        load_count = 2 if name.startswith("incremental_") else 1
        assert None not in distinct_values and (
            dtype != "timestamp" or len(distinct_values) <= load_count
        )


def test_every_query_summary_ends_with_period():
    assert all(query.summary.endswith(".") for query in QUERIES.values())
