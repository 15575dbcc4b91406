"""Tests for late data, restarts and replayed batches, using synthetic messages and files."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from lakesmelt.plans.weather.forecasts import FEED_SCHEMA
from lakesmelt.streaming import forecasts
from lakesmelt.streaming.feeds import FileSource, split_by_arrival
from lakesmelt.streaming.orders import stream_daily_totals
from lakesmelt.streaming.uploads import sync_uploads
from lakesmelt.tables.compaction import compact
from lakesmelt.tables.table import Table
from tests.awkward_data import make_forecast_file_name
from tests.comparison import assert_same_rows, collect_rows
from tests.raw_zone import FIRST_DAY, write_forecast_file, write_raw_zone
from tests.stops import stop_at

FEBRUARY = datetime(2026, 2, 10, 10)
MARCH = datetime(2026, 3, 10, 10)


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes rows to the file source ``name`` and returns its streaming DataFrame."""

    def write_and_stream(schema, *rows, name="feed"):
        source = FileSource(spark, str(tmp_path / name), schema)
        if rows:
            source.deliver(spark.createDataFrame(rows, schema).coalesce(1))
        return source.stream()

    return write_and_stream


def make_message(offset, timestamp, run_id):
    body = {
        "event": "PIPELINE_COMPLETE",
        "dag_id": "flow",
        "run_id": run_id,
        "tables": {"gold": "t"},
    }
    return 0, offset, timestamp, b"flow", json.dumps(body).encode()


def make_gust_row(issued_at, day, value):
    return (
        1,
        1,
        f"202603{day}1200",
        value,
        make_forecast_file_name(issued_at, "gust_h"),
        MARCH,
    )


def test_split_by_arrival_returns_each_row_once_in_order(spark):
    df = spark.createDataFrame(
        [(None,), *[(i % 50,) for i in range(100)]], "arrival int"
    )
    batches = [
        sorted(collect_rows(batch_df.fillna(-1)))
        for batch_df in split_by_arrival(df, "arrival", 3)
    ]
    assert all(batches)
    assert [row for batch in batches for row in batch] == sorted(
        collect_rows(df.fillna(-1))
    )


def test_only_new_csv_files_are_loaded(spark, tmp_path, namespace, progress):
    raw_dir = write_raw_zone(tmp_path / "raw")
    bronze = Table(spark, f"{namespace}.bronze")
    assert forecasts.ingest_new_csv_files(raw_dir, bronze, progress).read().count() == 4
    assert forecasts.ingest_new_csv_files(raw_dir, bronze, progress).read().count() == 4
    write_forecast_file(tmp_path / "raw", FIRST_DAY, "snow_d", "1;1;202603290000;2")
    bronze_df = forecasts.ingest_new_csv_files(raw_dir, bronze, progress).read()
    assert_same_rows(
        bronze_df.groupBy("parameter").count(),
        [("temp_h", 3), ("rain_h", 1), ("snow_d", 1)],
    )


@pytest.mark.parametrize("with_stops", [False, True])
def test_table_can_be_compacted_between_incremental_loads(
    spark, deliver, tmp_path, namespace, progress, with_stops
):
    bronze = Table(spark, f"{namespace}.bronze")

    def run_with_optional_crash(step, method, crash_after):
        if with_stops:
            with stop_at(method, "bronze", afterwards=crash_after):
                step()
        step()

    def ingest(value, method):
        deliver(FEED_SCHEMA, make_gust_row(MARCH, 11, value))
        run_with_optional_crash(
            lambda: forecasts.ingest_new_files(
                str(tmp_path / "feed"), bronze, progress
            ),
            method,
            True,
        )

    ingest(1.0, "overwrite_filled_partitions")
    ingest(2.0, "append")
    ingest(3.0, "append")
    assert len(bronze.read().inputFiles()) > 1
    run_with_optional_crash(lambda: compact(bronze), "_swap", False)
    assert len(bronze.read().inputFiles()) == 1
    ingest(4.0, "append")
    assert_same_rows(
        bronze.read().select("forecast_value"), [(1.0,), (2.0,), (3.0,), (4.0,)]
    )


def test_csv_ingest_splits_file_across_tasks_and_evolves_schema(
    spark, tmp_path, namespace, progress
):
    raw_dir = write_raw_zone(tmp_path / "raw")
    bronze = Table(spark, f"{namespace}.bronze")
    forecasts.ingest_new_csv_files(raw_dir, bronze, progress)
    records = ["1;1;202603290000;2;good"] * 100_000
    write_forecast_file(
        tmp_path / "raw", FIRST_DAY, "snow_d", *records, more_columns=";quality"
    )
    bronze_df = forecasts.ingest_new_csv_files(raw_dir, bronze, progress).read()
    assert_same_rows(
        bronze_df.groupBy("quality").count(), [(None, 4), ("good", len(records))]
    )
    assert (
        bronze_df.filter("quality = 'good'")
        .select("_metadata.file_path")
        .distinct()
        .count()
        > 1
    )


def test_replayed_batch_is_not_appended_twice(spark, deliver, namespace, progress):
    points = spark.createDataFrame(
        [(1, 1, "here")], "point_id bigint, point_type_id bigint, point_name string"
    )
    with stop_at("overwrite_filled_partitions", "forecast_gold_live", afterwards=True):
        forecasts.stream_to_gold(
            deliver(FEED_SCHEMA, make_gust_row(MARCH, 11, 1.0)),
            points,
            namespace,
            progress,
        )
    gold = forecasts.stream_to_gold(
        deliver(FEED_SCHEMA, make_gust_row(MARCH, 11, 2.0)), points, namespace, progress
    )
    assert_same_rows(
        gold.read()["forecast_value", "point_name"], [(1.0, "here"), (2.0, "here")]
    )


def test_stale_forecast_does_not_restore_withdrawn_warning(
    deliver, namespace, progress
):
    def update_warnings(*rows):
        table = forecasts.stream_storm_warnings(
            deliver(FEED_SCHEMA, *rows), namespace, progress
        )
        return sorted(collect_rows(table.read()["valid_day", "peak_gust"]))

    day1, day2 = date(2026, 3, 11), date(2026, 3, 12)
    assert update_warnings(
        make_gust_row(FEBRUARY, 11, 90.0), make_gust_row(FEBRUARY, 12, 70.0)
    ) == [(day1, 90.0), (day2, 70.0)]
    assert update_warnings(make_gust_row(MARCH, 11, 10.0)) == [(day2, 70.0)]
    assert update_warnings(make_gust_row(FEBRUARY, 11, 120.0)) == [(day2, 70.0)]


def test_daily_totals_count_replayed_batch_once(deliver, namespace, progress):
    def run_stream(*payloads):
        return stream_daily_totals(
            deliver("received_at timestamp_ntz, payload string", *payloads),
            namespace,
            progress,
        )

    run_stream((MARCH, '{"1": 2}'))
    with stop_at("drop_partitions", "daily_order_totals"):
        run_stream((MARCH, '{"2": 3}'), (FEBRUARY, "[]"))
    assert_same_rows(
        run_stream().read(),
        [(MARCH.date(), 2, 0, 2, 5.0), (FEBRUARY.date(), 1, 1, 0, 0.0)],
    )


def test_stale_upload_does_not_repopulate_emptied_file(deliver, namespace, progress):
    schema = (
        "upload_id bigint, object_key string, modified_at timestamp_ntz, csv_sep string, csv_encoding string, "
        "body binary"
    )

    def sync(*uploads):
        rows = [
            (upload_id, key, modified_at, ",", "utf-8", body)
            for upload_id, key, modified_at, body in uploads
        ]
        return sync_uploads(
            deliver(schema, *rows), ["id"], f"{namespace}.synced", progress
        ).read()["upload_id", "id"]

    sync((1, "a", FEBRUARY, b"id\n1\n1\n"), (2, "b", FEBRUARY, b"id\n2\n"))
    with stop_at("set_properties", "synced_files"):
        sync(
            (3, "a", MARCH, b"id\n"),
            (4, "b", MARCH, b'"unreadable'),
            (5, "c", MARCH, b"id\n5\n"),
        )
    assert_same_rows(sync((6, "a", FEBRUARY, b"id\n6\n")), [(2, "2"), (5, "5")])
