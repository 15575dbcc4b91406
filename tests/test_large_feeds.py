"""Tests that partition and output file sizes stay small for large feeds. All rows are synthetic."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakesmelt import session
from lakesmelt.operators import joins
from lakesmelt.plans.weather.forecasts import FEED_SCHEMA, denormalise
from lakesmelt.plans.weather.jobs import WeatherJobs
from lakesmelt.plans.weather.loads import current_table, upsert_current_forecasts
from lakesmelt.plans.weather.quality import compute_file_quality
from lakesmelt.queries.inputs import read_dataset
from lakesmelt.sources.forecast_files import land_forecast_files
from lakesmelt.sources.forecast_names import with_issue
from lakesmelt.streaming.forecasts import split_by_issue_time
from tests.awkward_data import make_forecast_file_name
from tests.comparison import assert_same_rows, physical_plan, collect_rows
from tests.sessions import watching_writes, with_settings


def make_points_df(spark, num_rows, num_points, splits=1):
    return spark.range(num_rows, numPartitions=splits).select(
        (F.col("id") % num_points).alias("point_id"),
        F.lit(1).cast("bigint").alias("point_type_id"),
    )


def get_partition_sizes(df):
    return [
        size
        for _, size in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]


def get_point_shuffle_partition_counts(df):
    return [
        int(count)
        for count in re.findall(
            r"hashpartitioning\(.*point_id.*, (\d+)\), ENSURE", physical_plan(df)
        )
    ]


@pytest.fixture
def bulky(spark):
    """Yield a DataFrame of about 20 MB as Parquet, with session settings that would read it as one partition."""
    with with_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield make_points_df(spark, 2_400_000, 10, splits=8).withColumn(
            "forecast_value", F.rand(1)
        )


@pytest.fixture
def issues(spark):
    """Return four forecast issues for the same 30 points and valid time, each with its issue day as the value."""
    issue_times = [datetime(2026, 3, day, 10) for day in range(24, 28)]
    rows = [
        (
            point,
            1,
            "202603280000",
            ts.day / 1,
            make_forecast_file_name(ts, "temp_h"),
            ts,
        )
        for ts in issue_times
        for point in range(30)
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


@pytest.fixture
def ten_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_feed_is_not_shuffled_when_points_fit_in_memory(spark, monkeypatch):
    feed_df = make_points_df(spark, 2 * 10**7, 4000)
    points_df = make_points_df(spark, 4000, 4000).withColumn(
        "point_name", F.rpad("point_id", 10_000, "x")
    )
    assert joins.measured_bytes(points_df) > joins.BROADCAST_LIMIT_BYTES
    assert ") Exchange" not in physical_plan(denormalise(feed_df, points_df))
    monkeypatch.setattr(
        joins, "broadcast_capacity", lambda _: joins.BROADCAST_LIMIT_BYTES
    )
    assert "SortMergeJoin" in physical_plan(denormalise(feed_df, points_df))


def test_gold_rows_are_clustered_by_point(spark):
    points_df = make_points_df(spark, 7, 7).withColumn("height", F.col("point_id") * 10)
    heights = collect_rows(
        denormalise(make_points_df(spark, 70, 7), points_df).select("height")
    )
    assert heights == [(i // 10 * 10,) for i in range(70)]


def test_high_cardinality_points_span_partitions_only_at_boundaries(spark):
    points_df = make_points_df(spark, 20_000, 20_000).withColumn(
        "height", F.col("point_id") * 10
    )
    gold_df = denormalise(
        make_points_df(spark, 1_200_000, 24_000, splits=6), points_df
    ).withColumn("task", F.spark_partition_id())
    expected = [
        (point, point * 10 if point < 20_000 else None, 50) for point in range(24_000)
    ]
    assert_same_rows(gold_df.groupBy("point_id", "height").count(), expected)
    point_partitions = collect_rows(gold_df.select("point_id", "task").distinct())
    assert len(point_partitions) < 24_000 + len(
        {partition_id for _, partition_id in point_partitions}
    )


@pytest.mark.parametrize(("forecasts", "locations"), [(600_000, 1), (12_000, 100)])
def test_range_partitioning_spreads_skewed_key_on_either_join_side(
    spark, monkeypatch, forecasts, locations
):
    def with_null_keys(df, count, splits):
        return df.unionByName(
            make_points_df(spark, count, 1, splits).withColumn(
                "point_id", F.lit(None).cast("bigint")
            )
        )

    monkeypatch.setattr(joins, "TASK_ROWS", 100_000)
    feed_df = with_null_keys(
        make_points_df(spark, 600_000, 20_000, splits=4), forecasts, splits=40
    )
    gold_df = denormalise(
        feed_df,
        with_null_keys(make_points_df(spark, 20_000, 20_000), locations, splits=1),
    )
    sizes = get_partition_sizes(gold_df)
    assert "rangepartitioning" in physical_plan(gold_df)
    assert sum(sizes) == 600_000 + forecasts * locations and max(sizes) < 0.3 * sum(
        sizes
    )


def test_layers_use_zstd_and_wide_bronze_rows_are_not_sorted(
    spark, namespace, tmp_path, issues
):
    jobs, writes = WeatherJobs(spark, namespace), []
    jobs.points_silver.replace(make_points_df(spark, 30, 30))
    land_forecast_files(
        issues.coalesce(1).sortWithinPartitions("source_file", F.desc("point_id")),
        str(tmp_path),
    )
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"

    def record_write(df):
        writes.append(
            (") Sort" in physical_plan(df), df.sparkSession.conf.get(max_writers_key))
        )

    with with_settings(spark, {max_writers_key: "0"}), watching_writes(record_write):
        for _ in range(2):
            jobs.refresh_forecasts(str(tmp_path))
            for table in (
                jobs.forecast_bronze,
                jobs.forecast_silver,
                jobs.forecast_gold,
            ):
                assert {path.split(".")[-2] for path in table.read().inputFiles()} == {
                    "zstd"
                }
    assert writes == [(False, "10"), (True, "0"), (True, "0")] * 2
    for path in jobs.forecast_silver.read().inputFiles():
        assert collect_rows(spark.read.parquet(path).select("point_id")) == [
            (point,) for point in range(30)
        ]


def test_gold_uses_small_splits_without_changing_session_config(
    spark, namespace, bulky
):
    jobs = WeatherJobs(spark, namespace)
    original_conf = spark.conf.getAll
    silver_df = bulky.withColumn("issue_day", F.lit("2026-03-28").cast("date"))
    silver_df.write.partitionBy("issue_day").saveAsTable(jobs.forecast_silver.name)
    jobs.points_silver.replace(make_points_df(spark, 10, 10))
    gold_df = jobs.gold_rows()
    sizes = get_partition_sizes(gold_df)
    assert sum(sizes) == 2_400_000 and max(sizes) <= 1_000_000
    assert gold_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_dataframe_stays_cached_when_bound_to_another_session(spark):
    df = make_points_df(spark, 5, 5).cache()
    assert collect_rows(
        session.bind_to_session(df, session.derive_session(spark, {}))
    ) == collect_rows(df)
    assert df.storageLevel.useMemory
    df.unpersist()


def test_feed_is_read_in_small_splits(spark, tmp_path, bulky):
    bulky.write.parquet(str(tmp_path / "raw_forecasts.parquet"))
    sizes = get_partition_sizes(read_dataset(spark, str(tmp_path), "raw_forecasts"))
    assert sum(sizes) == 2_400_000 and max(sizes) <= 1_000_000


def test_issue_time_is_extracted_from_file_name_once(issues):
    assert (
        physical_plan(with_issue(issues).select("issued_at")).count("substring_index")
        == 1
    )


def test_batches_contain_whole_files_without_per_row_file_name_parsing(spark, issues):
    invalid_df = spark.createDataFrame(
        [(1, 1, "", 0.0, name, None) for name in ("notes.txt", None)], FEED_SCHEMA
    )
    first_batch_df, second_batch_df = split_by_issue_time(
        issues.unionByName(invalid_df)
    )
    assert_same_rows(
        first_batch_df, issues.filter("forecast_value <= 25").unionByName(invalid_df)
    )
    assert_same_rows(second_batch_df, issues.filter("forecast_value > 25"))
    assert "RLIKE" not in physical_plan(second_batch_df)


@pytest.mark.usefixtures("ten_rows_per_task")
def test_shuffle_join_partitions_scale_with_forecast_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "measured_bytes", lambda _: 2**40)
    points_df = make_points_df(spark, 200, 200).withColumn("height", F.col("point_id"))
    sizes = get_partition_sizes(
        denormalise(make_points_df(spark, 200, 200, splits=2), points_df)
    )
    assert sum(sizes) == 200 and max(sizes) <= 25


def test_no_layer_shuffles_feed_when_points_just_exceed_broadcast_limit(
    spark, namespace, tmp_path, issues, monkeypatch
):
    monkeypatch.setattr(
        joins, "measured_bytes", lambda _: joins.BROADCAST_LIMIT_BYTES + 1
    )
    monkeypatch.setattr(joins, "_BYTES_PER_FIELD", 2**20)
    jobs, plans = WeatherJobs(spark, namespace), []
    jobs.points_silver.replace(
        make_points_df(spark, 30, 30).withColumn("height", F.col("point_id"))
    )
    land_forecast_files(issues, str(tmp_path))
    with watching_writes(lambda df: plans.append(physical_plan(df))):
        jobs.refresh_forecasts(str(tmp_path))
    assert len(plans) == 3 and not any(") Exchange" in plan for plan in plans)
    assert_same_rows(
        jobs.forecast_gold.read()["height", "forecast_value"],
        issues["point_id", "forecast_value"],
    )


@pytest.mark.usefixtures("ten_rows_per_task")
def test_quality_check_partitions_scale_with_slot_count(issues):
    report_df = compute_file_quality(issues)
    assert get_point_shuffle_partition_counts(report_df) == [12]
    assert (
        collect_rows(report_df["row_count", "slot_count", "surplus_rows"])
        == [(30, 30, 0)] * 4
    )


@pytest.mark.usefixtures("ten_rows_per_task")
def test_upsert_uses_one_shuffle_sized_for_existing_and_new_rows(
    spark, namespace, issues
):
    table = current_table(spark, f"{namespace}.current")
    partition_counts = []
    upsert_current_forecasts(table, issues.filter("forecast_value = 26"))
    with watching_writes(
        lambda df: partition_counts.extend(get_point_shuffle_partition_counts(df))
    ):
        upsert_current_forecasts(table, issues.filter("forecast_value != 26"))
    assert partition_counts == [12]
    assert_same_rows(
        spark.table(table.name)["point_id", "forecast_value"],
        [(point, 27.0) for point in range(30)],
    )


def test_session_can_be_derived_after_builder_changes_checkpoint_dir(spark, tmp_path):
    original_checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    spark.builder.config("spark.checkpoint.dir", str(tmp_path)).getOrCreate()
    try:
        assert (
            session.get_shuffle_partitions(session.with_shuffle_partitions(spark, 3))
            == 3
        )
    finally:
        spark.builder.config(
            "spark.checkpoint.dir", original_checkpoint_dir
        ).getOrCreate()
