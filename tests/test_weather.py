"""Tests for the weather jobs and for approximate queries, which are checked against error bounds."""

import json
import math
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from lakesmelt.plans.weather.forecasts import FEED_SCHEMA
from lakesmelt.plans.weather.jobs import MissingLayerError, RawZone, WeatherJobs
from lakesmelt.plans.weather.loads import (
    ingest_days,
    issue_day_table,
    backfill_days,
    write_on_time_rows,
    with_issue_day,
)
from lakesmelt.plans.weather.models import correct_drift, build_drift_examples
from lakesmelt.plans.weather.points import POINT_TYPES
from lakesmelt.plans.weather.reports import aggregate_daily_wind
from lakesmelt.plans.weather.sketches import sample_points
from lakesmelt.queries import sql_parts as sql
from lakesmelt.queries import (
    weather_checks,
    weather_loads,
    weather_maps,
    weather_reports,
)
from lakesmelt.queries.inputs import read_dataset
from lakesmelt.sources.csv_dialect import CsvDialect
from lakesmelt.sources.forecast_files import land_forecast_files
from lakesmelt.sources.forecast_names import FeedNamingScheme, with_issue
from lakesmelt.tables.schemas import SchemaMismatchError
from tests.awkward_data import make_forecast_file_name
from tests.comparison import (
    assert_same_rows,
    connect_duckdb,
    physical_plan,
    collect_rows,
)
from tests.raw_zone import (
    FEED,
    FIRST_DAY,
    SECOND_DAY,
    write_forecast_file,
    write_raw_zone,
)
from tests.sessions import watching_writes


@pytest.fixture
def raw(tmp_path):
    return RawZone(write_raw_zone(tmp_path / "raw zone"))


def test_refresh_reads_only_selected_files_and_requires_points_for_gold(
    spark, raw, namespace
):
    jobs = WeatherJobs(spark, namespace)
    with pytest.raises(MissingLayerError, match="points_silver"):
        jobs.refresh_forecasts(raw.folder, [FIRST_DAY], ["rain_h"])
    assert not jobs.forecast_gold.exists()
    issued_at = datetime(2026, 3, 28, 6)
    assert collect_rows(jobs.forecast_silver.read()) == [
        ("rain_h", issued_at, 1, 1, 0.5, datetime(2026, 3, 29, 2), FIRST_DAY)
    ]


def test_refresh_points_rejects_schema_mismatch_and_preserves_rows(
    spark, raw, namespace, tmp_path
):
    jobs = WeatherJobs(spark, namespace)
    header = ";".join(POINT_TYPES)
    jobs.refresh_points(raw.points)
    rows_before = [
        collect_rows(table.read()) for table in (jobs.points_bronze, jobs.points_silver)
    ]
    invalid_loads = {
        "district": [f"{header}\n2;1\n", f"{header};district\n3;1\n"],
        "point_id has no value": [f"{header}\nP-1;1;Bern;3000;540;2'600'000;1200000\n"],
        "in none of the files": [header.replace(";", ",")],
    }
    for load_index, (error_pattern, bodies) in enumerate(invalid_loads.items()):
        (tmp_path / str(load_index)).mkdir()
        for file_index, body in enumerate(bodies):
            (tmp_path / str(load_index) / f"{file_index}.csv").write_text(body)
        with pytest.raises(SchemaMismatchError, match=error_pattern):
            jobs.refresh_points(str(tmp_path / str(load_index)))
    assert [
        collect_rows(table.read()) for table in (jobs.points_bronze, jobs.points_silver)
    ] == rows_before


def test_refresh_loads_long_names_new_columns_and_infinities_and_reports_bad_files(
    spark, raw, namespace
):
    raw_dir = Path(raw.folder)
    jobs = WeatherJobs(spark, namespace)
    long_name = "p" * 100
    write_forecast_file(
        raw_dir,
        FIRST_DAY,
        "wind_h",
        "1;1;202603290200;-inf;good",
        more_columns=";quality",
    )
    write_forecast_file(raw_dir, FIRST_DAY, "gust_h", '1;1;"202603290200;5')
    issued_at = datetime(2026, 3, 28, 10)
    feed = spark.createDataFrame(
        [(1, 1, "", 2.0, make_forecast_file_name(issued_at, long_name), issued_at)],
        FEED_SCHEMA,
    )
    land_forecast_files(feed, raw.folder)
    jobs.refresh_points(raw.points)
    report = jobs.refresh_forecasts(raw.folder)
    assert report.skipped_files == ["20260328/valley.model-2.202603280600.rain_h.csv.1"]
    assert (report.bronze.unreadable_files, report.gold.row_count) == (1, 6)
    assert collect_rows(
        jobs.forecast_bronze.read()["forecast_value", "quality"].dropna()
    ) == [(-math.inf, "good")]
    assert (long_name, "Zürich") in collect_rows(
        jobs.forecast_gold.read()["parameter", "point_name"]
    )


def test_landing_raises_when_file_name_is_too_long(spark, tmp_path):
    issued_at = datetime(2026, 3, 28, 10)
    feed = spark.createDataFrame(
        [(1, 1, "", 2.0, make_forecast_file_name(issued_at, "p" * 300), issued_at)],
        FEED_SCHEMA,
    )
    with pytest.raises(Exception, match="p" * 300):
        land_forecast_files(feed, str(tmp_path))


def test_any_file_prefix_is_accepted_unless_naming_scheme_is_declared(spark):
    names = [
        make_forecast_file_name(datetime(2026, 3, 28, 10), "temp_h"),
        "20260328/valley.model-2.202603280600.rain_h.csv",
    ]
    feed = spark.createDataFrame(
        [(name,) for name in [*names, f"{names[1]}\n"]], "source_file string"
    )
    assert collect_rows(with_issue(feed).select("parameter")) == [
        ("temp_h",),
        ("rain_h",),
        (None,),
    ]
    assert collect_rows(with_issue(FEED.declare(feed)).select("parameter")) == [
        (None,),
        ("rain_h",),
        (None,),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_csv_to_gold_does_not_shuffle_forecasts(spark, small_dir):
    plans = []
    with watching_writes(lambda df: plans.append(physical_plan(df))):
        weather_loads.forecast_csv_to_gold(spark, small_dir)
    forecast_plans = [plan for plan in plans if "forecast_value" in plan]
    assert len(forecast_plans) > 3 and not any(
        ") Exchange" in plan for plan in forecast_plans
    )
    assert sum("Join" in plan for plan in forecast_plans) == 1


def test_reingesting_day_overwrites_only_its_partition(spark, raw, namespace):
    table = issue_day_table(spark, f"{namespace}.long")
    parameters_df = spark.createDataFrame([("temp_h",), ("rain_h",)], "any_name string")
    missing_files_df = ingest_days(
        table, raw.folder, parameters_df, [FIRST_DAY, SECOND_DAY], FEED
    )
    assert collect_rows(missing_files_df.select("source_file")) == [
        ("20260329/valley.model-2.202603290600.rain_h.csv",)
    ]
    ingest_days(table, raw.folder, parameters_df, [FIRST_DAY], FEED)
    ingest_days(
        table, raw.folder, parameters_df, [FIRST_DAY], FeedNamingScheme("other", "0600")
    )
    ingest_days(table, raw.folder, parameters_df, [FIRST_DAY], FEED, CsvDialect(","))
    with pytest.raises(FileNotFoundError):
        ingest_days(table, f"{raw.folder}-missing", parameters_df, [FIRST_DAY], FEED)
    assert_same_rows(
        table.read().groupBy("issue_day").count(), [(FIRST_DAY, 3), (SECOND_DAY, 1)]
    )
    ingest_days(
        table, raw.folder, parameters_df.limit(0), [SECOND_DAY], FEED, allow_empty=True
    )
    assert table.read().count() == 3


def test_backfill_is_idempotent_and_preserves_files_in_other_partitions(
    spark, small_dir, namespace
):
    feed = read_dataset(spark, small_dir, "raw_forecasts")
    table = issue_day_table(spark, f"{namespace}.issued")
    write_on_time_rows(table, feed)
    unaffected_files = {
        path
        for path in table.read().inputFiles()
        if f"issue_day={FIRST_DAY}" not in path
    }
    for _ in range(2):
        backfill_days(table, feed, [FIRST_DAY])
    is_backfill_day = F.col("issue_day") == FIRST_DAY
    assert_same_rows(
        table.read().filter(is_backfill_day),
        with_issue_day(feed).filter(is_backfill_day),
    )
    assert unaffected_files < set(table.read().inputFiles())


def test_each_landed_part_file_has_its_parameter_in_header(spark, tmp_path):
    issued_at = datetime(2026, 3, 28, 10)
    names = [
        make_forecast_file_name(issued_at, "temp_h"),
        make_forecast_file_name(issued_at, "rain_h"),
        "../escape.csv",
    ]
    feed = spark.createDataFrame(
        [(1, 1, "é", 0.5, name, issued_at) for name in names * 20], FEED_SCHEMA
    )
    land_forecast_files(feed, str(tmp_path / "raw"))
    assert [path.name for path in tmp_path.iterdir()] == ["raw"]
    for name, value_column in {
        names[0]: "temp_h",
        names[1]: "rain_h",
        "unnamed/rows.csv": "forecast_value",
    }.items():
        parts = [
            path.read_text("latin-1").splitlines()
            for path in (tmp_path / "raw" / name).rglob("*.csv")
        ]
        assert len(parts) > 1
        assert {lines[0] for lines in parts} == {
            f"point_id;point_type_id;Date;{value_column}"
        }
        assert [line for lines in parts for line in lines[1:]] == ["1;1;é;0.5"] * 20


@pytest.mark.parametrize(
    ("directions", "prevailing"),
    [((350.0, 10.0), "N"), ((250.0, 360.0), "NW"), ((0.0, 180.0), None)],
)
def test_prevailing_wind_direction_uses_circular_mean(spark, directions, prevailing):
    issued_at = datetime(2026, 3, 28, 10)
    rows = [
        (
            1,
            1,
            f"202603290{hour}00",
            value,
            make_forecast_file_name(issued_at, parameter),
            issued_at,
        )
        for hour, direction in enumerate([*directions, None])
        for parameter, value in (("wind_h", 8.0), ("wdir_h", direction))
    ]
    daily_wind_df = aggregate_daily_wind(spark.createDataFrame(rows, FEED_SCHEMA))
    assert collect_rows(
        daily_wind_df["wind_hours", "mean_speed", "prevailing_direction"]
    ) == [(2, 8.0, prevailing)]


def test_geojson_features_contain_time_series_per_point(spark, data_dir):
    expected = connect_duckdb(data_dir).sql(
        f"""WITH {sql.CURRENT_VALUES}, {sql.POINTS}, positions AS (
                SELECT point_id, point_type_id, min([lon, lat]) AS position
                FROM points WHERE isfinite(lon) AND isfinite(lat) GROUP BY ALL)
            SELECT point_id, point_type_id, position,
                   list({{date: strftime(date, '%Y-%m-%dT%H:%M'), value: forecast_value}} ORDER BY date)
            FROM current_values JOIN positions USING (point_id, point_type_id)
            WHERE parameter = 'tmax_d' GROUP BY ALL ORDER BY ALL"""
    )
    actual = sorted(weather_maps.forecast_geojson_export(spark, data_dir).collect())
    for row, (point_id, point_type_id, coordinates, series) in zip(
        actual, expected.fetchall(), strict=True
    ):
        assert row[:5] == (point_id, point_type_id, *coordinates, len(series))
        assert json.loads(row.feature) == {
            "type": "Feature",
            "geometry": {"type": "Point", "coordinates": coordinates},
            "properties": {
                "point_id": point_id,
                "point_type_id": point_type_id,
                "series": series,
            },
        }


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def larger_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error(spark, larger_dir):
    query = "SELECT source_file, list(forecast_value) FROM raw_forecasts WHERE isfinite(forecast_value) GROUP BY 1"
    values_by_file = {
        name: np.array(values)
        for name, values in connect_duckdb(larger_dir).sql(query).fetchall()
    }
    rows = weather_checks.forecast_quantiles_approx(spark, larger_dir).collect()
    assert sorted(row.source_file for row in rows) == sorted(values_by_file)
    for row in rows:
        file_values = values_by_file[row.source_file]
        assert (row.value_count, row.min_value, row.max_value) == (
            file_values.size,
            file_values.min(),
            file_values.max(),
        )
        for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            assert estimate in file_values
            assert (file_values <= estimate).sum() >= (
                quantile - 0.002
            ) * file_values.size - 1
            assert (file_values < estimate).sum() <= (
                quantile + 0.002
            ) * file_values.size + 1


def test_approx_coverage_is_within_five_percent(spark, larger_dir):
    expected = (
        connect_duckdb(larger_dir)
        .sql(
            f"""WITH {sql.FEED}
            SELECT parameter, issued_at::DATE AS day, count(*), count(DISTINCT (point_id, point_type_id))
            FROM feed WHERE is_sound AND parameter IS NOT NULL GROUP BY parameter, ROLLUP (day)"""
        )
        .fetchall()
    )
    rows = collect_rows(weather_checks.forecast_coverage_approx(spark, larger_dir))
    assert_same_rows([row[:3] for row in rows], [row[:3] for row in expected])
    estimates = {row[:2]: row[3] for row in rows}
    assert all(
        abs(estimates[row[:2]] - row[3]) <= max(0.05 * row[3], 2) for row in expected
    )


def test_heavy_hitters_are_detected_within_error_bounds(spark, larger_dir):
    counts = Counter(
        collect_rows(
            read_dataset(spark, larger_dir, "raw_forecasts")[
                "point_id", "point_type_id"
            ].dropna()
        )
    )
    total = counts.total()
    rows = weather_checks.forecast_heavy_points_approx(spark, larger_dir).collect()
    assert {row[:2] for row in rows} >= {
        point for point, count in counts.items() if count >= 0.02 * total
    }
    for row in rows:
        assert row.total_rows == total
        assert counts[row[:2]] >= 0.01 * total
        assert abs(row.row_estimate - counts[row[:2]]) <= math.ceil(0.005 * total)


def test_point_sampling_keeps_complete_series_and_is_independent_of_other_rows(
    spark, medium_dir
):
    feed = read_dataset(spark, medium_dir, "raw_forecasts")
    sample = collect_rows(weather_checks.forecast_point_sample(spark, medium_dir))
    sampled_keys = {row[:2] for row in sample}
    assert_same_rows(
        sample, [row for row in collect_rows(feed) if row[:2] in sampled_keys]
    )

    large_df = spark.range(30_000).selectExpr(
        "id div 3 AS point_id", "id % 3 + 1 AS point_type_id"
    )
    large_sample = set(collect_rows(sample_points(large_df)))
    assert {point for point in sampled_keys if point[0] < 10_000} <= large_sample
    assert all(
        abs(count - 1000) <= 151
        for count in Counter(type_id for _, type_id in large_sample).values()
    )
    assert large_sample != set(collect_rows(sample_points(large_df, seed=1)))


def test_bias_correction_is_comparable_to_linear_lead_time_baseline(spark, larger_dir):
    examples = (
        connect_duckdb(larger_dir)
        .sql(
            f"""WITH {sql.ISSUED_VALUES}
            SELECT point_id, point_type_id, date, issued_at, date::DATE - issued_at::DATE AS lead, forecast_value,
                   arg_max(forecast_value, issued_at) FILTER (lead = 0)
                       OVER (PARTITION BY point_id, point_type_id, date) AS label
            FROM issued_values WHERE parameter = 'tmax_d' QUALIFY lead > 0 AND label IS NOT NULL"""
        )
        .fetchall()
    )
    is_holdout = {row: row[2].date() >= date(2026, 3, 30) for row in examples}
    rows = collect_rows(weather_reports.forecast_bias_correction(spark, larger_dir))
    assert_same_rows(
        [row[:-1] for row in rows], [row for row in examples if is_holdout[row]]
    )
    assert all(math.isfinite(row[-1]) for row in rows)
    if len(rows) >= 500:
        lead_days, uncorrected, label = np.array(
            [row[4:] for row in examples if not is_holdout[row]]
        ).T
        baseline = np.polynomial.Polynomial.fit(lead_days, label - uncorrected, 1)
        lead_days, uncorrected, label, corrected = np.array([row[4:] for row in rows]).T
        assert np.linalg.norm(corrected - label) <= 1.05 * np.linalg.norm(
            uncorrected + baseline(lead_days) - label
        )


def test_bias_correction_handles_extreme_elevations_and_overwrites_saved_model(
    spark, small_dir, tmp_path
):
    feed, points = (
        read_dataset(spark, small_dir, name) for name in ("raw_forecasts", "raw_points")
    )
    outliers_df = points.withColumn(
        "point_height_masl",
        F.lit([-1e308, 9500.0, 1e308])[F.pmod("point_id", F.lit(3))],
    )
    assert {-1e308, 9500.0, 1e308} <= {
        height
        for (height,) in collect_rows(
            build_drift_examples(feed, outliers_df).select("height")
        )
    }
    for _ in range(2):
        corrected_df = correct_drift(
            feed, outliers_df, date(2026, 3, 30), str(tmp_path)
        )
    assert all(
        abs(row.corrected_value - row.raw_value) < 10 for row in corrected_df.collect()
    )


def test_climate_clusters_converge_and_are_no_worse_than_equal_size_bins(
    spark, larger_dir
):
    means = connect_duckdb(larger_dir).sql(f"""WITH {sql.CURRENT_VALUES}
            SELECT * FROM (PIVOT current_values ON parameter IN ('tmin_d', 'tmax_d', 'rain_d')
                           USING avg(forecast_value) GROUP BY point_id, point_type_id)
            WHERE COLUMNS(*) IS NOT NULL""").fetchall()
    rows = sorted(
        collect_rows(weather_reports.point_climate_clusters(spark, larger_dir)),
        key=lambda row: (row[3], row[:2]),
    )
    assert_same_rows([row[:-1] for row in rows], means)
    if not rows:
        return
    features = np.array([row[2:5] for row in rows])
    features /= features.std(axis=0)
    labels = np.array([row[5] for row in rows])
    assert set(labels) == set(range(5))
    clusters = [features[labels == label] for label in range(5)]
    distances = np.stack(
        [
            np.linalg.norm(features - cluster.mean(axis=0), axis=1)
            for cluster in clusters
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.95

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert compute_inertia(clusters) <= compute_inertia(np.array_split(features, 5))
