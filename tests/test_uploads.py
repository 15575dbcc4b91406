"""Test the upload queries against a pure-Python reference parser."""

from collections import Counter
from datetime import datetime
from random import Random

import pytest
from lakesmelt.plans.weather.parameter_tables import refresh_parameter_tables
from lakesmelt.queries import uploads as queries
from lakesmelt.queries.inputs import read_dataset
from lakesmelt.sources.csv_dialect import CsvDialect
from lakesmelt.sources.csv_files import open_files
from lakesmelt.sources.csv_uploads import (
    explode_records,
    parse_uploads,
    read_uploads,
    filter_readable,
)
from lakesmelt.tables.table import Table
from tests import plain_csv as plain
from tests.comparison import assert_same_rows, physical_plan, collect_rows
from tests.sessions import watching_writes


@pytest.fixture
def uploads(data_dir):
    return plain.read_uploads(data_dir)


@pytest.fixture
def readable_uploads(uploads):
    return [upload for upload in uploads if not upload.problem]


def iter_consecutive_pairs(uploads, group_attr):
    previous_by_key = {}
    for upload in uploads:
        key = getattr(upload, group_attr)
        if key in previous_by_key:
            yield previous_by_key[key], upload
        previous_by_key[key] = upload


def test_csv_parser_matches_reference_on_random_input(spark):
    rng = Random(1)
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "\r", "a", "b", " ", "\\"]
    bodies = [
        ("h,i\n" + "".join(rng.choices(tokens, k=rng.randrange(10)))).encode()
        for _ in range(3000)
    ]
    bodies.append(b'h\n"' + b'x""' * 100_000 + b'"\n' + b"y\n" * 3)
    columns = (
        "upload_id",
        "object_key",
        "dataset",
        "modified_at",
        "csv_sep",
        "csv_encoding",
        "body",
    )
    rows = [
        (upload_id, "k", "d", datetime(2026, 2, 1), ",", "utf-8", body)
        for upload_id, body in enumerate(bodies)
    ]
    expected = [plain.open_upload(dict(zip(columns, row, strict=True))) for row in rows]

    parsed_df = parse_uploads(spark.createDataFrame(rows, columns))
    assert_same_rows(
        parsed_df.select("upload_id", "problem"),
        [(file.upload_id, file.problem) for file in expected],
    )
    assert_same_rows(
        explode_records(filter_readable(parsed_df)).select("upload_id", "fields"),
        [(file.upload_id, record) for file in expected for record in file.records],
    )


def test_file_validation(spark, data_dir, uploads):
    def validate_upload(upload):
        if upload.problem:
            return upload.problem, None, None, None, None
        short_count = sum(len(record) < len(upload.header) for record in upload.records)
        long_count = sum(len(record) > len(upload.header) for record in upload.records)
        status = (
            "header_only"
            if not upload.records
            else "ragged" if short_count or long_count else "ok"
        )
        return status, len(upload.header), len(upload.records), short_count, long_count

    expected = [
        (upload.upload_id, upload.object_key, *validate_upload(upload))
        for upload in uploads
    ]
    assert_same_rows(queries.csv_file_validation(spark, data_dir), expected)


def test_schema_inference(spark, data_dir, readable_uploads):
    parsers = {"bigint": plain.integer, "double": plain.number, "date": plain.iso_date}
    expected = []
    for upload in readable_uploads:
        records = upload.loaded()
        for position, name in enumerate(upload.header, start=1):
            values = [record[name] for record in records if name in record]
            candidate_types = (
                dtype
                for dtype, parse in parsers.items()
                if values and None not in map(parse, values)
            )
            dtype = next(candidate_types, "string")
            stored_type = "string" if name in ("Date", "postal_code") else dtype
            expected.append(
                (
                    upload.upload_id,
                    position,
                    name,
                    dtype,
                    stored_type,
                    len(records) - len(values),
                    len(values),
                )
            )
    assert_same_rows(queries.csv_schema_inference(spark, data_dir), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_schema_drift(spark, data_dir, readable_uploads):
    expected = []
    for old, new in iter_consecutive_pairs(readable_uploads, "dataset"):
        added = sorted({*new.header} - {*old.header})
        removed = sorted({*old.header} - {*new.header})
        if old.header != new.header:
            schema_diff = ",".join(added), ",".join(removed), bool(added)
            expected.append((new.upload_id, new.dataset, old.upload_id, *schema_diff))
    assert_same_rows(queries.csv_schema_drift(spark, data_dir), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_reupload_diff(spark, data_dir, readable_uploads):
    expected = []
    for old, new in iter_consecutive_pairs(readable_uploads, "object_key"):
        before = Counter(map(tuple, old.records))
        after = Counter(map(tuple, new.records))
        counts = (
            (before & after).total(),
            (after - before).total(),
            (before - after).total(),
        )
        expected.append(
            (
                new.upload_id,
                new.object_key,
                old.upload_id,
                old.header != new.header,
                *counts,
            )
        )
    assert_same_rows(queries.csv_reupload_diff(spark, data_dir), expected)


def test_positional_read(spark, data_dir, uploads):
    parsers = (plain.integer, plain.integer, plain.compact_time, plain.number)
    expected = []
    for upload in plain.get_latest_uploads(uploads):
        columns = [*upload.header, None, None, None, None][:4]
        for record in upload.loaded() if upload.dataset == "forecasts" else []:
            values = [
                parse(record.get(name))
                for parse, name in zip(parsers, columns, strict=True)
            ]
            expected.append((upload.object_key, columns[3], *values))
    assert_same_rows(queries.csv_forecast_positional_read(spark, data_dir), expected)


def test_changed_file_sync(spark, data_dir, readable_uploads):
    columns = ("id", "name", "email", "age", "country", "revenue", "signup_date")
    latest_uploads = plain.get_latest_uploads(
        [upload for upload in readable_uploads if upload.dataset == "customers"]
    )
    expected = [
        (upload.object_key, upload.upload_id, *map(record.get, columns))
        for upload in latest_uploads
        for record in upload.loaded()
    ]
    assert_same_rows(queries.csv_changed_file_sync(spark, data_dir), expected)


def test_bronze_import(spark, data_dir, uploads):
    expected = [
        (
            plain.integer(record.get("point_id")),
            plain.integer(record.get("point_type_id")),
            record.get("point_name"),
            record.get("postal_code"),
            plain.number(record.get("point_height_masl")),
            record.get("district"),
            f"s3://raw-data/{upload.object_key}",
        )
        for upload in plain.get_latest_uploads(uploads)
        if upload.dataset == "points"
        for record in upload.loaded()
    ]
    result_df = queries.bronze_import(spark, data_dir)
    assert_same_rows(result_df.drop("_ingested_at"), expected)
    assert result_df.select("_ingested_at").dropna().distinct().count() == bool(
        expected
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_upload_bodies_are_read_and_parsed_once_without_shuffle(spark, small_dir):
    plans = []
    with watching_writes(lambda df: plans.append(physical_plan(df))):
        queries.bronze_import(spark, small_dir)
    (parse_plan,) = [
        plan for plan in plans if "body#" in plan or "regexp_extract_all" in plan
    ]
    assert ") Exchange" not in parse_plan


def test_parameter_tables(spark, data_dir, uploads):
    codes = {
        code
        for code, *_ in collect_rows(
            read_dataset(spark, data_dir, "forecast_parameters")
        )
    }
    header_prefixes = [["point_id", "point_type_id", "Date", code] for code in codes]
    parsers = (plain.integer, plain.integer, plain.compact_time, plain.number)
    expected = []
    for upload in plain.get_latest_uploads(uploads):
        for record in (
            upload.records
            if upload.dataset == "forecasts" and upload.header[:4] in header_prefixes
            else []
        ):
            fields = dict(zip(upload.header, record, strict=False))
            values = [
                parse(fields.get(name))
                for parse, name in zip(parsers, upload.header, strict=False)
            ]
            if len(record) <= len(upload.header):
                expected.append(
                    (upload.header[3], *values, fields.get("quality") or None)
                )
    assert_same_rows(queries.forecast_parameter_tables(spark, data_dir), expected)


def test_parameter_tables_evolve_schema_and_report_skipped_files(
    spark, tmp_path, namespace
):
    parameters_df = spark.createDataFrame([("temp_h",)], "code string")
    dialect = CsvDialect(missing_words=())
    (tmp_path / "any name").write_text(
        "point_id,point_type_id,Date,temp_h\n1,1,202603290200,2\n"
    )
    refresh_parameter_tables(
        open_files(spark, str(tmp_path), dialect), parameters_df, namespace
    )
    (tmp_path / "wider").write_text(
        "point_id,point_type_id,Date,temp_h,quality,members\n2,1,soon,NA,NA,21\n"
    )
    (tmp_path / "unknown").write_text(
        "point_id,point_type_id,Date,fog_h\n1,1,202603290200,2\n"
    )
    result = refresh_parameter_tables(
        open_files(spark, str(tmp_path), dialect), parameters_df, namespace
    )
    silver_df = spark.table(result.silver["temp_h"].name)
    assert silver_df.columns == [
        "point_id",
        "point_type_id",
        "temp_h",
        "quality",
        "members",
        "date",
    ]
    assert_same_rows(
        silver_df,
        [
            (1, 1, 2.0, None, None, datetime(2026, 3, 29, 2)),
            (2, 1, None, "NA", 21, None),
        ],
    )
    assert collect_rows(result.left_out) == [
        (f"file:{tmp_path}/unknown", "other_header", 0)
    ]
