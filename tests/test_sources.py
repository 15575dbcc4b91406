"""Tests for CSV and topic sources. The edge-case strings are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from lakesmelt.plans.events import publish_run_completions, reconcile_runs
from lakesmelt.queries import storage_steps
from lakesmelt.queries.inputs import read_dataset
from lakesmelt.sources.csv_dialect import CsvDialect
from lakesmelt.sources.csv_files import land_csv, read_csv
from tests.comparison import assert_same_rows, collect_rows
from tests.plain_csv import NULL_MARKERS


@pytest.mark.parametrize(
    ("separator", "encoding"), [(",", "utf-8"), (";", "latin-1"), ("\t", "utf-8")]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, separator, encoding):
    rng = Random(1)
    tokens = [*'"",;\\\n\r\t #aé雲😀\ufeff\x85\x00', "\r\n", "NA"]

    def generate_text():
        return "".join(rng.choices(tokens, k=rng.randrange(5))) or None

    def replace_unencodable(value):
        return value and value.encode(encoding, "replace").decode(encoding)

    rows = [(generate_text(), str(i), generate_text()) for i in range(4000)] + [
        (None, None, None),
        ("x" * 50_000, "", ""),
    ]
    dialect = CsvDialect(separator, encoding, missing_words=("",))
    land_csv(
        spark.createDataFrame(rows, "a string, n string, b string"),
        str(tmp_path),
        dialect,
    )
    result_df = read_csv(spark, str(tmp_path), dialect, dict.fromkeys("anb", "string"))
    assert_same_rows(
        result_df,
        [[replace_unencodable(value) or None for value in row] for row in rows],
    )


def test_type_inference_scans_all_rows_and_ignores_null_markers(spark, tmp_path):
    lines = [
        "whole,real,day,word,blank,code",
        *["1,1,2026-03-01,1,,007"] * 500,
        "NA,1.5,N/A,x,NULL,008",
    ]
    (tmp_path / "rows.csv").write_text("\n".join(lines))
    df = read_csv(spark, str(tmp_path), CsvDialect(), {"code": "string"})
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "date",
        "string",
        "string",
        "string",
    ]
    assert collect_rows(df.filter("word = 'x'")) == [
        (None, 1.5, None, "x", None, "008")
    ]


def test_read_csv_matches_columns_by_name_and_rejects_malformed_file(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    assert collect_rows(read_csv(spark, str(tmp_path))) == [(1, 2), (1, 2)]
    (tmp_path / "three.csv").write_text('a,b\n"1,2\n')
    with pytest.raises(ValueError, match="three.csv: malformed"):
        read_csv(spark, str(tmp_path))


def test_postal_codes_keep_leading_zeros_only_with_explicit_type(spark, small_dir):
    points = (
        read_dataset(spark, small_dir, "raw_points")
        .replace(float("nan"), None)
        .replace(list(NULL_MARKERS), None)
    )
    assert_same_rows(storage_steps.csv_scan_typed(spark, small_dir), points)
    numeric_codes_df = points.withColumn(
        "postal_code", F.col("postal_code").cast("bigint")
    )
    assert_same_rows(
        storage_steps.csv_scan_inferred(spark, small_dir), numeric_codes_df
    )


@pytest.mark.parametrize("text", ["é", "é\nè"])
@pytest.mark.parametrize(
    ("encoding", "written_as"), [("utf-8", "utf-8-sig"), ("latin-1", "latin-1")]
)
def test_read_csv_handles_bom_and_latin1_headers(
    spark, tmp_path, text, encoding, written_as
):
    (tmp_path / "rows.csv").write_bytes(
        f'Höhe,a.b\r\n007,"{text}"\r\n'.encode(written_as)
    )
    df = read_csv(
        spark, str(tmp_path), CsvDialect(encoding=encoding), {"Höhe": "string"}
    )
    assert (df.columns, collect_rows(df)) == (["Höhe", "a.b"], [("007", text)])


def test_read_csv_rejects_file_without_header(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("\n")
    with pytest.raises(ValueError, match="no header"):
        read_csv(spark, str(tmp_path))
