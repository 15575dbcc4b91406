"""Tests for consistent CSV record parsing across file sizes, directory reads and uploads. All files are synthetic."""

import gzip
from contextlib import nullcontext
from random import Random

import pytest
from pyspark.sql import functions as F
from lakesmelt.sources.csv_dialect import CsvDialect
from lakesmelt.sources.csv_files import open_files, read_csv
from lakesmelt.sources.csv_uploads import read_uploads
from lakesmelt.tables.table import Table
from tests import plain_csv as plain
from tests.comparison import assert_same_rows, physical_plan, collect_rows
from tests.sessions import with_settings

TINY_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "9",
    "spark.sql.files.maxPartitionNum": "8",
}
LINE_ENDINGS = [
    b"a,b\r\n1,x\n2,z\n",
    b"a,b\n1,x\r\n2,z\r\n",
    b"a,b\n1,x\ry\n2,z\n",
    b"a,b\n1,x\n  \n2,z\n",
]
EDGE_CASE_FILES = [
    b"",
    b"\r\n\n",
    b"a,a\n1,2\n",
    b"a,b\n\xff,1\n",
    b"a,b\n1,x\r",
    b"\xef\xbb\xbfa,b\r\n1,x\r",
    b"\n" * 30 + b"a,b\na,b\n",
    b'"a\n\n\n\n\n\n\n\n\n\n\nz",b\n1,2\n',
    b'a,b\n"' + b"\n," * 40 + b'",5" nail\n"\n""\n","\n"\n',
    b'a,b\n"' + b"never closed\n" * 5,
    b"a,b\n\x00,1\n#,2\n\xef\xbb\xbf,3\n",
]


def generate_random_files(count):
    rng = Random(1)
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "\r", "a", "é", " ", "\\"]

    def random_text(token_limit):
        return "".join(rng.choices(tokens, k=rng.randrange(token_limit)))

    def random_field():
        quoted = '"' + random_text(6).replace('"', '""') + '"'
        return rng.choice([quoted, quoted, "", "x", '5" nail', ' "x'])

    fuzzed = [f"a,b\n{random_text(10)}" for _ in range(count)]
    valid = [
        "a,b\n"
        + "\n".join(
            f"{random_field()},{random_field()}" for _ in range(rng.randrange(8))
        )
        for _ in range(count)
    ]
    return [body.encode() for body in fuzzed + valid]


def write_landing_files(directory, bodies):
    for index, body in enumerate(bodies):
        (directory / str(index)).write_bytes(body)
    return str(directory)


def extract_file_number(column):
    return F.substring_index(column, "/", -1).cast("int")


@pytest.mark.parametrize("is_split", [False, True])
def test_arbitrary_input_matches_reference_parser(spark, tmp_path, is_split):
    bodies = LINE_ENDINGS + EDGE_CASE_FILES + generate_random_files(150)
    metadata = {
        "object_key": None,
        "dataset": None,
        "modified_at": None,
        "csv_sep": ",",
        "csv_encoding": "utf-8",
    }
    expected = [
        plain.open_upload({"upload_id": index, "body": body, **metadata})
        for index, body in enumerate(bodies)
    ]
    with with_settings(spark, TINY_SPLIT_CONF) if is_split else nullcontext():
        files = open_files(spark, write_landing_files(tmp_path, bodies))
        rows = collect_rows(
            files.text(files.column_names()).select(
                extract_file_number("_source_file"), "a", "b"
            )
        )
    assert_same_rows(
        rows,
        [
            (upload.upload_id, row.get("a"), row.get("b"))
            for upload in expected
            for row in upload.loaded()
        ],
    )
    assert_same_rows(
        files.listing().select(
            extract_file_number("file"), "problem", F.zeroifnull("overlong_records")
        ),
        [
            (
                upload.upload_id,
                upload.problem,
                len(upload.records) - len(upload.loaded()),
            )
            for upload in expected
        ],
    )
    assert 30 < len(files.plain) < len(bodies) - 30


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("note", ['say "hi", go', "two\nlines"])
def test_large_file_is_split_across_partitions(spark, tmp_path, note):
    records = ['1,a 5" nail', '2,"' + note.replace('"', '""') + '"'] * 60_000
    (tmp_path / "rows.csv").write_text("\n".join(["n,note", *records]))
    df = read_csv(spark, str(tmp_path))
    assert df.select(F.spark_partition_id()).distinct().count() > 1
    assert_same_rows(
        df.groupBy("n", "note").count(), [(1, 'a 5" nail', 60_000), (2, note, 60_000)]
    )
    assert ("Scan csv" in physical_plan(df)) == ("\n" not in note)


@pytest.mark.parametrize("encoding", ["utf-16", "utf-16-be", "latin-1"])
def test_non_utf8_encodings_are_parsed_consistently(spark, tmp_path, encoding):
    directory = write_landing_files(
        tmp_path, ['Höhe,b\r\n"x\né",1\nü,2'.encode(encoding)]
    )
    assert_same_rows(
        read_csv(spark, directory, CsvDialect(encoding=encoding))["Höhe", "b"],
        [("x\né", 1), ("ü", 2)],
    )


def test_reads_compressed_files_and_names_with_glob_characters(spark, tmp_path):
    (tmp_path / "rows [1] 100%.csv").write_text("a,b\n1,x\n")
    (tmp_path / "{more}.csv.gz").write_bytes(gzip.compress(b'a,b\n2,"y\nz"\n'))
    assert_same_rows(read_csv(spark, str(tmp_path)), [(1, "x"), (2, "y\nz")])
