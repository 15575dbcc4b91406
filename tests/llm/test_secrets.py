"""Tests for secret detection and redaction. All credentials in this file are fake."""

import random

from pyspark.sql import functions as F

from lakesmelt.llm.queries import secret_findings
from lakesmelt.llm.secrets import find_secrets, redact
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_table_rows,
    with_edge_case_rows,
)
from tests.llm.plain import SECRET_PATTERNS, find_secret_spans, sha256

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HEX_KEY = "0123456789abcdef" * 2
OPAQUE_KEY = "MadeUp_Key9" * 3


def make_documents_with_source(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "doc_id int, text string, source string"
    )


def test_secret_findings_match_reference(spark, medium_dir):
    expected = []
    for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text"):
        spans = find_secret_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    result = secret_findings(spark, medium_dir)
    assert_same_rows(result.select(result.columns[:5]), expected)


def test_finds_spans_in_edge_case_secret_dense_and_long_texts(spark, as_on_a_cluster):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
        "😀",
        "abc",
        "AKIA",
    ]
    fragments += [ACCESS_KEY, ACCESS_KEY[:-1], HEX_KEY[:23], HEX_KEY]
    rng = random.Random(0)
    texts = [
        f"token={HEX_KEY}",
        "token=token: abcdefg",
        f"{generate_text(1, 300_000)} {ACCESS_KEY}",
        f"é {HEX_KEY}" * 20_000,
    ]
    rows = with_edge_case_rows(
        texts
        + ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
        + ["f" * 1_000_000]
    )
    conflicting_columns = (
        "secrets",
        "source",
        "key",
        "owner",
        "finding",
        "_key",
        "_finding",
    )
    result = find_secrets(make_documents_df(spark, rows, *conflicting_columns))
    actual = [
        (
            doc_id,
            [
                (span["kind"], span["start"], span["end"])
                for span in secrets
                if span["kind"] in SECRET_PATTERNS
            ],
        )
        for doc_id, secrets in collect_rows(result.select("doc_id", "secrets"))
    ]
    assert_same_rows(
        actual, [(doc_id, find_secret_spans(text)) for doc_id, text in rows]
    )
    assert result.columns == ["doc_id", "text", *conflicting_columns]


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    many_owners = [
        (f"{ACCESS_KEY} {OPAQUE_KEY}", f"owner{i % 12}/repo{i % 24}")
        for i in range(600)
    ]
    single_owner = [(f"{HEX_KEY} X{OPAQUE_KEY}", f"solo/repo{i}") for i in range(30)]
    null_source = [("Bearer made.up.1234567890 at db://me:madeup99@host", None)]
    findings = find_secrets(
        make_documents_with_source(spark, many_owners + single_owner + null_source)
    ).select(F.inline("secrets"))
    assert_same_rows(
        findings.groupBy("kind", "repositories", "owners", "live").count(),
        [
            ("access", 24, 12, False, 600),
            ("hex", 30, 1, True, 30),
            ("opaque", 30, 1, True, 30),
            ("bearer", 1, 1, True, 1),
            ("url_password", 1, 1, True, 1),
        ],
    )


def test_placeholder_is_not_live_even_with_single_owner(spark):
    live_by_value = {
        "YOUR_KEY_HERE": False,
        "changeme": False,
        "000000": False,
        "sk-xxxxxxxx": False,
        "madeup99": True,
    }
    result = find_secrets(
        make_documents_with_source(
            spark, [(f"token={value}", "solo") for value in live_by_value]
        )
    )
    expected = [
        (f"token={value}", [is_live]) for value, is_live in live_by_value.items()
    ]
    assert_same_rows(result.select("text", "secrets.live"), expected)


def test_redaction_replaces_only_secret_values(spark):
    cases = [
        (None, None),
        ("clean", "clean"),
        (ACCESS_KEY, "<SECRET>"),
        (
            f'﻿😀 token = "x{HEX_KEY}y"\n{ACCESS_KEY}﻿é',
            '﻿😀 token = "<SECRET>"\n<SECRET>﻿é',
        ),
        (f"é {HEX_KEY}" * 20_000, "é <SECRET>" * 20_000),
    ]
    result = find_secrets(
        make_documents_with_source(spark, [(text, "one") for text, _ in cases])
    )
    assert_same_rows(
        result.select("text", redact(F.col("text"), F.col("secrets"))), cases
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_with_source(spark, [])).collect() == []
