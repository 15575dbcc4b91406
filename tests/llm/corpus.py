"""Small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "  padded  text \n with\ttabs \r\n",
    "it's they're we've I'm he'll she'd don't 'S ''s",
    "naïve Größe ÉCOLE İstanbul ΟΔΟΣ é ́x",
    "日本語のテキスト 😀👩‍👩‍👧 \U0010ffff",
    "no break   em   space　 \u0085  a \x1c \x1f ﻿mark",
    "null\x00byte 1234567 3.14 ½ ² ...!!!",
    "<|endoftext|> <|startoftext|>x",
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def with_edge_case_rows(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs to ``texts`` and the edge cases, then add a duplicate row and duplicate, negative and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    null_id_rows = [(None, texts[0]), (None, generate_text(-3, 30)), (None, None)]
    return [
        *rows,
        rows[0],
        (1, generate_text(-1, 30)),
        (-5, generate_text(-2, 30)),
        *null_id_rows,
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Create a documents DataFrame from ``rows``, adding ``extra_columns`` to test column name collisions."""
    documents_df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    return documents_df.withColumns({name: F.lit("extra") for name in extra_columns})


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns), strict=True))
