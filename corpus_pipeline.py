"""Corpus pipeline: language filtering, near-deduplication, decontamination, secret redaction and tokenisation.

Each stage reads the full output of the previous one and is materialised before the next starts. All stages except
the last preserve the input columns. Extra columns pass through regardless of their names, texts are never
truncated, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.functions.columns import named
from lakesmelt.llm.byte_bpe import encode_texts, read_ranks
from lakesmelt.llm.decontamination import find_contamination
from lakesmelt.llm.language import UNDETERMINED, fit_language_model, identify_languages
from lakesmelt.llm.queries import BYTE_VOCABULARY, read_table, vocabulary_path
from lakesmelt.llm.secrets import find_secrets, redact
from lakesmelt.llm.simhash import drop_near_duplicates
from lakesmelt.storage import delete_materialised
from lakesmelt.workspace import materialise

MIN_LANGUAGE_SHARE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or in which no language accounts for at least 40% of the words.

    The model is trained on the input's ``lang`` column, which needs at least one non-null value. Null and empty
    texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    predictions = identify_languages(_with_original_row(docs), fit_language_model(docs))
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SHARE
    )
    return predictions.filter(is_known_language).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate cluster.

    Exactly one row is kept even if that id is duplicated, and null ids sort last. All texts without words,
    including nulls, form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Matching uses only the text, so duplicate rows are all kept or all dropped.
    """
    scanned = find_contamination(
        _with_original_row(docs), read_table(spark, sf_dir, "benchmark"), window=10
    )
    return scanned.filter(F.size("hit_words") == 0).select("row.*")


def redact_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that have only a few owners and update ``n_chars``. Examples and placeholders are kept.

    No rows are dropped, and rows without a live credential are unchanged. A null ``source`` counts as one owner.
    """
    scanned = find_secrets(_with_original_row(docs, "source"))
    scanned = scanned.withColumn(
        "live", F.filter("secrets", lambda secret: secret["live"])
    )
    scanned = scanned.withColumn("text", redact(F.col("text"), F.col("live")))
    n_chars = F.when(F.size("live") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return scanned.withColumn("row", row).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's byte-level BPE ``token_ids`` and token count, ``n_tokens``.

    Null and empty texts yield no tokens. No rows are dropped, and existing columns with these names are overwritten.
    """
    encoded = encode_texts(docs, read_ranks(spark, vocabulary_path(BYTE_VOCABULARY)))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_live_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final stage's output remains materialised."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialise(stage(spark, docs, sf_dir), name)
        if stage_index:
            delete_materialised(previous_docs)
    return docs


def _with_original_row(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's input columns, plus a ``row`` struct that protects the originals from being overwritten."""
    return docs.select(
        "doc_id",
        "text",
        *extra_columns,
        F.struct(*map(named, docs.columns)).alias("row")
    )
