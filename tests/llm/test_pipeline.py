import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakesmelt.llm.queries import read_table
from lakesmelt.workspace import materialise
from tests.comparison import collect_rows
from tests.llm.corpus import read_table_rows
from tests.llm.plain import compute_contamination, find_secret_spans, simhash_components

CONFLICTING_COLUMNS = [
    "row",
    "score",
    "lang_pred",
    "fingerprint",
    "n_words",
    "hit_words",
    "secrets",
    "live",
    "_key",
]


def test_pipeline_removes_only_duplicates_contamination_and_secrets(
    spark, small_dir, merging_encoder
):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    items = read_table_rows(small_dir, "benchmark", "item_id", "text")
    canonical_ids = {canonical_id for *_, canonical_id in simhash_components(rows)}
    contaminated_ids = {
        doc_id for doc_id, _, hits, _ in compute_contamination(rows, items) if hits
    }
    result = collect_rows(
        corpus_pipeline.run(spark, small_dir).select(
            "doc_id", "text", "n_chars", "token_ids"
        )
    )
    assert sorted(doc_id for doc_id, *_ in result) == sorted(
        canonical_ids - contaminated_ids
    )
    for doc_id, text, n_chars, token_ids in result:
        original = dict(rows)[doc_id]
        assert not find_secret_spans(text) and (
            text == original or find_secret_spans(original)
        )
        assert n_chars == len(text) and token_ids == merging_encoder.encode_ordinary(
            text
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, small_dir, name, stage
):
    corpus = read_table(spark, small_dir, "documents")
    # The password is a fake test value.
    secret_row = (-2, "the password=madeup99 is in the and of it", None, None, None)
    long_row = (-3, "that was for the of and " * 100_000, "en", "src0", 0)
    edge_cases = spark.createDataFrame(
        [(None,) * 5, (-1, "", "en", "src0", 0), secret_row, secret_row, long_row],
        corpus.schema,
    ).coalesce(1)
    documents = corpus.unionByName(edge_cases).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )

    result = materialise(stage(spark, documents, small_dir), "test")
    assert result.dtypes[: len(documents.columns)] == documents.dtypes
    assert result.columns[len(documents.columns) :] == (
        ["token_ids", "n_tokens"] if name == "byte_bpe" else []
    )
    assert set(collect_rows(result.select(CONFLICTING_COLUMNS))) == {
        ("extra",) * len(CONFLICTING_COLUMNS)
    }
    retained_ids = [
        doc_id
        for (doc_id,) in collect_rows(result.select("doc_id").orderBy("doc_id"))
        if doc_id is None or doc_id < 0
    ]
    assert retained_ids == {
        "language_id": [-3, -2, -2],
        "simhash_near_dedup": [-3, -2, -1],
    }.get(name, [None, -3, -2, -2, -1])
    assert stage(spark, documents.limit(0), small_dir).collect() == []
