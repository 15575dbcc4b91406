import pytest

from lakesmelt.llm.decontamination import find_contamination
from lakesmelt.llm.queries import benchmark_overlap
from tests.comparison import assert_same_rows, physical_plan
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_table_rows,
    with_edge_case_rows,
)
from tests.llm.plain import compute_contamination, sha256


def assert_matches_reference(spark, rows, items, containment=1.0, **options):
    documents = make_documents_df(
        spark, rows, "n_words", "hit_words", "item_ids", "found", "_key", "_finding"
    )
    benchmark = spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)
    result = find_contamination(
        documents, benchmark, containment=containment, **options
    )
    expected = compute_contamination(rows, items, containment)
    assert_same_rows(
        result.select("doc_id", "n_words", "hit_words", "item_ids"), expected
    )
    assert result.columns == documents.columns


def test_benchmark_overlap_matches_reference(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(items),
            sha256(",".join(sorted(map(str, items)))),
            bool(hits),
        )
        for doc_id, n_words, hits, items in compute_contamination(
            rows, read_table_rows(medium_dir, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    result = benchmark_overlap(spark, medium_dir)
    assert_same_rows(result, expected)
    assert "Exchange" not in physical_plan(result)


def test_handles_edge_case_documents_and_benchmark_items(spark, as_on_a_cluster):
    item = generate_text(1, 14)
    words = item.split()
    reformatted = "-\n".join(words).upper()
    halves = [" ".join(words[:7]), " ".join(words[7:])]
    texts = [
        item,
        reformatted,
        *halves,
        " ".join(words[:9]),
        f"{generate_text(2, 400_000)} {item}",
        "la " * 3000,
        "x one y",
    ]
    items = [
        (1, item),
        (1, item),
        (10, item),
        (2, "One"),
        (3, "two, words"),
        (4, None),
        (5, "?!"),
        (6, "la " * 12),
    ]
    assert_matches_reference(
        spark,
        with_edge_case_rows(texts),
        [*items, (None, "padded text"), (2, "größe ÉCOLE"), (7, "école")],
    )


@pytest.mark.parametrize(("containment", "part_bytes"), [(1.0, 300), (0.6, 10_000)])
def test_dense_matches_with_split_benchmark_and_partial_containment(
    spark, containment, part_bytes
):
    rows = [(seed, generate_text(seed, seed, vocabulary=2)) for seed in range(50)]
    items = [(seed, generate_text(-seed, seed, vocabulary=2)) for seed in range(4, 20)]
    assert_matches_reference(spark, rows, items, containment, part_bytes=part_bytes)


def test_handles_empty_documents_or_benchmark(spark):
    assert_matches_reference(spark, [(1, "some words")], [])
    assert_matches_reference(spark, [], [(1, "some words")])
