import pytest

from lakesmelt.llm.queries import repeated_passages
from lakesmelt.llm.repeats import longest_repeats, remove_repeats
from tests.comparison import assert_same_rows, physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tests.llm.plain import remove_repeated_spans, sha256, words_of
from tests.sessions import watching_writes


def assert_matches_reference(spark, texts, window, **options):
    result = remove_repeats(
        make_documents_df(spark, list(enumerate(texts)), "block", "n_words"),
        window,
        **options,
    )
    actual = sorted(collect_rows(result))
    for original, expected_words, row in zip(
        texts, remove_repeated_spans(texts, window), actual, strict=True
    ):
        _, text, n_words, n_removed, removed_spans = row
        words = words_of(original)
        removed_positions = {
            pos for span in removed_spans for pos in range(span["start"], span["end"])
        }
        assert (
            words_of(text)
            == expected_words
            == [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
        assert (n_words, n_removed) == (len(words), len(words) - len(expected_words))
        assert n_removed or text == original


def test_repeated_passages_match_reference(spark, medium_dir):
    rows = sorted(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(words_of(text)),
            len(words_of(text)) - len(retained_words),
            sha256(" ".join(retained_words)),
        )
        for (doc_id, text), retained_words in zip(
            rows, remove_repeated_spans([text for _, text in rows], 20), strict=True
        )
    ]
    result = repeated_passages(spark, medium_dir)
    assert_same_rows(result.collect(), expected)
    final_plan = physical_plan(result).split("Initial Plan")[0]
    assert (
        final_plan.count("Exchange") == 1
    ), "the survivors come to the texts, which stay where they are"


def test_handles_edge_case_long_and_self_repeating_texts(spark, as_on_a_cluster):
    passage = generate_text(1, 20)
    long_text = generate_text(2, 150_000)
    truncated = passage.rsplit(" ", 1)[0]
    respaced = passage.replace(" ", " \n\t")
    halves = [" ".join(passage.split()[:10]), " ".join(passage.split()[10:])]
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        truncated,
        f"é {respaced} ß",
        passage.upper(),
        *halves,
        "la " * 5000,
        long_text,
        f"x {long_text} y",
    ]
    assert_matches_reference(spark, texts, 20)


@pytest.mark.parametrize(("window", "first_length"), [(7, 2), (8, 1), (6, 6)])
def test_dense_repeats_across_multiple_blocks(spark, window, first_length):
    texts = [generate_text(seed, seed % 90, vocabulary=3) for seed in range(80)]
    assert_matches_reference(
        spark, texts, window, first_length=first_length, block_bytes=1000
    )


def test_doubling_stops_when_no_candidates_remain(spark):
    written_dfs = []
    with watching_writes(written_dfs.append):
        assert_matches_reference(
            spark,
            [f"{generate_text(seed, 700)} {generate_text(0, 12)}" for seed in (1, 2)],
            640,
        )
    assert sum("marks" in df.columns for df in written_dfs) == len([5, 10, 20])


def test_unbounded_doubling_finds_longest_repeats(spark):
    texts = [
        f"{generate_text(seed, 30)} {generate_text(0, length)}"
        for seed, length in enumerate([4, 5, 19, 20, 170, 170], start=1)
    ]
    rows = [*enumerate([*texts, None, "", "la " * 12]), (None, "one")]
    expected = zip(
        [doc_id for doc_id, _ in rows],
        [0, 5, 10, 20, 160, 160, 0, 0, 10, 0],
        strict=True,
    )
    assert_same_rows(
        longest_repeats(
            make_documents_df(spark, rows, "repeat_length"), block_bytes=500
        ),
        expected,
    )


def test_handles_passage_repeated_in_every_document(spark):
    assert_matches_reference(
        spark,
        [
            f"{generate_text(seed, 9)} {generate_text(0, 60)} {seed}"
            for seed in range(1, 2000)
        ],
        20,
    )


def test_null_ids_sort_last_and_duplicate_rows_count_as_repeats(spark):
    text_a = generate_text(1, 25)
    text_b = generate_text(2, 25)
    result = remove_repeats(
        make_documents_df(
            spark,
            [(None, text_a), (9, text_a), (-3, text_b), (-3, text_b), (-3, "own")],
        )
    )
    assert_same_rows(
        result.select("doc_id", "n_removed"),
        [(None, 25), (9, 0), (-3, 0), (-3, 25), (-3, 0)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeats(make_documents_df(spark, [])).collect()
        == longest_repeats(make_documents_df(spark, [])).collect()
        == []
    )
