import random
import sys
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lakesmelt.llm.byte_bpe import (
    SPLIT_PATTERN,
    Encoder,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from lakesmelt.llm.queries import byte_bpe_round_trip
from lakesmelt.llm.words import TokenCache, split_words
from tests.comparison import assert_same_rows, physical_plan
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_table_rows,
    with_edge_case_rows,
)
from tests.llm.plain import sha256

SINGLE_BYTES = {bytes([code]): code for code in range(256)}


@pytest.fixture(scope="module")
def encoder(ranks):
    return Encoder(ranks)


def test_corpus_digests_match_reference(spark, small_dir, merging_encoder):
    expected = []
    for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text"):
        token_ids = merging_encoder.encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(text),
            )
        )
    result_df = byte_bpe_round_trip(spark, small_dir)
    assert_same_rows(result_df, expected)
    assert (
        "Exchange" not in physical_plan(result_df)
        and physical_plan(result_df).count(") ArrowEvalPython") == 1
    )


def test_edge_case_and_long_texts_round_trip(spark, ranks, merging_encoder):
    rows = with_edge_case_rows(
        [
            "plain text",
            generate_text(1, 450_000),
            "a" * 20_001,
            " " * 3000 + "x",
            "=-" * 5000,
        ]
    )
    documents_df = make_documents_df(spark, rows, "token_ids", "decoded", "other")
    encode = merging_encoder.encode_ordinary
    expected = [
        (doc_id, encode(text or ""), (text or "").encode(), "extra")
        for doc_id, text in rows
    ]
    for result_df in (
        decode_tokens(encode_texts(documents_df, ranks), ranks),
        encode_and_decode(documents_df, ranks),
    ):
        assert_same_rows(
            result_df.select("doc_id", "token_ids", "decoded", "other"), expected
        )


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        decode_tokens(
            encode_texts(make_documents_df(spark, []), ranks), ranks
        ).collect()
        == []
    )


def test_unknown_ids_decode_to_null(spark):
    rows = [
        ([104, 105], b"hi"),
        ([], b""),
        (None, b""),
        ([104, None], None),
        ([256], None),
        ([-1], None),
    ]
    token_ids_df = spark.createDataFrame(
        [row[:1] for row in rows], "token_ids array<int>"
    )
    assert_same_rows(decode_tokens(token_ids_df, SINGLE_BYTES), rows)


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(st.text(" \n\t  \u0085\x1c'stablé9.!—日😀", max_size=25), max_size=4)
)
def test_encoder_matches_tiktoken_on_arbitrary_text(encoder, merging_encoder, texts):
    assert encoder(pa.array(texts, pa.string())).to_pylist() == list(
        map(merging_encoder.encode_ordinary, texts)
    )


def test_encoder_matches_tiktoken_on_assigned_unicode_characters(
    encoder, merging_encoder
):
    characters = (chr(code_point) for code_point in range(sys.maxunicode + 1))
    texts = [
        f"a {char}'s"
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Co", "Cs", "Lo")
    ]
    assert encoder(pa.array(texts)).to_pylist() == list(
        map(merging_encoder.encode_ordinary, texts)
    )


@pytest.mark.parametrize("seed", range(20))
def test_encoder_handles_unreachable_tokens_and_unordered_ranks(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    ranks = SINGLE_BYTES | {token: 256 + rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(200)]
    reference_encoder = tiktoken.Encoding(
        "random", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert Encoder(ranks)(pa.array(texts)).to_pylist() == list(
        map(reference_encoder.encode_ordinary, texts)
    )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        Encoder({b"a": 0})


@pytest.mark.parametrize(
    ("limit", "asked"), [(2**20, ["a", "bb", "ccc"]), (0, ["a", "bb", "bb", "ccc"])]
)
def test_cache_limit_affects_misses_but_not_output(limit, asked):
    cache, cache_misses = TokenCache(limit), []

    def encode_as_lengths(pieces):
        cache_misses.extend(pieces)
        return pa.array([[len(piece)] for piece in pieces], pa.list_(pa.int32()))

    for text, expected_ids in (("a bb a", [1, 2, 1]), ("bb ccc", [2, 3])):
        words = split_words(pa.array([text]))
        assert cache.encode(
            words.to_arrow(), words.bounds, encode_as_lengths
        ).to_pylist() == [expected_ids]
    assert cache_misses == asked
