import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from lakesmelt.llm.patched_blocks import pack, unpack
from lakesmelt.llm.queries import WORD_VOCABULARY, packed_tokens, vocabulary_path
from lakesmelt.llm.token_store import TextTokenizer, read_token_store, write_token_store
from lakesmelt.storage import read_text
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_table_rows,
    with_edge_case_rows,
)

TEXT_FRAGMENTS = [
    *" \n\u00a0\x1c'stAJIΣéÉßÿ×9.,!?<|_\u030c\u0307",
    "The",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition(spark):
    return read_text(spark, vocabulary_path(WORD_VOCABULARY))


@pytest.fixture(scope="module")
def whole_text_ids(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_packed_token_checksums_match_reference(
    spark, small_dir, whole_text_ids, as_on_a_cluster
):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    ):
        ids = whole_text_ids(text)
        expected.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    assert_same_rows(packed_tokens(spark, small_dir), expected)


@pytest.mark.parametrize("by_word", [True, False])
def test_edge_case_rows_form_contiguous_token_stream(
    spark, tmp_path, definition, whole_text_ids, by_word
):
    rows = with_edge_case_rows(
        [
            "first text",
            "second",
            generate_text(1, 20_000).replace(" ", " " * 110),
            "z" * 3000,
        ]
    )
    path = str(tmp_path / "store")
    write_token_store(
        make_documents_df(spark, rows, "part", "start"),
        path,
        TextTokenizer(definition, by_word),
        1,
    )
    stored = sorted(collect_rows(read_token_store(spark, path)), key=lambda row: row[1])
    assert_same_rows(
        [(doc_id, ids) for doc_id, _, ids in stored],
        [(doc_id, whole_text_ids(text)) for doc_id, text in rows],
    )
    assert [doc_id for doc_id, _, _ in stored] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [offset for _, offset, _ in stored] == [
        0,
        *np.cumsum([len(ids) for _, _, ids in stored[:-1]]),
    ]
    assert_same_rows(
        read_token_store(spark, path, (3, 9)),
        [row for row in stored if row[0] in range(3, 10)],
    )


@pytest.fixture(scope="module")
def word_tokenizer(definition):
    return TextTokenizer(definition, by_word=True)


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), max_size=4
    )
)
def test_per_word_encoding_matches_whole_text_encoding(
    word_tokenizer, whole_text_ids, texts
):
    assert word_tokenizer(pa.array(texts, pa.string())).to_pylist() == [
        whole_text_ids(text)[:-1] for text in texts
    ]


def test_per_word_mode_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="other ids"):
        TextTokenizer(
            read_text(spark, vocabulary_path("byte_bpe_50k.json")), by_word=True
        )


def test_empty_store_returns_no_rows_and_is_not_overwritten(
    spark, tmp_path, definition
):
    args = (
        make_documents_df(spark, []),
        str(tmp_path / "store"),
        TextTokenizer(definition),
        1,
    )
    write_token_store(*args)
    assert read_token_store(spark, args[1]).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(*args)


@settings(max_examples=200, deadline=None)
@given(
    runs=st.lists(
        st.tuples(st.integers(0, 2**32 - 1) | st.integers(0, 40), st.integers(1, 70)),
        max_size=30,
    ),
    percentile=st.sampled_from([1, 50, 90, 100]),
    data=st.data(),
)
def test_pack_unpack_round_trips_any_slice(runs, percentile, data):
    values = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    packed = pack(values, percentile)
    assert unpack(*packed, 0, len(values)).tolist() == values.tolist()
    assert unpack(*packed, start, stop).tolist() == values[start:stop].tolist()


def test_outlier_is_patched_without_increasing_block_bit_width():
    values = 1_000_000 + np.arange(256) % 8
    values[5] = 2**31
    packed, block_offsets = pack(values)
    assert block_offsets.tolist() == [0, 6 + 3 * 16 + 5]
    assert packed[:6] == (1_000_000).to_bytes(4, "little") + bytes([3, 1])
