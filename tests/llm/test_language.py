import math
import zlib
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from lakesmelt.llm.crf import ChainModel
from lakesmelt.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from lakesmelt.llm.queries import document_languages, read_table
from tests.comparison import assert_same_rows, physical_plan, collect_rows
from tests.llm.corpus import make_documents_df, read_table_rows, with_edge_case_rows

# Synthetic test texts built from each language's common stop words.
ENGLISH = "the and of with that was for from "
GERMAN = "der die und das für mit sich den "


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_language_model(read_table(spark, small_dir, "documents"))


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = collect_rows(document_languages(spark, medium_dir))
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels],
    )
    assert (
        np.mean(
            [
                predicted == labels[doc_id]
                for doc_id, held_out, predicted, _ in rows
                if held_out
            ]
        )
        >= 0.97
    )
    assert all(0 <= score <= 1 for *_, score in rows)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = ChainModel(np.empty(0), rng.normal(size=(3, 3)))
    potentials = rng.random((4, 3, 2))
    lengths = np.array([4, 2])
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros((3, 3))
    for chain, length in enumerate(lengths):
        weights = {
            labels: math.prod(potentials[range(length), labels, chain])
            * math.exp(
                sum(crf.transitions[transition] for transition in pairwise(labels))
            )
            for labels in product(range(3), repeat=length)
        }
        for labels, weight in weights.items():
            marginals[range(length), labels, chain] += weight / sum(weights.values())
            np.add.at(
                transition_counts,
                (labels[:-1], labels[1:]),
                weight / sum(weights.values()),
            )
    actual = crf.forward_backward(potentials, np.arange(4)[:, None] < lengths)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


@pytest.mark.parametrize("evidence", [1, 0.02])
def test_probabilities_are_independent_of_section_size(model, monkeypatch, evidence):
    scaled_model = replace(
        model,
        chains=ChainModel(model.chains.weights * evidence, model.chains.transitions),
    )
    texts = pa.array(
        [
            GERMAN + ENGLISH * 3 + GERMAN * 2,
            None,
            "the",
            ENGLISH + "der " + ENGLISH,
            GERMAN * 3,
        ]
    )

    def predict(section_words):
        monkeypatch.setattr("lakesmelt.llm.language._SECTION_WORDS", section_words)
        return scaled_model(texts).to_pylist()

    assert predict(1) == predict(3) == predict(1000)


def test_detects_language_boundary(spark, model):
    first, second = "😀 " + GERMAN * 3, ENGLISH * 5
    row = identify_languages(
        make_documents_df(spark, [(1, first + second)]), model
    ).first()
    assert list(map(tuple, row.segments)) == [
        (2, len(first) - 1, "de"),
        (len(first), len(first + second) - 1, "en"),
    ]
    assert row.lang_pred == "en" and row.score == pytest.approx(5 / 8, abs=0.02)
    assert (
        model.chains.transitions.argmax(axis=1) == np.arange(len(model.languages))
    ).all()


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    rows = with_edge_case_rows(
        [GERMAN, ENGLISH * 20_000 + GERMAN * 60_000, "q" * 300_000, "12 ½ 😀 --"]
    )
    result = identify_languages(
        make_documents_df(spark, rows, "lang_pred", "score", "segments", "_result"),
        model,
    )
    actual = collect_rows(result.select("text", "lang_pred", "score", "_result"))
    assert len(actual) == len(rows) and "Exchange" not in physical_plan(result)
    for text, predicted, score, extra in actual:
        if any(map(str.isalpha, text or "")):
            assert (
                predicted in (["de"] if text.endswith(GERMAN) else model.languages)
                and 0 < score <= 1
            )
        else:
            assert (predicted, score) == ("und", 0)
        assert extra == "extra"


def test_model_is_independent_of_partitioning_and_duplicates(spark, small_dir):
    documents = read_table(spark, small_dir, "documents")
    config = TrainingConfig(documents=30, per_language=9, steps=3)
    baseline, refitted = (
        fit_language_model(df, config)
        for df in (documents, documents.union(documents).repartition(5))
    )
    assert np.array_equal(baseline.chains.weights, refitted.chains.weights)


def test_predicts_undetermined_without_labelled_training_data(spark, model):
    documents = spark.createDataFrame(
        [(ENGLISH, None), (None, "en"), ("123", "en")], "text string, lang string"
    )
    for training_df in (documents, documents.limit(0)):
        predictions = identify_languages(documents, fit_language_model(training_df))
        assert collect_rows(predictions.select("lang_pred")) == [("und",)] * 3
    assert identify_languages(documents.limit(0), model).collect() == []
