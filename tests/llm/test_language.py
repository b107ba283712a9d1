"""Tests for language identification: held-out accuracy and edge cases."""

from statistics import mean
from zlib import crc32

import pytest

from coldlane.llm import queries
from coldlane.llm.language import identify_language, train_language_model
from tests.llm.corpora import (
    apply,
    collect_by_id,
    make_documents_df,
    make_rows_with_ids,
    edge_case_rows,
    sample_rows,
)

TRAINING_DOCS = [
    {"doc_id": 1, "text": "the weather is with them, then they think", "lang": "en"},
    {"doc_id": 2, "text": "zwölf schöne Bücher schützen zwischen", "lang": "de"},
    {"doc_id": 3, "text": None, "lang": "fr"},
    {"doc_id": 4, "text": "the the the", "lang": None},
]


def train_and_predict(
    spark, training_rows: list[dict], rows: list[dict]
) -> list[tuple[str, float]]:
    model = train_language_model(make_documents_df(spark, training_rows))
    predictions = apply(spark, lambda docs: identify_language(docs, model), rows)
    return [(row["lang_pred"], row["score"]) for row in predictions]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = collect_by_id(queries.language_id(spark, sample_dir(0.01)))
    docs = sample_rows(sample_dir(0.01))
    held_out = [doc for doc in docs if crc32(str(doc["doc_id"]).encode()) % 3 == 1]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id in predictions if predictions[doc_id]["held_out"]
    }
    assert (
        mean(predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out)
        >= 0.99
    )
    assert len(predictions) == len(docs) and all(
        0 <= row["score"] <= 1 for row in predictions.values()
    )


def test_prediction_uses_full_text_and_ignores_non_letters(spark):
    texts = [
        "they think",
        "THEY!!  ## THINK 42",
        "the " * 500 + "schöne " * 300_000,
        "12 + 3",
    ]
    predictions = train_and_predict(
        spark, TRAINING_DOCS, make_rows_with_ids(texts, lang="xx") + edge_case_rows()
    )
    assert predictions[0] == predictions[1] and [
        predictions[0][0],
        predictions[2][0],
    ] == ["en", "de"]
    assert predictions[3:7] == [("und", 0)] * 4
    assert {language for language, _ in predictions[7:-1]} <= {"en", "de"}


def test_breaks_language_ties_by_code_point_order(spark):
    tied_rows = [{**TRAINING_DOCS[0], "lang": language} for language in ("b", "a")]
    assert train_and_predict(spark, tied_rows, make_rows_with_ids(["the"])) == [
        ("a", 0.5)
    ]


def test_handles_empty_training_set_or_input(spark):
    assert train_and_predict(spark, [], make_rows_with_ids(["the"])) == [("und", 0)]
    assert train_and_predict(spark, TRAINING_DOCS, []) == []


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(make_documents_df(spark, TRAINING_DOCS), max_languages=1)
