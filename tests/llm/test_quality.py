"""Tests for text statistics (against brute force) and the likelihood ratio (on held-out labels)."""

import math
from statistics import mean

import pytest

from coldlane.llm import queries
from coldlane.llm.quality import evaluate_quality, train_quality_model
from tests.llm import brute_force
from tests.llm.corpora import (
    apply,
    collect_by_id,
    make_rows_with_ids,
    edge_case_rows,
    random_text,
    sample_rows,
)


def run_quality_scoring(spark, rows: list[dict], trusted: str, **options) -> list[dict]:
    def train_and_score(docs):
        return evaluate_quality(
            docs, train_quality_model(docs, docs.filter(trusted), **options)
        )

    return apply(spark, train_and_score, rows)


def test_edge_cases_and_threshold_values_match_brute_force(spark):
    half_repeated = f"{random_text(1, 15)} {random_text(2, 30)} {random_text(1, 15)}"
    threshold_texts = [
        random_text(3, 49),
        random_text(3, 50),
        half_repeated,
        f"{half_repeated} {random_text(1, 3)}",
    ]
    repetitive_texts = [
        "a a a a",
        "a\n \n \na\na \n<b> #*$%&|\na",
        random_text(4, 300, vocabulary=8),
    ]
    result = run_quality_scoring(
        spark,
        make_rows_with_ids(threshold_texts + repetitive_texts) + edge_case_rows(),
        trusted="false",
    )
    assert [row["kept"] for row in result[:4]] == [False, True, True, False]
    for row in result:
        assert brute_force.compute_text_statistics(row["text"]).items() <= row.items()
        assert (row["log_ratio"], row["kept"]) == (0, not row["base_failed"])


def test_log_likelihood_ratio_of_two_small_multinomials(spark):
    result = run_quality_scoring(
        spark,
        make_rows_with_ids(["one two", "one six"]),
        trusted="doc_id = 1",
        prior_count=1,
    )
    expected = [3 / 6 * math.log(2 / 1.5), 3 / 6 * math.log(1 / 1.5)]
    assert [row["log_ratio"] for row in result] == pytest.approx(expected, abs=1e-4)


def test_empty_input(spark):
    assert run_quality_scoring(spark, [], trusted="true") == []


def test_classifies_held_out_documents_by_quality(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir(0.01), name)
        for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.filter("quality = 1 AND doc_id % 3 > 0"))
    held_out_df = evaluate_quality(
        docs.join(labels.filter("doc_id % 3 = 0"), "doc_id"), model
    )
    predictions = (
        held_out_df.filter("NOT base_failed").select("quality", "kept").collect()
    )
    assert mean(is_kept for quality, is_kept in predictions if quality == 1) >= 0.98
    assert mean(is_kept for quality, is_kept in predictions if quality == 0) <= 0.2


def test_query_computes_statistics_for_every_document(spark, sample_dir):
    result = collect_by_id(queries.quality_rules(spark, sample_dir(0.001)))
    for doc in sample_rows(sample_dir(0.001)):
        assert (
            brute_force.compute_text_statistics(doc["text"]).items()
            <= result[doc["doc_id"]].items()
        )
