"""Tests for relative Lempel-Ziv parsing and substring deduplication."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldlane.llm import queries
from coldlane.llm.repeats import PIECES_PER_BLOCK
from coldlane.llm.substring_dedup import ReferenceIndex, remove_earlier_passages
from tests.comparison import assert_same_table
from tests.llm import brute_force
from tests.llm.corpora import (
    apply,
    make_rows_with_ids,
    edge_case_rows,
    random_text,
    run_sql_spec,
)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=40))
def test_each_factor_is_longest_previous_match(text):
    index = ReferenceIndex(np.array([*text, 3]), len(text))
    position = 0
    for start, size in zip(
        *index.factorize(np.array([0]), np.array([len(text)])), strict=True
    ):
        matches = (
            os.path.commonprefix([text[source:], text[position:]])
            for source in range(position)
        )
        assert (start, size) == (position, max(map(len, matches), default=0))
        position += max(size, 1)
    assert position == len(text)


def assert_matches_brute_force(spark, rows: list[dict], window: int) -> list[dict]:
    result = apply(spark, lambda docs: remove_earlier_passages(docs, window), rows)
    expected = brute_force.find_previously_seen_spans(rows, window)
    for row in result:
        spans = expected[brute_force.identity(row)]
        input_words = brute_force.words(row["text"])
        expected_words = brute_force.remove_spans(input_words, spans)
        assert row["removed_spans"] == spans
        assert (row["n_words"], row["n_removed"]) == (
            len(input_words),
            len(input_words) - len(expected_words),
        )
        assert brute_force.words(row["kept_text"]) == expected_words
        assert spans or row["kept_text"] == row["text"]
    return result


def test_removes_duplicate_window_split_by_greedy_parse(spark):
    handwritten_texts = ["a b c x", "y b c d e z", "a b c d e\nf"]
    repetitive_texts = [random_text(seed, 40, vocabulary=6) for seed in range(30)]
    result = assert_matches_brute_force(
        spark, make_rows_with_ids(handwritten_texts + repetitive_texts), window=4
    )
    assert [row["kept_text"] for row in result[:3]] == [*handwritten_texts[:2], "a \nf"]


def test_edge_cases_and_frequent_passage_exceeding_block_capacity(spark):
    passage = random_text(0, 22)
    texts = [
        f"{random_text(n, 3, 9)} {passage} {random_text(n + 1, 2, 4)}"
        for n in range(3 * PIECES_PER_BLOCK)
    ]
    repetitive_texts = [
        "go " * 50,
        "one two three " * 30,
        random_text(1, 19),
        random_text(1, 19),
    ]
    assert_matches_brute_force(
        spark,
        edge_case_rows() + make_rows_with_ids(texts + repetitive_texts),
        window=20,
    )


def test_empty_input(spark):
    assert apply(spark, remove_earlier_passages, []) == []


def test_rejects_zero_length_window(spark):
    with pytest.raises(ValueError, match="at least one symbol"):
        apply(spark, lambda docs: remove_earlier_passages(docs, 0), [])


def test_query_matches_sql_spec(spark, sample_dir):
    data_dir = sample_dir(0.001)
    expected = run_sql_spec("substring_dedup", data_dir)
    assert_same_table(queries.substring_dedup(spark, data_dir), expected)
