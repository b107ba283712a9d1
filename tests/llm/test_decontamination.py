"""Tests for the FM-index and benchmark decontamination."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldlane.llm import queries
from coldlane.llm.decontamination import remove_benchmark_passages
from coldlane.llm.fm_index import FmIndex
from tests.comparison import assert_same_table
from tests.llm import brute_force
from tests.llm.corpora import (
    apply,
    make_rows_with_ids,
    edge_case_rows,
    random_text,
    run_sql_spec,
)

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (9, "Name the Capital of Ruritania!"),
    (10, random_text(-1, 15)),
    (10, random_text(-1, 15)),
    (2, random_text(-1, 12)),
    (None, random_text(-4, 11)),
    (3, None),
    (4, "?!"),
    (5, "É"),
]


@settings(deadline=None, database=None)
@given(
    text=st.lists(st.integers(0, 2), max_size=200),
    phrase=st.lists(st.integers(0, 3), min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(text, phrase):
    index = FmIndex(np.array([*text, 4]), sampling=5)
    (first,), (count,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def search(spark, rows: list[dict], items: list[tuple], **options) -> list[dict]:
    benchmark = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    return apply(
        spark, lambda docs: remove_benchmark_passages(docs, benchmark, **options), rows
    )


@pytest.mark.parametrize("block_bytes", [10**6, 200])
def test_edge_cases_match_brute_force_across_block_sizes(spark, block_bytes):
    texts = [
        "Q: NAME the capital, of\nRuritania? A: no",
        "name the capital",
        "of ruritania",
        "É",
    ]
    output_rows = search(
        spark,
        make_rows_with_ids(texts) + edge_case_rows(),
        BENCHMARK_ITEMS,
        block_bytes=block_bytes,
    )
    for row in output_rows:
        expected = brute_force.find_contamination(row["text"], BENCHMARK_ITEMS, 10)
        assert (row["n_words"], row["removed_spans"], row["item_ids"]) == expected
        assert row["n_removed"] == sum(
            span["end"] - span["start"] for span in expected[1]
        )
    assert [row["kept_text"] for row in output_rows[:5]] == [
        "Q: ? A: no",
        *texts[1:3],
        "",
        None,
    ]


def test_handles_empty_benchmark_or_corpus(spark):
    assert [
        row["n_removed"] for row in search(spark, make_rows_with_ids(["a b", None]), [])
    ] == [0, 0]
    assert search(spark, [], BENCHMARK_ITEMS) == []


def test_query_matches_sql_spec(spark, sample_dir):
    data_dir = sample_dir(0.01)
    expected = run_sql_spec("decontamination", data_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.decontamination(spark, data_dir), expected)
