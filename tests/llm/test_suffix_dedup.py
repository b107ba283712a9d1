"""Tests for suffix sorting by Lyndon groups and byte-level deduplication."""

from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from coldlane.llm import queries
from coldlane.llm.repeats import PIECES_PER_BLOCK
from coldlane.llm.suffix_dedup import remove_repeated_bytes, sort_suffixes
from tests.llm import brute_force
from tests.llm.corpora import (
    apply,
    collect_by_id,
    make_rows_with_ids,
    edge_case_rows,
    random_text,
    sample_rows,
)

BLOCKS = st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=50).map(bytes)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(BLOCKS | st.binary(min_size=1), min_size=1, max_size=5))
def test_suffixes_are_sorted_independently_per_block(blocks):
    bounds = np.cumsum([0, *map(len, blocks)])
    expected = [
        offset + start
        for offset, block in zip(bounds[:-1], blocks, strict=True)
        for _, start in sorted((block[start:], start) for start in range(len(block)))
    ]
    assert (
        sort_suffixes(np.frombuffer(b"".join(blocks), np.uint8), bounds).tolist()
        == expected
    )


def assert_matches_brute_force(spark, rows: list[dict], length: int) -> list[dict]:
    result = apply(spark, lambda docs: remove_repeated_bytes(docs, length), rows)
    expected = brute_force.find_repeated_byte_spans(rows, length)
    for row in result:
        spans = expected[brute_force.identity(row)]
        input_bytes = (row["text"] or "").encode()
        expected_bytes = bytes(brute_force.remove_spans(input_bytes, spans))
        assert (row["removed_spans"], row["kept_bytes"]) == (spans, expected_bytes)
        assert (row["n_bytes"], row["n_removed"]) == (
            len(input_bytes),
            len(input_bytes) - len(expected_bytes),
        )
    return result


def test_removes_all_occurrences_without_crossing_document_boundaries(spark):
    handwritten_texts = [
        "<abcdefghijk>",
        "abcdefghijk",
        "ABCDEF",
        "GHIJK",
        "ABCDEFGHIJK",
        "z" * 12,
        "y" * 11,
    ]
    repetitive_texts = [random_text(seed, 30, vocabulary=7) for seed in range(40)]
    result = assert_matches_brute_force(
        spark, make_rows_with_ids(handwritten_texts + repetitive_texts), length=11
    )
    deduplicated_texts = [row["kept_bytes"].decode() for row in result[:7]]
    assert deduplicated_texts == [
        "<>",
        "",
        "ABCDEF",
        "GHIJK",
        "ABCDEFGHIJK",
        "",
        "y" * 11,
    ]


def test_edge_cases_and_frequent_passage_exceeding_block_capacity(spark):
    texts = [
        f"{random_text(n, 3, 99)} {random_text(0, 24)} é{n % 7}é{n}"
        for n in range(PIECES_PER_BLOCK + 100)
    ]
    assert_matches_brute_force(
        spark, edge_case_rows() + make_rows_with_ids([*texts, "ab" * 101]), length=200
    )


def test_empty_input(spark):
    assert apply(spark, remove_repeated_bytes, []) == []


def test_query_matches_brute_force(spark, sample_dir):
    result = collect_by_id(queries.suffix_dedup(spark, sample_dir(0.001)))
    expected = brute_force.find_repeated_byte_spans(sample_rows(sample_dir(0.001)), 200)
    assert len(result) == len(expected)
    for (doc_id, text), spans in expected.items():
        expected_bytes = bytes(brute_force.remove_spans(text.encode(), spans))
        assert result[doc_id] == {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_removed": len(text.encode()) - len(expected_bytes),
            "n_spans": len(spans),
            "kept_sha256": sha256(expected_bytes).hexdigest(),
        }
