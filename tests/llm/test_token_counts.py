"""Tests for token counts, checked against offsets from an independent tokenizer library."""

import os
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from coldlane.llm import queries
from coldlane.llm.token_counts import (
    SENTENCE_PATTERN,
    BoundaryRule,
    count_tokens,
    with_joined_fields,
)
from tests.llm.corpora import (
    apply,
    collect_by_id,
    make_rows_with_ids,
    edge_case_rows,
    sample_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("rule", BoundaryRule)
def test_counts_match_cross_join_of_tokens_and_sections(spark, vocabulary, rule):
    tokenizer = Tokenizer.from_file(str(Path(vocabulary).with_suffix(".json")))
    tokenizer.post_processor, tokenizer.encode_special_tokens = None, True
    texts = ["Unbelievable stories, aren't they?\n\n Déjà vu 😀 <|endoftext|>", "a"]
    texts.append(" " * 2500 + "x")
    pattern = r"[^,\n]{1,5}"

    for row in apply(
        spark,
        lambda docs: count_tokens(docs, pattern, rule, vocabulary),
        make_rows_with_ids(texts),
    ):
        sections = [
            set(range(*match.span())) for match in re.finditer(pattern, row["text"])
        ]
        tokens_per_section, sections_per_token = [0] * len(sections), []
        for start, end in tokenizer.encode(
            row["text"], add_special_tokens=False
        ).offsets:
            overlaps = [len(section & set(range(start, end))) for section in sections]
            overlapping_sections = [
                index for index, overlap in enumerate(overlaps) if overlap
            ]
            sections_per_token.append(len(overlapping_sections))
            if overlapping_sections:
                by_rule = {
                    BoundaryRule.FIRST: overlapping_sections[0],
                    BoundaryRule.LAST: overlapping_sections[-1],
                }
                tokens_per_section[
                    by_rule.get(rule, overlaps.index(max(overlaps)))
                ] += 1
        assert (row["n_tokens"], row["section_tokens"]) == (
            len(sections_per_token),
            tokens_per_section,
        )
        assert row["n_crossing"] == sum(count > 1 for count in sections_per_token)
        assert row["n_unassigned"] == sections_per_token.count(0)


def test_token_spanning_two_fields_is_counted_once(spark, vocabulary):
    fields_df = spark.sql(
        "SELECT 'the inform' AS head, string(NULL) AS gap, 'ation age' AS tail"
    )
    joined_df = with_joined_fields(fields_df, ["head", "gap", "tail"], separator="")
    row = count_tokens(joined_df, col("sections"), vocabulary=vocabulary).first()
    assert (row.n_tokens, row.section_tokens, row.n_crossing) == (3, [2, 0, 1], 1)


def test_handles_null_inverted_overlapping_and_out_of_bounds_sections(
    spark, vocabulary
):
    spans = "array(NULL, (5, 2), (4, 99), (-3, 7), (50, 60), (NULL, 3))"
    sections = expr(
        f"IF(doc_id = 1, CAST({spans} AS array<struct<start: int, end: int>>), NULL)"
    )
    rows = make_rows_with_ids(["one two three"] * 2)
    result = apply(
        spark, lambda docs: count_tokens(docs, sections, vocabulary=vocabulary), rows
    )
    counts = [(row["section_tokens"], row["n_unassigned"]) for row in result]
    assert counts == [([0, 0, 1, 2, 0, 0], 0), ([], 3)]


def test_edge_cases_and_empty_input(spark):
    result = apply(
        spark,
        count_tokens,
        edge_case_rows() + make_rows_with_ids([" " * 1_100_000 + "x"]),
    )
    assert all(sum(row["section_tokens"]) == row["n_tokens"] for row in result)
    assert all((row["n_tokens"] > 0) == bool(row["text"]) for row in result)
    assert apply(spark, count_tokens, []) == []


def test_sentence_token_counts_sum_to_document_total(spark, sample_dir):
    result = collect_by_id(queries.token_counts(spark, sample_dir(0.001)))
    for doc in sample_rows(sample_dir(0.001)):
        row = result[doc["doc_id"]]
        assert row["n_sections"] == len(re.findall(SENTENCE_PATTERN, doc["text"]))
        assert sum(map(int, row["section_tokens"].split(","))) == row["n_tokens"]
    assert any(row["n_crossing"] for row in result.values())
