"""Edge-case tests for each pipeline stage, and an end-to-end test on the sample corpus."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_COLUMNS,
    STALE_OUTPUT_COLUMNS,
    make_documents_df,
    make_rows_with_ids,
    edge_case_rows,
    random_text,
    sample_rows,
)


@pytest.fixture
def through(spark, sample_dir):
    """Return a function that runs a stage, checks pass-through columns and collects the output."""

    def run_stage(stage, rows: list[dict]) -> list[dict]:
        docs = make_documents_df(spark, rows)
        result = stage(spark, docs, sample_dir(0.001))
        assert [
            column for column in result.dtypes if column[0] != "epoch"
        ] == docs.dtypes
        output_rows = sorted(
            result.toArrow().to_pylist(), key=lambda row: row["position"]
        )
        for row in output_rows:
            assert {row[name] for name in EDGE_CASE_COLUMNS + STALE_OUTPUT_COLUMNS} == {
                row["position"]
            }
        return output_rows

    return run_stage


def get_texts(rows: list[dict]) -> list[str | None]:
    return [row["text"] for row in rows]


def test_language_filter_drops_texts_without_letters(through):
    rows = edge_case_rows() + make_rows_with_ids(["1 + 2"], lang="en")
    with_letters = [
        text for text in get_texts(rows) if any(map(str.isalpha, text or ""))
    ]
    assert (
        get_texts(through(corpus_pipeline.keep_known_languages, rows)) == with_letters
    )


def test_removes_footer_and_drops_boilerplate_only_pages(through):
    pages = [f"page {n}\nAll rights reserved" for n in range(5)] + [
        "All rights reserved\n"
    ]
    rows = make_rows_with_ids(pages, source="site", n_chars=99) + edge_case_rows()
    output_rows = through(corpus_pipeline.strip_boilerplate, rows)
    assert get_texts(output_rows) == [f"page {n}" for n in range(5)] + get_texts(
        edge_case_rows()
    )
    assert output_rows[0]["n_chars"] == 6


def test_removes_near_and_exact_duplicates(through):
    output_rows = through(corpus_pipeline.keep_one_of_near_copies, edge_case_rows())
    representatives = set(
        brute_force.find_cluster_representatives(edge_case_rows()).values()
    )
    assert Counter(map(brute_force.identity, output_rows)) == Counter(representatives)
    assert len(output_rows) == len(edge_case_rows()) - 2


def test_drops_document_containing_benchmark_item(through, sample_dir):
    item_text = sample_rows(sample_dir(0.001), "benchmark")[0]["text"]
    rows = edge_case_rows() + make_rows_with_ids([f"{random_text(1, 50)} {item_text}"])
    assert get_texts(through(corpus_pipeline.drop_contaminated, rows)) == get_texts(
        edge_case_rows()
    )


def test_upsamples_small_source_to_max_epochs(through):
    output_rows = through(corpus_pipeline.mix_to_weights, edge_case_rows())
    assert sorted(row["epoch"] for row in output_rows if row["source"] is None) == [
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    assert all(map(brute_force.words, get_texts(output_rows)))


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(through, stage):
    assert through(stage, []) == []


def test_pipeline_output_has_no_near_duplicates_or_contamination(spark, sample_dir):
    data_dir = sample_dir(0.001)
    mix = corpus_pipeline.run(spark, data_dir).toArrow().to_pylist()
    items = [
        (item["item_id"], item["text"]) for item in sample_rows(data_dir, "benchmark")
    ]
    representatives = brute_force.find_cluster_representatives(mix)
    assert (
        all(doc == representatives[doc] for doc in representatives)
        and len(representatives) > len(sample_rows(data_dir)) / 2
    )
    assert not any(
        brute_force.find_contamination(text, items, 10)[1]
        for _, text in representatives
    )
    assert {row["epoch"] for row in mix} <= {1, 2, 3}
