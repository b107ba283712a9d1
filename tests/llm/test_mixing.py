"""Tests for source mixing: target sizes, epochs and weighted sampling."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit

from coldlane.llm import queries
from coldlane.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    prose_quality_score,
    word_count,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    apply,
    collect_by_id,
    make_documents_df,
    make_rows_with_ids,
    edge_case_rows,
    sample_rows,
)


def compute_redistributed_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_meets_cycling_weights(rows: list[dict]) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_redistributed_targets(
        sizes, {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}
    )

    for source, source_rows in by_source.items():
        size_by_doc_id = Counter()
        for row in source_rows:
            assert row["size"] == len(brute_force.words(row["text"]))
            assert row["source_size"] == sizes[source]
            assert row["target"] == pytest.approx(targets[source])
            assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
            assert (
                not row["size"]
                or abs(row["copies"] - targets[source] / sizes[source]) < 1
            )
            size_by_doc_id[row["doc_id"]] += row["size"]
        assert (
            abs(sum(row["taken"] for row in source_rows) - targets[source])
            <= max(size_by_doc_id.values()) / 2
        )


def mix_by_words(docs):
    text = col("text")
    return mix_sources(
        docs,
        assign_round_robin_weights(docs, (1, 2, 3)),
        word_count(text),
        prose_quality_score(text),
    )


def test_redistributes_excess_from_capped_sources_with_edge_cases(spark_at_scale):
    rows = edge_case_rows() + make_rows_with_ids([None, ""], source="empty")
    doc_counts = {"Z": 3, "a": 900, "b": 130, "é": 40, "c": 300}
    for index, (source, count) in enumerate(doc_counts.items()):
        rows += make_rows_with_ids(
            ("w " * (50 + n % 90) for n in range(count)), 1000 * index, source=source
        )
    assert_meets_cycling_weights(apply(spark_at_scale, mix_by_words, rows))


def test_empty_input(spark):
    assert apply(spark, mix_by_words, []) == []


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    docs = make_documents_df(
        spark,
        make_rows_with_ids([""] * 6000, source="a")
        + make_rows_with_ids([""], source="unlisted"),
    )
    weights = spark.sql("SELECT 'a' AS source, 2 AS weight")
    quality = expr("array(1.0, 4.0, NULL)[doc_id % 3]")

    def sample_doc_ids(df) -> list[int]:
        mixed_df = mix_sources(df, weights, lit(1), quality, budget=400)
        return sorted(
            row.doc_id
            for row in mixed_df.filter("copies > 0").select("doc_id").collect()
        )

    sampled_ids = sample_doc_ids(docs)
    quality_counts = Counter(doc_id % 3 for doc_id in sampled_ids)
    assert (
        len(sampled_ids) == 400
        and quality_counts[2] == 0
        and 2.8 < quality_counts[1] / quality_counts[0] < 5
    )
    assert sample_doc_ids(docs.repartition(5)) == sampled_ids


def test_query_meets_source_targets(spark, sample_dir):
    result = collect_by_id(queries.source_mix(spark, sample_dir(0.01)))
    docs = sample_rows(sample_dir(0.01))
    assert_meets_cycling_weights([doc | result[doc["doc_id"]] for doc in docs])
