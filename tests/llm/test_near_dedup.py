"""Tests for near-duplicate clustering and Bayesian pruning of candidate pairs."""

import math
import random

import pyarrow as pa
from pyspark.sql.functions import count_if, first

from coldlane.llm import queries
from coldlane.llm.minhash import SimilarityConfig
from coldlane.llm.near_dedup import group_near_copies
from tests.comparison import assert_same_table
from tests.llm import brute_force
from tests.llm.corpora import (
    apply,
    make_rows_with_ids,
    edge_case_rows,
    random_text,
    run_sql_spec,
)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_clusters_match_brute_force(spark):
    threshold_texts = [
        random_text(1, 10),
        random_text(1, 12),
        random_text(2, 9),
        random_text(2, 11),
    ]
    short_texts = ["Two Words", "two\nwords", "words two", "É", "é"]
    chained_texts = [
        " ".join(random_text(3, 400).split()[start : start + 100])
        for start in range(0, 300, 12)
    ]
    edited_texts = [
        apply_random_edits(random_text(4, 90), seed, 1 + seed % 4)
        for seed in range(150)
    ]
    templated_texts = [
        f"{random_text(5, 80)} {random_text(seed, 8 + seed % 30)}"
        for seed in range(100, 250)
    ]
    rows = (
        make_rows_with_ids(
            threshold_texts
            + short_texts
            + chained_texts
            + edited_texts
            + templated_texts
        )
        + edge_case_rows()
    )

    result = apply(spark, group_near_copies, rows)
    representatives = brute_force.find_cluster_representatives(rows)
    assert [row["component_id"] for row in result[:9]] == [1, 1, 3, 4, 5, 5, 7, 8, 9]
    for row in result:
        doc_key = brute_force.identity(row)
        assert row["n_shingles"] == len(brute_force.shingles(row["text"]))
        assert (row["component_id"], row["kept"]) == (
            representatives[doc_key][0],
            representatives[doc_key] == doc_key,
        )


def test_empty_input(spark):
    assert apply(spark, group_near_copies, []) == []


def test_false_negative_rate_at_threshold_is_within_configured_bound():
    config = SimilarityConfig(miss=1e-3)
    agreement_rate = 0.25 + 0.75 * 0.75
    prune_probability = sum(
        math.comb(32 * batch, count)
        * agreement_rate**count
        * (1 - agreement_rate) ** (32 * batch - count)
        for batch, min_agreements in enumerate(config.agreements_needed(), 1)
        for count in range(min_agreements)
    )
    assert 1e-4 < prune_probability + (1 - 0.75**4) ** config.bands <= 1e-3


def test_signatures_prune_dissimilar_pairs_and_keep_similar_pairs(spark):
    config, sizes = SimilarityConfig(), [44, 79, 104]
    rows = [
        {"n": n, "size": size, "text": random_text(n, size)}
        for n in range(50)
        for size in sizes
    ]
    texts_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    signatures_df = texts_df.withColumn("signature", config.profile()["signature"])
    pivoted_df = signatures_df.groupBy("n").pivot("size", sizes).agg(first("signature"))
    candidate_counts = (
        count_if(config.is_plausible(pivoted_df[n], pivoted_df["104"]))
        for n in ("44", "79")
    )
    assert tuple(pivoted_df.agg(*candidate_counts).first()) == (0, 50)


def test_query_matches_sql_spec(spark_at_scale, sample_dir):
    data_dir = sample_dir(0.01)
    expected = run_sql_spec("near_dedup", data_dir)
    assert_same_table(queries.near_dedup(spark_at_scale, data_dir), expected)
