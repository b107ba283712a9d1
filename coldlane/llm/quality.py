"""Quality filtering using text statistics and a likelihood ratio against trusted documents.

Unigrams, bigrams and two-character word suffixes (a fallback for rare words) are hashed into
buckets and counted in both the trusted documents and the full raw corpus. A document's score is
the mean log-ratio of the two multinomials over its n-grams (based on Xie et al., "Data selection
for language models via importance resampling", NeurIPS 2023). The ratios are embedded in the query
plan as a literal, so scoring needs no shuffle or Python UDF.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    xxhash64,
)

from coldlane.llm.columns import (
    has_word,
    let,
    map_sliding_windows,
    array_sum,
    text_or_empty,
    with_struct_fields,
    split_words,
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 3
# Log-ratios are stored as integer multiples of this, so sums are exact and results deterministic.
_LOG_RATIO_UNIT = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log-ratios of trusted to raw probability, in units of ``_LOG_RATIO_UNIT``."""

    log_ratios: tuple[int, ...]


def train_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    bucket_bits: int = 15,
    prior_count: float = 20,
    max_trusted: int = 200_000,
) -> QualityModel:
    """Train a model from n-gram counts in all ``docs`` and those with a ``doc_id`` in ``trusted``.

    Up to ``max_trusted`` trusted ids are sampled by hash and broadcast, so a single scan produces
    both counts. ``prior_count`` smooths the ratios of rare buckets toward 1. If there is no trusted
    text, all ratios are 1. Input documents are not deduplicated.
    """
    trusted_ids = trusted.select("doc_id").dropna().distinct()
    sampled_ids = (
        trusted_ids.orderBy(xxhash64("doc_id"))
        .limit(max_trusted)
        .withColumn("trusted", lit(1))
    )
    num_buckets = 2**bucket_bits
    buckets = _ngram_buckets(col("words"), col("word"), col("at"), num_buckets)
    counts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ids), "doc_id", "left")
        .select("trusted", explode(array(split_words(text_or_empty()))).alias("words"))
        .select("*", posexplode("words").alias("at", "word"))
        .select("trusted", explode(array(*buckets)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*"), F.count("trusted"))
        .collect()
    )
    raw_counts = [0] * num_buckets
    trusted_counts = [0] * num_buckets
    for bucket, raw_count, trusted_count in counts:
        raw_counts[bucket], trusted_counts[bucket] = raw_count, trusted_count
    trusted_fraction = sum(trusted_counts) / max(sum(raw_counts), 1)
    return QualityModel(
        tuple(
            round(
                math.log(
                    (trusted_count + prior_count)
                    / (raw_count * trusted_fraction + prior_count)
                )
                / _LOG_RATIO_UNIT
            )
            for raw_count, trusted_count in zip(raw_counts, trusted_counts, strict=True)
        )
    )


def evaluate_quality(
    docs: DataFrame,
    model: QualityModel,
    min_log_ratio: float = -0.1,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Compute quality metrics over each document's full ``text`` and flag the documents to keep.

    Adds these columns:

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in words.
    - ``n_symbols``: number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a trigram that occurs more than once.
    - ``base_failed``: true if there are too few words or too many repeated words.
    - ``log_ratio``: model score, in nats per n-gram.
    - ``kept``: true if the base rules pass and ``log_ratio`` is at least ``min_log_ratio``.

    The default threshold rejects text whose n-grams are on average about 10% less likely in trusted
    documents than in the corpus.

    Values exactly at a threshold pass. Null text is treated as empty: all metrics are 0 and it is
    not kept. Rows are scored independently, so ids and duplicates have no effect. Empty input
    returns an empty DataFrame.
    """
    text = text_or_empty()
    log_ratios = split(lit(",".join(map(str, model.log_ratios))), ",").cast(
        "array<long>"
    )

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                F.filter(split(text, "\n"), has_word), _count_duplicates
            ),
            "n_repeat_words": _count_words_in_repeated_windows(words),
        }

        def score_word(word: Column, index: Column) -> Column:
            buckets = _ngram_buckets(words, word, index, len(model.log_ratios))
            return reduce(add, (get(log_ratios, bucket) for bucket in buckets))

        total_score = array_sum(transform(words, score_word))
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            (total_score * _LOG_RATIO_UNIT / greatest(3 * size(words), lit(1))).alias(
                "log_ratio"
            ),
        )

    base_failed = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    return (
        with_struct_fields(docs, let(split_words(text), compute_metrics))
        .withColumn("base_failed", expr(base_failed))
        .withColumn("kept", ~col("base_failed") & (col("log_ratio") >= min_log_ratio))
    )


def _ngram_buckets(
    words: Column, word: Column, index: Column, num_buckets: int
) -> list[Column]:
    """Return a word's unigram, bigram and suffix buckets. The first bigram is padded with a space."""
    previous_word = coalesce(get(words, index - 1), lit(" "))
    hashes = (F.hash(word), F.hash(previous_word, word), F.hash(substring(word, -2, 2)))
    return [hash_value.bitwiseAND(num_buckets - 1) for hash_value in hashes]


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    Sorting makes equal windows adjacent, which keeps the cost near linear for long texts.
    """
    windows = transform(
        map_sliding_windows(words, _REPEAT_WINDOW, xxhash64),
        lambda window_hash, start: struct(
            window_hash.alias("hash"), start.alias("start")
        ),
    )

    def find_repeated(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda window, index: (
                window["hash"] == get(sorted_windows, index - 1)["hash"]
            )
            | (window["hash"] == get(sorted_windows, index + 1)["hash"]),
        )

    starts = let(sort_array(windows), find_repeated)["start"]
    covered_positions = transform(
        starts, lambda start: sequence(start, start + _REPEAT_WINDOW - 1)
    )
    return size(array_distinct(flatten(covered_positions)))
