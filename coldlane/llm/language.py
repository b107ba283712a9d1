"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled texts within each task and aggregates the counts in Spark.
The model has a fixed number of buckets per language, so its size does not depend on the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from coldlane.llm.columns import text_or_empty, with_struct_fields
from coldlane.llm.texts import broadcast, map_texts, iter_slices, to_struct_array

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 16
_NUM_BUCKETS = 2**_BUCKET_BITS
# An extra bucket after the n-gram buckets holds the document count.
_DOC_COUNT_BUCKET = _NUM_BUCKETS
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Language log priors and n-gram bucket log likelihoods (one row per language)."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def train_language_model(
    docs: DataFrame, smoothing: float = 0.1, max_languages: int = 256
) -> LanguageModel:
    """Train a model on the full text of all rows with non-null ``text`` and ``lang``.

    Rows are not deduplicated. If no rows qualify, the model has no languages. Raises ``ValueError``
    for more than ``max_languages`` labels, which bounds the model size (256 KB per language).
    """
    letter_table = _build_letter_table()
    labelled_docs = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    counts_by_language = (
        labelled_docs.selectExpr("string(lang) AS lang", "binary(text) AS text")
        .mapInArrow(
            lambda batches: _count_ngrams(batches, letter_table),
            "lang string, bucket long, n long",
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(collect_list(struct("bucket", "n")).alias("counts"))
        .limit(max_languages + 1)
        .toArrow()
        .sort_by("lang")
    )
    if len(counts_by_language) > max_languages:
        raise ValueError(f"lang has more than max_languages = {max_languages} values")

    counts = np.zeros((len(counts_by_language), _NUM_BUCKETS + 1))
    for row, entries in zip(counts, counts_by_language["counts"], strict=True):
        row[entries.values.field("bucket")] = entries.values.field("n")
    ngram_counts = counts[:, :_NUM_BUCKETS]
    doc_counts = counts[:, _DOC_COUNT_BUCKET]
    # Ignore n-grams unseen in every language, as smoothing would make them favor the rarest one.
    is_seen = ngram_counts.any(axis=0)
    totals = ngram_counts.sum(axis=1, keepdims=True) + smoothing * is_seen.sum()
    return LanguageModel(
        tuple(counts_by_language["lang"].to_pylist()),
        np.log(doc_counts / doc_counts.sum()),
        np.float32(np.log((ngram_counts + smoothing) / totals) * is_seen),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language as ``lang_pred`` and its posterior probability as ``score``.

    Uses only the full ``text``, so ids, labels and duplicates do not affect the result. Predicts
    ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the first language in code point order. Empty input returns an empty DataFrame.
    """
    broadcast_model = broadcast(docs, model)
    letter_table = _build_letter_table()

    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        labels = pa.array([UNDETERMINED, *broadcast_model.value.languages])
        posteriors = np.zeros((len(labels), len(texts)))
        if broadcast_model.value.languages:
            posteriors[1:] = _compute_posteriors(
                broadcast_model.value, *_extract_ngram_buckets(texts, letter_table)
            ) * np.array(has_letter)
        return to_struct_array(
            lang_pred=labels.take(posteriors.argmax(axis=0)),
            score=posteriors.max(axis=0),
        )

    has_letter = text_or_empty().rlike(r"\p{L}")
    return with_struct_fields(
        docs, map_texts(predict, "lang_pred string, score double", has_letter)
    )


def _compute_posteriors(
    model: LanguageModel, buckets: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute a (languages, texts) matrix of posterior probabilities from sparse n-gram counts."""
    log_likelihoods = np.array(
        [
            np.add.reduceat(row.take(buckets), offsets, dtype=float)
            for row in model.log_likelihoods
        ]
    )
    # Every n-gram length covers the same text, so average over lengths to avoid overcounting.
    scores = log_likelihoods / _MAX_NGRAM_LENGTH + model.log_priors[:, None]
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], letter_table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = sum(
                np.bincount(
                    _extract_ngram_buckets(texts[row_slice], letter_table)[0],
                    minlength=_NUM_BUCKETS + 1,
                )
                for row_slice in iter_slices(texts)
            )
            counts[_DOC_COUNT_BUCKET] = len(texts)
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "n": counts[buckets],
                }
            )


def _extract_ngram_buckets(
    texts: pa.Array, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-grams in CSR layout: the bucket indices and each text's start offset."""
    buckets, offsets, total = [], [], 0
    for text in texts.to_pylist():
        padded = f" {(text or b'').decode(errors='replace')} "
        code_units = letter_table.take(
            np.frombuffer(padded.encode("utf-16-le"), np.uint16)
        )
        is_letter = code_units != _SPACE
        code_units = code_units.compress(
            np.append(True, is_letter[1:] | is_letter[:-1])
        )
        offsets.append(total)
        hashes = np.zeros(len(code_units) + 1, np.uint32)
        for shift in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + code_units[shift:]) * _HASH_MULTIPLIER
            buckets.append(hashes >> (32 - _BUCKET_BITS))
            total += len(hashes)
    return np.concatenate(buckets, dtype=np.intp), np.array(offsets)


def _build_letter_table() -> np.ndarray:
    """Map each UTF-16 code unit to lowercase, or to a space for digits, punctuation and symbols."""
    chars = map(chr, range(2**16))
    word_categories = ("L", "M", "Cs")
    normalized = (
        char.lower()[0] if category(char).startswith(word_categories) else " "
        for char in chars
    )
    return np.fromiter(map(ord, normalized), np.uint32)
