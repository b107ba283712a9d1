"""Detect secrets by matching known patterns and flagging tokens that appear random.

Every long token is checked with the tests in ``randomness``. Significantly non-random tokens, such
as long words, paths and identifiers, are excluded and the rest are reported. Significance is
determined across the corpus with the Benjamini-Hochberg procedure, applied per length bucket
because the tests have much more power on long tokens. Offsets are computed within each row, so
document text is not shuffled.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    desc,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    log10,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from coldlane.functions.columns import named_columns
from coldlane.llm.columns import doubling_steps, let, text_or_empty, with_struct_fields
from coldlane.llm.randomness import randomness_p_value


class SecretPattern(NamedTuple):
    """A regex whose full match is a secret if capture ``group`` is at least ``min_length`` long."""

    pattern: str
    group: int = 0
    min_length: int = 0


# Credential assignments, cloud access key ids, and long hexadecimal strings.
SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{14,}"),
    "hex": SecretPattern("[0-9a-f]{16,}"),
}
RANDOM_TOKEN_KIND = "random"

# P-values are rounded up into log-scale bins so they can be ranked by counting, without a full sort.
_STEPS_PER_DECADE = 16
_MIN_P_VALUE = 1e-20
_NUM_LENGTH_BUCKETS = 32


def scan_secrets(
    docs: DataFrame, min_token_length: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Add a ``secrets`` column: an array of (``kind``, ``start``, ``end``) structs.

    Offsets are in code points, end exclusive. ``kind`` is ``random`` or a key of
    ``SECRET_PATTERNS``. Each pattern yields leftmost, non-overlapping matches, but different kinds
    may overlap. Spans are sorted by start, then by kind in pattern order with ``random`` last. An
    ``assign`` span runs from the name, such as ``token``, to the end of its value.

    Among the distinct tokens classified as non-random, the expected fraction that are actually
    random is at most ``false_discovery_rate``. A key made up entirely of single-case letters is
    mistaken for a word.

    Null or empty text has no secrets, and long text is not truncated. Ids are not used. Tokens are
    deduplicated when computing thresholds and classified the same way in every row. Empty input
    returns an empty DataFrame.
    """
    text = text_or_empty()
    token_pattern = SecretPattern(f"[A-Za-z0-9+/_-]{{{max(min_token_length, 2)},}}")
    thresholds = lit(_compute_fdr_thresholds(docs, token_pattern, false_discovery_rate))

    def looks_random(token: Column) -> Column:
        return _nonrandomness_score(token) < thresholds[_length_bucket(token)]

    matches_by_kind = {
        kind: F.filter(
            _find_matches(text, pattern),
            lambda m: length(m["value"]) >= pattern.min_length,
        )
        for kind, pattern in SECRET_PATTERNS.items()
    }
    matches_by_kind[RANDOM_TOKEN_KIND] = F.filter(
        _find_matches(text, token_pattern), lambda match: looks_random(match["value"])
    )
    ranked_matches = (
        transform(
            matches,
            lambda m: struct(*named_columns(start=m["start"], rank=lit(rank), of=m)),
        )
        for rank, matches in enumerate(matches_by_kind.values())
    )

    def build_secret_span(entry: Column) -> Column:
        kind = lit(list(matches_by_kind))[entry["rank"]]
        return struct(
            *named_columns(kind=kind, start=entry["start"], end=entry["of"]["end"])
        )

    secrets = transform(sort_array(concat(*ranked_matches)), build_secret_span)
    return with_struct_fields(docs, struct(secrets.alias("secrets")))


def _compute_fdr_thresholds(
    docs: DataFrame, token_pattern: SecretPattern, fdr: float
) -> list[float]:
    """Return the Benjamini-Hochberg score threshold for each length bucket.

    Tokens that score at or above the threshold are classified as non-random.
    """
    token = col("token")
    doc_tokens = regexp_extract_all("text", lit(token_pattern.pattern), 0)
    score_counts = (
        docs.select(explode(doc_tokens).alias("token"))
        .distinct()
        .select(
            *named_columns(
                length_class=_length_bucket(token), level=_nonrandomness_score(token)
            )
        )
        .groupBy("length_class", "level")
        .count()
    )
    bucket_window = Window.partitionBy("length_class")
    cumulative_fraction = F.sum("count").over(
        bucket_window.orderBy(desc("level"))
    ) / F.sum("count").over(bucket_window)
    significant_scores = score_counts.withColumn("share", cumulative_fraction).filter(
        F.pow(10, -col("level") / _STEPS_PER_DECADE) <= fdr * col("share")
    )
    thresholds = dict(significant_scores.groupBy("length_class").min("level").collect())
    return [
        float(thresholds.get(bucket, "inf")) for bucket in range(_NUM_LENGTH_BUCKETS)
    ]


def _length_bucket(token: Column) -> Column:
    return length(F.bin(length(token)))


def _nonrandomness_score(token: Column) -> Column:
    p_value = greatest(randomness_p_value(token), lit(_MIN_P_VALUE))
    return floor(-_STEPS_PER_DECADE * log10(p_value))


def _find_matches(text: Column, secret_pattern: SecretPattern) -> Column:
    """Return the ``value``, ``start`` and ``end`` of each match.

    Offsets are derived from the lengths of the matches and the gaps between them.
    """

    def build_span(match: Column, end: Column) -> Column:
        value = regexp_extract(match, secret_pattern.pattern, secret_pattern.group)
        return struct(*named_columns(value=value, start=end - length(match), end=end))

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, secret_pattern.pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(matches, let(segment_lengths, _prefix_sums), build_span)
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(secret_pattern.pattern), 0), add_offsets)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a doubling scan, avoiding the quadratic cost of repeated appends."""
    return aggregate(
        doubling_steps(values),
        values,
        lambda totals, step: transform(
            totals,
            lambda total, index: total + coalesce(get(totals, index - step), lit(0)),
        ),
    )
