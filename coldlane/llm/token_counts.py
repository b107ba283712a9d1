"""Per-section or per-field token counts that sum to the document's token count.

Tokens can cross section boundaries, so encoding sections separately produces different tokens
from those a model sees. Instead, each document is encoded once. Token character spans are joined
to the sections they overlap, and a boundary rule assigns tokens that overlap multiple sections.
"""

import base64
import os
import re
from collections.abc import Iterator, Sequence
from enum import Enum
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
)

from coldlane.llm.arrays import expand_ranges, find_runs
from coldlane.llm.columns import text_or_empty, with_struct_fields
from coldlane.llm.texts import to_list_array, iter_slices, to_struct_array

LINE_PATTERN = r"[^\n]+\n?|\n"
SENTENCE_PATTERN = r"[^.!?\n]+[.!?]*\s*|[.!?\n]+\s*"

# Standard pre-tokenization pattern for byte-level BPE. Long whitespace runs are consumed in
# chunks, which matches the same text but avoids a stack overflow in the regex engine.
SPLIT_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)"
    r"|(?>\s{1000}(?=\s\s))*\s+(?!\S)|\s+"
)
_DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
_RESULT_SCHEMA = (
    "n_tokens long, section_tokens array<long>, n_crossing long, n_unassigned long"
)


class BoundaryRule(Enum):
    """How to assign a token that overlaps multiple sections. Ties go to the first one listed."""

    FIRST = "the one in which the token begins earliest"
    LAST = "the one in which the token ends latest"
    LARGEST_OVERLAP = "the one that holds most of the token's characters"


def count_tokens(
    docs: DataFrame,
    sections: str | Column = LINE_PATTERN,
    rule: BoundaryRule = BoundaryRule.LARGEST_OVERLAP,
    vocabulary: str | None = None,
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Count the tokens in each full ``text`` and assign them to its sections.

    ``sections`` is either a regex whose matches are the sections, or an array column of ``start``
    and ``end`` code point offsets (end exclusive, in any order). ``vocabulary`` is the path to a
    tiktoken rank file and defaults to the multilingual vocabulary in ``$TOKENIZER_DIR``.

    Adds ``n_tokens``, ``section_tokens`` (one count per section), ``n_crossing`` (tokens that
    overlap multiple sections) and ``n_unassigned`` (tokens that overlap none). Null or empty texts
    have no tokens, and long texts are encoded in full. Null, empty or out-of-range sections get 0.
    Rows are processed independently, so IDs and duplicates have no effect, and an empty input
    returns an empty result.
    """
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY))
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = docs.sparkSession.sparkContext.broadcast(
        {base64.b64decode(token): int(rank) for token, rank in entries}
    )
    pattern = re.compile(sections) if isinstance(sections, str) else None

    @arrow_udf(_RESULT_SCHEMA)
    def count_tokens_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = _SpanEncoder(ranks.value, split_pattern)

        def count_slice(texts: list[str], explicit_spans: pa.Array) -> pa.Array:
            if pattern:
                spans = [
                    [match.span() for match in pattern.finditer(text)] for text in texts
                ]
            else:
                spans = [text_spans or [] for text_spans in explicit_spans.to_pylist()]
            return _assign_tokens_to_sections(texts, *encoder.spans(texts), spans, rule)

        for texts, explicit_spans in batches:
            yield pa.concat_arrays(
                [
                    count_slice(texts[rows].to_pylist(), explicit_spans[rows])
                    for rows in iter_slices(texts)
                ]
            )

    explicit_spans = lit(0) if pattern else transform(sections, _section_bounds)
    return with_struct_fields(
        docs, count_tokens_udf(make_valid_utf8(text_or_empty()), explicit_spans)
    )


def with_joined_fields(
    docs: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text``, with spans in ``sections``. Nulls count as empty."""
    values = [coalesce(field, lit("")) for field in fields]
    sections, start = [], lit(0)
    for value in values:
        end = start + length(value)
        sections.append(struct(start.alias("start"), end.alias("end")))
        start = end + len(separator)
    new_columns = {"text": concat_ws(separator, *values), "sections": array(*sections)}
    return docs.withColumns(new_columns)


def _section_bounds(section: Column) -> Column:
    span = array(section["start"], section["end"])
    return when(section["start"] < section["end"], span).otherwise(lit([0, 0]))


class _SpanEncoder:
    """Byte-level BPE encoder that reports the character span of each token."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str):
        self._encoding = tiktoken.Encoding(
            "corpus", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._sizes[list(ranks.values())] = list(map(len, ranks))

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return token starts and ends in the concatenated texts, widened to whole characters."""
        tokens = [
            self._encoding.encode_to_numpy(text, disallowed_special=())
            for text in texts
        ]
        token_sizes = self._sizes[np.concatenate(tokens)]
        byte_ends = token_sizes.cumsum()
        is_char_start = np.frombuffer("".join(texts).encode(), np.uint8) >> 6 != 0b10
        char_counts = is_char_start.cumsum(dtype=np.int32)
        return char_counts[byte_ends - token_sizes] - 1, char_counts[byte_ends - 1]


def _assign_tokens_to_sections(
    texts: list[str],
    starts: np.ndarray,
    ends: np.ndarray,
    sections: list[list],
    rule: BoundaryRule,
) -> pa.Array:
    """Join token spans to overlapping sections and assign each token to at most one section."""
    text_bounds = np.cumsum([0, *map(len, texts)])
    section_bounds = np.cumsum([0, *map(len, sections)])
    text_ids = np.arange(len(texts)).repeat(np.diff(section_bounds))
    spans = (
        np.array([span for text_spans in sections for span in text_spans], np.int64)
        .reshape(-1, 2)
        .T
    )
    section_starts, section_ends = (
        spans.clip(0, np.diff(text_bounds)[text_ids]) + text_bounds[text_ids]
    )

    first_tokens = ends.searchsorted(section_starts, "right")
    overlap_counts = (starts.searchsorted(section_ends) - first_tokens) * (
        section_starts < section_ends
    )
    token_indices, section_ids = expand_ranges(first_tokens, overlap_counts)
    sections_per_token = np.bincount(token_indices, minlength=len(starts))

    is_crossing = sections_per_token[token_indices] > 1
    token_indices = token_indices[is_crossing]
    section_ids = section_ids[is_crossing]
    overlap_starts = np.maximum(starts[token_indices], section_starts[section_ids])
    overlap_ends = np.minimum(ends[token_indices], section_ends[section_ids])
    sort_key = {
        "FIRST": overlap_starts,
        "LAST": -overlap_ends,
        "LARGEST_OVERLAP": overlap_starts - overlap_ends,
    }[rule.name]
    order = np.lexsort((section_ids, sort_key, token_indices))
    rejected_section_ids = np.delete(
        section_ids[order], find_runs(token_indices[order])[0]
    )

    token_bounds = starts.searchsorted(text_bounds)
    assigned_counts = overlap_counts - np.bincount(
        rejected_section_ids, minlength=len(overlap_counts)
    )
    return to_struct_array(
        n_tokens=np.diff(token_bounds),
        section_tokens=to_list_array(section_bounds, assigned_counts),
        n_crossing=np.diff(
            np.flatnonzero(sections_per_token > 1).searchsorted(token_bounds)
        ),
        n_unassigned=np.diff(
            np.flatnonzero(sections_per_token == 0).searchsorted(token_bounds)
        ),
    )
