"""Benchmark decontamination: find and remove benchmark passages from training text.

Each task splits its documents into shards, builds an FM-index per shard and searches it for all
benchmark phrases, which avoids shuffling the corpus. Phrases are broadcast in size-bounded blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce

from coldlane.functions.columns import named_columns
from coldlane.llm.arrays import expand_ranges
from coldlane.llm.columns import document_key, with_struct_fields, with_lookup_fields
from coldlane.llm.fm_index import FmIndex
from coldlane.llm.texts import (
    NOT_PUNCTUATION,
    WordSequences,
    broadcast,
    to_list_array,
    map_texts,
    to_struct_array,
    with_kept_text,
)
from coldlane.operators.joins import union_all
from coldlane.operators.lineage import materialize

_RESULT_SCHEMA = f"{WordSequences.removal_fields()}, item_ids array<string>"


def remove_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Remove all words covered by a match of ``window`` consecutive words from a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item shorter than ``window`` is
    matched as a single phrase. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased. The documents are scanned once per ``block_bytes`` of benchmark data.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal word ranges, end exclusive),
    ``kept_text`` and ``item_ids`` (sorted, distinct ids of the matched items, as strings). Null or
    empty text in either input has no words, and long text is not truncated. Matches of an item
    with a null id are removed but not listed. Rows are processed independently, so document ids
    and duplicates do not affect the result. An empty benchmark removes nothing, and empty ``docs``
    returns an empty DataFrame.
    """
    block_matches = []
    for items, is_only_block in _iter_benchmark_blocks(benchmark, block_bytes):
        broadcast_phrases = broadcast(docs, _PhraseIndex(items, window))
        matches = map_texts(
            lambda texts, block=broadcast_phrases: block.value.find_in(texts),
            _RESULT_SCHEMA,
        )
        if is_only_block:
            return with_kept_text(with_struct_fields(docs, matches))
        results = with_struct_fields(
            docs.select(document_key().alias("doc"), "text"), matches
        )
        block_matches.append(
            materialize(results.filter("n_removed > 0").drop("text", "kept_text"))
        )
        broadcast_phrases.destroy()

    spans_expr = "flatten(collect_set(removed_spans))"
    ids_expr = "flatten(collect_set(item_ids))"
    agg_exprs = named_columns(
        spans=spans_expr, item_ids=f"array_sort(array_distinct({ids_expr}))"
    )
    matches_by_doc = union_all(block_matches).groupBy("doc").agg(*agg_exprs)
    return with_kept_text(
        with_lookup_fields(docs, document_key(), matches_by_doc, _merge_block_matches)
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[tuple[list, bool]]:
    """Yield ``(items, is_only_block)`` for each block. Always yields at least one block."""
    items = benchmark.filter("text <> ''").selectExpr("string(item_id)", "binary(text)")
    block, block_size, is_first = [], 0, True
    for item_id, text in items.toLocalIterator():
        item_size = len(text) + len(item_id or "")
        if block and block_size + item_size > block_bytes:
            yield block, False
            block, block_size, is_first = [], 0, False
        block.append((item_id, text))
        block_size += item_size
    yield block, is_first


def _merge_block_matches(found: Column) -> Column:
    def merge_spans(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> pa.Array:
        words = _words(texts)
        return to_struct_array(**words.removal(*words.placed(spans)), item_ids=item_ids)

    return map_texts(
        merge_spans,
        _RESULT_SCHEMA,
        found["spans"],
        coalesce(found["item_ids"], array()),
    )


def _words(texts: pa.Array) -> WordSequences:
    return WordSequences(texts, NOT_PUNCTUATION, lower=True)


class _PhraseIndex:
    """The phrases of one benchmark block, stored as spans over dictionary-encoded words."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        words = _words(pa.array([text for _, text in items], pa.binary()))
        encoded = words.spellings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._symbols = encoded.indices.to_numpy()
        item_lengths = np.diff(words.bounds)
        phrase_lengths = np.minimum(item_lengths, window)
        self._starts, item_indices = expand_ranges(
            words.bounds[:-1], (item_lengths - phrase_lengths + 1) * (item_lengths > 0)
        )
        self._sizes = phrase_lengths[item_indices]

        item_ids = sorted({item_id for item_id, _ in items} - {None})
        id_to_index = {item_id: index for index, item_id in enumerate(item_ids)}
        self._ids = pa.array(item_ids, pa.string())
        self._items = np.array(
            [id_to_index.get(item_id, -1) for item_id, _ in items], int
        )[item_indices]

    def find_in(self, texts: pa.Array) -> pa.Array:
        """Index one shard and return the removal fields and matched item ids for each document."""
        words = _words(texts)
        # Prepend the phrase vocabulary so that documents and phrases use the same word ids.
        encoded = pa.concat_arrays(
            [self._vocabulary, words.spellings()]
        ).dictionary_encode()
        word_ids = encoded.indices.to_numpy()[len(self._vocabulary) :]
        index = FmIndex(words.separated(word_ids, len(encoded.dictionary)))

        first_rows, counts = index.search(self._symbols, self._starts, self._sizes)
        matched_phrases = np.flatnonzero(counts)
        # Deduplicate so that a phrase shared by several items is located only once.
        (first_rows, counts, phrase_lengths), item_match_ids = np.unique(
            [
                first_rows[matched_phrases],
                counts[matched_phrases],
                self._sizes[matched_phrases],
            ],
            axis=1,
            return_inverse=True,
        )
        rows, match_ids = expand_ranges(first_rows, counts)
        positions = index.locate(rows)
        text_indices = (words.bounds + np.arange(len(words.bounds))).searchsorted(
            positions, "right"
        ) - 1
        return to_struct_array(
            **words.removal(
                positions - text_indices,
                positions - text_indices + phrase_lengths[match_ids],
            ),
            item_ids=self._ids_by_text(
                len(texts),
                match_ids,
                text_indices,
                item_match_ids,
                self._items[matched_phrases],
            ),
        )

    def _ids_by_text(
        self,
        text_count: int,
        match_ids: np.ndarray,
        text_indices: np.ndarray,
        item_match_ids: np.ndarray,
        items: np.ndarray,
    ) -> pa.Array:
        """Join texts to benchmark items on match id and return the item ids for each text."""
        match_ids, text_indices = np.divmod(
            np.unique(match_ids * text_count + text_indices), text_count
        )
        starts = match_ids.searchsorted(item_match_ids)
        ends = match_ids.searchsorted(item_match_ids + 1)
        pair_indices, phrase_indices = expand_ranges(
            starts, (ends - starts) * (items >= 0)
        )
        text_item_keys = np.unique(
            text_indices[pair_indices] << 32 | items[phrase_indices]
        )
        offsets = (text_item_keys >> 32).searchsorted(np.arange(text_count + 1))
        return to_list_array(offsets, self._ids.take(text_item_keys & (2**32 - 1)))
