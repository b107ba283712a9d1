"""Find repeated text windows by grouping their occurrences into blocks small enough to index.

A corpus does not fit in one index, and comparing every document with every shard is quadratic, so
text is partitioned into blocks by content. A window's *seed* is its minimizer: the fixed-length
substring with the lowest hash (winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003). Equal
windows share a seed, as do most adjacent windows. A run of adjacent windows with the same seed is
a *piece*. A piece whose seed occurs only once cannot contain a repeat and is not indexed. The
remaining pieces are shuffled into blocks by seed.

Hot seeds are salted across several blocks to limit skew. Each such block forwards one occurrence
of each window to the next pass, which uses whole windows as seeds. Each pass shrinks a group of
duplicates about a thousandfold. Hashes are used only for partitioning: every repeat is found by an
index on the actual text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldlane.functions.columns import named_columns
from coldlane.llm.arrays import (
    hash_ngrams,
    expand_ranges,
    find_runs,
    runs_from_breaks,
    reduce_sliding_windows,
)
from coldlane.llm.columns import document_key, with_lookup_fields
from coldlane.llm.texts import (
    SLICE_BYTES,
    ByteSequences,
    byte_offsets,
    map_texts,
    iter_slices,
    to_struct_array,
)
from coldlane.operators.joins import lookup, union_all
from coldlane.operators.lineage import materialize, materialized

PIECES_PER_BLOCK = 2048
_CACHED_SYMBOLS = 2**14
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_DOC_KEY_FIELD = "doc struct<id: long, version: long>"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Configuration for finding repeated windows of ``window`` symbols of type ``unit``.

    ``judge`` receives the pieces of one or more complete blocks in corpus order, each piece's block
    key, and ``window``. It returns two flags per symbol: whether the window starting there should
    be removed, and whether it is the first occurrence. A block holds at most roughly
    ``PIECES_PER_BLOCK`` pieces, of which roughly ``block_variants`` are distinct.
    """

    unit: type[ByteSequences]
    window: int
    seed_length: int
    judge: Callable[[ByteSequences, np.ndarray, int], tuple[np.ndarray, np.ndarray]]
    block_variants: int = PIECES_PER_BLOCK

    def __post_init__(self):
        if not 1 <= self.seed_length <= self.window:
            raise ValueError(
                "a seed must hold at least one symbol and fit into a window"
            )


def remove_repeats(docs: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Remove the windows flagged by ``search``, adding the fields of ``ByteSequences.removal``."""

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        symbols = search.unit(texts)
        return to_struct_array(**symbols.removal(*symbols.placed(spans)))

    return with_lookup_fields(
        docs,
        document_key(),
        _find_repeated_spans(docs, search),
        lambda match: map_texts(
            remove_spans, search.unit.removal_fields(), match["spans"]
        ),
    )


@materialized
def _find_repeated_spans(docs: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    texts = docs.select(
        *named_columns(doc=document_key(), origin="0", text="CAST(text AS binary)")
    )
    spans_by_pass = []
    while not spans_by_pass or not texts.isEmpty():
        pass_result = _run_search_pass(texts, search)
        spans_by_pass.append(pass_result.filter("text IS NULL"))
        texts = pass_result.filter("text IS NOT NULL").selectExpr(
            "doc", "start AS origin", "text"
        )
        search = replace(
            search, seed_length=search.window, block_variants=PIECES_PER_BLOCK
        )
    return (
        union_all(spans_by_pass)
        .groupBy("doc")
        .agg(*named_columns(spans="collect_list(struct(start, end))"))
    )


@materialized
def _run_search_pass(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return spans to remove (null ``text``) and spans that need another pass (non-null ``text``)."""
    candidates = _find_candidate_pieces(texts, search)
    pieces = (
        lookup(texts, candidates, ["doc", "origin"], "inner")
        .mapInArrow(
            lambda batches: _extract_pieces(batches, search),
            f"{_DOC_KEY_FIELD}, start int, seed long, crowd long, text binary",
        )
        .select(
            "doc",
            "start",
            "text",
            *named_columns(crowded="crowd > 1", block=_block(search)),
        )
    )
    return (
        pieces.repartition("block")
        .sortWithinPartitions("crowded", "block")
        .mapInArrow(
            lambda batches: _find_repeats_in_blocks(batches, search),
            f"{_DOC_KEY_FIELD}, start int, end int, text binary",
        )
    )


def _block(search: RepeatSearchConfig) -> str:
    """Build the SQL expression for a piece's block key.

    Hot seeds are salted by position to limit the total pieces per block, and by text to limit the
    distinct pieces.
    """
    position_buckets = f"ceil(crowd / {PIECES_PER_BLOCK})"
    text_buckets = f"ceil(least(crowd, {PIECES_PER_BLOCK}) / {search.block_variants})"
    return f"xxhash64(seed, pmod(xxhash64(doc, start), {position_buckets}), pmod(xxhash64(text), {text_buckets}))"


def _find_candidate_pieces(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Collect each text's pieces whose seed repeats. ``crowd`` is a hot seed's count, otherwise 1."""
    # Sort so that a retried task produces the same batches and counts.
    seed_counts = texts.sortWithinPartitions(
        "doc.id", "doc.version", "origin"
    ).mapInArrow(
        lambda batches: (_count_seeds(batch, search) for batch in batches),
        f"{_DOC_KEY_FIELD}, origin int, start int, size int, seed long, lane int, tally int",
    )
    total_count = F.sum("tally").over(Window.partitionBy("seed", "lane"))
    candidates = materialize(
        seed_counts.withColumn("tally", total_count).filter("tally <> 1").drop("lane")
    )
    hot_seeds = candidates.filter(f"tally > {search.block_variants}").selectExpr(
        "seed", "tally AS crowd"
    )
    return (
        lookup(candidates, materialize(hot_seeds.distinct()), "seed")
        .groupBy("doc", "origin")
        .agg(
            *named_columns(
                pieces="collect_set(struct(start, size, seed, coalesce(crowd, 1) AS crowd))"
            )
        )
    )


def _count_seeds(batch: pa.RecordBatch, search: RepeatSearchConfig) -> pa.RecordBatch:
    """Return one row per piece, with seed counts pre-aggregated within the batch.

    A seed's first piece carries the batch count (``tally``) and gets salt 0 (``lane``), so only
    that piece is shuffled to the task that sums the seed. The seed's other pieces are already known
    to share it, and get distinct salts and a count of 0.
    """
    chunks = []
    for row_slice in iter_slices(batch["text"]):
        text_indices, *other_fields = _find_pieces(
            search.unit(batch["text"][row_slice]), search
        )
        chunks.append((text_indices + row_slice.start, *other_fields))
    text_indices, starts, sizes, seeds, occurrences = map(
        np.concatenate, zip(*chunks, strict=True)
    )

    seed_order = seeds.argsort(kind="stable")
    run_starts, run_lengths = find_runs(seeds[seed_order])
    salts, seed_counts = np.zeros((2, len(seeds)), np.int32)
    salts[seed_order] = expand_ranges(0, run_lengths)[0]
    seed_counts[seed_order[run_starts]] = np.add.reduceat(
        occurrences[seed_order], run_starts
    )
    key_columns = [batch[name].take(text_indices) for name in ("doc", "origin")]
    return pa.record_batch(
        [
            *key_columns,
            np.int32(starts),
            np.int32(sizes),
            seeds.view(np.int64),
            salts,
            seed_counts,
        ],
        ["doc", "origin", "start", "size", "seed", "lane", "tally"],
    )


def _find_pieces(
    symbols: ByteSequences, search: RepeatSearchConfig
) -> tuple[np.ndarray, ...]:
    """Return each piece's text index, start, size, seed and seed count.

    The count is 2 if the seed repeats within the piece, otherwise 1.
    """
    seeds, seed_positions = _find_window_minimizers(symbols.codes(), search)
    boundaries = np.concatenate(
        [find_runs(seeds)[0], symbols.bounds[symbols.bounds < len(seeds)]]
    )
    first_windows = np.sort(boundaries)
    text_indices = symbols.text_of(first_windows)
    ends = np.append(first_windows, len(seeds))[1:].clip(
        max=symbols.bounds[text_indices + 1] - search.window + 1
    )

    # Periodic text can keep the same seed indefinitely, so split long runs into normal-sized pieces.
    max_windows = search.window - search.seed_length + 1
    piece_indices, run_indices = expand_ranges(
        0, -((first_windows - ends).clip(max=0) // max_windows)
    )
    text_indices = text_indices[run_indices]
    first_windows = first_windows[run_indices] + piece_indices * max_windows
    last_windows = np.minimum(first_windows + max_windows, ends[run_indices]) - 1
    starts = first_windows - symbols.bounds[text_indices]
    sizes = last_windows - first_windows + search.window
    return (
        text_indices,
        starts,
        sizes,
        seeds[first_windows],
        1 + (seed_positions[first_windows] != seed_positions[last_windows]),
    )


def _find_window_minimizers(
    codes: np.ndarray, search: RepeatSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and position of each window's seed, choosing the leftmost on ties."""
    num_windows = max(len(codes) - search.window + 1, 0)
    seeds = np.empty(num_windows, np.uint64)
    seed_positions = np.empty(num_windows, np.uint32)
    for chunk_start in range(0, num_windows, _CACHED_SYMBOLS):
        chunk = slice(chunk_start, chunk_start + _CACHED_SYMBOLS)
        hashes = hash_ngrams(
            codes[chunk_start : chunk.stop + search.window - 1], search.seed_length
        )
        packed_keys = hashes & ~_LOW_32_BITS_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        min_keys = reduce_sliding_windows(
            packed_keys, search.window - search.seed_length + 1, np.minimum
        )
        offsets = (min_keys & _LOW_32_BITS_MASK).view(np.int64)
        seeds[chunk], seed_positions[chunk] = hashes[offsets], offsets + chunk_start
    return seeds, seed_positions


def _extract_pieces(batches: Batches, search: RepeatSearchConfig) -> Batches:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        symbols = search.unit(chunk["text"])
        text_indices = np.arange(len(chunk)).repeat(
            chunk["pieces"].value_lengths().to_numpy()
        )
        starts, sizes, seeds, seed_counts = map(
            np.asarray, chunk["pieces"].flatten().flatten()
        )
        positions = symbols.bounds[text_indices] + starts
        yield pa.record_batch(
            {
                "doc": chunk["doc"].take(text_indices),
                "start": chunk["origin"].to_numpy()[text_indices] + starts,
                "seed": seeds,
                "crowd": seed_counts,
                "text": symbols.excerpts(positions, positions + sizes),
            }
        )


def _find_repeats_in_blocks(batches: Batches, search: RepeatSearchConfig) -> Batches:
    for pieces in map(_sort_and_deduplicate_pieces, _rebatch_by_block(batches)):
        symbols = search.unit(pieces["text"])
        is_repeated, is_first = search.judge(
            symbols, pieces["block"].to_numpy(), search.window
        )
        needs_next_pass = is_first & np.asarray(pieces["crowded"]).repeat(
            np.diff(symbols.bounds)
        )
        for mask in (is_repeated, needs_next_pass):
            window_starts = np.flatnonzero(mask)
            piece_indices = symbols.text_of(window_starts)
            run_starts, run_lengths = runs_from_breaks(
                np.diff(window_starts + piece_indices) > 1, len(window_starts)
            )
            piece_indices = piece_indices[run_starts]
            starts = window_starts[run_starts]
            ends = starts + run_lengths + search.window - 1
            doc_offsets = (
                pieces["start"].to_numpy()[piece_indices]
                - symbols.bounds[piece_indices]
            )
            null_texts = pa.nulls(len(starts), pa.binary())
            yield pa.record_batch(
                {
                    "doc": pieces["doc"].take(piece_indices),
                    "start": np.int32(starts + doc_offsets),
                    "end": np.int32(ends + doc_offsets),
                    "text": (
                        symbols.excerpts(starts, ends)
                        if mask is needs_next_pass
                        else null_texts
                    ),
                }
            )


def _rebatch_by_block(batches: Batches) -> Batches:
    """Rebatch pieces so that no block spans two batches. The input must be sorted by block."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        block_starts, _ = find_runs(buffer["block"].to_numpy())
        split_points = block_starts[
            find_runs(byte_offsets(buffer["text"])[block_starts] // (2 * SLICE_BYTES))[
                0
            ]
        ].tolist()
        yield from (buffer[start:end] for start, end in pairwise(split_points))
        buffer = buffer[split_points[-1] :]
    if buffer is not None:
        yield buffer


def _sort_and_deduplicate_pieces(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Sort pieces by document and start offset, dropping copies caused by duplicate input rows."""
    sort_keys = np.array(
        [pieces["start"], pieces["doc"].field("version"), pieces["doc"].field("id")]
    )
    order = np.lexsort(sort_keys)
    run_starts, _ = runs_from_breaks(
        np.diff(sort_keys[:, order]).any(axis=0), len(order)
    )
    return pieces.take(order[run_starts])
