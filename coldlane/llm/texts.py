"""Flat byte and word representations of Arrow text batches, with vectorized span removal."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col

from coldlane.llm.arrays import merge_spans, mix64, expand_ranges, find_runs

# Approximate bytes of text processed at a time. Bounds task memory and is CPU cache friendly.
SLICE_BYTES = 2**20

NOT_WHITESPACE = bytes(not bytes([code]).isspace() for code in range(256))
NOT_PUNCTUATION = bytes(code >= 128 or bytes([code]).isalnum() for code in range(256))
_LEADING_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class ByteSequences:
    """Concatenated texts with one symbol per byte. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    size_name, kept_name = "n_bytes", "kept_bytes"

    def __init__(self, texts: pa.Array):
        values = [text or b"" for text in texts.to_pylist()]
        self.data = b"".join(values)
        self.bounds = self.byte_bounds = np.cumsum([0, *map(len, values)])

    def codes(self) -> np.ndarray:
        """Return an integer code for each symbol that is stable across batches."""
        return np.frombuffer(self.data, np.uint8)

    def in_bytes(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert symbol spans to byte offsets in ``data``."""
        return starts, ends

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each symbol position."""
        return self.bounds.searchsorted(positions, "right") - 1

    def placed(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert nullable per-text span lists to batch-level start and end positions."""
        text_offsets = self.bounds[:-1].repeat(
            spans.value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = spans.flatten().flatten()
        return text_offsets + starts.to_numpy(), text_offsets + ends.to_numpy()

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the bytes covered by each symbol span."""
        starts, ends = self.in_bytes(starts, ends)
        spans = zip(starts.tolist(), ends.tolist(), strict=True)
        return pa.array([self.data[start:end] for start, end in spans], pa.binary())

    @classmethod
    def removal_fields(cls) -> str:
        """Return the DDL schema of the ``removal`` result."""
        spans_field = "removed_spans array<struct<start: int, end: int>>"
        return f"{cls.size_name} long, n_removed long, {spans_field}, {cls.kept_name} binary"

    def removal(self, starts: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
        """Merge spans and remove them from their texts. The kept text is null if unchanged."""
        # Insert a gap after each text so that spans from adjacent texts are not merged.
        text_ids = self.text_of(starts)
        padded_bounds = self.bounds + np.arange(len(self.bounds))
        starts, ends = merge_spans(starts + text_ids, ends + text_ids)
        span_bounds = starts.searchsorted(padded_bounds)
        text_ids = np.arange(len(span_bounds) - 1).repeat(np.diff(span_bounds))

        byte_spans = np.column_stack(self.in_bytes(starts - text_ids, ends - text_ids))
        kept_texts = [None] * (len(span_bounds) - 1)
        for text_id in np.unique(text_ids).tolist():
            span_offsets = (
                byte_spans[span_bounds[text_id] : span_bounds[text_id + 1]]
                .ravel()
                .tolist()
            )
            boundaries = [
                self.byte_bounds[text_id],
                *span_offsets,
                self.byte_bounds[text_id + 1],
            ]
            kept_spans = zip(boundaries[::2], boundaries[1::2], strict=True)
            kept_texts[text_id] = b"".join(
                self.data[start:end] for start, end in kept_spans
            )
        spans = to_struct_array(
            start=np.int32(starts - padded_bounds[text_ids]),
            end=np.int32(ends - padded_bounds[text_ids]),
        )
        return {
            self.size_name: np.diff(self.bounds),
            "n_removed": np.diff(np.append(0, (ends - starts).cumsum())[span_bounds]),
            "removed_spans": to_list_array(span_bounds, spans),
            self.kept_name: pa.array(kept_texts, pa.binary()),
        }


class WordSequences(ByteSequences):
    """Concatenated texts with one symbol per word, a maximal run of bytes set in ``alphabet``."""

    size_name, kept_name = "n_words", "kept_text"

    def __init__(
        self, texts: pa.Array, alphabet: bytes = NOT_WHITESPACE, lower: bool = False
    ):
        super().__init__(texts)
        self._spelling = np.frombuffer(
            self.data.lower() if lower else self.data, np.uint8
        )
        self._inside = np.frombuffer(self.data.translate(alphabet), bool)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.byte_bounds] = False
        self._starts = np.flatnonzero(self._inside > continues_word[:-1])
        self._ends = np.flatnonzero(self._inside > continues_word[1:]) + 1
        self.bounds = self._starts.searchsorted(self.byte_bounds)

    def codes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        padded = np.append(self._spelling, np.zeros(8, np.uint8))
        blocks = np.ndarray(len(self._spelling), "<u8", padded, strides=1)
        lengths = self._ends - self._starts
        hashes = mix64(
            blocks[self._starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_word_ids = np.flatnonzero(lengths > 8)
        block_ids, word_ids = expand_ranges(1, (lengths[long_word_ids] - 1) // 8)
        word_ids = long_word_ids[word_ids]
        offsets = self._starts[word_ids] + 8 * block_ids
        tail_blocks = (
            blocks[offsets]
            & _LEADING_BYTE_MASKS[np.minimum(self._ends[word_ids] - offsets, 8)]
        )
        np.add.at(
            hashes, word_ids, mix64(tail_blocks ^ mix64(block_ids.view(np.uint64)))
        )
        return mix64(hashes + lengths.view(np.uint64))

    def in_bytes(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word spans to byte offsets, from the first word's start to the last's end."""
        return self._starts[starts], self._ends[ends - 1]

    def spellings(self) -> pa.Array:
        """Return all words, in order, as a binary array."""
        offsets = np.append(0, (self._ends - self._starts).cumsum())
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self._spelling.compress(self._inside)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self._starts), buffers)

    def separated(self, word_codes: np.ndarray, first_separator: int) -> np.ndarray:
        """Return ``word_codes`` with a unique separator inserted after each text."""
        separators = first_separator + np.arange(len(self.bounds) - 1)
        return np.insert(word_codes, self.bounds[1:], separators)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def byte_offsets(texts: pa.Array) -> np.ndarray:
    """Return the starting byte offset of each text in the batch."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return sizes.cumsum() - sizes


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts, exceeding ``slice_bytes`` by at most one text."""
    slice_starts, _ = find_runs(byte_offsets(texts) // slice_bytes)
    return (slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(texts)]))


def map_texts(
    func: Callable[..., pa.Array], result_type: str, *extra_columns: Column
) -> Column:
    """Apply ``func`` to size-bounded slices of ``text`` (cast to binary) and ``extra_columns``."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[row_slice] for column in columns]
            for row_slice in iter_slices(columns[0])
        )
        return pa.concat_arrays([func(*chunk) for chunk in chunks])

    return arrow_udf(apply_to_slices, result_type)(
        col("text").cast("binary"), *extra_columns
    )


def broadcast(docs: DataFrame, value: object) -> Broadcast:
    """Broadcast an object with its class definition, since Spark only ships code for functions."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return docs.sparkSession.sparkContext.broadcast(CloudpickleWrapper())


def with_kept_text(df: DataFrame) -> DataFrame:
    """Fill ``kept_text`` from ``text`` for unchanged texts, for which tasks return null."""
    return df.withColumn("kept_text", coalesce(col("kept_text").cast("string"), "text"))
