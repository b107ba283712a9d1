"""Remove all occurrences of long repeated byte substrings, using suffix arrays.

Each block from ``repeats`` gets a suffix array, in which equal substrings are adjacent. The array is
built without recursion by grouping suffixes with the same Lyndon prefix (Baier, "Linear-time suffix
sorting", CPM 2016). The algorithm processes one group at a time, so it is vectorized across the
thousands of blocks in a batch: each NumPy step handles the current group of every block.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from coldlane.llm.arrays import (
    expand_ranges,
    find_runs,
    runs_from_breaks,
    stable_argsort,
)
from coldlane.llm.columns import text_or_empty
from coldlane.llm.repeats import RepeatSearchConfig, remove_repeats
from coldlane.llm.texts import ByteSequences

# Keep blocks small, because sorting takes one step per group in the largest block.
_BLOCK_VARIANTS = 16


def remove_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a document. Substrings never
    cross document boundaries.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (merged, in byte offsets, end exclusive) and
    ``kept_bytes``, which is binary because a span may split a multi-byte character. Null text is
    treated as empty, and long text is not truncated. Rows with the same ``doc_id`` (including null)
    and text count as one document rather than as repeats, and get the same result. Different texts
    with the same id are separate documents. Empty input returns an empty DataFrame.
    """
    search = RepeatSearchConfig(
        ByteSequences,
        length,
        max(length // 3, 1),
        _flag_repeated_strings,
        _BLOCK_VARIANTS,
    )
    kept_bytes = coalesce("kept_bytes", text_or_empty().cast("binary"))
    return remove_repeats(docs, search).withColumn("kept_bytes", kept_bytes)


def sort_suffixes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the non-empty byte blocks delimited by ``bounds``."""
    symbols = np.insert(data.astype(np.int16) + 1, bounds, 0)
    sentinels = bounds + np.arange(len(bounds))
    steps = list(_LyndonGroups(symbols).descend(sentinels))

    # Suffixes in a group differ only in how often the Lyndon prefix repeats and in the remaining
    # suffix, which is in a lower group. Processing groups in ascending order ensures that the
    # remaining suffix is already ranked.
    rank = np.zeros(len(symbols), np.int32)
    for members, slots, repetition_keys, next_smaller in reversed(steps):
        keys = repetition_keys.astype(np.int64) << 32 | rank[next_smaller]
        rank[members[keys.argsort(kind="stable")]] = slots
    suffix_array = np.empty(len(symbols), np.int64)
    suffix_array[np.delete(rank, sentinels)] = np.arange(len(data))
    return np.delete(suffix_array, sentinels)


class _LyndonGroups:
    """Ordered suffix groups, refined until each group's members share their longest Lyndon prefix.

    A group is identified by its first slot in the suffix array. Its member list is written once, in
    text order. Members that later move to a higher group are skipped when the group is processed.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        self._group_of, self._end, self._ending_at = np.zeros((3, size + 1), np.int32)
        self._list_start, self._list_size = np.zeros((2, size), np.int32)
        self._lists = np.empty(2 * size, np.int32)
        self._listed = 0
        block_and_symbol = np.cumsum(symbols == 0) << 9 | symbols
        order = stable_argsort(block_and_symbol)
        run_starts, sizes = find_runs(block_and_symbol[order])
        self._open(run_starts, order, run_starts, sizes)

    def descend(self, sentinels: np.ndarray) -> Iterator[np.ndarray]:
        """Finalize the groups in descending order.

        Each step yields the group members, their suffix array slots, a sort key that increases with
        the repetition count of each member's Lyndon prefix, and the end of those repetitions.
        """
        # Unprocessed positions form a doubly linked list. They all belong to lower groups than the
        # current one, so the neighbors of a run of members are its previous and next smaller suffixes.
        prev_links = np.arange(-1, sentinels[-1], dtype=np.int32)
        next_links = prev_links + 2
        block_starts = sentinels[:-1] + 1
        group_ends = sentinels[1:]
        while len(group_ends):
            groups = self._ending_at[group_ends].astype(np.int64)
            list_indices, block_indices = expand_ranges(
                self._list_start[groups], self._list_size[groups]
            )
            members = self._lists[list_indices].astype(np.int64)
            members = members.compress(self._group_of[members] == groups[block_indices])
            slots, block_indices = expand_ranges(groups, group_ends - groups)

            predecessors = prev_links[members].astype(np.int64)
            run_starts, sizes = runs_from_breaks(
                predecessors[1:] != members[:-1], len(members)
            )
            last_indices = run_starts + sizes - 1
            previous_smaller = predecessors[run_starts]
            next_smaller = next_links[members[last_indices]]
            next_links[previous_smaller], prev_links[next_smaller] = (
                next_smaller,
                previous_smaller,
            )
            self._extend(previous_smaller, sizes)

            repetition_keys = (
                groups[block_indices]
                + last_indices.repeat(sizes)
                - np.arange(len(members))
            )
            yield np.array(
                [members, slots, repetition_keys, next_smaller.repeat(sizes)], np.int32
            )
            block_starts, group_ends = (
                block_starts[groups > block_starts],
                groups[groups > block_starts],
            )

    def _extend(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Move suffixes extended by the current prefix to new groups just above their old ones."""
        keys = self._group_of[suffixes].astype(np.int64) << 32 | repeat_counts
        order = keys.argsort(kind="stable")
        keys = keys[order]
        run_starts, moved_counts = find_runs(keys >> 32)
        old_groups = keys[run_starts] >> 32
        ends = self._end[old_groups] = self._end[old_groups] - moved_counts
        self._ending_at[ends[ends > old_groups]] = old_groups[ends > old_groups]
        run_starts, sizes = find_runs(keys)
        self._open(
            expand_ranges(ends, moved_counts)[0][run_starts],
            suffixes[order],
            run_starts,
            sizes,
        )

    def _open(
        self,
        groups: np.ndarray,
        members: np.ndarray,
        member_offsets: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self._group_of[members] = groups.repeat(sizes)
        self._end[groups], self._ending_at[groups + sizes] = groups + sizes, groups
        self._list_start[groups], self._list_size[groups] = (
            self._listed + member_offsets,
            sizes,
        )
        self._lists[self._listed : self._listed + len(members)] = members
        self._listed += len(members)


def _flag_repeated_strings(
    pieces: ByteSequences, blocks: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of all repeated substrings and of one occurrence per distinct substring.

    Identical pieces are deduplicated before suffix sorting and weighted by their count.
    """
    block_order = blocks.argsort(kind="stable")
    starts = pieces.bounds[block_order]
    sizes = np.diff(pieces.bounds)[block_order]
    encoded_pieces = pieces.excerpts(starts, starts + sizes).dictionary_encode()
    unique_pieces = ByteSequences(encoded_pieces.dictionary)
    unique_ids = encoded_pieces.indices.to_numpy()
    _, first_indices, piece_counts = np.unique(
        unique_ids, return_index=True, return_counts=True
    )

    block_starts = unique_pieces.bounds[
        find_runs(blocks[block_order[first_indices]])[0]
    ]
    suffix_array = sort_suffixes(
        unique_pieces.codes(), np.append(block_starts, len(unique_pieces.data))
    )
    positions, piece_indices = expand_ranges(
        unique_pieces.bounds[:-1], sizes[first_indices] - length + 1
    )
    weights = np.zeros(len(suffix_array), np.int32)
    weights[positions] = piece_counts[piece_indices]
    suffix_array = suffix_array.compress(weights[suffix_array] > 0)

    run_starts, run_lengths = runs_from_breaks(
        _neighbors_differ(unique_pieces.data, suffix_array, length), len(suffix_array)
    )
    occurrences = np.zeros(len(weights), np.int32)
    occurrences[suffix_array] = np.add.reduceat(
        weights[suffix_array], run_starts
    ).repeat(run_lengths)
    is_repeated, is_first = np.zeros((2, len(pieces.data)), bool)
    offsets, piece_indices = expand_ranges(0, sizes - length + 1)
    is_repeated[starts[piece_indices] + offsets] = (
        occurrences[unique_pieces.bounds[unique_ids[piece_indices]] + offsets] > 1
    )
    source_offsets = (starts[first_indices] - unique_pieces.bounds[:-1]).repeat(
        sizes[first_indices]
    )
    is_first[suffix_array[run_starts] + source_offsets[suffix_array[run_starts]]] = True
    return is_repeated, is_first


def _neighbors_differ(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Return whether the substrings at consecutive ``starts`` differ, comparing them in chunks."""
    substrings = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=1)
    chunks = (
        substrings[starts[offset : offset + 4097]]
        for offset in range(0, len(starts), 4096)
    )
    return np.concatenate([chunk[1:] != chunk[:-1] for chunk in chunks])
