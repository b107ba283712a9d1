"""NumPy routines for the work that tasks do on one bounded batch of text."""

from collections.abc import Callable

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def expand_ranges(
    starts: np.ndarray | int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all the given ranges, one range after another, and the range of each."""
    owners = np.arange(len(sizes)).repeat(sizes)
    return np.arange(len(owners)) + (starts + sizes - sizes.cumsum())[owners], owners


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and how long it is."""
    return runs_from_breaks(values[1:] != values[:-1], len(values))


def runs_from_breaks(breaks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs of ``size`` elements, given which neighbors lie in two runs."""
    edges = np.ones(size + 1, bool)
    edges[1:-1] = breaks
    bounds = edges.nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal spans that the given ones cover; touching spans join."""
    starts, ends = np.sort(starts), np.sort(ends)
    first, sizes = runs_from_breaks(starts[1:] > ends[:-1], len(starts))
    return starts[first], ends[first + sizes - 1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def reduce_sliding_windows(
    values: np.ndarray, length: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Fold every ``length`` consecutive values by doubling; the last two parts may overlap."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive symbols."""

    def combine(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
        hashes = head * _HASH_MULTIPLIER
        hashes ^= hashes >> 29
        hashes += tail
        return hashes

    return (
        reduce_sliding_windows(symbols.astype(np.uint64, copy=False), length, combine)
        * _HASH_MULTIPLIER
    )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes' starts in sorted order and their ranks, by prefix doubling of the tied ones.

    The last symbol must occur nowhere else.
    """
    size = len(symbols)
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = tied = np.arange(size)
    keys, compared = symbols.astype(np.int64), 1
    while len(slots):
        by_key = stable_argsort(keys)
        tied = order[slots] = tied[by_key]
        first, sizes = find_runs(keys[by_key])
        rank[tied] = slots[first].repeat(sizes)
        still_tied = (sizes > 1).repeat(sizes)
        slots, tied = slots[still_tied], tied[still_tied]
        keys = rank[tied] * size + rank[tied + compared]
        compared *= 2
    return order, rank


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable argsort of natural numbers; several times faster if key and index share a word."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return keys.argsort(kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)
