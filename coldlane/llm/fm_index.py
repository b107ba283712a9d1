"""An FM-index (Ferragina and Manzini, FOCS 2000) over one shard of word ids.

All methods are vectorized over their input arrays.
"""

import numpy as np

from coldlane.llm.arrays import build_suffix_array


class RankBitVector:
    """A packed bit vector that supports constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = popcounts.cumsum() - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] >> np.uint64(positions & 63) & 1).astype(
            bool
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        preceding_bits = self._words[positions >> 6] & (
            (1 << np.uint64(positions & 63)) - 1
        )
        return self._ones_before[positions >> 6] + np.bitwise_count(preceding_bits)


class WaveletTree:
    """A wavelet tree for symbol rank queries, stored as one bit vector per level (wavelet matrix).

    Levels partition on the least significant bit first, so the leaves are sorted by symbol and a
    traversal from a position ends at the number of smaller symbols plus the symbol's rank.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for depth in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << depth) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols that precede each position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for depth, level in enumerate(self._levels):
            bits = level[positions] if symbols is None else symbols >> depth & 1
            ones = level.rank(positions)
            positions = np.where(bits, level.zeros + ones, positions - ones)
        return positions


class FmIndex:
    """A phrase search index over a symbol sequence, which must end with a unique sentinel.

    Stores the Burrows-Wheeler transform as a wavelet tree, and samples the suffix array at every
    ``sampling``-th text position.
    """

    def __init__(self, symbols: np.ndarray, sampling: int = 16):
        suffix_array, suffix_ranks = build_suffix_array(symbols)
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffix_array - 1])
        sample_mask = np.zeros(len(suffix_array), bool)
        sample_mask[suffix_ranks[::sampling]] = True
        self._is_sampled = RankBitVector(sample_mask)
        self._samples = suffix_array[sample_mask]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and row count of each phrase in ``symbols`` by backward search."""
        row_ranges = np.tile([[0], [self._size]], len(starts))
        active_phrases = np.arange(len(starts))
        remaining = lengths
        while len(active_phrases):
            remaining = remaining - 1
            low, high = row_ranges[:, active_phrases] = self._transform.sorted_rank(
                row_ranges[:, active_phrases],
                symbols[starts[active_phrases] + remaining],
            )
            is_active = (low < high) & (remaining > 0)
            active_phrases = active_phrases[is_active]
            remaining = remaining[is_active]
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to the nearest sample."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._transform.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps += 1
        return positions
