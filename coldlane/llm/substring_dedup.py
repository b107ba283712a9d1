"""Remove passages that appeared earlier in the corpus, using relative Lempel-Ziv parsing.

Text is factorized greedily against an indexed reference: each factor is the longest word sequence
that occurs at an earlier position in the reference (Kuruppu, Puglisi and Zobel, SPIRE 2010). The
reference is the corpus itself, partitioned into blocks by ``repeats``, so each piece of a document
is parsed against exactly those blocks that could yield a long factor.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from coldlane.llm.arrays import expand_ranges, build_suffix_array
from coldlane.llm.repeats import RepeatSearchConfig, remove_repeats
from coldlane.llm.texts import WordSequences, with_kept_text


def remove_earlier_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by position in the document, and the first is kept.
    Words are split on ASCII whitespace and compared exactly.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (merged, in word offsets, end exclusive) and
    ``kept_text``, which preserves the whitespace around removed spans. Null or empty text has no
    words and is left unchanged. Long text is not truncated. Duplicate rows count as one document
    and get the same result. A null ``doc_id`` sorts last, and different texts with the same id are
    ordered by hash. Empty input returns an empty DataFrame.
    """
    search = RepeatSearchConfig(
        WordSequences, window, max(2 * window // 5, 1), _flag_previously_seen_windows
    )
    return with_kept_text(remove_repeats(docs, search))


class ReferenceIndex:
    """A suffix array over delimited texts for finding the longest match at an earlier position."""

    def __init__(self, symbols: np.ndarray, max_text_length: int):
        suffix_array, self._rank = build_suffix_array(symbols)
        # Sparse table: level k holds the minimum start position of 2**k adjacent sorted suffixes.
        self._earliest = [np.pad(np.int32(suffix_array), 1, constant_values=-1)]
        while (width := 2 ** (len(self._earliest) - 1)) < len(
            level := self._earliest[-1]
        ):
            self._earliest.append(np.minimum(level[:-width], level[width:]))
        self._suffixes = sliding_window_view(
            np.pad(symbols, (0, max_text_length)), max_text_length + 1
        )

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of the longest earlier match for each position.

        The best match is the nearest suffix in sorted order, on either side, that starts earlier.
        """
        lower = self._rank[positions] + 1
        upper = lower + 1
        for exponent, min_starts in reversed(list(enumerate(self._earliest))):
            width = 2**exponent
            lower -= width * (min_starts.take(lower - width, mode="clip") > positions)
            upper += width * (min_starts.take(upper, mode="clip") > positions)
        candidates = self._earliest[0][[lower - 1, upper]]
        return (
            (self._suffixes[candidates] == self._suffixes[positions])
            .argmin(axis=2)
            .max(axis=0)
        )

    def factorize(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute a greedy factorization, vectorized across texts.

        Returns factor starts and sizes, sorted by start. Literals have size 0.
        """
        factors = []
        while len(starts):
            sizes = self.longest_match(starts)
            factors.append((starts, sizes))
            starts = starts + np.maximum(sizes, 1)
            starts, ends = starts[starts < ends], ends[starts < ends]
        starts, sizes = np.concatenate(factors, axis=1)
        order = starts.argsort()
        return starts[order], sizes[order]


def _flag_previously_seen_windows(
    pieces: WordSequences, _blocks: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of previously seen windows and first occurrences. All blocks share one index."""
    encoded_words = pieces.spellings().dictionary_encode()
    symbols = pieces.separated(
        encoded_words.indices.to_numpy(), len(encoded_words.dictionary)
    )
    lengths = np.diff(pieces.bounds)
    piece_starts = pieces.bounds[:-1] + np.arange(len(lengths))
    index = ReferenceIndex(symbols, lengths.max())
    starts, sizes = index.factorize(piece_starts, piece_starts + lengths)

    is_seen, is_window_start = np.zeros((2, len(symbols)), bool)
    is_seen[expand_ranges(starts, (sizes - window + 1).clip(0))[0]] = True
    boundary_windows = _find_boundary_windows(starts, sizes, window)
    is_seen[boundary_windows] = index.longest_match(boundary_windows) >= window
    is_window_start[expand_ranges(piece_starts, lengths - window + 1)[0]] = True
    is_word = symbols < len(encoded_words.dictionary)
    return is_seen[is_word], (is_window_start & ~is_seen)[is_word]


def _find_boundary_windows(
    starts: np.ndarray, sizes: np.ndarray, window: int
) -> np.ndarray:
    """Return the starts of windows that cross a factor boundary but may still occur earlier.

    If a window occurs earlier, so does its part after the boundary, so the next factor must extend
    at least to the end of the window.
    """
    ends = starts + sizes
    min_starts = np.maximum(starts[:-1] + 1, ends[:-1] - window + 1)
    max_starts = np.minimum(ends[:-1] - 1, ends[1:] - window)
    return expand_ranges(
        min_starts, (max_starts - min_starts + 1).clip(0) * (ends[:-1] == starts[1:])
    )[0]
