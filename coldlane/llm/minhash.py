"""Shingling, MinHash signatures, LSH banding and BayesLSH candidate pruning."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, shiftrightunsigned

from coldlane.llm.arrays import hash_ngrams, mix64
from coldlane.llm.texts import WordSequences, to_list_array, map_texts, to_struct_array

# Signatures store two bits per MinHash value, so a batch of 32 fills one long. The bits of two
# different values collide with probability 0.25.
_HASH_BATCH_SIZE = 32
_RANDOM_MATCH_PROBABILITY = 0.25
_LOW_BITS_MASK = 0x5555555555555555
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative rate for near-duplicate detection.

    Two texts are near-duplicates if their shingle sets (``shingle_words`` consecutive words per
    shingle) have a Jaccard similarity of at least ``percent`` / 100. A pair exactly at the
    threshold is missed with probability at most ``miss``, split evenly between banding and pruning.
    That probability drops sharply for more similar pairs.
    """

    percent: int = 75
    shingle_words: int = 5
    miss: float = 1e-5
    band_rows: int = 4
    batches: int = 8

    def __post_init__(self):
        if not (0 < self.percent < 100 and 0 < self.miss < 1):
            raise ValueError(
                "percent must lie between 0 and 100, and miss between 0 and 1"
            )

    @property
    def bands(self) -> int:
        """Number of LSH bands needed to keep banding's false negative rate within ``miss / 2``."""
        collision_probability = (self.percent / 100) ** self.band_rows
        return math.ceil(math.log(self.miss / 2) / math.log1p(-collision_probability))

    def sketch(self) -> Column:
        """Compute ``n_shingles``, a shingle set ``fingerprint`` and LSH ``buckets`` for ``text``."""

        def compute_sketches(texts: pa.Array) -> pa.Array:
            shingle_sets = list(self._shingle_sets(texts))
            minhashes = _compute_minhashes(
                shingle_sets, first=0, count=self.bands * self.band_rows
            )
            rows = minhashes.reshape(
                len(shingle_sets), self.band_rows, self.bands
            ).transpose(1, 0, 2)
            band_seeds = mix64(np.arange(self.bands, dtype=np.uint64))
            buckets = reduce(lambda acc, row: mix64(acc + row), rows, band_seeds)
            digests = [
                blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets
            ]
            return to_struct_array(
                n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
                fingerprint=pa.array(digests),
                buckets=_matrix_to_list_array(buckets),
            )

        return map_texts(
            compute_sketches, "n_shingles long, fingerprint binary, buckets array<long>"
        )

    def profile(self) -> Column:
        """Compute hashed ``shingles`` and a ``signature`` independent of the bands for ``text``."""

        def compute_profiles(texts: pa.Array) -> pa.Array:
            shingle_sets = list(self._shingle_sets(texts))
            minhashes = _compute_minhashes(
                shingle_sets,
                self.bands * self.band_rows,
                self.batches * _HASH_BATCH_SIZE,
            )
            bits = (mix64(minhashes) & 3).reshape(
                len(shingle_sets), self.batches, _HASH_BATCH_SIZE
            )
            packed = (bits << 2 * np.arange(_HASH_BATCH_SIZE, dtype=np.uint64)).sum(
                axis=2
            )
            shingles = to_list_array(
                np.cumsum([0, *map(len, shingle_sets)]),
                np.concatenate(shingle_sets).view(np.int64),
            )
            return to_struct_array(
                shingles=shingles, signature=_matrix_to_list_array(packed)
            )

        return map_texts(
            compute_profiles, "shingles array<long>, signature array<long>"
        )

    def is_plausible(self, signature: Column, other_signature: Column) -> Column:
        """Check whether two signatures pass BayesLSH pruning, stopping at the first failed batch."""

        def count_matches(batch: int) -> Column:
            diff_bits = signature[batch].bitwiseXOR(other_signature[batch])
            mismatch_flags = diff_bits.bitwiseOR(
                shiftrightunsigned(diff_bits, 1)
            ).bitwiseAND(_LOW_BITS_MASK)
            return _HASH_BATCH_SIZE - bit_count(mismatch_flags)

        cumulative_matches = accumulate(map(count_matches, range(self.batches)))
        checks = zip(cumulative_matches, self.agreements_needed(), strict=True)
        return reduce(
            lambda a, b: a & b, (count >= min_matches for count, min_matches in checks)
        )

    def agreements_needed(self) -> list[int]:
        """Return the minimum cumulative hash matches needed to pass pruning after each batch.

        Implements BayesLSH (Satuluri and Parthasarathy, VLDB 2012). Under a uniform prior, the
        posterior probability that the match rate is at least r, given m matches in n hashes, is
        P(Binomial(n + 1, r) <= m). The factor 1 - r makes the bound also hold for each individual
        pair, regardless of the prior.
        """
        match_rate = (
            _RANDOM_MATCH_PROBABILITY
            + (1 - _RANDOM_MATCH_PROBABILITY) * self.percent / 100
        )
        error_bound = self.miss / 2 / self.batches * (1 - match_rate)

        def compute_min_matches(trials: int) -> int:
            binomial_pmf = reduce(np.convolve, [[1 - match_rate, match_rate]] * trials)
            return int(binomial_pmf.cumsum().searchsorted(error_bound))

        return [
            compute_min_matches(batch * _HASH_BATCH_SIZE + 1)
            for batch in range(1, self.batches + 1)
        ]

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets that share ``overlap`` shingles meet the Jaccard threshold."""
        overlap = overlap.cast("long")
        total_size = size.cast("long") + other_size
        return (100 + self.percent) * overlap >= self.percent * total_size

    def _shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield sorted, distinct 64-bit shingle hashes per text, padding short texts to one shingle."""
        words = WordSequences(texts, lower=True)
        pad_length = self.shingle_words - 1
        padded = np.insert(words.codes(), words.bounds[1:].repeat(pad_length), 0)
        hashes = hash_ngrams(padded, self.shingle_words)
        lengths = np.diff(words.bounds)
        starts = words.bounds[:-1] + pad_length * np.arange(len(lengths))
        ends = starts + np.maximum(lengths - pad_length, lengths > 0)
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            sorted_hashes = np.sort(hashes[start:end])
            yield np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )


def _compute_minhashes(
    shingle_sets: list[np.ndarray], first: int, count: int
) -> np.ndarray:
    """Compute each set's MinHash values for ``count`` permutations, starting at index ``first``."""
    seeds = np.arange(first + 1, first + count + 1, dtype=np.uint64)
    multipliers = mix64(seeds).astype(np.uint32)[:, None] | 1
    minhashes = np.full((len(shingle_sets), count), 2**32 - 1, np.uint32)
    for minhash_row, shingles in zip(minhashes, shingle_sets, strict=True):
        values = (shingles >> 32).astype(np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * values[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(minhash_row, permuted.min(axis=1), out=minhash_row)
    return minhashes.astype(np.uint64)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel().view(np.int64)
    )
