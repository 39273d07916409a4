"""Compute document shingle sets and the MinHash labels that index them in the LSH forest."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.arrays import to_list_array, sizes_to_offsets, mix64
from starmart.llm.words import Words

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, roots array<long>, paths array<long>, digits array<long>"

# Number of tree levels below the root depth; each level is one byte of the path.
PATH_LEVELS = 8

_DIGITS_PER_LONG = 16
_ACCEPTED_MISS_RATE = 1e-5
_SCREEN_DEVIATIONS = 5
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their word shingle sets meet the Jaccard ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8
    trees: int = 24

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.trees < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words and trees must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, so rounding can't reject pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def root_depth(self) -> int:
        """The longest prefix length with an acceptable false negative rate at the threshold, or 1 if there is none."""
        miss_rates = {
            depth: (1 - self.threshold**depth) ** self.trees for depth in range(1, 9)
        }
        return max(
            (
                depth
                for depth, rate in miss_rates.items()
                if rate <= _ACCEPTED_MISS_RATE
            ),
            default=1,
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the count per text."""
        words = Words(texts)
        padding = self.shingle_words - 1
        # Zero-pad each text so that one with fewer than shingle_words words still yields a shingle.
        padded = np.insert(words.hashes(), np.repeat(words.firsts[1:], padding), 0)
        shingles = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(self.shingle_words):
            shingles = mix64(shingles + padded[offset : offset + len(shingles)])
        starts = words.firsts[:-1] + padding * np.arange(len(texts))
        counts = np.maximum(words.counts - padding, words.counts > 0)
        sets = [
            _sorted_distinct(shingles[start : start + count])
            for start, count in zip(starts, counts)
        ]
        return np.concatenate(sets), np.array([len(hashes) for hashes in sets])

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set as a list of signed hashes."""
        shingles, sizes = self.shingle_sets(texts)
        return to_list_array(shingles.view(np.int64), sizes)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute the ``SKETCH_SCHEMA`` columns for each text.

        ``fingerprint`` is a digest of the full shingle set. Each tree uses its own slice of the min-hashes:
        the first ``root_depth`` are hashed into a root, and the rest each contribute one byte to a path.
        ``digits`` holds four bits of every min-hash, for estimating similarity.
        """
        shingles, sizes = self.shingle_sets(texts)
        depth = self.root_depth + PATH_LEVELS
        signatures = _min_hashes(
            shingles,
            sizes,
            math.ceil(self.trees * depth / _DIGITS_PER_LONG) * _DIGITS_PER_LONG,
        )
        labels = signatures[:, : self.trees * depth].reshape(
            len(sizes), self.trees, depth
        )
        roots = labels[:, :, :-PATH_LEVELS].sum(axis=2)
        paths = _pack_hashes(labels[:, :, -PATH_LEVELS:])
        digits = _pack_hashes(signatures.reshape(len(sizes), -1, _DIGITS_PER_LONG))
        digests = [
            xxhash.xxh3_128_digest(hashes.tobytes())
            for hashes in np.split(shingles, np.cumsum(sizes)[:-1])
        ]
        columns = [
            pa.array(sizes),
            pa.array(digests),
            *map(_matrix_to_list_array, (roots, paths, digits)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "fingerprint", "roots", "paths", "digits"]
        )

    def may_be_reached(self, left_col: str, right_col: str) -> Column:
        """Return a predicate that is false only if two signatures differ far more than expected at the threshold."""

        def count_mismatches(left: Column, right: Column) -> Column:
            bits = left.bitwiseXOR(right)
            for shift in (2, 1):
                bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
            return F.bit_count(bits.bitwiseAND(0x1111111111111111))

        mismatches = F.aggregate(
            F.zip_with(left_col, right_col, count_mismatches),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        num_digits = F.size(left_col) * _DIGITS_PER_LONG
        rate = (1 - self.threshold) * 15 / 16
        return mismatches <= num_digits * rate + _SCREEN_DEVIATIONS * F.sqrt(
            num_digits * rate * (1 - rate)
        )


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _min_hashes(shingles: np.ndarray, sizes: np.ndarray, num_hashes: int) -> np.ndarray:
    """Compute ``num_hashes`` min-hashes per set. Each permutation multiplies by an odd number modulo 2**32."""
    seeds = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64) * _HASH_MULTIPLIER)
    elements = shingles.astype(np.uint32) | 1
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    permuted = np.empty_like(elements)
    minima = np.empty((num_hashes, len(starts)), np.uint32)
    for factor, row in zip(seeds.astype(np.uint32) | 1, minima):
        np.minimum.reduceat(
            np.multiply(elements, factor, out=permuted), starts, out=row
        )
    signatures = np.zeros((len(sizes), num_hashes), np.uint64)
    signatures[sizes > 0] = mix64(minima.T + seeds)
    return signatures


def _pack_hashes(hashes: np.ndarray) -> np.ndarray:
    """Pack equal-width prefixes of the hashes along the last axis into 64 bits, first hash in the high bits."""
    bits = 64 // hashes.shape[-1]
    return (
        (hashes >> (64 - bits)) << np.arange(0, 64, bits, dtype=np.uint64)[::-1]
    ).sum(axis=-1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(
        matrix.ravel().view(np.int64), np.full(len(matrix), matrix.shape[1])
    )
