"""Wu-Manber multi-pattern search for word sequences, using words as the alphabet.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994).
"""

import numpy as np

from starmart.llm.arrays import mix64, explode_indices
from starmart.llm.words import Words

_MAX_BLOCK_LENGTH = 3
# The text is split into lanes with one cursor each, so NumPy can advance all cursors in one vectorised step.
_LANE_WORDS = 256


class WuManber:
    """Searches for the sequences of ``length`` words that begin at ``starts`` in ``patterns``.

    Identical patterns are deduplicated; ``first_alike`` maps each pattern to the start of its canonical copy.
    """

    def __init__(self, patterns: Words, starts: np.ndarray, length: int):
        self.length, self._patterns = length, patterns
        self._block = max(1, min(_MAX_BLOCK_LENGTH, length // 2))
        self._bits = min(26, (64 * length * len(starts)).bit_length())

        # Shift table: for each block, how far a cursor can skip before a pattern containing that block could end.
        max_shift = min(length - self._block + 1, 255)
        self._shifts = np.full(2**self._bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(patterns, starts + length - 1 - shift)] = shift

        keys = self._bucket_keys(patterns, starts)
        _, canonical, inverse = np.unique(keys, return_index=True, return_inverse=True)
        canonical = starts[canonical[inverse]]
        self.first_alike = np.where(
            self._same_words(patterns, starts, canonical), canonical, starts
        )
        distinct_idx = np.flatnonzero(self.first_alike == starts)
        distinct_idx = distinct_idx[np.argsort(keys[distinct_idx])]
        self._keys = keys[distinct_idx]
        self._starts = starts[distinct_idx]

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the pattern start of every match. Matches never cross text boundaries."""
        positions = self._possible_ends(words) - (self.length - 1)
        positions = positions[
            words.text_of(positions) == words.text_of(positions + self.length - 1)
        ]
        keys = self._bucket_keys(words, positions)
        lower_bounds = np.searchsorted(self._keys, keys)
        candidate_idx, offsets = explode_indices(
            np.searchsorted(self._keys, keys, "right") - lower_bounds
        )
        positions = positions[candidate_idx]
        starts = self._starts[lower_bounds[candidate_idx] + offsets]
        is_match = self._same_words(words, positions, starts)
        return positions[is_match], starts[is_match]

    def _possible_ends(self, words: Words) -> np.ndarray:
        cursors = np.arange(self.length - 1, len(words), _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(words))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(words, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_ends)

    def _slots(self, words: Words, ends: np.ndarray) -> np.ndarray:
        return _hash_runs(words, ends - self._block + 1, self._block) >> (
            64 - self._bits
        )

    def _bucket_keys(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Build sort keys: the last block's hash selects the bucket, and the prefix hash orders entries within it."""
        suffix_hash = self._slots(words, starts + self.length - 1)
        prefix_hash = _hash_runs(words, starts, self.length - self._block)
        return suffix_hash << (64 - self._bits) | prefix_hash >> self._bits

    def _same_words(
        self, words: Words, positions: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        is_match = np.ones(len(positions), bool)
        for offset in range(self.length):
            is_match &= words.equal(positions + offset, self._patterns, starts + offset)
        return is_match


def _hash_runs(words: Words, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = mix64(hashes + words.hashes(starts + offset))
    return hashes
