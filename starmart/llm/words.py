"""Vectorised word operations on batches of texts, without creating a Python object per word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import sizes_to_offsets, mix64, explode_indices

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, each followed by a space, and their start offsets."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    return (
        padded.buffers()[2][: offsets[-1]].to_pybytes() if len(texts) else b""
    ), offsets


class Words:
    """Words split on ASCII ``separators``, with A-Z lowercased, indexed consecutively across all texts."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        content, offsets = concat_utf8(texts)
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        data = np.frombuffer(content.translate(translation_table) + b" " * 8, np.uint8)
        boundaries = np.flatnonzero(np.diff(data != ord(" "), prepend=False))
        self._eight_bytes_at = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        self._starts = boundaries[0::2].copy()
        self.sizes = boundaries[1::2] - self._starts
        self.firsts = np.searchsorted(self._starts, offsets)
        self.counts = np.diff(self.firsts)

    def __len__(self) -> int:
        return len(self.sizes)

    def text_of(self, indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.firsts, indices, "right") - 1

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each selected word, deterministic across machines."""
        starts = self._starts[indices]
        sizes = self.sizes[indices]
        hashes = mix64(self._load(starts, sizes)) + sizes.astype(np.uint64)
        long_idx = np.flatnonzero(sizes > 8)
        word_idx, chunk_idx = explode_indices((sizes[long_idx] - 1) // 8)
        word_idx = long_idx[word_idx]
        byte_offsets = 8 * (chunk_idx + 1)
        tail_chunks = self._load(
            starts[word_idx] + byte_offsets, sizes[word_idx] - byte_offsets
        )
        np.add.at(hashes, word_idx, mix64(tail_chunks + mix64(byte_offsets)))
        return mix64(hashes)

    def equal(
        self, indices: np.ndarray, other: "Words", other_indices: np.ndarray
    ) -> np.ndarray:
        """Return whether each selected word is byte-for-byte equal to the corresponding word in ``other``."""
        sizes = self.sizes[indices]
        is_equal = sizes == other.sizes[other_indices]
        pair_idx, chunk_idx = explode_indices(is_equal * ((sizes + 7) // 8))
        remaining_bytes = sizes[pair_idx] - 8 * chunk_idx
        chunks = self._load(
            self._starts[indices[pair_idx]] + 8 * chunk_idx, remaining_bytes
        )
        other_chunks = other._load(
            other._starts[other_indices[pair_idx]] + 8 * chunk_idx, remaining_bytes
        )
        is_equal[pair_idx[chunks != other_chunks]] = False
        return is_equal

    def _load(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self._eight_bytes_at[starts] & _LOW_BYTES[np.minimum(sizes, 8)]


class WordCache:
    """Caches the results of an expensive per-word function, since most words in a corpus repeat many times.

    Flat arrays with a sorted hash index use a fifth of the memory of a dict. When the cache exceeds
    ``max_bytes``, the least frequently used words are evicted. Eviction only affects performance.
    """

    _WORDS_PER_CALL = 10_000

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 32 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = compute([])
        self._hashes, self._rows, self._uses = np.zeros((3, 0), np.uint32)

    def for_words_of(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts on ASCII whitespace and return the result for every word and the word count of each text."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = word_lists.flatten().dictionary_encode()
        self._make_room()
        rows = self._rows_of(encoded.dictionary)
        self._uses[rows] += 1
        return (
            self._results.take(rows[encoded.indices.to_numpy()]),
            pc.list_value_length(word_lists).to_numpy(),
        )

    def _rows_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache row of each of the distinct ``words``, computing and inserting any cache misses."""
        strings = words.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, strings), np.int64, len(strings)).astype(
            np.uint32
        )
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        rows = np.zeros(len(words), np.uint32)
        is_miss = np.ones(len(words), bool)
        if len(self._words):
            rows[order] = self._rows.take(positions, mode="clip")
            is_miss = pc.not_equal(self._words.take(rows), words).to_numpy(
                zero_copy_only=False
            )

        misses = order[is_miss[order]]
        positions = positions[is_miss[order]]
        rows[misses] = len(self._words) + np.arange(len(misses))
        batches = (
            strings[misses[i : i + self._WORDS_PER_CALL]]
            for i in range(0, len(misses), self._WORDS_PER_CALL)
        )
        self._results = pa.concat_arrays(
            [self._results, *(self._compute(batch.tolist()) for batch in batches)]
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._hashes = np.insert(self._hashes, positions, hashes[misses])
        self._rows = np.insert(self._rows, positions, rows[misses])
        self._uses = np.pad(self._uses, (0, len(misses)))
        return rows

    def _make_room(self) -> None:
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes + 3 * self._rows.nbytes
            > self._max_bytes
        ):
            keep_mask = np.ones(len(self._words), bool)
            keep_mask[
                np.argsort(self._uses, kind="stable")[: len(keep_mask) // 4 + 1]
            ] = False
            self._words, self._results = self._words.filter(
                keep_mask
            ), self._results.filter(keep_mask)
            index_mask = keep_mask[self._rows]
            row_mapping = np.cumsum(keep_mask, dtype=np.uint32) - 1
            self._hashes, self._rows = (
                self._hashes[index_mask],
                row_mapping[self._rows[index_mask]],
            )
            self._uses = self._uses[keep_mask]
