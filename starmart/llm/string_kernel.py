"""A word-level support vector machine (SVM) using the gap-weighted subsequence kernel of Lodhi et al. (2002).

Two words are similar if they contain the same three characters in the same order. The characters need
not be adjacent: each skipped character multiplies the weight by ``DECAY``. The Nystroem method approximates
the full kernel matrix from the kernel values against a set of landmark words. Since the kernel is an inner
product over subsequences, the fitted landmark coefficients reduce to a single weight per subsequence.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np

from starmart.llm.fitting import minimise

DECAY = 0.7
MAX_WORD_LENGTH = 16

# Alphabet: start and end markers, one symbol for all digits, a to z, and the rest shared by other letters.
_ALPHABET_SIZE = 64
_START = 0
_END = 1
_DIGIT = 2
_FIRST_LATIN = 3
_FIRST_OTHER = 29
_WORDS_PER_BATCH = 256


class Spellings:
    """Lowercase words of 1 to ``MAX_WORD_LENGTH`` characters, represented as unit vectors of subsequence weights."""

    def __init__(self, words: Sequence[str]):
        code_points = (
            np.array(words, f"U{MAX_WORD_LENGTH}")
            .view(np.int32)
            .reshape(-1, MAX_WORD_LENGTH)
        )
        self._lengths = np.count_nonzero(code_points, axis=1) + 2
        self._symbols = np.full((len(words), MAX_WORD_LENGTH + 2), _START, np.uint8)
        self._symbols[:, 1:-1] = _build_symbol_table()[code_points]
        self._symbols[np.arange(len(words)), self._lengths - 1] = _END
        self._scales = np.empty(len(words), np.float32)
        for rows, symbols in self._by_length():
            self._scales[rows] = _self_kernel(symbols) ** -0.5

    def __len__(self) -> int:
        return len(self._lengths)

    def dot(self, subsequence_weights: np.ndarray) -> np.ndarray:
        """Return the inner product of each word vector with ``subsequence_weights``."""
        products = np.empty(len(self), np.float32)
        for rows, subsequences, weights in self._subsequences():
            products[rows] = subsequence_weights[subsequences] @ weights
        return products * self._scales

    def combined(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the sum of the word vectors, weighted by ``coefficients``."""
        total = np.zeros(_ALPHABET_SIZE**3)
        for rows, subsequences, weights in self._subsequences():
            np.add.at(
                total,
                subsequences,
                np.outer(coefficients[rows] * self._scales[rows], weights),
            )
        return total.astype(np.float32)

    def kernel(self, landmarks: "Spellings") -> np.ndarray:
        """Return the normalised kernel matrix between these words and the landmarks."""
        vocab = np.unique(
            np.concatenate(
                [
                    subsequences.ravel()
                    for _, subsequences, _ in landmarks._subsequences()
                ]
            )
        )
        vocab_index = np.full(_ALPHABET_SIZE**3, len(vocab))
        vocab_index[vocab] = np.arange(len(vocab))
        vectors = np.zeros((len(vocab) + 1, len(landmarks)), np.float32)
        for rows, subsequences, weights in landmarks._subsequences():
            np.add.at(
                vectors,
                (vocab_index[subsequences], rows[:, None]),
                np.outer(landmarks._scales[rows], weights),
            )
        kernel_matrix = np.empty((len(self), len(landmarks)), np.float32)
        for rows, subsequences, weights in self._subsequences():
            kernel_matrix[rows] = [
                weights @ vectors[indices] for indices in vocab_index[subsequences]
            ]
        return kernel_matrix * self._scales[:, None]

    def _by_length(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for length in np.unique(self._lengths):
            matching_rows = np.flatnonzero(self._lengths == length)
            for start in range(0, len(matching_rows), _WORDS_PER_BATCH):
                rows = matching_rows[start : start + _WORDS_PER_BATCH]
                yield rows, self._symbols[rows, :length].astype(np.int32)

    def _subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for rows, symbols in self._by_length():
            (first, second, third), weights = _triples(symbols.shape[1])
            yield rows, (
                symbols[:, first] * _ALPHABET_SIZE + symbols[:, second]
            ) * _ALPHABET_SIZE + symbols[:, third], weights


@dataclass(frozen=True)
class KernelMachine:
    """A fitted SVM. Words with a positive margin are assigned to the positive class."""

    subsequence_weights: np.ndarray
    bias: float

    def margins(self, words: Spellings) -> np.ndarray:
        """Return the decision function value for each word."""
        return words.dot(self.subsequence_weights) + np.float32(self.bias)

    @classmethod
    def constant(cls, margin: float) -> "KernelMachine":
        """Return a model that predicts the same margin for every word."""
        return cls(np.zeros(_ALPHABET_SIZE**3, np.float32), margin)

    @classmethod
    def fit(
        cls,
        words: Spellings,
        labels: np.ndarray,
        costs: np.ndarray,
        landmarks: Spellings,
    ) -> "KernelMachine":
        """Minimise the squared hinge loss, weighted by per-word ``costs``, in the subspace spanned by the landmarks."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            landmarks.kernel(landmarks).astype(float)
        )
        above_tolerance = eigenvalues > 1e-4
        whitening = (
            eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
        ).astype(np.float32)
        features = np.column_stack(
            [words.kernel(landmarks) @ whitening, np.ones(len(words))]
        )

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            slack = np.maximum(1 - labels * (features @ weights), 0)
            return (
                weights @ weights / 2 + costs @ slack**2,
                weights - 2 * (costs * labels * slack) @ features,
            )

        weights = minimise(objective, np.zeros(features.shape[1]), steps=150)
        return cls(landmarks.combined(whitening @ weights[:-1]), float(weights[-1]))


@cache
def _build_symbol_table() -> np.ndarray:
    symbol_table = np.resize(
        np.arange(_FIRST_OTHER, _ALPHABET_SIZE, dtype=np.uint8), 0x110000
    )
    symbol_table[ord("a") : ord("z") + 1] = np.arange(_FIRST_LATIN, _FIRST_OTHER)
    symbol_table[ord("0") : ord("9") + 1] = _DIGIT
    return symbol_table


@cache
def _triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    positions = np.array(list(combinations(range(length), 3))).T
    return positions, (DECAY ** (positions[2] - positions[0] - 2)).astype(np.float32)


def _self_kernel(symbols: np.ndarray) -> np.ndarray:
    """Compute k(w, w): for each middle-character match, multiply the match weights before and after it, then sum."""
    positions = np.arange(symbols.shape[1])
    gap_weights = np.triu(DECAY ** (positions - positions[:, None] - 1.0), 1).astype(
        np.float32
    )
    match = (symbols[:, :, None] == symbols[:, None, :]).astype(np.float32)
    return np.einsum(
        "wij,wij,wij->w",
        match,
        gap_weights.T @ match @ gap_weights,
        gap_weights @ match @ gap_weights.T,
    )
