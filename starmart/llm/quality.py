"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

The CRF labels each line good or bad from its own features, those of the adjacent lines and the previous
label. The forward-backward marginals, weighted by line length, give the fraction of a document that is
good, which is then calibrated into a score. Scoring runs in a single pass without a shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.arrays import to_list_array, explode_indices
from starmart.llm.fitting import Calibration, sample_labelled_texts, logistic_regression
from starmart.llm.random_fields import NO_PARENT, RandomField, Trees
from starmart.llm.tasks import apply_text_udf
from starmart.llm.words import Words, concat_utf8

BAD, GOOD = 0, 1

_SENTENCE_ENDS = ".!?"
_PROSE_MARKS = _SENTENCE_ENDS + ",;:'\"()-"
_SYMBOLS = "".join(mark for mark in string.punctuation if mark not in _PROSE_MARKS)
_CHARACTER_CLASSES = (string.ascii_uppercase, string.digits, _PROSE_MARKS, _SYMBOLS)
# Lookup table from a byte to its 1-based character class index, or 0 if it belongs to none.
_CLASS_OF_BYTE = bytes(
    sum(n * (chr(byte) in chars) for n, chars in enumerate(_CHARACTER_CLASSES, 1))
    for byte in range(256)
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted line-level CRF and the calibration that maps a document's ``good_share`` to its score."""

    field: RandomField
    calibration: Calibration

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1), ``good_share`` and ``line_scores`` (one per non-blank line).

        Scores depend only on the full ``text``, so identical texts get identical scores. A null, empty or
        blank text has no lines and a ``good_share`` of 0. The row count is preserved.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            lines = _LineChains(texts)
            line_scores = self.field.marginals(lines.chains)[:, GOOD]
            good_share = lines.weighted_mean(line_scores)
            columns = [
                pa.array(self.calibration(good_share)),
                pa.array(good_share),
                to_list_array(line_scores, lines.counts),
            ]
            return pa.StructArray.from_arrays(columns, column_names)

        column_names = ["score", "good_share", "line_scores"]
        scores = apply_text_udf(
            documents.sparkSession,
            score_batch,
            "score double, good_share double, line_scores array<double>",
        )
        return documents.withColumns({name: scores[name] for name in column_names})


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 2000,
    max_bytes: int = 8 * 2**20,
) -> QualityModel:
    """Fit a model on up to ``max_examples`` labelled documents totalling at most ``max_bytes``; label 1 is good.

    Labels are per document, so line labels are inferred. All lines of a good document are labelled good. Lines
    of a bad document are labelled bad unless a per-line logistic regression classifies them as good.
    With single-class labels, every text scores near that class; with no labels, every text scores 0.5.
    """
    texts, is_good = sample_labelled_texts(
        documents, labels, label, max_examples, max_bytes
    )
    lines = _LineChains(texts)
    weak_labels = is_good[lines.text_of_line]
    sample_weights = (
        len(weak_labels)
        / 2
        / np.bincount(weak_labels, minlength=2)[weak_labels.astype(int)]
    )
    predicted_good = (
        lines.own_features
        @ logistic_regression(
            lines.own_features, weak_labels, sample_weights, penalty=1
        )
        > 0
    )
    line_labels = np.where(weak_labels | predicted_good, GOOD, BAD)
    crf = RandomField.fit(
        lines.chains, line_labels, states=2, edge_kinds=2, penalty=0.3
    )
    return QualityModel(
        crf,
        Calibration.fit(
            lines.weighted_mean(crf.marginals(lines.chains)[:, GOOD]), is_good
        ),
    )


class _LineChains:
    """The non-blank lines of a batch of texts, represented as one CRF chain per text."""

    def __init__(self, texts: pa.Array):
        lines_by_text = pc.split_pattern(texts, "\n")
        lines = pc.utf8_trim_whitespace(lines_by_text.flatten())
        lengths = pc.utf8_length(lines).to_numpy()
        self.text_of_line = explode_indices(
            pc.list_value_length(lines_by_text).to_numpy()
        )[0][lengths > 0]
        self.counts = np.bincount(self.text_of_line, minlength=len(texts))
        self.own_features = _extract_line_features(
            lines.filter(pa.array(lengths > 0)), self.text_of_line
        )
        self._lengths = lengths[lengths > 0]

        position = explode_indices(self.counts)[1]
        has_previous = position > 0
        has_next = position + 1 < self.counts[self.text_of_line]
        previous_features = (
            np.roll(self.own_features, 1, axis=0) * has_previous[:, None]
        )
        next_features = np.roll(self.own_features, -1, axis=0) * has_next[:, None]
        parent = np.where(has_previous, np.arange(len(position)) - 1, NO_PARENT)
        self.chains = Trees(
            np.hstack([self.own_features, previous_features, next_features]),
            parent,
            position,
            has_previous * 1,
        )

    def weighted_mean(self, line_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``line_values`` for each text, weighted by line length."""
        weighted_sum, total_length = (
            np.bincount(self.text_of_line, self._lengths * x, len(self.counts))
            for x in (line_values, 1)
        )
        return weighted_sum / np.maximum(total_length, 1)


def _extract_line_features(lines: pa.Array, text_of_line: np.ndarray) -> np.ndarray:
    """Compute language-independent surface features for each line, scaled to roughly [0, 1]."""
    content, offsets = concat_utf8(lines)
    data = np.frombuffer(content, np.uint8)
    sizes = np.diff(offsets)
    classes = np.frombuffer(content.translate(_CLASS_OF_BYTE), np.uint8)
    class_counts = [
        np.diff(np.searchsorted(np.flatnonzero(classes == n + 1), offsets))
        for n in range(len(_CHARACTER_CLASSES))
    ]

    words = Words(lines)
    word_counts = np.maximum(words.counts, 1)
    line_of_word = np.repeat(np.arange(len(lines)), words.counts)
    line_word_keys = line_of_word << 36 | (words.hashes() >> 28).view(np.int64)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(line_of_word[mask], minlength=len(lines)) / word_counts

    is_duplicate = np.ones(len(lines), bool)
    text_line_keys = text_of_line << 32 | lines.dictionary_encode().indices.to_numpy()
    is_duplicate[np.unique(text_line_keys, return_index=True)[1]] = False
    return np.column_stack(
        [
            np.ones(len(lines)),
            np.log(sizes) / 8,
            1 / word_counts,
            np.minimum(sizes / word_counts / 12, 2),
            *[count / sizes for count in class_counts],
            *[np.minimum(count / word_counts, 1) for count in class_counts],
            word_fraction(words.sizes == 1),
            word_fraction(words.sizes <= 3),
            word_fraction(words.sizes > 20),
            word_fraction(np.diff(line_word_keys, prepend=-1) == 0),
            word_fraction(np.diff(np.sort(line_word_keys), prepend=-1) == 0),
            np.isin(data[offsets[1:] - 2], list(_SENTENCE_ENDS.encode())),
            np.isin(data[offsets[:-1]], list(string.ascii_lowercase.encode())),
            is_duplicate,
        ]
    )
