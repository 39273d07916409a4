"""Toxicity scoring with a string-kernel support vector machine (SVM) robust to spacing and inserted characters.

The SVM assigns a margin to every word, and a sentence or longer text is scored from its most toxic words,
so insults aren't averaged out in a long document. Labels apply to sentences or texts rather than words,
which makes training a multiple-instance learning problem (Andrews et al., 2002): words from clean texts are
negatives, and each toxic text contributes its currently highest-scoring word (the witness) as a positive.
Scoring runs in a single pass without a shuffle.
"""

import random
import re
import string
import uuid
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.arrays import max_per_list, explode_indices
from starmart.llm.fitting import Calibration, sample_labelled_texts
from starmart.llm.string_kernel import MAX_WORD_LENGTH, KernelMachine, Spellings
from starmart.llm.tasks import apply_text_udf
from starmart.llm.words import WordCache

# Margins of a clearly clean and a clearly toxic word. Values outside this range add no signal and are clipped.
_CLEAN, _TOXIC = -1.0, 1.0
# Fraction of toxic words at which the density feature saturates, as they are no longer incidental.
_DENSITY_THRESHOLD = 0.01
# A word must be this many times more frequent in toxic texts than in clean ones to be a witness.
_SUSPICIOUS_EXCESS = 4
# A word that is the witness for fewer texts than this may be noise, so it gets a lower sample weight.
_FULL_CONFIDENCE_VOTES = 8
_RECURRENCE_THRESHOLD = 5
# If a text has more significantly toxic words than this, assume near-duplicates of it inflated their counts.
_MAX_TOXIC_WORDS_PER_TEXT = 8
_TRAINING_ROUNDS = 4
_NEGATIVES_PER_ROUND = 800
_OBFUSCATIONS_PER_WORD = 6
_SVM_COST = 10.0

_ALPHANUMERIC = re.compile(r"[^\W_]+")
_SPACED_OUT = re.compile(r"(?<!\w)\w(?:[ .*_-]{1,3}\w(?!\w)){3,}")
_MAY_BE_SPACED_OUT = r" \pL[ .*_-]{1,3}\pL[ .*_-]"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted word-level SVM and the calibration that converts word margins into a text-level score."""

    machine: KernelMachine = field(compare=False)
    calibration: Calibration = field(compare=False)
    identity: uuid.UUID = field(default_factory=uuid.uuid4)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` column with values from 0 to 1.

        The score depends only on ``text``, which is read in full, so identical texts get the same score.
        Null, empty and wordless texts are scored as clean. Each input row produces one output row.
        """

        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.calibration(_extract_text_features(texts, _get_margin_cache(self)))
            )

        return documents.withColumn(
            "score", apply_text_udf(documents.sparkSession, toxicity, "double")
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    num_landmarks: int = 512,
    max_examples: int = 3000,
    max_bytes: int = 12 * 2**20,
) -> ToxicityModel:
    """Train on at most ``max_examples`` labelled sentences or texts, up to ``max_bytes`` in total. Label 1 is toxic.

    If the labels contain only one class, every text scores near that class. With no labels, every text scores 0.5.
    """
    texts, is_toxic = sample_labelled_texts(
        documents, labels, label_col, max_examples, max_bytes
    )
    examples = _TrainingExamples(texts, is_toxic)
    has_both_classes = examples.in_toxic.any() and examples.in_clean.any()
    svm = (
        _fit_kernel_machine(examples, num_landmarks)
        if has_both_classes
        else KernelMachine.constant(_CLEAN)
    )
    features = _extract_text_features(texts, _build_margin_cache(svm))
    return ToxicityModel(svm, Calibration.fit(features, is_toxic, penalty=0.05))


def _extract_text_features(texts: pa.Array, margin_cache: WordCache) -> np.ndarray:
    """Return the two highest word margins and the toxic word density for each text."""
    margins, counts = margin_cache.for_words_of(_collapse_spaced_letters(texts))
    margins = margins.to_numpy()
    candidate_idx = np.flatnonzero(margins > _CLEAN)
    text_idx = np.searchsorted(np.cumsum(counts), candidate_idx, "right")
    margins = margins[candidate_idx]
    top_margins = np.full((len(texts), 2), _CLEAN)
    rank = explode_indices(np.bincount(text_idx, minlength=len(texts)))[1]
    top_margins[text_idx[rank < 2], rank[rank < 2]] = margins[
        np.lexsort((-margins, text_idx))
    ][rank < 2]
    density = np.bincount(
        text_idx, np.clip(margins + 0.5, 0, 1), len(texts)
    ) / np.maximum(counts, 1)
    return np.column_stack([top_margins, np.minimum(density / _DENSITY_THRESHOLD, 1)])


def _collapse_spaced_letters(texts: pa.Array) -> pa.Array:
    """Collapse spaced-out letters such as ``i d i o t`` into one word."""
    mask = pc.match_substring_regex(texts, _MAY_BE_SPACED_OUT)
    collapsed = [
        _SPACED_OUT.sub(lambda match: match[0].replace(" ", ""), text)
        for text in texts.filter(mask).to_pylist()
    ]
    return pc.replace_with_mask(texts, mask, pa.array(collapsed, texts.type))


def _token_variants(token: str) -> list[str]:
    """Return the alphanumeric parts of a whitespace-delimited token, plus the whole token without punctuation.

    Variants too long for the kernel are split into overlapping windows that cover their full length.
    """
    parts = _ALPHANUMERIC.findall(token.lower())
    if len(parts) > 1:
        parts.append("".join(parts))
    if len(token) < MAX_WORD_LENGTH:
        return parts
    stride = MAX_WORD_LENGTH // 2
    return [
        part[i : i + MAX_WORD_LENGTH]
        for part in parts
        for i in range(0, max(len(part) - stride, 1), stride)
    ]


@lru_cache(maxsize=1)
def _get_margin_cache(model: ToxicityModel) -> WordCache:
    """Return the model's per-process margin cache, so successive tasks reuse it."""
    return _build_margin_cache(model.machine)


def _build_margin_cache(svm: KernelMachine) -> WordCache:
    def compute_max_margins(tokens: list[str]) -> pa.Array:
        variants = [_token_variants(token) for token in tokens]
        margins = svm.margins(Spellings([word for words in variants for word in words]))
        counts = np.fromiter(map(len, variants), np.int64)
        return pa.array(max_per_list(np.clip(margins, _CLEAN, _TOXIC), counts, _CLEAN))

    return WordCache(compute_max_margins)


class _TrainingExamples:
    """An index of the distinct words in each labelled text, with document frequencies per class."""

    def __init__(self, texts: pa.Array, is_toxic: np.ndarray):
        vocab: dict[str, int] = {}
        ids_per_text = [np.zeros(0, np.int32)]
        for text in _collapse_spaced_letters(texts):
            words = dict.fromkeys(
                word
                for token in dict.fromkeys(text.as_py().split())
                for word in _token_variants(token)
            )
            ids_per_text.append(
                np.array(
                    [vocab.setdefault(word, len(vocab)) for word in words], np.int32
                )
            )
        self.words = np.array(list(vocab), object)
        self.spellings = Spellings(self.words)
        self._counts = np.array([len(words) for words in ids_per_text[1:]], np.int64)
        self._word = np.concatenate(ids_per_text)
        self._is_toxic = np.repeat(is_toxic, self._counts)
        self.in_toxic = np.bincount(self._word[self._is_toxic], minlength=len(vocab))
        self.in_clean = np.bincount(self._word[~self._is_toxic], minlength=len(vocab))

    def witness_counts(self, word_scores: np.ndarray) -> np.ndarray:
        """For each word, count the toxic texts in which it has the highest score."""
        scores = word_scores[self._word]
        is_max = scores == np.repeat(
            max_per_list(scores, self._counts, 0), self._counts
        )
        return np.bincount(
            self._word[is_max & self._is_toxic], minlength=len(self.words)
        )

    def proven_insults(self) -> np.ndarray:
        """Return a mask of words significantly overrepresented in toxic texts, excluding likely near-duplicate texts."""
        is_significant = self._beyond_chance(self.in_toxic)[self._word]
        text_idx = np.repeat(np.arange(len(self._counts)), self._counts)
        is_original = (
            np.bincount(text_idx, is_significant)[text_idx] <= _MAX_TOXIC_WORDS_PER_TEXT
        )
        return self._beyond_chance(
            np.bincount(
                self._word[is_original & self._is_toxic], minlength=len(self.words)
            )
        )

    def _beyond_chance(self, toxic_counts: np.ndarray) -> np.ndarray:
        """Run a likelihood-ratio test strict enough to expect less than one false positive across the vocabulary."""
        counts = np.stack([toxic_counts, self.in_clean])
        totals = np.array([self.in_toxic.sum(), self.in_clean.sum()])
        expected = np.outer(totals / totals.sum(), np.maximum(counts.sum(axis=0), 1))
        log_likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
            axis=0
        )
        return (toxic_counts > expected[0]) & (
            log_likelihood_ratio > np.log(len(self.words))
        )

    def first_suspicion(self) -> np.ndarray:
        """Return each word's initial score: the highest toxic-to-clean frequency ratio of its character 4-grams."""
        padded = pa.array([f" {word} " for word in self.words])
        ngrams = pa.concat_arrays(
            [
                pc.utf8_slice_codeunits(padded, pos, pos + 4)
                for pos in range(MAX_WORD_LENGTH - 1)
            ]
        )
        counts = np.maximum(
            np.minimum(pc.utf8_length(padded).to_numpy(), MAX_WORD_LENGTH + 2) - 3, 1
        )
        word_idx, pos = explode_indices(counts)
        ngram_ids = (
            ngrams.take(pos * len(padded) + word_idx)
            .dictionary_encode()
            .indices.to_numpy()
        )
        toxic = np.bincount(ngram_ids, self.in_toxic[word_idx])
        clean = np.bincount(ngram_ids, self.in_clean[word_idx])
        expected = clean * toxic.sum() / clean.sum()
        return max_per_list((toxic / (expected + 1))[ngram_ids], counts, 0)


def _fit_kernel_machine(
    examples: _TrainingExamples, num_landmarks: int
) -> KernelMachine:
    """Alternate between selecting witnesses and fitting the SVM to separate them from hard negatives."""
    rng = random.Random(0)
    prior_odds = examples.in_toxic.sum() / examples.in_clean.sum()
    is_candidate = (
        examples.in_toxic > _SUSPICIOUS_EXCESS * prior_odds * examples.in_clean
    )
    clean_idx = np.flatnonzero(~is_candidate)
    negatives = np.array(
        rng.sample(clean_idx.tolist(), min(len(clean_idx), _NEGATIVES_PER_ROUND)),
        np.int64,
    )
    margins = examples.first_suspicion()
    svm = KernelMachine.constant(_CLEAN)
    # Also select from each text the word that recurs most in toxic texts, so a common insult doesn't mask rarer ones.
    recurrence = is_candidate * examples.in_toxic / (prior_odds * examples.in_clean + 1)
    is_selected = (
        examples.witness_counts(np.argsort(np.argsort(recurrence, kind="stable"))) > 0
    )
    # An insult that always co-occurs with a more common one is never selected, so it must pass the significance test.
    base_votes = examples.in_toxic * (
        is_selected & (recurrence >= _RECURRENCE_THRESHOLD)
        | is_candidate & examples.proven_insults()
    )
    for round_number in range(_TRAINING_ROUNDS):
        votes = np.maximum(
            examples.witness_counts(np.where(is_candidate, margins, -np.inf))
            * is_candidate,
            base_votes,
        )
        if round_number:
            votes = np.maximum(votes, is_candidate & (margins > 0))
        if not votes.any():
            break
        positives = np.argsort(-votes, kind="stable")[: np.count_nonzero(votes)]
        hard_negatives = clean_idx[
            np.argsort(-margins[clean_idx], kind="stable")[:_NEGATIVES_PER_ROUND]
        ]
        negatives = np.union1d(negatives, hard_negatives)
        obfuscated = [
            _obfuscate(word, rng)
            for word in examples.words[positives]
            for _ in range(_OBFUSCATIONS_PER_WORD)
        ]

        words = [*examples.words[positives], *obfuscated, *examples.words[negatives]]
        labels = np.repeat([1, -1], [len(positives) + len(obfuscated), len(negatives)])
        positive_weights = np.minimum(votes[positives] / _FULL_CONFIDENCE_VOTES, 1)
        obfuscated_weights = np.repeat(
            positive_weights / _OBFUSCATIONS_PER_WORD, _OBFUSCATIONS_PER_WORD
        )
        sample_weights = np.concatenate(
            [positive_weights, obfuscated_weights, np.ones(len(negatives))]
        )
        landmark_idx = np.concatenate(
            [positives[: num_landmarks // 2], hard_negatives]
        )[:num_landmarks]
        svm = KernelMachine.fit(
            Spellings(words),
            labels,
            _SVM_COST * sample_weights,
            Spellings(examples.words[landmark_idx]),
        )
        margins = svm.margins(examples.spellings)
    return svm


def _obfuscate(word: str, rng: random.Random) -> str:
    """Return the word with one character duplicated or a random character inserted."""
    pos = rng.randrange(len(word))
    return (
        word[:pos]
        + rng.choice([word[pos], rng.choice(string.ascii_lowercase + "0")])
        + word[pos:]
    )
