"""Shared training utilities for the small models: bounded sampling, optimisation and calibration."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tasks import to_valid_utf8
from starmart.scratch import write_through

FOLDS = 5


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set, used for evaluation rather than training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0


def bounded_sample(
    df: DataFrame, size: Column, max_examples: int, max_bytes: int
) -> pa.Table:
    """Sample distinct, untruncated rows in content hash order, up to ``max_examples`` and ``max_bytes``."""
    keyed = df.select(
        F.xxhash64("*").alias("key"), size.alias("size"), F.struct("*").alias("row")
    )
    sampled_keys = []
    for key, row_size in (
        keyed.select("key", "size")
        .distinct()
        .orderBy("key")
        .limit(max_examples)
        .collect()
    ):
        if row_size <= max_bytes:
            sampled_keys.append(f"{key}L")
            max_bytes -= row_size
    sample = (
        keyed.filter(f"key IN ({', '.join(sampled_keys) or 'NULL'})")
        .distinct()
        .select("key", "row.*")
    )
    return sample.toArrow().sort_by("key").drop_columns("key")


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_bytes: int,
) -> tuple[pa.Array, np.ndarray]:
    """Return a bounded sample of texts and their boolean labels, with up to half of ``max_examples`` per class.

    Labels that are null, or whose ``doc_id`` is null or unmatched, are ignored.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("boolean").alias("label")
    ).dropna()
    positives, negatives = (
        valid_labels.filter(F.col("label") == value)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples // 2)
        for value in (True, False)
    )
    texts = documents.select("doc_id", to_valid_utf8("text").alias("text"))
    examples = write_through(
        texts.join(F.broadcast(positives.union(negatives)), "doc_id").select(
            "text", "label"
        )
    )
    sample = bounded_sample(examples, F.octet_length("text"), max_examples, max_bytes)
    return sample["text"].combine_chunks(), sample["label"].to_numpy().astype(bool)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    steps: int = 100,
) -> np.ndarray:
    """Run L-BFGS with backtracking on a smooth convex ``objective`` that returns its value and gradient."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history)
        while (expected_decrease := -(gradient @ step)) > 1e-7 * max(1, abs(value)):
            new_value, new_gradient = objective(point + step)
            if new_value <= value - 1e-4 * expected_decrease:
                break
            step = step / 2
        else:
            return point
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1, np.linalg.norm(gradient))
    direction, alphas = gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = direction + step * (
            alpha - grad_delta @ direction / (step @ grad_delta)
        )
    return direction


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def logistic_regression(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a weighted logistic regression with L2 regularisation strength ``penalty`` and return its coefficients."""

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ coefficients
        loss = weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
        gradient = (weights * (logistic(log_odds) - targets)) @ features
        return (
            loss + penalty * coefficients @ coefficients / 2,
            gradient + penalty * coefficients,
        )

    return minimise(objective, np.zeros(features.shape[1]))


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: maps one or more raw model scores per text to the probability of the positive class."""

    coefficients: np.ndarray

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, penalty: float = 1e-3
    ) -> "Calibration":
        """Fit on Laplace-smoothed targets, so the slope stays finite when the classes are separable."""
        targets = np.where(
            labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
        )
        return cls(
            logistic_regression(
                _with_intercept(scores), targets, np.ones(len(scores)), penalty
            )
        )

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return logistic((_with_intercept(scores) * self.coefficients).sum(axis=1))


def _with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])
