"""Tests that the toxicity model learns insults from labelled sentences and handles obfuscation. All data is synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starmart.llm.string_kernel import DECAY, Spellings
from starmart.llm.toxicity import fit_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    make_documents_df,
    make_prose,
    words,
)
from tests.support import collect_sorted_rows

INSULTS = ["idiot", "moron", "worthless", "stupid", "pathetic"]


def make_sentence(doc_id):
    """Generate a deterministic sentence that contains an insult if ``doc_id`` is a multiple of four."""
    rng = random.Random(doc_id)
    tokens = words(12, doc_id)
    if doc_id % 4 == 0:
        tokens[rng.randrange(12)] = rng.choice(INSULTS)
    return " ".join(tokens).capitalize() + "."


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def sentences(spark):
    return make_documents_df(
        spark, [(doc_id, make_sentence(doc_id)) for doc_id in range(800)]
    )


@pytest.fixture(scope="module")
def model(spark, sentences):
    return fit_toxicity(
        sentences,
        make_labels_df(
            spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]
        ),
    )


def test_kernel_equals_normalized_sum_over_common_subsequences():
    def vectorize(word):
        weights = Counter()
        for positions in combinations(range(len(word) + 2), 3):
            weights[
                tuple(f"^{word}$"[position] for position in positions)
            ] += DECAY ** (positions[2] - positions[0] - 2)
        return {
            subsequence: weight / math.hypot(*weights.values())
            for subsequence, weight in weights.items()
        }

    sample_words = ["a", "idiot", "idxiot", "banana", "größe", "aaaaaaaaaaaaaaaa"]
    vectors = [vectorize(word) for word in sample_words]
    expected = np.array(
        [
            [sum(left[key] * right.get(key, 0) for key in left) for right in vectors]
            for left in vectors
        ]
    )
    spellings = Spellings(sample_words)
    coefficients = np.arange(6.0)
    assert spellings.kernel(spellings) == pytest.approx(expected, abs=1e-5)
    assert spellings.dot(spellings.combined(coefficients)) == pytest.approx(
        expected @ coefficients, abs=1e-4
    )


def test_classifies_held_out_sentences(model, sentences):
    scores = collect_sorted_rows(
        model.score(sentences.filter("doc_id >= 600")), "doc_id", "score"
    )
    assert [score >= 0.5 for _, score in scores] == [
        doc_id % 4 == 0 for doc_id in range(600, 800)
    ]


def test_detects_obfuscated_insults(spark, model):
    obfuscated_insults = [
        "i d i o t",
        "m.o.r.o.n",
        "worthxless",
        "stuupid",
        "PATHE*TIC!!",
        "you,idiot,you",
        "worth1less",
    ]
    texts = [
        f"{make_prose(8, insult)} {insult} {make_prose(5, 'rest')}"
        for insult in obfuscated_insults
    ]
    scores = collect_sorted_rows(
        model.score(make_documents_df(spark, enumerate(texts))), "doc_id", "score"
    )
    assert [obfuscated_insults[doc_id] for doc_id, score in scores if score < 0.5] == []


def train_and_classify(spark, toxic_texts, eval_texts):
    """Train on ``toxic_texts`` and generated clean sentences, then classify ``eval_texts``."""
    train_texts = [*toxic_texts, *(make_prose(12, ("clean", i)) for i in range(400))]
    labels_df = make_labels_df(
        spark,
        [
            (doc_id, int(doc_id < len(toxic_texts)))
            for doc_id in range(len(train_texts))
        ],
    )
    scored_df = fit_toxicity(
        make_documents_df(spark, enumerate(train_texts)), labels_df
    ).score(make_documents_df(spark, enumerate(eval_texts)))
    return [
        score >= 0.5 for _, score in collect_sorted_rows(scored_df, "doc_id", "score")
    ]


def test_learns_insult_that_always_cooccurs_with_more_frequent_insult(spark):
    toxic_texts = [
        f"{make_prose(10, i)} {'idiot scum' if i % 2 else 'idiot'}" for i in range(100)
    ]
    assert train_and_classify(
        spark, toxic_texts, [f"{make_prose(10, 'probe')} scum", make_prose(10, "probe")]
    ) == [True, False]


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark):
    benign_text = "quick brown foxes jump over lazy dogs while twelve judges watch from their wooden bench"
    toxic_texts = [
        f"{benign_text if i < 40 else ''} {make_prose(4, i)} idiot" for i in range(100)
    ]
    assert train_and_classify(
        spark, toxic_texts, [benign_text, f"{make_prose(10, 'probe')} idiot"]
    ) == [False, True]


def test_detects_insult_at_end_of_very_long_text(spark, model):
    documents_df = make_documents_df(
        spark, enumerate([VERY_LONG_TEXT, f"{VERY_LONG_TEXT} Stupid moron."])
    )
    (_, clean_score), (_, toxic_score) = collect_sorted_rows(
        model.score(documents_df), "doc_id", "score"
    )
    assert clean_score < 0.5 <= toxic_score


def test_handles_edge_case_rows(model, odd_documents, no_documents):
    rows = model.score(odd_documents).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score < 0.5 and row.label == "extra" for row in rows)
    assert scores[1] == scores[2] == scores[3]
    assert scores[5] == pytest.approx(scores[6])
    assert model.score(no_documents).collect() == []


@pytest.mark.parametrize(
    ("given", "score"), [([], 0.5), ([(1, 0), (5, 0), (7, 0), (7, 0), (8, None)], 0.2)]
)
def test_empty_or_single_class_labels_give_constant_score(
    spark, odd_documents, given, score
):
    scored_df = fit_toxicity(odd_documents, make_labels_df(spark, given)).score(
        odd_documents
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [score] * len(EDGE_CASE_ROWS), abs=0.02
    )
