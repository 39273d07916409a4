"""Tests that the line-level quality classifier separates prose from synthetic junk on held-out documents."""

import random

import pytest

from starmart.llm.fitting import sample_labelled_texts
from starmart.llm.quality import fit_quality
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, make_prose, words
from tests.support import collect_sorted_rows

JUNK_GENERATORS = [
    " | ".join,
    lambda tokens: " ".join(f"{word}$$$" for word in tokens),
    lambda tokens: " ".join(word for word in tokens[:6] for _ in range(8)),
]


def make_document(doc_id):
    """Generate a document's text. IDs divisible by three produce junk, which may start with a line of prose."""
    rng = random.Random(doc_id)
    line_specs = [
        (rng.randint(10, 60), (doc_id, line_index))
        for line_index in range(rng.randint(2, 8))
    ]
    if doc_id % 3:
        return "\n".join(make_prose(*spec) for spec in line_specs)
    return "\n".join(
        [make_prose(8, doc_id)] * (doc_id % 2)
        + [JUNK_GENERATORS[doc_id // 3 % 3](words(*spec)) for spec in line_specs]
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int").coalesce(1)


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents_df(
        spark, [(doc_id, make_document(doc_id)) for doc_id in range(300)]
    )


@pytest.fixture(scope="module")
def labels(spark):
    invalid_labels = [(None, 1), (250, None), (999, 0)]
    return make_labels_df(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(200)] + invalid_labels
    )


@pytest.fixture(scope="module")
def model(corpus, labels):
    return fit_quality(corpus, labels)


def test_classifies_held_out_documents(model, corpus):
    scores = collect_sorted_rows(
        model.score(corpus.filter("doc_id >= 200")), "doc_id", "score"
    )
    assert [score > 0.5 for _, score in scores] == [
        doc_id % 3 > 0 for doc_id in range(200, 300)
    ]


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    lines = [
        make_prose(90, "a"),
        make_prose(60, "b"),
        JUNK_GENERATORS[0](words(30, "c")),
        JUNK_GENERATORS[0](words(25, "d")),
        make_prose(80, "e"),
    ]
    scored_row = model.score(
        make_documents_df(spark, [(1, "\n\n".join(lines))])
    ).first()
    assert [score > 0.5 for score in scored_row.line_scores] == [
        True,
        True,
        False,
        False,
        True,
    ]
    weighted_sum = sum(
        len(line) * score for line, score in zip(lines, scored_row.line_scores)
    )
    assert scored_row.good_share == pytest.approx(weighted_sum / sum(map(len, lines)))


def test_sample_respects_limits_and_is_independent_of_partitioning(corpus, labels):
    texts, is_good = sample_labelled_texts(
        corpus, labels, "quality", max_examples=20, max_bytes=2**20
    )
    assert (len(texts), is_good.sum()) == (20, 10)
    assert (
        sample_labelled_texts(corpus.repartition(5), labels, "quality", 20, 2**20)[0]
        == texts
    )
    capped_sample = sample_labelled_texts(
        corpus, labels, "quality", max_examples=20, max_bytes=5000
    )[0].to_pylist()
    assert 0 < sum(map(len, capped_sample)) <= 5000
    assert set(capped_sample) < set(texts.to_pylist())


def test_handles_edge_case_rows(model, odd_documents, no_documents):
    rows = model.score(odd_documents).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 and row.label == "extra" for row in rows)
    assert all(
        rows_by_id[doc_id].line_scores == [] and rows_by_id[doc_id].score < 0.1
        for doc_id in (1, 2, 3)
    )
    assert (len(rows_by_id[4].line_scores), round(rows_by_id[4].score)) == (4000, 1)
    assert rows_by_id[5].score == pytest.approx(rows_by_id[6].score)
    assert model.score(no_documents).collect() == []


@pytest.mark.parametrize(
    ("given", "score"), [([], 0.5), ([(1, 1), (5, 1), (7, 1), (7, 1)], 0.8)]
)
def test_empty_or_single_class_labels_yield_constant_score(
    spark, odd_documents, given, score
):
    scored_df = fit_quality(odd_documents, make_labels_df(spark, given)).score(
        odd_documents
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [score] * len(EDGE_CASE_ROWS), abs=0.02
    )
