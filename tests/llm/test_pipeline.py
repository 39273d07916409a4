"""Tests that each pipeline stage affects only the documents injected for it. The credential is fake."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.scratch import write_through
from tests.llm.support import make_documents_df, make_prose, words
from tests.support import collect_sorted_rows

CLEAN_DOCS = {
    doc_id: f"{make_prose(60, doc_id)}\n{make_prose(90, -doc_id)}"
    for doc_id in range(1, 60)
}
JUNK_DOCS = {doc_id: " | ".join(words(50, doc_id)) for doc_id in range(100, 130)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: CLEAN_DOCS[2] + " Also."}
LEAK = 300
WITH_SECRET = 400
QUESTION = make_prose(25, "question")
INJECTED_DOCS = {
    LEAK: f"{make_prose(80, 'leak')} {QUESTION}",
    WITH_SECRET: f"{make_prose(150, 'secret')} Use password=9f3a7c1e5b2d8046ab.",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents_df = make_documents_df(
        spark, (CLEAN_DOCS | JUNK_DOCS | DUPLICATE_DOCS | INJECTED_DOCS).items()
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in [*CLEAN_DOCS, *JUNK_DOCS]
    ]
    tables = {
        "documents": documents_df.selectExpr(
            "*", "'en' AS lang", "'web' AS source", "bigint(length(text)) AS n_chars"
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_affects_only_its_target_documents(spark, corpus):
    current_df = original_df = spark.read.parquet(f"{corpus}/documents.parquet")
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [JUNK_DOCS, DUPLICATE_DOCS, [LEAK], []]
    ):
        previous_df = current_df
        current_df = write_through(stage(spark, current_df, corpus))
        assert current_df.dtypes == original_df.dtypes
        assert collect_sorted_rows(
            previous_df.join(current_df, "doc_id", "left_anti"), "doc_id"
        ) == [(doc_id,) for doc_id in removed_ids]
    changed_df = current_df.exceptAll(original_df).select(
        "doc_id", F.right("text", F.lit(18)), F.length("text") - F.col("n_chars")
    )
    assert collect_sorted_rows(changed_df) == [(WITH_SECRET, "password=[SECRET].", 0)]


def test_pipeline_packs_remaining_documents(spark, corpus):
    assert collect_sorted_rows(corpus_pipeline.run(spark, corpus), "doc_id") == [
        (doc_id,) for doc_id in [*CLEAN_DOCS, WITH_SECRET]
    ]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality", [None, None, 1, 2, 3, 4, 5, 6, 7, 7, 8]),
        ("near_dedup", [None, None, 1, 2, 3, 4, 5, 7, 8]),
        ("decontamination", [None, None, 1, 2, 3, 4, 5, 6, 7, 7, 8]),
        ("secret_scan", [None, None, 1, 2, 3, 4, 5, 6, 7, 7, 8]),
        ("packing", [None, None, 1, 2, 3, 4, 5, 6, 7, 7, 8]),
    ],
)
def test_handles_edge_case_rows(
    spark, corpus, odd_documents, no_documents, name, expected
):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, odd_documents, corpus)
    assert collect_sorted_rows(
        result_df.filter("piece = 0") if name == "packing" else result_df, "doc_id"
    ) == [(doc_id,) for doc_id in expected]
    assert name == "packing" or result_df.dtypes == odd_documents.dtypes
    assert stage(spark, no_documents, corpus).collect() == []
