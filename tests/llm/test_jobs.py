"""Tests for the built-in jobs on the sample corpus, checked against reference SQL, labels or invariants."""

import html
import re
import zlib
from functools import partial
from statistics import mean

import duckdb
import pyarrow.parquet as pq
import pytest

from starmart.jobs import get_reference_sql
from starmart.llm import jobs
from starmart.session import run_concurrently
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows, collect_sorted_rows, sample_data


@pytest.fixture(scope="module")
def source():
    return sample_data("sf0.01")


@pytest.fixture(scope="module")
def texts(source):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{source}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "job", [jobs.near_duplicate_groups, jobs.nearest_embeddings, jobs.benchmark_overlap]
)
def test_job_matches_reference_sql(spark, source, job):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings"):
        connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
    result_df = job(spark, source)
    expected = connection.sql(get_reference_sql(job))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")],
)
def test_held_out_accuracy(spark, job, label):
    source = sample_data("sf0.1")
    scored_rows = (
        job(spark, source)
        .join(jobs.read_table(spark, source, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    for true_label in (0, 1):
        assert (
            mean(
                row.predicted == true_label
                for row in scored_rows
                if row.held_out and row[label] == true_label
            )
            >= 0.9
        )


def test_training_labels_exclude_held_out_documents(spark, source):
    assert all(
        zlib.crc32(str(row.doc_id).encode()) % 5
        for row in jobs.read_training_labels(spark, source).collect()
    )


def test_packing_covers_all_documents_with_near_minimal_sequence_count(
    spark, source, texts
):
    pieces = jobs.packed_pieces(spark, source).collect()
    assert {row.doc_id for row in pieces} == texts.keys()
    assert (
        len({row.sequence_id for row in pieces})
        <= sum(row.length for row in pieces) / 4096 + 2
    )


def test_shard_manifest_is_complete_and_balanced(spark, source, texts):
    manifest_df = jobs.balanced_shards(spark, source)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in sorted(texts.items())
    ]
    assert collect_sorted_rows(manifest_df, "doc_id", "size", "text_crc32") == expected
    shard_sizes = [
        size
        for _, size in collect_sorted_rows(manifest_df.groupBy("shard").sum("size"))
    ]
    assert len(shard_sizes) == 40
    assert max(shard_sizes) < 1.001 * min(shard_sizes)


def test_extracts_article_text_from_pages(spark, source):
    pages = pq.read_table(f"{source}/pages.parquet").to_pylist()
    articles = {
        page["page_id"]: re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ]
        for page in pages
    }
    expected = {
        page_id: " ".join(html.unescape(re.sub("<.*?>", " ", article)).split())
        for page_id, article in articles.items()
    }
    assert (
        dict(
            collect_sorted_rows(jobs.page_main_texts(spark, source), "page_id", "text")
        )
        == expected
    )


@pytest.mark.parametrize(
    ("job", "sensitive"),
    [
        (
            jobs.pseudonymised_documents,
            r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b(?:\d+\.){3}\d+\b",
        ),
        (
            jobs.redacted_secrets,
            r"(?i)(?<=password=)\w+|(?<=token = \")\w+|\bAKIA\w{16}",
        ),
    ],
)
def test_scrubs_sensitive_values_and_leaves_other_documents_unchanged(
    spark, configure, source, texts, job, sensitive
):
    configure({jobs.SURROGATE_KEY_SETTING: "a key for the tests"})
    scrubbed = dict(collect_sorted_rows(job(spark, source), "doc_id", "text"))
    matches = {doc_id: re.findall(sensitive, text) for doc_id, text in texts.items()}
    assert (
        {doc_id for doc_id in texts if scrubbed[doc_id] != texts[doc_id]}
        == {doc_id for doc_id in texts if matches[doc_id]}
        != set()
    )
    assert [
        value
        for doc_id in texts
        for value in matches[doc_id]
        if value in scrubbed[doc_id]
    ] == []


@pytest.mark.parametrize(
    "rows",
    [[row for row in EDGE_CASE_ROWS if len(row[1] or "") < 1000], []],
    ids=["odd", "empty"],
)
def test_per_document_jobs_preserve_row_count_on_edge_cases(
    spark, configure, tmp_path, rows
):
    configure({jobs.SURROGATE_KEY_SETTING: "a key for the tests"})
    tables = {
        "documents": ["doc_id", "text", "string(NULL) AS source"],
        "labels": [
            "doc_id",
            "int(nullif(doc_id % 3, 2)) AS quality",
            "int(doc_id % 2) AS toxic",
        ],
        "benchmark": ["doc_id AS item_id", "text"],
        "pages": ["doc_id AS page_id", "string(NULL) AS url", "text AS html"],
    }
    for name, columns in tables.items():
        make_documents_df(spark, rows, partitions=1).selectExpr(*columns).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    def count_output_rows(job):
        return len(job(spark, str(tmp_path)).collect())

    per_document_jobs = [
        jobs.pseudonymised_documents,
        jobs.packed_pieces,
        jobs.near_duplicate_groups,
        jobs.toxicity_scores,
        jobs.quality_scores,
        jobs.balanced_shards,
        jobs.page_main_texts,
        jobs.redacted_secrets,
        jobs.benchmark_overlap,
    ]
    assert run_concurrently(
        spark, [partial(count_output_rows, job) for job in per_document_jobs]
    ) == [len(rows)] * len(per_document_jobs)
