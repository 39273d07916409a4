"""Tests that the contamination search matches a brute-force scan even though it skips positions."""

import random
import re

import pytest

from starmart.llm.decontamination import drop_contaminated, find_benchmark_passages
from tests.llm.support import EDGE_CASE_ROWS, VERY_LONG_TEXT, make_documents_df
from tests.support import collect_sorted_rows


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items, window):
    tokens = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(len(item_tokens), window)
        ngrams = {
            tuple(item_tokens[start : start + ngram_size])
            for start in range(len(item_tokens) - ngram_size + 1)
        } - {()}
        for start in range(len(tokens)):
            if tuple(tokens[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(tokens),
        sorted(matched_positions),
        sorted(str(item_id) for item_id in matched_item_ids - {None}),
    )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@pytest.mark.parametrize(
    ("window", "bytes_per_scan"), [(10, 2**20), (5, 2**20), (1, 2**20), (10, 400)]
)
def test_matches_brute_force_with_small_vocabulary_and_overlaps(
    spark, window, bytes_per_scan
):
    rng = random.Random(window)

    def make_text(word_count):
        return "".join(
            rng.choice(["a", "A", "é", "comprehensibly"]) + rng.choice(" ,\n")
            for _ in range(word_count)
        )

    items = [
        (item_id, make_text(word_count))
        for item_id, word_count in enumerate([3, 5, 7, 9, 10, 11, 15, 20, 30, 40, 4, 6])
    ]
    rows = [
        (doc_id, make_text(rng.choice([0, 3, 12, 700]))) for doc_id in range(60)
    ] + [(-1, items[8][1])] * 2
    result_df = find_benchmark_passages(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        window,
        bytes_per_scan,
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*row, *brute_force_contamination(row[1], items, window)) for row in rows
    )


def test_match_requires_full_passage_in_one_document(spark):
    passage = "one two three four five six seven eight nine ten".split()
    texts = [
        passage[:5],
        passage[5:],
        passage[:9],
        [*passage[:4], "FÍVE", *passage[5:]],
        ["So:", *passage],
    ]
    documents_df = make_documents_df(
        spark, enumerate(map(" ".join, texts)), partitions=1
    )
    clean_df = drop_contaminated(
        documents_df, make_benchmark_df(spark, [(1, "-".join(passage).upper())])
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [(0,), (1,), (2,), (3,)]


@pytest.mark.parametrize("bytes_per_scan", [2**20, 150])
def test_handles_edge_case_rows(spark, odd_documents, bytes_per_scan):
    items = [
        (10, VERY_LONG_TEXT[-90:]),
        *[(9, VERY_LONG_TEXT[:90])] * 2,
        (None, "日本語"),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    rows = find_benchmark_passages(
        odd_documents, make_benchmark_df(spark, items), bytes_per_scan=bytes_per_scan
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert (row.n_words, row.hit_words, row.item_ids) == brute_force_contamination(
            row.text, items, 10
        )
        assert row.digest == row.row == "extra"


def test_handles_empty_tables(spark, odd_documents, no_documents):
    assert drop_contaminated(
        odd_documents, make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        drop_contaminated(
            no_documents, make_benchmark_df(spark, [(1, "word")])
        ).collect()
        == []
    )
