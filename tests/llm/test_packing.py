"""Tests that sequence packing preserves every document's tokens and wastes little capacity."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.packing import assemble_sequences, best_fit_decreasing, pack_documents
from starmart.llm.tokens import Encoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_prose,
    tokenizer_file,
)

END = 1


def assert_valid_packing(pieces, rows, capacity):
    """Assert that the pieces match the tokenized rows and are contiguous within capacity. Return the sequence count."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    sequences = defaultdict(list)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, END], "<u4"
        )
        for start in range(0, len(token_ids), capacity):
            expected[
                doc_id,
                start // capacity,
                start,
                token_ids[start : start + capacity].tobytes(),
            ] += 1
    assert (
        Counter((row.doc_id, row.piece, row.start, bytes(row.ids)) for row in pieces)
        == expected
    )
    for row in pieces:
        assert len(row.ids) == 4 * row.length
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        assert sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(vocabulary):
    tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
    encoder = Encoder(Path(tokenizer_file(vocabulary)).read_text(encoding="utf-8"))
    edge_cases = [
        " ",
        "\n",
        "\x1c",
        "\xa0",
        " ",
        "́",
        "'s",
        "ΟΔΟΣ",
        "İ",
        "word",
        "12",
        ".",
        "!,",
        "<|endoftext|>",
    ]

    @settings(deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(edge_cases) | st.text(max_size=3)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_same_token_ids(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        token_ids, token_counts = encoder.encode(pa.array(texts))
        assert (token_ids.tolist(), token_counts.tolist()) == (
            sum(expected, []),
            [len(ids) for ids in expected],
        )

    assert_same_token_ids()


def test_best_fit_prefers_tightest_bin_over_first():
    first_item, offset, fill = best_fit_decreasing(np.array([1, 7, 5, 4, 3]), 10)
    assert (first_item.tolist(), offset.tolist(), fill.tolist()) == (
        [2, 1, 2, 2, 1],
        [9, 0, 0, 5, 7],
        [10] * 5,
    )


def test_underfull_bins_are_tree_merged_across_partitions(spark):
    rng = random.Random(0)
    rows = [(doc_id, make_prose(rng.randint(0, 6), doc_id)) for doc_id in range(24)]
    documents_df = make_documents_df(spark, rows).repartition(24)
    pieces = pack_documents(
        documents_df, tokenizer_file(), END, capacity=512, bins_per_task=4
    ).collect()
    assert assert_valid_packing(pieces, rows, 512) == 1


def test_sequence_count_is_near_lower_bound(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, make_prose(int(rng.lognormvariate(3, 1.2)), doc_id))
        for doc_id in range(600)
    ]
    packed_df = pack_documents(
        make_documents_df(spark, rows), tokenizer_file(), END, capacity=256
    )
    pieces = packed_df.collect()
    assert assert_valid_packing(pieces, rows, 256) <= 1.01 * math.ceil(
        sum(row.length for row in pieces) / 256
    )

    pieces_by_sequence = defaultdict(list)
    for row in sorted(pieces, key=lambda row: row.offset):
        pieces_by_sequence[row.sequence_id].append(row)
    for sequence in assemble_sequences(packed_df).collect():
        sequence_pieces = pieces_by_sequence.pop(sequence.sequence_id)
        assert sequence.ids == b"".join(row.ids for row in sequence_pieces)
        assert list(zip(sequence.doc_ids, sequence.lengths)) == [
            (row.doc_id, row.length) for row in sequence_pieces
        ]
    assert not pieces_by_sequence


def test_splits_only_documents_exceeding_capacity(spark):
    rows = [(count, "a " * count) for count in (6, 7, 8, 15, 16)]
    pieces = pack_documents(
        make_documents_df(spark, rows), tokenizer_file(), END, capacity=8
    ).collect()
    assert_valid_packing(pieces, rows, 8)
    assert Counter(row.doc_id for row in pieces) == {6: 1, 7: 1, 8: 2, 15: 2, 16: 3}


def test_handles_edge_case_rows(odd_documents, no_documents):
    assert_valid_packing(
        pack_documents(odd_documents, tokenizer_file(), END).collect(),
        EDGE_CASE_ROWS,
        4096,
    )
    assert pack_documents(no_documents, tokenizer_file(), END).collect() == []
