"""Tests that word tokenization, hashing and caching match plain Python results."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.tasks import slice_by_bytes
from starmart.llm.words import NOT_ALPHANUMERIC, WordCache, Words

TEXTS = st.lists(st.text("aaaaAb0é\U0001f600 \n.\x00", max_size=60), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_match_iff_words_are_equal(texts):
    expected = [
        re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower()) for text in texts
    ]
    actual = Words(pa.array(["skipped", *texts])[1:], NOT_ALPHANUMERIC)
    assert actual.counts.tolist() == [len(words) for words in expected]
    all_words = [word for words in expected for word in words]
    left_indices, right_indices = np.divmod(
        np.arange(len(all_words) ** 2), max(len(all_words), 1)
    )
    expected_matches = [
        all_words[i] == all_words[j] for i, j in zip(left_indices, right_indices)
    ]
    assert (
        actual.equal(left_indices, actual, right_indices).tolist() == expected_matches
    )
    assert (
        actual.hashes(left_indices) == actual.hashes()[right_indices]
    ).tolist() == expected_matches


def test_full_cache_evicts_rare_words_and_returns_correct_results():
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words)
        return pa.array([len(word) for word in words], pa.int64())

    cache = WordCache(compute_lengths, max_bytes=400)
    for size in range(1, 60):
        results, counts = cache.for_words_of(pa.array([f"the {'x' * size}", "the"]))
        assert (results.to_pylist(), counts.tolist()) == ([3, size, 3], [2, 1])
    assert computed_words.count("the") == 1


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * size for size in (0, 500, 10, 10, 0, 300)])
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in slice_by_bytes(texts, 200)
    ]
    assert sum(batches, []) == texts.to_pylist()
    assert len(batches) > 1
    assert list(slice_by_bytes(texts[:0])) == []
