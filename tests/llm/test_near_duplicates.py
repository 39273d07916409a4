"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.dedup.components import components
from starmart.llm.dedup.forest import REGION_SIZE, find_neighbour_pairs
from starmart.llm.dedup.minhash import SimilarityConfig
from starmart.llm.dedup.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
)
from starmart.llm.dedup.prefixes import find_prefix_candidate_edges
from tests.llm.support import make_documents_df, words
from tests.support import collect_sorted_rows


def brute_force_near_duplicates(texts, config):
    shingle_size = config.shingle_words
    threshold = Fraction(str(config.threshold))
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        }
        - {()}
        for tokens in tokenized
    ]
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            component_ids[a] != component_ids[b]
            and shingles[a]
            and len(shingles[a] & shingles[b])
            >= threshold * len(shingles[a] | shingles[b])
        ):
            min_id, max_id = sorted([component_ids[a], component_ids[b]])
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


def apply_random_edits(tokens, edit_count, rng):
    edited = list(tokens)
    for position in rng.sample(range(len(edited)), edit_count):
        edited[position] += str(rng.randrange(3))
    return edited


@pytest.mark.parametrize(
    "likeness",
    [SimilarityConfig(), SimilarityConfig(3, 0.85), SimilarityConfig(1, 0.5)],
)
def test_matches_brute_force_for_borderline_and_transitive_duplicates(spark, likeness):
    rng, texts = random.Random(0), [
        ["short"],
        ["SHORT"],
        ["short", "one"],
        ["É"],
        ["é"],
        [],
        [],
    ]
    for seed in range(40):
        texts.append(words(rng.choice([8, 60, 200]), seed))
        for _ in range(rng.randrange(6)):
            texts.append(apply_random_edits(texts[-1], rng.randrange(7), rng))
    rng.shuffle(texts)
    texts = [rng.choice([" ", "\n", "\t "]).join(text) for text in texts]
    groups_df = group_near_duplicates(
        make_documents_df(spark, enumerate(texts)), likeness
    )
    assert collect_sorted_rows(groups_df) == brute_force_near_duplicates(
        texts, likeness
    )


def test_similarity_threshold_is_inclusive(spark):
    text_specs = [("a", 100), ("a", 85), ("b", 100), ("b", 84)]
    texts = [
        " ".join(f"{prefix}{i}" for i in range(word_count))
        for prefix, word_count in text_specs
    ]
    groups_df = group_near_duplicates(
        make_documents_df(spark, enumerate(texts)), SimilarityConfig(1, 0.85)
    )
    assert collect_sorted_rows(groups_df, "component_id") == [(0,), (0,), (2,), (3,)]


def test_large_cluster_split_across_tiles_loses_no_edges(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    original = words(150, "crowd")
    config = SimilarityConfig(3, 0.85)
    texts = [apply_random_edits(original, rng.randint(1, 7), rng) for _ in range(300)]
    texts += [
        apply_random_edits(text, 3, rng)[: rng.choice([150, 140])]
        for text in texts[:100]
    ]
    texts = [" ".join(text) for text in texts]
    expected = brute_force_near_duplicates(texts, config)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 300
    groups_df = group_near_duplicates(
        make_documents_df(spark, enumerate(texts)), config, block_bytes=2**16
    )
    assert collect_sorted_rows(groups_df) == expected


@pytest.mark.parametrize(
    "likeness, own_words, seed",
    [(SimilarityConfig(3, 0.85), 17, 38), (SimilarityConfig(), 24, 8)],
)
def test_finds_duplicate_pair_among_many_documents_sharing_a_passage(
    spark, likeness, own_words, seed
):
    passage = words(200, "passage")
    suffix_specs = [
        (f"a{seed}", own_words),
        (f"b{seed}", own_words),
        *((i, 100) for i in range(10_000)),
    ]
    texts = [
        " ".join([*passage, *(f"{doc_tag}.{i}" for i in range(word_count))])
        for doc_tag, word_count in suffix_specs
    ]
    assert [
        component_id
        for _, _, component_id, _ in brute_force_near_duplicates(texts[:4], likeness)
    ] == [0, 0, 2, 3]
    groups_df = group_near_duplicates(
        make_documents_df(spark, enumerate(texts)), likeness
    )
    assert collect_sorted_rows(
        groups_df.filter("NOT kept"), "doc_id", "component_id"
    ) == [(1, 0)]


def test_prefix_filtering_alone_connects_all_near_duplicates(spark):
    rng, config, texts = random.Random(0), SimilarityConfig(3, 0.85), []
    for seed, copy_count in enumerate([2, 3, 5, 8, 9, 40] * 3):
        original = words(102, seed)
        texts += [
            apply_random_edits(original, rng.randrange(3), rng)[
                : rng.choice([102, 95, 87])
            ]
            for _ in range(copy_count)
        ]
    texts = [" ".join(text) for text in texts]
    digits = config.sketch(pa.array(texts)).field("digits").to_pylist()
    sketches_df = spark.createDataFrame(
        list(enumerate(digits)), "doc_id long, digits array<long>"
    )
    documents_df = make_documents_df(spark, [*enumerate(texts), *enumerate(texts[:30])])
    cluster_by_doc = dict(
        collect_sorted_rows(
            components(find_prefix_candidate_edges(documents_df, sketches_df, config))
        )
    )
    for doc_id, _, component_id, _ in brute_force_near_duplicates(texts, config):
        assert cluster_by_doc.get(doc_id, doc_id) == cluster_by_doc.get(
            component_id, component_id
        )


def test_region_depth_adapts_to_density():
    sparse = [1 << 56, 2 << 56, 3 << 56]
    dense = [branch << 56 | leaf << 48 for branch in range(5) for leaf in range(3)]
    pairs = set(
        zip(*find_neighbour_pairs(np.repeat([1, 2], [3, 15]), np.array(sparse + dense)))
    )
    adjacent_pairs = {(i, i + 1) for i in range(17) if i != 2}
    assert pairs == adjacent_pairs | {(start, start + 2) for start in range(0, 18, 3)}


def test_many_identical_labels_yield_linear_pair_count():
    left_indices, _ = find_neighbour_pairs(
        np.zeros(100 * REGION_SIZE, np.int64), np.zeros(100 * REGION_SIZE, np.int64)
    )
    assert len(left_indices) == 100 * REGION_SIZE - 1


def test_label_collision_rate_matches_theoretical_probability():
    config = SimilarityConfig(1, 0.8)
    texts = [
        " ".join(f"{pair_id}.{i}" for i in range(start, start + 90))
        for pair_id in range(400)
        for start in (0, 10)
    ]
    roots = (
        config.sketch(pa.array(texts))
        .field("roots")
        .flatten()
        .to_numpy()
        .reshape(400, 2, -1)
    )
    assert (roots[:, 0] == roots[:, 1]).mean() == pytest.approx(
        0.8**config.root_depth, abs=0.02
    )


@pytest.mark.parametrize("links_per_task", [1000, 20])
def test_connected_components_are_independent_of_task_count(spark, links_per_task):
    chain = random.Random(0).sample(range(-5, 60), 65)
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), (101, 100), (7, 7)], "node long, peer long"
    )
    assert collect_sorted_rows(components(edges_df, links_per_task)) == [
        *((node, -5) for node in range(-4, 60)),
        (101, 100),
    ]


def test_handles_edge_case_rows(odd_documents, no_documents):
    groups_df = group_near_duplicates(odd_documents).selectExpr(
        "doc_id", "n_shingles > 0", "component_id", "kept"
    )
    assert collect_sorted_rows(groups_df) == [
        *[(None, has_words, None, True) for has_words in (False, True)],
        *[
            (doc_id, doc_id > 3, 5 if doc_id == 6 else doc_id, doc_id != 6)
            for doc_id in (1, 2, 3, 4, 5, 6, 7, 7, 8)
        ],
    ]
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (None, None, 1, 2, 3, 4, 5, 7, 8)
    ]
    assert drop_near_duplicates(no_documents).collect() == []
