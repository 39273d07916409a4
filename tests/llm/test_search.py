"""Tests that top-k vector search matches brute-force pairwise scoring."""

import math
import random
from operator import mul

import pytest

from starmart.llm.search import quantise, top_matches
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted_rows


def brute_force_top_k(query_ids, vectors, k):
    matches = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(map(mul, vectors[query_id], vectors[vec_id]))
            for vec_id in vectors.keys() - {query_id}
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        matches += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return matches


def make_vectors_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, vector array<long>"
    ).coalesce(3)


@pytest.mark.parametrize(
    "components",
    [range(-200, 200), [0] * 40 + [-3, 5], [0, 1], range(-(2**28), 2**28)],
    ids=["dense", "sparse", "full of ties", "beyond 32 bits"],
)
def test_blockwise_search_matches_brute_force(spark, components):
    rng = random.Random(0)
    vectors = {vec_id: rng.choices(components, k=12) for vec_id in range(-50, 250)}
    vectors_df = make_vectors_df(spark, vectors.items())
    matches_df = top_matches(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, k=4, vectors_per_block=70
    )
    assert collect_sorted_rows(matches_df) == brute_force_top_k(
        range(-50, 250, 2), vectors, 4
    )


def test_quantise_rounds_down_and_nulls_non_finite_values(spark):
    embeddings_df = spark.createDataFrame(
        [([0.999, -0.001, math.nan, -math.inf, None],)], "embedding array<float>"
    )
    assert embeddings_df.select(quantise("embedding", 256)).first()[0] == [
        255,
        -1,
        None,
        None,
        None,
    ]


def test_large_products_cancel_exactly_and_saturate_at_int64_max(spark):
    vectors_df = make_vectors_df(
        spark, [(0, [2**40, 2**40, 1]), (1, [2**40, -(2**40), 7]), (2, [2**40])]
    )
    assert collect_sorted_rows(
        top_matches(vectors_df.filter("vec_id = 0"), vectors_df, 5)
    ) == [(0, 1, 2, 2**63 - 1), (0, 2, 1, 7)]


def test_handles_edge_case_rows(spark):
    valid_vectors = {1: [1, 2], 2: [3], 3: [], 4: [-1, -1, 9] + [1] * 5000}
    ignored_rows = [(5, None), (6, [9, None]), (None, [9, 9]), (1, [1, 2]), (2, [4])]
    vectors_df = with_clashing_columns(
        make_vectors_df(spark, [*valid_vectors.items(), *ignored_rows])
    )
    assert collect_sorted_rows(
        top_matches(vectors_df, vectors_df, k=5)
    ) == brute_force_top_k(valid_vectors, valid_vectors, 5)
    assert (
        top_matches(vectors_df, vectors_df.limit(0), k=5).collect()
        == top_matches(vectors_df.limit(0), vectors_df, k=5).collect()
        == []
    )
