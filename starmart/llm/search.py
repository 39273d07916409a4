"""Exact top-k inner-product search with term-at-a-time scoring.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is processed in one task.
The task builds an inverted index of its candidates, with one posting list per term (vector component). Each
non-zero query term scatter-adds its weighted postings into a dense row of scores. Partition-based selection
finds the top k of each row without a full sort, and the per-block results are merged.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import explode_indices
from starmart.llm.tasks import prepare_workers
from starmart.scratch import write_through

_COMPONENTS_PER_BLOCK = 2**21
# Each batch of score rows should fit in the CPU cache.
_SCORES_PER_BATCH = 2**17
# A posting list that covers more than this fraction of its block is added as a dense row, without indices.
_DENSE_POSTINGS = 1 / 8
_LONG = np.iinfo(np.int64)


class _Postings(NamedTuple):
    candidates: np.ndarray | None
    weights: np.ndarray


def quantise(vector: str, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``. Null and non-finite components become null."""
    doubles = F.col(vector).cast("array<double>")
    return F.transform(
        doubles, lambda x: F.when(F.abs(x) < math.inf, F.floor(x * scale))
    )


def top_matches(
    queries: DataFrame, candidates: DataFrame, k: int, vectors_per_block: int = 8192
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` candidates, or all if there are fewer.

    Both inputs have ``vec_id`` and an integer array ``vector``. A query never matches its own id.
    Ties are broken by ascending ``vec_id``. Rows with a null id, vector or component are dropped.
    Shorter vectors are zero-padded, so an empty vector scores 0. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Scores are clamped to int64. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    prepare_workers(candidates.sparkSession)

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _top_k_in_block(query_block, candidate_block.sort_by("vec_id"), k)

    queries, num_query_blocks = _assign_blocks(
        queries, "query_block", vectors_per_block
    )
    candidates, num_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", vectors_per_block
    )
    block_matches = (
        _replicate_across_blocks(queries, "candidate_block", num_candidate_blocks)
        .cogroup(_replicate_across_blocks(candidates, "query_block", num_query_blocks))
        .applyInArrow(search_block, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return block_matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _assign_blocks(
    vectors: DataFrame, block_col: str, vectors_per_block: int
) -> tuple[DataFrame, int]:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid = typed.filter("vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    deduplicated = write_through(
        valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    count, max_dimension = deduplicated.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    num_blocks = math.ceil(
        max(
            1,
            count / vectors_per_block,
            count * (max_dimension or 0) / _COMPONENTS_PER_BLOCK,
        )
    )
    return (
        deduplicated.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
        ),
        num_blocks,
    )


def _replicate_across_blocks(
    vectors: DataFrame, other_block_col: str, num_blocks: int
) -> GroupedData:
    replicated = vectors.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    return replicated.groupBy("query_block", "candidate_block")


def _top_k_in_block(
    query_block: pa.Table, candidate_block: pa.Table, k: int
) -> pa.Table:
    query_ids = query_block["vec_id"].to_numpy()
    candidate_ids = candidate_block["vec_id"].to_numpy()
    batch_matches = [np.zeros((3, 0), np.int64)]
    if len(query_ids) and len(candidate_ids):
        queries, candidates = _cast_to_narrowest_exact_type(
            _to_matrix(query_block["vector"]), _to_matrix(candidate_block["vector"])
        )
        inverted_index = [_build_postings(term) for term in candidates.T]
        batch_size = max(1, _SCORES_PER_BATCH // len(candidate_ids))
        for start in range(0, len(queries), batch_size):
            scores = _accumulate_scores(
                queries[start : start + batch_size], inverted_index, len(candidate_ids)
            )
            # Select k + 1, since the results may include a self-match.
            rows, columns = _select_top_k(scores, min(k + 1, len(candidate_ids)))
            batch_matches.append(
                np.stack(
                    [
                        query_ids[start + rows],
                        candidate_ids[columns],
                        scores[rows, columns],
                    ]
                )
            )
    matches = np.concatenate(batch_matches, axis=1)
    return pa.table(
        list(matches[:, matches[0] != matches[1]]), ["query_id", "vec_id", "score"]
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[explode_indices(lengths)] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _cast_to_narrowest_exact_type(
    queries: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast to the narrowest overflow-safe dtype. The product of each side's largest L2 norm bounds all partial sums."""
    bound = math.prod(
        max(1, np.linalg.norm(matrix.astype(float), axis=1).max())
        for matrix in (queries, candidates)
    )
    dtype = np.int32 if bound < 2**30 else np.int64 if bound < 2**62 else object
    return queries.astype(dtype), candidates.astype(dtype)


def _build_postings(weights: np.ndarray) -> _Postings:
    nonzero_indices = np.flatnonzero(weights)
    if len(nonzero_indices) > _DENSE_POSTINGS * len(weights):
        return _Postings(None, np.ascontiguousarray(weights))
    return _Postings(nonzero_indices, weights[nonzero_indices])


def _accumulate_scores(
    queries: np.ndarray, inverted_index: list[_Postings], num_candidates: int
) -> np.ndarray:
    scores = np.zeros((len(queries), num_candidates), queries.dtype)
    for weights, postings in zip(queries.T, inverted_index):
        query_indices = np.flatnonzero(weights)
        if postings.candidates is not None:
            cells = np.ix_(query_indices, postings.candidates)
        else:
            cells = slice(None) if len(query_indices) == len(queries) else query_indices
        scores[cells] += np.outer(weights[query_indices], postings.weights)
    return (
        scores.clip(_LONG.min, _LONG.max).astype(np.int64)
        if scores.dtype == object
        else scores
    )


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores, breaking ties by lowest column index."""
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    rows, columns = np.nonzero(scores >= threshold)
    order = np.lexsort((columns, scores[rows, columns] == threshold[rows, 0], rows))
    selected = order[explode_indices(np.bincount(rows))[1] < k]
    return rows[selected], columns[selected]
