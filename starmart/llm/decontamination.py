"""Detect benchmark passages in training documents to prevent test set leakage.

The benchmark is broadcast, so documents are scanned without a shuffle. A benchmark too large for one
broadcast is hash-partitioned into chunks of about ``bytes_per_scan``, with one scan per chunk.
"""

import math
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import to_list_array, explode_indices
from starmart.llm.tasks import apply_text_udf, to_valid_utf8
from starmart.llm.words import NOT_ALPHANUMERIC, Words
from starmart.llm.wu_manber import WuManber
from starmart.operators.joins import lookup
from starmart.scratch import write_through

_HIT_ARRAY_COLUMNS = ("hit_words", "item_ids")


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    bytes_per_scan: int = 8 * 2**20,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (zero-based positions) and ``item_ids`` (distinct, as sorted strings).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The search
    patterns are all n-grams of ``window`` words in each item ``(item_id, text)``, or the whole item if
    it is shorter. Every document word inside a match is a hit.

    Null and empty texts have no words in either input. An item with a null id produces hits but isn't
    listed, and duplicate items count once. Each document row produces one output row, regardless of
    its id. An empty benchmark produces no hits.
    """
    if window < 1:
        raise ValueError("window must be positive")
    items = benchmark.select(
        F.col("item_id").cast("string"), to_valid_utf8("text").alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_chunks = math.ceil(total_bytes / bytes_per_scan)
    chunk_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_chunks))
    scans = (
        _benchmark_hits_column(items.filter(chunk_id == chunk), window)
        for chunk in range(num_chunks)
    )

    first_scan = next(scans)
    annotated = documents.withColumns(
        {name: first_scan[name] for name in ("n_words", *_HIT_ARRAY_COLUMNS)}
    )
    if num_chunks == 1:
        return annotated
    digest = F.sha2("text", 256).alias("digest")
    extra_hits = (
        documents.select(digest, F.inline(F.array(scan))).filter("size(hit_words) > 0")
        for scan in scans
    )
    hits = reduce(DataFrame.union, (write_through(df.distinct()) for df in extra_hits))
    hits = hits.groupBy("digest").agg(
        *[F.flatten(F.collect_list(name)).alias(name) for name in _HIT_ARRAY_COLUMNS]
    )
    row = F.col("row")
    for name in _HIT_ARRAY_COLUMNS:
        row = row.withField(
            name,
            F.coalesce(F.array_sort(F.array_union(f"row.{name}", name)), f"row.{name}"),
        )
    joined = lookup(
        annotated.select(digest, F.struct("*").alias("row")), hits, "digest"
    )
    return joined.select(row.alias("row")).select("row.*")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows, unchanged, for which ``find_benchmark_passages`` reports no hits."""
    annotated = find_benchmark_passages(
        documents.select("text", F.struct("*").alias("row")), benchmark, window
    )
    return annotated.filter("size(hit_words) = 0").select("row.*")


def _benchmark_hits_column(items: DataFrame, window: int) -> Column:
    spark = items.sparkSession
    broadcast_index = spark.sparkContext.broadcast(
        _BenchmarkIndex(items.toArrow(), window)
    )

    def benchmark_hits(texts: pa.Array) -> pa.Array:
        return broadcast_index.value.hits_in(texts)

    return apply_text_udf(
        spark,
        benchmark_hits,
        "n_words long, hit_words array<int>, item_ids array<string>",
    )


class _BenchmarkIndex:
    """Benchmark items broadcast to the executors. Each worker process builds the search tables once."""

    def __init__(self, items: pa.Table, window: int):
        ids = items["item_id"].to_pylist()
        distinct_ids = sorted(set(ids) - {None})
        id_to_index = {item_id: index for index, item_id in enumerate(distinct_ids)}
        self._ids = pa.array(distinct_ids, pa.string())
        self._id_numbers = np.array(
            [id_to_index.get(item_id, -1) for item_id in ids], np.int64
        )
        self._texts = items["text"].combine_chunks()
        self._window = window

    @cached_property
    def _searches(self) -> list[tuple[WuManber, np.ndarray]]:
        """One matcher per pattern length, so short items don't reduce the shift distance for longer ones.

        Each matcher is paired with a sorted mapping from its patterns to the items that contain them.
        """
        words = Words(self._texts, NOT_ALPHANUMERIC)
        lengths = np.minimum(words.counts, self._window)
        searches = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_idx, offsets = explode_indices(
                (lengths == length) * (words.counts - length + 1)
            )
            matcher = WuManber(words, words.firsts[item_idx] + offsets, length)
            id_idx = self._id_numbers[item_idx]
            searches.append(
                (
                    matcher,
                    _distinct_pairs(
                        matcher.first_alike[id_idx >= 0], id_idx[id_idx >= 0]
                    ),
                )
            )
        return searches

    def hits_in(self, texts: pa.Array) -> pa.Array:
        words = Words(texts, NOT_ALPHANUMERIC)
        is_hit = np.zeros(len(words), bool)
        text_item_pairs = [np.zeros((2, 0), np.int64)]
        for matcher, (patterns, id_idx) in self._searches:
            match_starts, matched_patterns = matcher.find(words)
            is_hit[match_starts[:, None] + np.arange(matcher.length)] = True
            text_idx, matched_patterns = _distinct_pairs(
                words.text_of(match_starts), matched_patterns
            )
            range_starts = np.searchsorted(patterns, matched_patterns)
            pair_idx, offsets = explode_indices(
                np.searchsorted(patterns, matched_patterns, "right") - range_starts
            )
            text_item_pairs.append(
                np.stack([text_idx[pair_idx], id_idx[range_starts[pair_idx] + offsets]])
            )
        matched_text_idx, matched_id_idx = _distinct_pairs(
            *np.concatenate(text_item_pairs, axis=1)
        )
        hit_idx = np.flatnonzero(is_hit)
        hit_text_idx = words.text_of(hit_idx)
        positions = (hit_idx - words.firsts[hit_text_idx]).astype(np.int32)
        columns = [
            pa.array(words.counts),
            to_list_array(positions, np.bincount(hit_text_idx, minlength=len(texts))),
            to_list_array(
                self._ids.take(matched_id_idx),
                np.bincount(matched_text_idx, minlength=len(texts)),
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", *_HIT_ARRAY_COLUMNS])


def _distinct_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.stack(np.divmod(np.unique(left * 2**32 + right), 2**32))
