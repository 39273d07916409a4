"""Generate candidate pairs from an LSH forest (Bawa, Condie and Ganesan, 2005) stored as sorted labels.

Sorting a tree's labels puts them in prefix trie order, so documents with a long common prefix are
adjacent. A *region* is a maximal subtree with at most ``REGION_SIZE`` documents: shallow where the
corpus is sparse, and as deep as needed where it is dense. Each document is paired with the others in
its region and its neighbour on either side. The number of candidates per document stays bounded even
for large duplicate groups, and the range sort spreads such groups over as many tasks as needed.

All pairs under a root are generated only if it fits in one region. Under an oversized root, other documents
can sort between two near-duplicates in every tree, so its members also need an exact search.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.dedup.minhash import PATH_LEVELS, SimilarityConfig
from starmart.operators.joins import broadcast_if_small, lookup
from starmart.scratch import write_through

REGION_SIZE = 8

_LEAF_COLUMNS = ["root", "path", "tiebreak", "node"]
_PAIR_OR_LEAF_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in [*_LEAF_COLUMNS, "peer"]]
)


def find_candidate_pairs(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``(node, peer)`` pairs that are neighbours in any tree and pass the signature filter."""
    labels = sketches.select(
        F.col("doc_id").alias("node"), F.inline(F.arrays_zip("roots", "paths"))
    )
    # Break ties by hash so that equal labels sort in a different order in each tree.
    leaves = labels.select(
        "roots", "paths", F.hash("roots", "node").cast("long"), "node"
    ).toDF(*_LEAF_COLUMNS)
    scanned = write_through(_scan_sorted_leaves(leaves.orderBy(*_LEAF_COLUMNS)))
    # Rescan only the first and last leaves of each partition to find pairs that cross partition boundaries.
    boundaries = (
        scanned.filter("peer IS NULL")
        .select(*_LEAF_COLUMNS)
        .repartition("root")
        .sortWithinPartitions(*_LEAF_COLUMNS)
    )
    pairs = scanned.union(_scan_sorted_leaves(boundaries))
    return filter_pairs_by_signature(
        pairs.filter("node <> peer").select("node", "peer").distinct(), sketches, config
    )


def find_docs_in_oversized_roots(sketches: DataFrame) -> DataFrame:
    """Return ``(doc_id, digits)`` for documents whose root in any tree has more than ``REGION_SIZE`` leaves."""
    leaves = sketches.select("doc_id", F.explode("roots").alias("root"))
    oversized = write_through(
        leaves.groupBy("root")
        .count()
        .filter(F.col("count") > REGION_SIZE)
        .select("root")
    )
    doc_ids = write_through(
        lookup(leaves, broadcast_if_small(oversized), "root", "inner")
        .select("doc_id")
        .distinct()
    )
    return sketches.join(broadcast_if_small(doc_ids), "doc_id", "left_semi").select(
        "doc_id", "digits"
    )


def filter_pairs_by_signature(
    pairs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep ``(node, peer)`` pairs whose signatures indicate they could meet the similarity threshold."""
    for key in ("node", "peer"):
        pairs = lookup(
            pairs,
            sketches.select("doc_id", "digits").toDF(key, f"{key}_digits"),
            key,
            "inner",
        )
    return pairs.filter(config.may_be_reached("node_digits", "peer_digits")).select(
        "node", "peer"
    )


def find_neighbour_pairs(
    roots: np.ndarray, paths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of candidate pairs in the sorted labels."""
    diff_bits = (paths[1:] ^ paths[:-1]).view(np.uint64)
    common_levels = sum(
        diff_bits >> (64 - 8 * level) == 0 for level in range(1, PATH_LEVELS + 1)
    )
    common_levels = np.where(roots[1:] == roots[:-1], common_levels, -1)

    # Merge adjacent leaves bottom-up while their common subtree fits in REGION_SIZE.
    within_region = np.zeros(len(common_levels), bool)
    for level in reversed(range(PATH_LEVELS + 1)):
        subtree = np.cumsum(np.concatenate([[False], common_levels < level]))
        within_region |= (common_levels >= level) & (
            np.bincount(subtree)[subtree[1:]] <= REGION_SIZE
        )
    region = np.cumsum(np.concatenate([[False], ~within_region]))

    left_idx = [np.flatnonzero(common_levels >= 0)]
    left_idx += [
        np.flatnonzero(region[distance:] == region[:-distance])
        for distance in range(2, REGION_SIZE)
    ]
    return np.concatenate(left_idx), np.concatenate(
        [left + distance for distance, left in enumerate(left_idx, 1)]
    )


def _scan_sorted_leaves(sorted_leaves: DataFrame) -> DataFrame:
    schema = ", ".join(f"{name} long" for name in _PAIR_OR_LEAF_SCHEMA.names)
    return sorted_leaves.mapInArrow(_pairs_and_border_leaves, schema)


def _pairs_and_border_leaves(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    head = tail = np.zeros((len(_LEAF_COLUMNS), 0), np.int64)
    for batch in batches:
        batch_leaves = np.stack([batch[name].to_numpy() for name in _LEAF_COLUMNS])
        leaves = np.concatenate([tail, batch_leaves], axis=1)
        roots, paths, _, nodes = leaves
        left, right = find_neighbour_pairs(roots, paths)
        yield _rows(
            node=np.maximum(nodes[left], nodes[right]),
            peer=np.minimum(nodes[left], nodes[right]),
        )
        head = np.concatenate(
            [head, batch_leaves[:, : REGION_SIZE - head.shape[1]]], axis=1
        )
        tail = leaves[:, -REGION_SIZE:]
    yield _rows(
        **dict(
            zip(_LEAF_COLUMNS, np.unique(np.concatenate([head, tail], axis=1), axis=1))
        )
    )


def _rows(**columns: np.ndarray) -> pa.RecordBatch:
    nulls = pa.nulls(len(columns["node"]), pa.int64())
    return pa.record_batch(
        [columns.get(name, nulls) for name in _PAIR_OR_LEAF_SCHEMA.names],
        schema=_PAIR_OR_LEAF_SCHEMA,
    )
