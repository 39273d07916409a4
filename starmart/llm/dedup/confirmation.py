"""Verify near-duplicate edges on full shingle sets, within each cluster of connected candidates.

Texts are shuffled once per *tile* (two blocks of a cluster) rather than once per pair. Each tile
computes all intersection sizes by matrix multiplication and emits fewer edges than it has documents.
Nearly every cluster fits in a single tile.

A large cluster is first tiled as a ring of adjacent blocks, which connects most duplicates in linear
time. That leaves only edges between the components found so far. Counting the shingles that occur in
multiple components prunes most documents. Of the rest, those outside the largest component are
compared against every block.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.dedup.components import contract_to_stars, components
from starmart.llm.dedup.minhash import SimilarityConfig
from starmart.llm.tasks import apply_text_udf
from starmart.operators.joins import broadcast_if_small, lookup
from starmart.scratch import write_through

# Shorter texts are counted at this size to cap the number of documents per block.
_MIN_DOCUMENT_BYTES = 4096
_MATRIX_CELLS = 2**22


def verify_candidate_clusters(
    texts: DataFrame, members: DataFrame, config: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return edges ``(node, peer)`` with the same components as an all-pairs comparison within each cluster.

    ``members`` provides the ``cluster`` and ``bytes`` of each candidate ``doc_id`` in ``texts``.
    """
    members = members.withColumn(
        "share", F.greatest("bytes", F.lit(_MIN_DOCUMENT_BYTES)) / block_bytes
    )
    block_counts = members.groupBy("cluster").agg(
        F.ceil(F.sum("share")).alias("blocks")
    )
    members = write_through(
        lookup(members, block_counts, "cluster").select(
            "doc_id", "cluster", "share", "blocks"
        )
    )

    block = _assign_block(F.col("blocks"))
    ring = F.when(
        F.col("blocks") > 2, F.array(block, (block + 1) % F.col("blocks"))
    ).otherwise(F.array(F.lit(0)))
    tiled = texts.join(broadcast_if_small(members), "doc_id").withColumn(
        "tile", F.explode(ring)
    )
    edges = write_through(_verify_within_tiles(tiled, config))

    large_cluster_members = members.filter("blocks > 2")
    if large_cluster_members.isEmpty():
        return edges
    doc_components = large_cluster_members.join(
        components(edges).toDF("doc_id", "part"), "doc_id", "left"
    )
    doc_components = write_through(
        doc_components.withColumn("part", F.coalesce("part", "doc_id")).drop("blocks")
    )
    large_cluster_docs = write_through(
        texts.join(broadcast_if_small(doc_components), "doc_id")
    )
    tiles = _assign_cross_component_tiles(
        write_through(_filter_cross_component_candidates(large_cluster_docs, config))
    )
    tiled = large_cluster_docs.join(tiles, "doc_id").withColumn(
        "tile", F.explode("tiles")
    )
    return edges.union(_verify_within_tiles(tiled, config))


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.greatest(num_blocks, F.lit(1)))


def _filter_cross_component_candidates(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep documents that share enough shingles with other components in their cluster to allow a match."""
    doc_columns = ["doc_id", "cluster", "part", "share"]
    shingles = apply_text_udf(
        documents.sparkSession, config.shingle_lists, "array<long>"
    )
    shingle_sets = documents.select(*doc_columns, shingles.alias("shingles"))
    doc_shingles = shingle_sets.withColumn("size", F.size("shingles").cast("long"))
    doc_shingles = doc_shingles.select(
        *doc_columns, "size", F.explode_outer("shingles").alias("shingle")
    )
    shingle_flags = doc_shingles.groupBy("cluster", "shingle").agg(
        F.expr("min(part) < max(part) AS crosses")
    )
    shared_shingles = lookup(
        doc_shingles, shingle_flags.filter("crosses"), ["cluster", "shingle"], "inner"
    )
    shared_counts = shared_shingles.groupBy(*doc_columns, "size").agg(
        F.count("*").alias("shared")
    )

    # Jaccard upper bound: the intersection is at most `shared`, and any match has at least `smallest` shingles.
    numerator, denominator = config.ratio
    eligible = write_through(
        shared_counts.filter(f"shared * {denominator} >= {numerator} * size")
    )
    eligible = lookup(
        eligible,
        eligible.groupBy("cluster").agg(F.min("size").alias("smallest")),
        "cluster",
    )
    return eligible.filter(
        f"shared * {denominator} >= {numerator} * (size + smallest - shared)"
    ).select(*doc_columns)


def _assign_cross_component_tiles(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, tiles)`` covering all pairs in a cluster except those within its largest component."""
    component_sizes = documents.groupBy("cluster", "part").agg(
        F.sum("share").alias("share")
    )
    clusters = component_sizes.groupBy("cluster").agg(
        F.count("*").alias("parts"),
        F.expr("max_by(part, struct(share, part)) AS core"),
        F.expr("ceil(max(share)) AS core_blocks"),
        F.expr("ceil(sum(share) - max(share)) AS stray_blocks"),
    )
    num_noncore = F.col("stray_blocks")
    num_core = F.col("core_blocks")
    in_core = F.col("part") == F.col("core")
    block = F.when(in_core, num_noncore + _assign_block(num_core)).otherwise(
        _assign_block(num_noncore)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_core, num_noncore).otherwise(num_noncore + num_core) - 1
    )
    tiles = F.transform(
        paired_blocks,
        lambda x: F.least(block, x) * (num_noncore + num_core) + F.greatest(block, x),
    )
    multi_component_clusters = write_through(clusters.filter("parts > 1"))
    return lookup(documents, multi_component_clusters, "cluster", "inner").select(
        "doc_id", tiles.alias("tiles")
    )


def _verify_within_tiles(tiled: DataFrame, config: SimilarityConfig) -> DataFrame:
    numerator, denominator = config.ratio

    def verify_tile(tile: pa.Table) -> pa.Table:
        shingles, sizes = config.shingle_sets(tile["text"].combine_chunks())
        overlap = _intersection_sizes(shingles, sizes)
        is_match = (overlap > 0) & (
            overlap * denominator >= numerator * (sizes[:, None] + sizes - overlap)
        )
        left, right = np.nonzero(np.triu(is_match, 1))
        ids = tile["doc_id"].to_numpy()
        return contract_to_stars(ids[left], ids[right])

    deduplicated = (
        tiled.select("cluster", "tile", "doc_id", "text")
        .repartition("cluster", "tile")
        .distinct()
    )
    return deduplicated.groupBy("cluster", "tile").applyInArrow(
        verify_tile, "node long, peer long"
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    order = np.argsort(shingles)
    is_new = np.diff(shingles[order], prepend=~shingles[order[:1]]) != 0
    is_shared = ~(is_new & np.roll(is_new, -1))
    row_idx = np.repeat(np.arange(len(sizes)), sizes)[order][is_shared]
    col_idx = np.cumsum(is_new[is_shared]) - 1

    overlap = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_width = max(1, _MATRIX_CELLS // len(sizes))
    for start in range(0, col_idx.max(initial=-1) + 1, chunk_width):
        cells = slice(*np.searchsorted(col_idx, [start, start + chunk_width]))
        incidence = np.zeros((len(sizes), col_idx[cells][-1] - start + 1), np.float32)
        incidence[row_idx[cells], col_idx[cells] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap
