"""Group exact and near-duplicate documents, and keep one document per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.dedup.components import components
from starmart.llm.dedup.confirmation import verify_candidate_clusters
from starmart.llm.dedup.forest import find_candidate_pairs, find_docs_in_oversized_roots
from starmart.llm.dedup.minhash import SKETCH_SCHEMA, SimilarityConfig
from starmart.llm.dedup.prefixes import find_prefix_candidate_edges
from starmart.llm.tasks import apply_text_udf, to_valid_utf8
from starmart.operators.graphs import build_shared_key_edges
from starmart.operators.joins import broadcast_if_small
from starmart.scratch import write_through

# Small enough to keep the shingles in the CPU cache across all permutations.
_SKETCH_SLICE_BYTES = 2**20


def group_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every input row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle length
    yields a single shingle. Each connected component of near-duplicates is labelled by its minimum
    ``doc_id``, and that document is kept. Every edge is verified on the full shingle sets. A pair is missed
    only if it shares no root or fails the signature filter, regardless of the rest of the corpus. With
    the default config, the false negative rate is below 1 in 100,000 for pairs exactly at the threshold,
    and far lower for more similar pairs. ``block_bytes`` is about half the text one task compares at once.

    A text that is null or has no words has no shingles or edges. A row with a null id has no edges or
    component, and is kept. Rows that share an id are treated as one document with the edges of all its
    texts. Empty input produces empty output.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    )
    sketch = apply_text_udf(
        documents.sparkSession,
        config.sketch,
        SKETCH_SCHEMA,
        slice_bytes=_SKETCH_SLICE_BYTES,
    )
    sketches = texts.select(
        "doc_id", F.octet_length("text").alias("bytes"), sketch.alias("sketch")
    )
    sketches = write_through(sketches.select("doc_id", "bytes", "sketch.*"))

    # Connect identical shingle sets directly, and index only one representative in the LSH forest.
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    exact_edges = build_shared_key_edges(valid_sketches, "doc_id", ["fingerprint"])
    unique_sketches = write_through(
        valid_sketches.groupBy("fingerprint")
        .agg(
            *[F.min(name).alias(name) for name in ("doc_id", "bytes")],
            *[F.any_value(name).alias(name) for name in ("roots", "paths", "digits")],
        )
        .drop("fingerprint")
    )

    candidates = find_candidate_pairs(unique_sketches, config)
    if not (
        oversized_root_docs := write_through(
            find_docs_in_oversized_roots(unique_sketches)
        )
    ).isEmpty():
        candidates = candidates.union(
            find_prefix_candidate_edges(texts, oversized_root_docs, config)
        )
    clusters = components(candidates)
    clusters = clusters.selectExpr(
        "explode(array(node, component)) AS doc_id", "component AS cluster"
    ).distinct()
    members = unique_sketches.select("doc_id", "bytes").join(clusters, "doc_id")
    groups = components(
        exact_edges.union(
            verify_candidate_clusters(texts, members, config, block_bytes)
        )
    )

    grouped = sketches.join(
        broadcast_if_small(groups.toDF("doc_id", "lowest")), "doc_id", "left"
    )
    return grouped.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(lowest, doc_id) AS component_id",
        "lowest IS NULL AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows ``group_near_duplicates`` keeps, unchanged. For duplicate ids, keep the text that sorts first."""
    id_counts = (
        group_near_duplicates(documents, config)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    affected_ids = write_through(
        id_counts.filter("NOT kept OR count > 1").drop("count")
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    deduplicated = rows.join(broadcast_if_small(affected_ids), "doc_id", "left_anti")
    if not (duplicate_ids := affected_ids.filter("kept")).isEmpty():
        duplicate_rows = rows.join(
            broadcast_if_small(duplicate_ids), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(
            duplicate_rows.groupBy("doc_id").agg(F.min_by("row", F.struct("row.text")))
        )
    return deduplicated.select("row.*")
