"""Graph algorithms implemented as iterative joins, without collecting any node's adjacency list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.scratch import write_through

_STEPS_PER_CHECKPOINT = 5


def build_shared_key_edges(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build ``(node, peer)`` edges that connect all nodes sharing a key.

    Each node is linked only to the minimum node for its key, giving n - 1 edges per key instead of all pairs.
    """
    node_bounds = df.groupBy(*keys).agg(
        F.min(node_col).alias("peer"), F.max(node_col).alias("_highest")
    )
    joined = lookup(df, node_bounds.filter("peer < _highest"), keys, "inner")
    return joined.select(F.col(node_col).alias("node"), "peer").filter("node <> peer")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for linked nodes. Each component is labelled by its minimum node, which gets no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each iteration halves a path, so long paths converge quickly.
    """
    oriented_edges = input_edges.selectExpr(
        "greatest(node, peer) AS node", "least(node, peer) AS peer"
    )
    edges = write_through(oriented_edges.filter("node <> peer").distinct())
    while not _is_star_forest(edges):
        edges = write_through(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("peer", "component")


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("peer").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    with_peer_min = lookup(
        edges, _min_neighbors(edges).withColumnRenamed("node", "peer"), "peer"
    )
    return with_peer_min.selectExpr("node", "coalesce(lowest, peer) AS peer")


def _small_star(edges: DataFrame) -> DataFrame:
    with_node_min = lookup(edges, _min_neighbors(edges), "node", "inner")
    return with_node_min.selectExpr(
        "if(peer = lowest, node, peer) AS node", "lowest AS peer"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, peer, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(points) AND count(*) > 1").alias("moves"))
        .filter("moves")
        .isEmpty()
    )


def page_rank(
    input_edges: DataFrame,
    steps: int,
    damping: float = 0.85,
    edges_per_shard: int = 100_000,
) -> DataFrame:
    """Return ``(node, degree, score)`` after ``steps`` PageRank iterations over distinct, undirected edges.

    The edges of a high-degree node are split into shards and its score is replicated to each, so no
    single task has to send all of its messages.
    """
    edges = write_through(
        input_edges.selectExpr("stack(2, node, peer, peer, node) AS (node, peer)")
    )
    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    num_nodes, max_degree = degrees.agg(F.count("*"), F.max("degree")).first()
    scores = degrees.withColumn("score", F.lit(1 / max(num_nodes, 1)))
    if not num_nodes:
        return scores

    num_shards = F.ceil(F.col("degree") / edges_per_shard)
    if max_degree > edges_per_shard:
        shard = F.pmod(F.xxhash64("peer"), num_shards).alias("shard")
        edges = write_through(
            lookup(edges, degrees, "node").select("node", "peer", shard)
        )
    else:
        edges = edges.withColumn("shard", F.lit(0))
    message_exprs = [
        F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("shard"),
        F.expr("score / degree AS share"),
    ]
    update_exprs = [
        F.count("*").alias("degree"),
        (F.sum("share") * damping + (1 - damping) / num_nodes).alias("score"),
    ]
    for step in range(1, steps + 1):
        contributions = edges.join(
            scores.select("node", *message_exprs), ["node", "shard"]
        )
        scores = (
            contributions.groupBy("peer")
            .agg(*update_exprs)
            .withColumnRenamed("peer", "node")
        )
        if step % _STEPS_PER_CHECKPOINT == 0 and step < steps:
            scores = write_through(scores)
    return scores
