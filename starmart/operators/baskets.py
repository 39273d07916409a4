"""Exact frequent pair and itemset mining for baskets of any size.

Both operators take ``basket_items``, distinct rows of ``(basket, item)``. They scan it several times,
so it should be materialised.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.grouping import union_all
from starmart.operators.joins import lookup
from starmart.scratch import write_through

CHUNK_SIZE = 256
_MAX_DEFERRED = 16

# Approximate cost of probing for a pair, relative to generating one.
_PROBING_COST = 4


def count_baskets(basket_items: DataFrame) -> int:
    """Return the number of distinct baskets."""
    return basket_items.select("basket").distinct().count()


def count_baskets_per_item(basket_items: DataFrame) -> DataFrame:
    """Return ``(item, baskets)`` with the number of baskets containing each item."""
    return basket_items.groupBy("item").agg(F.count("*").alias("baskets"))


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return ``(item_a, item_b, baskets)`` for pairs in at least ``min_baskets`` baskets, with ``item_a < item_b``.

    Infrequent items are pruned, and baskets of at most ``chunk_size`` items generate their pairs
    locally. Larger baskets are split into chunks instead of being collected into one array. If their
    pairs would far outnumber the rest, prefix filtering avoids generating most of them.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    is_large = F.col("size") > chunk_size
    pair_costs = dict(
        basket_sizes.groupBy(F.when(is_large, "large").otherwise("small"))
        .agg(F.sum(F.pow("size", 2)))
        .collect()
    )
    basket_items = _filter_to_items(
        basket_items,
        count_baskets_per_item(basket_items).filter(F.col("baskets") >= min_baskets),
    )
    if "large" not in pair_costs:
        pairs = _pairs_within_chunks(_collect_items(basket_items, "basket"))
    else:
        items_with_size = write_through(
            basket_items.join(
                write_through(basket_sizes.filter(is_large)), "basket", "left"
            )
        )
        if pair_costs["large"] > _PROBING_COST * pair_costs.get("small", 0):
            pairs = _pairs_by_prefix_filter(items_with_size, min_baskets, chunk_size)
        else:
            pairs = _pairs_by_chunk(items_with_size, chunk_size)
    return _sum_pair_counts(pairs).filter(F.col("baskets") >= min_baskets)


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return ``(items, baskets)`` for sorted itemsets of size 2 to ``max_size`` in at least ``min_baskets`` baskets.

    Itemsets are extended one item at a time, using only items that were frequent with the same prefix.
    Baskets are filtered to the items of frequent pairs before being collected into arrays. There are at most
    ``basket_items.count() / min_baskets`` such items, a constant when the threshold is a fraction of all baskets.
    """
    pairs = find_frequent_pairs(basket_items, min_baskets)
    levels = [
        write_through(
            pairs.selectExpr("array(item_a) AS prefix", "item_b AS item", "baskets")
        )
    ]
    paired_items = (
        levels[0].selectExpr("explode(array_append(prefix, item)) AS item").distinct()
    )
    baskets = _collect_items(
        _filter_to_items(basket_items, paired_items), "basket"
    ).filter("size(items) > 2")
    projected_baskets = (
        baskets.groupBy("items")
        .agg(F.count("*").alias("baskets"))
        .withColumn("prefix", F.slice("items", 1, 0))
    )
    for _ in range(3, max_size + 1):
        extensions = (
            levels[-1].groupBy("prefix").agg(F.collect_list("item").alias("frequent"))
        )
        pruned = lookup(
            _extend_prefixes(projected_baskets), extensions, "prefix", "inner"
        ).selectExpr("prefix", "array_intersect(items, frequent) AS items", "baskets")
        projected_baskets = write_through(pruned.filter("size(items) > 1"))
        candidates = _extend_prefixes(projected_baskets).selectExpr(
            "prefix", "explode(items) AS item", "baskets"
        )
        support_counts = candidates.groupBy("prefix", "item").agg(
            F.sum("baskets").alias("baskets")
        )
        levels.append(
            write_through(support_counts.filter(F.col("baskets") >= min_baskets))
        )
    return union_all(levels).selectExpr(
        "array_append(prefix, item) AS items", "baskets"
    )


def _pairs_by_chunk(items_with_size: DataFrame, chunk_size: int) -> DataFrame:
    """Generate each basket's item pairs. For large baskets (non-null ``size``), process each chunk pair separately."""
    chunked = (
        items_with_size.filter("size IS NOT NULL")
        .withColumn("chunks", F.ceil(F.col("size") / chunk_size))
        .withColumn("chunk", F.pmod(F.xxhash64("item"), "chunks"))
    )
    chunks = _collect_items(chunked, "basket", "chunk", "chunks")
    small_baskets = _collect_items(items_with_size.filter("size IS NULL"), "basket")
    return union_all(
        [
            _pairs_within_chunks(small_baskets),
            _pairs_within_chunks(chunks),
            _pairs_across_chunks(chunks),
        ]
    )


def _pairs_by_prefix_filter(
    items_with_size: DataFrame, min_baskets: int, chunk_size: int
) -> DataFrame:
    """Generate pairs like ``_pairs_by_chunk``, skipping those that cannot be frequent.

    Uses prefix filtering (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). Each item
    defers its largest baskets, fewer than ``min_baskets`` of them, so a frequent pair still appears
    in a non-deferred basket. Deferred baskets are then probed only for those candidate pairs.
    """
    max_deferred = min(min_baskets - 1, _MAX_DEFERRED)
    large_basket_items = items_with_size.filter("size IS NOT NULL")
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    deferred = large_basket_items.withColumn(
        "rank", F.row_number().over(size_window)
    ).filter(F.col("rank") <= max_deferred)
    non_deferred = items_with_size.filter("size IS NULL").unionByName(
        large_basket_items.join(deferred, ["basket", "item"], "left_anti")
    )
    partial_counts = _sum_pair_counts(_pairs_by_chunk(non_deferred, chunk_size))
    candidates = write_through(
        partial_counts.filter(F.col("baskets") >= min_baskets - max_deferred)
    )

    deferred_by_item = deferred.groupBy("item").agg(
        F.collect_list("basket").alias("deferred")
    )
    probes = candidates
    for side in ("a", "b"):
        probes = lookup(
            probes,
            deferred_by_item.toDF(f"item_{side}", f"deferred_{side}"),
            f"item_{side}",
        )
    deferred_baskets = F.coalesce(
        F.array_union("deferred_a", "deferred_b"), "deferred_a", "deferred_b"
    )
    probes = probes.select(
        "item_a", "item_b", F.explode(deferred_baskets).alias("basket")
    )
    for item_col in ("item_a", "item_b"):
        probes = probes.join(
            large_basket_items.withColumnRenamed("item", item_col),
            ["basket", item_col],
            "left_semi",
        )
    return candidates.unionByName(
        probes.selectExpr("item_a", "item_b", "1L AS baskets")
    )


def _filter_to_items(basket_items: DataFrame, items: DataFrame) -> DataFrame:
    return basket_items.join(write_through(items.select("item")), "item", "left_semi")


def _collect_items(basket_items: DataFrame, *keys: str) -> DataFrame:
    return basket_items.groupBy(*keys).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _explode_with_suffix(df: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per ``item`` except the last, replacing ``items`` with the suffix after it."""
    exploded = df.selectExpr("*", "posexplode(items) AS (position, item)").filter(
        "position + 1 < size(items)"
    )
    return exploded.withColumn(
        "items", F.expr("slice(items, position + 2, size(items))")
    )


def _extend_prefixes(projected_baskets: DataFrame) -> DataFrame:
    return _explode_with_suffix(projected_baskets).selectExpr(
        "array_append(prefix, item) AS prefix", "items", "baskets"
    )


def _pairs_within_chunks(chunks: DataFrame) -> DataFrame:
    return _explode_with_suffix(chunks).selectExpr(
        "item AS item_a", "explode(items) AS item_b", "1L AS baskets"
    )


def _pairs_across_chunks(chunks: DataFrame) -> DataFrame:
    join_keys = ["basket", "low", "high"]
    low_chunks = chunks.selectExpr(
        "basket",
        "chunk AS low",
        "explode(sequence(chunk, chunks - 1)) AS high",
        "items AS lows",
    )
    high_chunks = chunks.selectExpr(
        "basket",
        "explode(sequence(0L, chunk)) AS low",
        "chunk AS high",
        "items AS highs",
    )
    # Chunk pairs are small but expensive to expand, so fix the partition count to stop AQE coalescing them by size.
    num_partitions = chunks.sparkSession.sparkContext.defaultParallelism
    chunk_pairs = (
        low_chunks.filter("low < high")
        .join(high_chunks.hint("merge"), join_keys)
        .repartition(num_partitions, *join_keys)
    )
    pairs = chunk_pairs.selectExpr("explode(lows) AS one", "highs").selectExpr(
        "one", "explode(highs) AS other"
    )
    return pairs.selectExpr(
        "least(one, other) AS item_a", "greatest(one, other) AS item_b", "1L AS baskets"
    )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.sum("baskets").alias("baskets"))
