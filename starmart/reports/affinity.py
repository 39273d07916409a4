"""Market basket analysis. A basket is the set of distinct products on one order."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.baskets import (
    count_baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
    count_baskets_per_item,
)
from starmart.operators.graphs import page_rank
from starmart.operators.joins import lookup
from starmart.scratch import write_through
from starmart.sources.entities import get_basket_items
from starmart.sources.erp import Erp

MIN_PAIR_ORDERS = 3

# A frequent itemset must meet both the minimum order count and a minimum support of 1 / MIN_SUPPORT_DIVISOR.
MIN_ITEMSET_ORDERS = 10
MIN_SUPPORT_DIVISOR = 2000
MAX_ITEMSET_SIZE = 4


def product_pairs_bought_together(
    spark: SparkSession, source: str, min_orders: int = MIN_PAIR_ORDERS
) -> DataFrame:
    """Return product pairs on at least ``min_orders`` orders. ``lift`` is observed over expected co-occurrence."""
    items = _materialize_basket_items(spark, source)
    pairs = find_frequent_pairs(items, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            count_baskets_per_item(items).toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    return pairs.withColumn(
        "lift", F.expr("pair_orders / orders_a / orders_b") * count_baskets(items)
    )


def frequent_product_sets(spark: SparkSession, source: str) -> DataFrame:
    """Return all frequent itemsets of two to four products, with exact order counts."""
    items = _materialize_basket_items(spark, source)
    basket_count = count_baskets(items)
    min_orders = max(MIN_ITEMSET_ORDERS, math.ceil(basket_count / MIN_SUPPORT_DIVISOR))
    return find_frequent_itemsets(items, min_orders, MAX_ITEMSET_SIZE).select(
        F.col("items").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("order_count"),
        (F.col("baskets") / basket_count).alias("support"),
    )


def product_copurchase_rank(
    spark: SparkSession,
    source: str,
    min_orders: int = MIN_PAIR_ORDERS,
    iterations: int = 20,
) -> DataFrame:
    """Compute PageRank on the co-purchase graph, which links products sharing at least ``min_orders`` orders."""
    items = _materialize_basket_items(spark, source)
    edges = find_frequent_pairs(items, min_orders).selectExpr(
        "item_a AS node", "item_b AS peer"
    )
    return page_rank(edges, iterations).toDF("product_id", "neighbour_count", "score")


def _materialize_basket_items(spark: SparkSession, source: str) -> DataFrame:
    return write_through(get_basket_items(Erp.at(spark, source).lines))
