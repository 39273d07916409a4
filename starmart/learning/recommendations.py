"""Product recommendations based on popularity and association rules.

A product's score is its share of all orders, boosted by association rules that match the customer's
purchase history. Only rule-based and bestseller candidates are scored, so the cost scales with the
number of purchases rather than the cross product of customers and products.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_literal
from starmart.operators.baskets import (
    count_baskets,
    find_frequent_pairs,
    count_baskets_per_item,
)
from starmart.operators.grouping import union_all
from starmart.operators.ordering import with_global_row_number
from starmart.operators.spreading import repartition_by_keys, size_balanced_join
from starmart.scratch import write_through
from starmart.sources.entities import get_basket_items
from starmart.sources.erp import Erp

# A rule's minimum support (in orders) and minimum gain (confidence minus the product's popularity).
MIN_RULE_ORDERS = 2
MIN_RULE_GAIN = 0.02

# Pseudo-counts that smooth the estimates for rarely purchased products and new customers.
PRODUCT_DAMPING = 5
CUSTOMER_DAMPING = 2

# Weight of a customer's purchase history relative to overall popularity.
PERSONAL_WEIGHT = 3.0

# Scores are fixed-point integers, so sums are deterministic regardless of aggregation order.
_FIXED_POINT_SCALE = 1e15

_RANKS_PER_TASK = 10_000
# A customer's candidates are split into one salt bucket per this many purchased products.
_OWNED_PER_SHARE = 1_000
# Candidate rows are narrow: this many use the memory of one typical row.
_CANDIDATES_PER_ROW = 4


def rank_catalogue(products: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Return each ``item`` with its ``baskets`` count, ``popularity`` (share of all baskets) and ``rank``."""
    item_counts = products.join(
        count_baskets_per_item(basket_items), "item", "left"
    ).fillna({"baskets": 0})
    ranked = with_global_row_number(item_counts, "rank", [F.desc("baskets"), "item"])
    return ranked.withColumn(
        "popularity", F.col("baskets") / max(count_baskets(basket_items), 1)
    )


def mine_association_rules(basket_items: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Mine ``bought`` -> ``item`` rules with their smoothed confidence (``chance``) and ``gain`` over popularity."""
    pairs = find_frequent_pairs(basket_items, MIN_RULE_ORDERS).selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (bought, item)",
        "baskets AS together",
    )
    confidence = F.col("together") / (F.col("baskets") + PRODUCT_DAMPING)
    return (
        pairs.join(catalogue.selectExpr("item AS bought", "baskets"), "bought")
        .join(catalogue.select("item", "popularity"), "item")
        .select(
            "bought",
            "item",
            "popularity",
            confidence.alias("chance"),
            (confidence - F.col("popularity")).alias("gain"),
        )
        .filter(F.col("gain") >= MIN_RULE_GAIN)
    )


def build_customer_profiles(
    customer_items: DataFrame, catalogue: DataFrame, length: int
) -> DataFrame:
    """Compute each customer's bestseller rank cutoff (``last``), deep enough to yield ``length`` new products.

    The popularity at that rank is the score threshold (``bar``): products below it cannot be recommended.
    """
    customers = customer_items.groupBy("customer_id").agg(
        (F.count("*") + length).alias("last"), F.sum("times").alias("buys")
    )
    thresholds = catalogue.selectExpr("rank AS last", "popularity AS bar")
    return customers.join(thresholds, "last", "left").fillna({"bar": 0.0})


def get_bestseller_candidates(customers: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Pair each customer with the products up to their ``last`` rank, splitting large ranges across tasks."""
    rank_ranges = customers.selectExpr(
        "*", f"explode(sequence(1L, last, {_RANKS_PER_TASK}L)) AS first"
    )
    ranks = rank_ranges.repartition("customer_id", "first").selectExpr(
        "customer_id",
        "bar",
        "last",
        f"explode(sequence(first, least(first + {_RANKS_PER_TASK} - 1, last))) AS rank",
    )
    return ranks.join(catalogue, "rank")


def estimate_candidate_sizes(customer_items: DataFrame, rules: DataFrame) -> DataFrame:
    """Estimate the output ``size`` of the purchases-to-rules join per ``bought`` key, in rows of typical width."""
    buyer_counts = customer_items.groupBy(F.col("item").alias("bought")).agg(
        F.count("*").alias("owners")
    )
    key_counts = buyer_counts.join(
        rules.groupBy("bought").agg(F.count("*").alias("rules")), "bought"
    )
    return key_counts.select(
        "bought", (F.col("owners") * F.col("rules") / _CANDIDATES_PER_ROW).alias("size")
    )


def recommend(purchases: DataFrame, products: DataFrame, length: int) -> DataFrame:
    """Return the top ``length`` products that each customer has not purchased.

    ``purchases`` must be materialized and contain distinct ``(customer_id, basket, item)`` rows.
    """
    basket_items = purchases.select("basket", "item")
    catalogue = write_through(rank_catalogue(products, basket_items))
    customer_items = write_through(
        purchases.groupBy("customer_id", "item").agg(F.count("*").alias("times"))
    )
    customers = write_through(
        build_customer_profiles(customer_items, catalogue, length)
    )
    rules = write_through(mine_association_rules(basket_items, catalogue))

    # Score terms repeat across rows, so they compress better in the shuffle than computed scores would.
    def select_score_terms(
        df: DataFrame, affinity: Column, confidence: Column, popularity: Column
    ) -> DataFrame:
        salt = F.pmod(
            F.xxhash64("item"),
            F.greatest(F.ceil(F.col("last") / _OWNED_PER_SHARE), F.lit(1)),
        )
        selected = df.select(
            "customer_id", salt, "bar", affinity, confidence, "item", popularity
        )
        return selected.toDF(
            "customer_id", "share", "bar", "interest", "chance", "item", "popularity"
        )

    join_sizes = write_through(estimate_candidate_sizes(customer_items, rules))
    # Besides rule candidates, each customer has up to `last` bestseller rows and fewer than `last` purchase rows.
    other_sizes = customers.select(2 * F.col("last") / _CANDIDATES_PER_ROW)
    total_size = (
        join_sizes.select("size").union(other_sizes).agg(F.sum("size")).first()[0] or 0
    )

    history = customer_items.join(customers, "customer_id")
    rule_candidates = size_balanced_join(
        history.withColumnRenamed("item", "bought"),
        rules,
        "bought",
        "customer_id",
        join_sizes,
    )
    affinity = PERSONAL_WEIGHT * F.col("times") / (F.col("buys") + CUSTOMER_DAMPING)
    candidates = [
        select_score_terms(
            rule_candidates, affinity, F.col("chance"), F.col("popularity")
        ),
        select_score_terms(
            get_bestseller_candidates(customers, catalogue),
            F.lit(0.0),
            F.lit(0.0),
            F.col("popularity"),
        ),
        # A null popularity marks an already purchased product for exclusion.
        select_score_terms(history, F.lit(0.0), F.lit(0.0), F.lit(None)),
    ]
    margin = ((F.col("popularity") - F.col("bar")) * _FIXED_POINT_SCALE).cast("bigint")
    boost = (
        F.col("interest") * (F.col("chance") - F.col("popularity")) * _FIXED_POINT_SCALE
    ).cast("bigint")
    rank_window = Window.partitionBy("customer_id").orderBy(F.desc("above_bar"), "item")
    return (
        repartition_by_keys(union_all(candidates), ["customer_id", "share"], total_size)
        .groupBy("customer_id", "share", "item")
        .agg(
            (F.max(margin) + F.sum(boost)).alias("above_bar"),
            F.every(F.isnotnull("popularity")).alias("is_new"),
        )
        .filter("is_new AND above_bar >= 0")
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("list_position"),
            "item",
        )
        .filter(F.col("list_position") <= length)
    )


def product_recommendations(
    spark: SparkSession, source: str, cutoff: date = date(2014, 7, 1), length: int = 10
) -> DataFrame:
    """Recommend the top products not yet purchased by each customer with orders before ``cutoff``."""
    erp = Erp.at(spark, source)
    prior_orders = erp.headers.filter(F.col("order_date") < date_literal(cutoff))
    products = erp.products.selectExpr("product_id AS item")
    purchases = (
        get_basket_items(erp.lines)
        .join(
            prior_orders.selectExpr("sales_order_id AS basket", "customer_id"), "basket"
        )
        .join(products, "item", "left_semi")
    )
    return recommend(write_through(purchases), products, length).withColumnRenamed(
        "item", "product_id"
    )
