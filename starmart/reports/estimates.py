"""Approximate reports built on mergeable sketches, so shuffle size does not grow with key cardinality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.entities import orders
from starmart.sources.erp import Erp

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14

# The rank error of an estimated quantile is at most 1 / 2000 of the row count.
QUANTILE_ACCURACY = 2000
ORDER_VALUE_QUANTILES = {"p50_value": 0.5, "p90_value": 0.9, "p99_value": 0.99}

# Tracking 3000 products bounds the error of each count by 0.1% of all lines. The reporting
# threshold allows for that error, so no product with 1% of the lines is missed.
TRACKED_PRODUCTS = 3000
HEAVY_HITTER_THRESHOLD = 0.0075
SKETCH_MERGE_TASKS = 256


def approx_customer_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct customers per territory and month, per territory, per month and overall.

    Distinct counts are not additive across months or territories, but their sketches can be merged.
    """
    sketches = (
        Erp.at(spark, source)
        .headers.groupBy(
            "territory_id", F.trunc("order_date", "month").alias("order_month")
        )
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", REGISTER_BITS).alias("buyers"),
        )
    )
    grains = F.lit(["territory_month", "territory", "month", "all"])
    reach = sketches.cube("territory_id", "order_month").agg(
        grains[F.grouping_id().cast("int")].alias("grain"),
        F.sum("orders").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customer_estimate"),
    )
    return reach.select(
        "grain", "territory_id", "order_month", "order_count", "customer_estimate"
    )


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per territory and year."""
    estimates = F.percentile_approx(
        "revenue", list(ORDER_VALUE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    # Clamp to the true range: the sketch stores doubles, so rounding could put a very large value just outside it.
    quantiles = F.transform(
        estimates,
        lambda value: F.least(F.greatest(value, F.min("revenue")), F.max("revenue")),
    )
    return (
        orders(Erp.at(spark, source))
        .groupBy("territory_id", F.year("order_date").alias("order_year"))
        .agg(
            F.count("*").alias("order_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(ORDER_VALUE_QUANTILES)
            ],
        )
    )


def approx_heavy_products(spark: SparkSession, source: str) -> DataFrame:
    """Return products that appear on roughly 1% or more of all order lines, with estimated line counts.

    Each task builds a frequent-items sketch in one pass. The sketches are merged in two stages, so
    that no task has to read all of them.
    """
    sketches = (
        Erp.at(spark, source)
        .lines.select(
            "product_id",
            F.pmod(F.spark_partition_id(), F.lit(SKETCH_MERGE_TASKS)).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(product_id, {TRACKED_PRODUCTS})").alias(
                "sketch"
            ),
            F.count("*").alias("lines"),
        )
    )
    # Combining zero sketches raises an error, so group by a constant to skip aggregation on empty input.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_PRODUCTS})").alias("sketch"),
        F.sum("lines").alias("total_lines"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {TRACKED_PRODUCTS}))", "total_lines"
        )
        .selectExpr("item AS product_id", "count AS line_estimate", "total_lines")
        .filter(F.col("line_estimate") >= F.col("total_lines") * HEAVY_HITTER_THRESHOLD)
    )
