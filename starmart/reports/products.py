"""Product sales reports: ABC classification, price realisation and rolling demand."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import days_between
from starmart.functions.money import (
    EXACT_AMOUNT,
    amount_or_zero,
    avg_money,
    total_quantity,
)
from starmart.operators.ordering import assign_range_blocks, with_running_totals
from starmart.sources.entities import order_lines
from starmart.sources.erp import Erp

# A product gets the first class whose limit exceeds the cumulative revenue percentage of higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}
DEMAND_DAYS = 28


def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Rank all products by revenue and classify them as A, B or C by cumulative revenue share.

    Products without positive revenue are in class ``none``.
    """
    erp = Erp.at(spark, source)
    product_sales = erp.lines.groupBy("product_id").agg(
        F.sum("line_total").alias("amount")
    )
    catalogue = erp.products.join(product_sales, "product_id", "left")
    sort_order = [F.desc("revenue"), "product_id"]
    blocks = assign_range_blocks(
        catalogue.select("product_id", amount_or_zero("amount").alias("revenue")),
        sort_order,
    )
    total_positive_revenue = blocks.filter("revenue > 0").agg(F.sum("revenue")).scalar()
    preceding_revenue = F.col("running_revenue") - F.col("revenue")
    abc_class = F.when(F.col("revenue") <= 0, "none")
    for name, percent in ABC_LIMITS.items():
        abc_class = abc_class.when(
            preceding_revenue * 100 < total_positive_revenue * percent, name
        )
    ranked = with_running_totals(
        blocks, [], sort_order, {"sales_rank": F.lit(1), "running_revenue": "revenue"}
    )
    classified = ranked.withColumn("abc_class", abc_class.otherwise("C"))
    return classified.select(
        "product_id", "revenue", "sales_rank", "running_revenue", "abc_class"
    )


def product_price_realisation(spark: SparkSession, source: str) -> DataFrame:
    """Return the fact table's unweighted mean price, the quantity-weighted price and rebates per product and year."""
    gross_amount = F.sum(F.col("order_qty") * F.col("unit_price")).cast(EXACT_AMOUNT)
    return (
        order_lines(Erp.at(spark, source))
        .filter("order_qty > 0 AND unit_price IS NOT NULL AND line_total IS NOT NULL")
        .groupBy("product_id", F.year("order_date").alias("order_year"))
        .agg(
            F.sum("order_qty").alias("quantity"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
            avg_money("unit_price").alias("mean_price"),
            (gross_amount.cast("double") / F.sum("order_qty")).alias("weighted_price"),
            (gross_amount - F.sum("line_total")).alias("rebate_amount"),
        )
    )


def product_rolling_demand(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's daily and trailing 28-day quantity for every day with sales.

    The windows run over daily totals, so even a high-volume product's partition has at most one row per day.
    """
    product_window = Window.partitionBy("product_id").orderBy("day_number")
    trailing_window = product_window.rangeBetween(1 - DEMAND_DAYS, 0)
    return (
        order_lines(Erp.at(spark, source))
        .groupBy("product_id", "order_date")
        .agg(total_quantity("order_qty").alias("quantity"))
        .withColumn("day_number", F.unix_date("order_date"))
        .select(
            "product_id",
            "order_date",
            "quantity",
            F.sum("quantity").over(trailing_window).alias("quantity_28d"),
            F.count("*").over(trailing_window).cast("int").alias("selling_days_28d"),
            days_between(F.lag("order_date").over(product_window), "order_date").alias(
                "days_since_previous"
            ),
        )
    )
