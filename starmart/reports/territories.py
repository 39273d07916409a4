"""Sales by territory. Null and unknown territories are reported like any other."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index, month_of
from starmart.functions.money import total_amount, total_quantity
from starmart.functions.text import text_key
from starmart.operators.grouping import top_row_per_key
from starmart.operators.periods import as_of_join
from starmart.sources.entities import order_lines, orders
from starmart.sources.erp import UPDATE_ORDER, Erp

HIERARCHY = ("territory_group", "country", "territory_id")


def sales_territory_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up yearly sales by group, country and territory; ``depth`` is the number of levels grouped by."""
    erp = Erp.at(spark, source)
    territories = erp.territories.select(
        "territory_id",
        text_key("territory_group").alias("territory_group"),
        text_key("country_region_code").alias("country"),
    )
    # Grouping sets expand the input 4x, so pre-aggregate to the coarsest grain that allows a distinct customer count.
    customer_totals = (
        orders(erp)
        .groupBy(
            F.year("order_date").alias("order_year"), "territory_id", "customer_id"
        )
        .agg(
            F.count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum("revenue").alias("amount"),
        )
        .join(territories, "territory_id", "left")
    )
    grouping_sets = [
        ["order_year", *HIERARCHY[:depth]] for depth in range(len(HIERARCHY) + 1)
    ]
    totals = customer_totals.groupingSets(grouping_sets, "order_year", *HIERARCHY).agg(
        (len(HIERARCHY) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("orders").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("units").alias("quantity"),
        total_amount("amount").alias("revenue"),
    )
    return totals.select(
        "order_year",
        "depth",
        *HIERARCHY,
        "order_count",
        "customer_count",
        "quantity",
        "revenue",
    )


def monthly_revenue(erp: Erp) -> DataFrame:
    """Return revenue per territory and month, omitting months in which the territory has no order lines."""
    grouped = order_lines(erp).groupBy(
        "territory_id", month_of("order_date").alias("order_month")
    )
    return grouped.agg(total_amount("line_total").alias("revenue"))


def sales_monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly revenue per territory, with year-to-date totals and a year-over-year comparison."""
    ytd_window = Window.partitionBy("territory_id", F.year("order_month")).orderBy(
        "order_month"
    )
    prior_year_window = (
        Window.partitionBy("territory_id")
        .orderBy(month_index("order_month"))
        .rangeBetween(-12, -12)
    )
    return (
        monthly_revenue(Erp.at(spark, source))
        .withColumn("prior_year_revenue", F.max("revenue").over(prior_year_window))
        .select(
            "territory_id",
            "order_month",
            "revenue",
            F.sum("revenue").over(ytd_window).alias("year_to_date"),
            "prior_year_revenue",
            F.try_divide(F.col("revenue").cast("double"), "prior_year_revenue").alias(
                "prior_year_ratio"
            ),
        )
    )


def top_products_by_territory(
    spark: SparkSession, source: str, top_n: int = 10
) -> DataFrame:
    """Return the top products by revenue for each territory and year, breaking ties by lowest product id.

    Spark limits each task to its local ``top_n`` rows per group before shuffling for the ranking.
    """
    erp = Erp.at(spark, source)
    rank_window = Window.partitionBy("territory_id", "order_year").orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        order_lines(erp)
        .groupBy("territory_id", F.year("order_date").alias("order_year"), "product_id")
        .agg(
            total_quantity("order_qty").alias("quantity"),
            total_amount("line_total").alias("revenue"),
        )
        .join(erp.products, "product_id")
        .select(
            "territory_id",
            "order_year",
            F.row_number().over(rank_window).alias("sales_rank"),
            "product_id",
            "product_number",
            F.col("name").alias("product_name"),
            "quantity",
            "revenue",
        )
        .filter(F.col("sales_rank") <= top_n)
    )


def make_or_buy_as_ordered(spark: SparkSession, source: str) -> DataFrame:
    """Return quarterly revenue per territory, split by each product's ``make_flag`` as of the order date."""
    erp = Erp.at(spark, source)
    daily_sales = (
        order_lines(erp)
        .groupBy("product_id", "order_date", "territory_id")
        .agg(F.count("*").alias("lines"), F.sum("line_total").alias("amount"))
    )
    # An update takes effect the day after it was saved, so it does not apply to same-day orders.
    updates = erp.product_updates.select(
        "product_id",
        F.date_add(F.to_date("modified_date"), 1).alias("order_date"),
        "make_flag",
        *UPDATE_ORDER,
    )
    flag_history = top_row_per_key(
        updates, ["product_id", "order_date"], UPDATE_ORDER
    ).drop(*UPDATE_ORDER)
    as_of_flag = F.when(F.isnull("edit"), F.col("make_flag")).otherwise(
        F.col("edit.make_flag")
    )
    conditions = {
        "made_revenue": as_of_flag,
        "bought_revenue": ~as_of_flag,
        "unknown_revenue": as_of_flag.isNull(),
    }
    return (
        as_of_join(daily_sales, flag_history, "product_id", "order_date", "edit")
        .join(erp.products, "product_id")
        .groupBy(
            "territory_id", F.trunc("order_date", "quarter").alias("order_quarter")
        )
        .agg(
            *[
                total_amount(F.when(condition, F.col("amount"))).alias(name)
                for name, condition in conditions.items()
            ],
            total_quantity(
                F.when(~F.equal_null(as_of_flag, "make_flag"), F.col("lines"))
            ).alias("reflagged_lines"),
        )
    )
