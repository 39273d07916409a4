"""Customer RFM scoring and cohort retention reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index, month_index_to_date
from starmart.functions.money import EXACT_AMOUNT, total_amount
from starmart.operators.ordering import assign_range_blocks, with_running_totals
from starmart.scratch import checkpoint
from starmart.sources.entities import customer_activity, orders
from starmart.sources.erp import Erp

MAX_SCORE = 5


def with_quantile_scores(df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """Score each row from 1 to ``MAX_SCORE`` on each metric, by the fraction of rows with a strictly lower value.

    Only distinct values are ranked, for all metrics at once, to find the minimum value for each score.
    Rows are then compared with those few thresholds, which avoids shuffling them.
    """
    values = df.select(
        [metric.cast(EXACT_AMOUNT).alias(name) for name, metric in metrics.items()]
    )
    histogram = (
        values.unpivot([], list(metrics), "merit", "value")
        .groupBy("merit", "value")
        .count()
    )
    ranked = with_running_totals(
        assign_range_blocks(histogram, ["merit", "value"]),
        ["merit"],
        ["value"],
        {"reached": "count"},
    )
    scaled_rank = (F.col("reached") - F.col("count")) * MAX_SCORE
    row_count = df.count()

    def get_thresholds(name: str) -> Column:
        conditions = [
            (F.col("merit") == name) & (scaled_rank >= bucket * row_count)
            for bucket in range(1, MAX_SCORE)
        ]
        return F.array(
            [F.min(F.when(condition, F.col("value"))) for condition in conditions]
        ).alias(name)

    def get_score(name: str) -> Column:
        thresholds_met = F.filter(
            f"borders.{name}", lambda threshold: metrics[name] >= threshold
        )
        return F.size(thresholds_met) + 1

    thresholds = ranked.agg(
        F.struct([get_thresholds(name) for name in metrics])
    ).scalar()
    return (
        df.withColumn("borders", thresholds)
        .withColumns({name: get_score(name) for name in metrics})
        .drop("borders")
    )


def customer_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each customer with orders from 1 to 5 on recency, frequency and revenue. Ties get the same score."""
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "revenue_score": F.col("revenue"),
    }
    return with_quantile_scores(
        checkpoint(customer_activity(Erp.at(spark, source))), metrics
    )


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly active customers, retention and revenue for cohorts defined by first order month."""
    active_months = (
        orders(Erp.at(spark, source), "left")
        .groupBy("customer_id", month_index("order_date").alias("month"))
        .agg(F.sum("revenue").alias("amount"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohorts = active_months.groupBy(
        month_index_to_date("cohort").alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
    ).agg(
        F.count("*").alias("active_customers"), total_amount("amount").alias("revenue")
    )
    # Every customer in a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )
