"""Shipping performance and open order backlog reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import days_between, month_of
from starmart.functions.money import EXACT_AMOUNT, total_quantity
from starmart.operators.grouping import histogram_quantiles
from starmart.operators.periods import accumulate_deltas
from starmart.plans.model import DATE_TRIPLE
from starmart.sources.entities import orders
from starmart.sources.erp import Erp


def shipping_punctuality(spark: SparkSession, source: str) -> DataFrame:
    """Return late shipment counts and exact lead-time quantiles per territory and month.

    Orders that are unshipped, or recorded as shipped before they were placed, have no lead time.
    """
    keys = ["territory_id", "order_month"]
    lead_days = days_between("order_date", "ship_date")
    flags = {
        "unshipped_count": F.isnull("ship_date"),
        "backdated_count": lead_days < 0,
        "late_count": F.col("ship_date") > F.col("due_date"),
    }
    histogram = (
        Erp.at(spark, source)
        .headers.withColumn("order_month", month_of("order_date"))
        .groupBy(*keys, F.when(lead_days >= 0, lead_days).alias("lead_days"))
        .agg(
            F.count("*").alias("frequency"),
            *[F.count_if(flag).alias(name) for name, flag in flags.items()],
        )
    )
    lead_time_count = total_quantity(
        F.when(F.isnotnull("lead_days"), F.col("frequency"))
    )
    return histogram_quantiles(
        histogram,
        keys,
        "lead_days",
        {"median_lead_days": 50, "p95_lead_days": 95},
        F.sum("frequency").alias("order_count"),
        *[F.sum(name).alias(name) for name in flags],
        F.try_divide(
            F.sum(F.col("lead_days") * F.col("frequency")), lead_time_count
        ).alias("mean_lead_days"),
    )


def open_order_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Return daily open and overdue order counts and open order value per territory, up to the last order date."""
    erp = Erp.at(spark, source)
    backlog_orders = (
        orders(erp, "left")
        .filter("ship_date IS NULL OR ship_date > order_date")
        .groupBy("territory_id", *DATE_TRIPLE)
        .agg(F.count("*").alias("orders"), F.sum("revenue").alias("amount"))
    )
    overdue_from = F.greatest(F.date_add("due_date", 1), "order_date")
    becomes_overdue = F.isnotnull("due_date") & (
        F.isnull("ship_date") | (overdue_from < F.col("ship_date"))
    )
    overdue_flag = becomes_overdue.cast("int")

    def build_delta(
        event_date: Column, open_delta: int, overdue_delta: Column | int
    ) -> Column:
        return F.struct(
            event_date.alias("snapshot_date"),
            (F.col("orders") * open_delta).alias("open_orders"),
            (F.col("orders") * overdue_delta).alias("overdue_orders"),
            (F.col("amount") * open_delta).cast(EXACT_AMOUNT).alias("open_amount"),
        )

    lifecycle_deltas = F.array(
        build_delta(F.col("order_date"), open_delta=1, overdue_delta=0),
        build_delta(overdue_from, open_delta=0, overdue_delta=overdue_flag),
        build_delta(F.col("ship_date"), open_delta=-1, overdue_delta=-overdue_flag),
    )
    deltas = backlog_orders.select("territory_id", F.inline(lifecycle_deltas))
    measures = ["open_orders", "overdue_orders", "open_amount"]
    last_order_date = erp.headers.agg(F.max("order_date")).scalar()
    snapshots = accumulate_deltas(
        deltas, ["territory_id"], "snapshot_date", measures, last_order_date
    )
    return snapshots.filter("open_orders > 0").select(
        "territory_id", "snapshot_date", *measures
    )
