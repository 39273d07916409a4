"""Workforce reports: headcount, transfers, continuous employment periods and turnover."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import (
    date_literal,
    days_between,
    month_index,
    month_of,
    month_index_to_date,
    tenure_years,
)
from starmart.functions.money import total_amount
from starmart.operators.joins import lookup
from starmart.operators.periods import merge_periods, assign_islands, accumulate_deltas
from starmart.plans.hr import history_to_facts
from starmart.plans.model import REPORTING_DATE
from starmart.sources.entities import assignments, orders
from starmart.sources.erp import Erp


def monthly_headcount(
    erp: Erp, keys: Sequence[str], day: date, through: date | None
) -> DataFrame:
    """Count distinct employees per key on the first of each month, treating open assignments as ending on ``day``.

    Each employee's assignments are merged first to avoid double-counting overlaps. If ``through`` is None,
    the result extends to the last month with an active assignment.
    """
    month_ranges = history_to_facts(assignments(erp), day).select(
        *keys,
        "employee_id",
        (month_index(F.date_sub("start_date", 1)) + 1).alias("first_month"),
        month_index("end_date").alias("last_month"),
    )
    merged_ranges = merge_periods(
        month_ranges, [*keys, "employee_id"], "first_month", "last_month"
    )
    deltas = merged_ranges.selectExpr(
        *keys, "stack(2, first_month, 1, last_month + 1, -1) AS (month, headcount)"
    )
    snapshots = accumulate_deltas(
        deltas,
        keys,
        "month",
        ["headcount"],
        month_index(date_literal(through or date.max)),
    )
    staffed = snapshots.filter("headcount > 0")
    return staffed.select(
        *keys,
        month_index_to_date("month").alias("snapshot_date"),
        "headcount",
        "headcount_change",
    )


def hr_headcount_monthly(
    spark: SparkSession, source: str, day: date = REPORTING_DATE
) -> DataFrame:
    """Return each department's headcount and its change on the first of every month up to ``day``."""
    return monthly_headcount(Erp.at(spark, source), ["department_id"], day, through=day)


def revenue_per_head_monthly(
    spark: SparkSession, source: str, day: date = REPORTING_DATE
) -> DataFrame:
    """Return revenue per employee for each order month, using the headcount on the first of the month."""
    erp = Erp.at(spark, source)
    orders_by_month = orders(erp, "left").groupBy(
        month_of("order_date").alias("order_month")
    )
    headcounts = monthly_headcount(erp, [], day, through=None).selectExpr(
        "snapshot_date AS order_month", "headcount"
    )
    return (
        orders_by_month.agg(total_amount("revenue").alias("revenue"))
        .join(headcounts, "order_month", "left")
        .fillna({"headcount": 0})
        .withColumn(
            "revenue_per_head",
            F.try_divide(F.col("revenue").cast("double"), "headcount"),
        )
    )


def hr_department_transfers(spark: SparkSession, source: str) -> DataFrame:
    """Return yearly transfer counts between departments and the mean days since the previous assignment began.

    Deduplication limits each employee's window partition to one row per department and start date.
    """
    employee_window = Window.partitionBy("employee_id").orderBy(
        "start_date", "department_id"
    )
    transitions = (
        assignments(Erp.at(spark, source))
        .filter(F.isnotnull("start_date"))
        .select("employee_id", "department_id", "start_date")
        .distinct()
        .select(
            "employee_id",
            F.lag("department_id").over(employee_window).alias("from_department_id"),
            F.col("department_id").alias("to_department_id"),
            F.year("start_date").alias("transfer_year"),
            days_between(F.lag("start_date").over(employee_window), "start_date").alias(
                "days_before"
            ),
        )
    )
    return (
        transitions.filter("from_department_id <> to_department_id")
        .groupBy("from_department_id", "to_department_id", "transfer_year")
        .agg(
            F.count("*").alias("transfer_count"),
            F.count_distinct("employee_id").alias("employee_count"),
            F.avg("days_before").alias("mean_days_before"),
        )
    )


def hr_employment_spells(
    spark: SparkSession, source: str, day: date = REPORTING_DATE
) -> DataFrame:
    """Merge each employee's assignments into continuous employment periods, so that no day is counted twice."""
    periods = history_to_facts(Erp.at(spark, source).history, day).filter(
        "start_date <= end_date"
    )
    islands = assign_islands(periods, ["employee_id"], "start_date", "end_date").drop(
        "end_date"
    )
    return (
        lookup(periods, islands, ["employee_id", "start_date"], "inner")
        .groupBy("employee_id", "spell_number")
        .agg(
            F.min("start_date").alias("spell_start"),
            F.max("end_date").alias("spell_end"),
            F.count_distinct("department_id").alias("department_count"),
        )
        .withColumn("years_worked", tenure_years("spell_start", "spell_end"))
    )


def staff_at_year_start(erp: Erp, through_year: int) -> DataFrame:
    """Return one row per employee, department and ``year`` with an assignment active on 1 January.

    ``since`` is the earliest start date among those assignments.
    """
    first_year = F.year(F.date_sub("start_date", 1)) + 1
    last_year = F.least(F.year("end_date"), F.lit(through_year))
    return (
        assignments(erp)
        .filter(first_year <= last_year)
        .withColumn("year", F.explode(F.sequence(first_year, last_year)))
        .groupBy("employee_id", "department_id", "year")
        .agg(
            F.min("start_date").alias("since"), F.min("birth_date").alias("birth_date")
        )
    )


def hr_yearly_turnover(
    spark: SparkSession, source: str, day: date = REPORTING_DATE
) -> DataFrame:
    """Count employees who stayed, transferred, left or joined per department from each 1 January to the next."""
    membership_flags = (
        staff_at_year_start(Erp.at(spark, source), day.year + 1)
        .selectExpr(
            "employee_id",
            "department_id",
            "stack(2, year, true, year - 1, false) AS (report_year, opens)",
        )
        .filter(F.col("report_year") <= day.year)
        .groupBy("employee_id", "department_id", "report_year")
        .agg(
            F.bool_or("opens").alias("at_start"),
            F.bool_or(~F.col("opens")).alias("at_end"),
        )
        .withColumn(
            "still_employed",
            F.bool_or("at_end").over(Window.partitionBy("employee_id", "report_year")),
        )
    )
    count_conditions = {
        "opening_count": "at_start",
        "stayed_count": "at_start AND at_end",
        "moved_count": "NOT at_end AND still_employed",
        "left_count": "NOT still_employed",
        "joined_count": "NOT at_start",
    }
    return (
        membership_flags.groupBy("department_id", "report_year")
        .agg(
            *[
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .withColumn(
            "turnover_rate",
            F.expr("try_divide(moved_count + left_count, opening_count)"),
        )
    )
