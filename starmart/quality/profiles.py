"""Source data profiling, used to choose warehouse constraints and a refresh strategy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import days_between, month_of
from starmart.functions.money import total_amount
from starmart.functions.text import comparison_key_for, is_string_column, text_length
from starmart.operators.grouping import histogram_quantiles, union_all
from starmart.sources.entities import order_lines
from starmart.sources.erp import SCHEMAS, Erp

PROFILED_TABLES = tuple(name for name in SCHEMAS if not name.endswith("_update"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and exact distinct counts and maximum text length in a single scan."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_distinct(comparison_key_for(df, name)).alias("distinct_count"),
            (
                F.max(text_length(name))
                if is_string_column(df, name)
                else F.lit(None).cast("int")
            ).alias("max_length"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(profiles).alias("profiles")).select(F.inline("profiles"))


def profile_source_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile every source column to show which keys and length limits the warehouse can declare."""
    erp = Erp.at(spark, source)
    return union_all(
        profile_columns(erp.table(table)).select(F.lit(table).alias("table_name"), "*")
        for table in PROFILED_TABLES
    )


def profile_arrival_delays(spark: SparkSession, source: str) -> DataFrame:
    """Profile days from order date to line arrival, and the amount arriving after month end, per order month.

    This shows how long a month's sales keep changing, and so when it is safe to report them.
    """
    is_after_month_end = F.col("arrived_at").cast("date") > F.last_day("order_date")
    histogram = (
        order_lines(Erp.at(spark, source))
        .groupBy(
            month_of("order_date").alias("order_month"),
            days_between("order_date", "arrived_at").alias("days"),
        )
        .agg(
            F.count("*").alias("frequency"),
            F.sum(F.when(is_after_month_end, F.col("line_total"))).alias("missed"),
        )
    )
    return histogram_quantiles(
        histogram,
        ["order_month"],
        "days",
        {"median_days": 50, "p99_days": 99, "max_days": 100},
        F.sum("frequency").alias("line_count"),
        total_amount("missed").alias("amount_after_close"),
    )
