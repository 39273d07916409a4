"""Audits for data that passes all constraints but distorts aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import days_between
from starmart.functions.money import EXACT_AMOUNT, total_amount
from starmart.functions.text import text_key
from starmart.operators.grouping import union_all
from starmart.operators.joins import lookup
from starmart.operators.periods import find_overlapping_pairs
from starmart.operators.sampling import stratified_sample
from starmart.plans.hr import history_to_facts
from starmart.sources.erp import Erp

# A price is an outlier if it differs by at least this factor from a modal price seen on at least this many lines.
OUTLIER_FACTOR = 5
MIN_AGREEING_LINES = 3

# The (earlier, later) date column pairs per source table. The second date must not precede the first.
DATE_SEQUENCES = {
    "erp_employee": [("birth_date", "hire_date")],
    "erp_department_history": [("hire_date", "start_date"), ("start_date", "end_date")],
    "erp_order_header": [("order_date", "due_date"), ("order_date", "ship_date")],
}


def audit_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate order lines and the excess quantity and sales they contribute."""
    lines = Erp.at(spark, source).lines
    duplicate_count = F.col("copies") - 1
    return (
        lines.groupBy(*lines.columns)
        .agg(F.count("*").alias("copies"))
        .filter(duplicate_count > 0)
        .withColumns(
            {
                "surplus_qty": F.col("order_qty") * duplicate_count,
                "surplus_amount": (F.col("line_total") * duplicate_count).cast(
                    EXACT_AMOUNT
                ),
            }
        )
    )


def audit_assignment_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Find overlapping assignment pairs per employee, whose shared days are double-counted in total tenure."""
    periods = (
        history_to_facts(Erp.at(spark, source).history)
        .filter("department_id IS NOT NULL AND start_date <= end_date")
        .select("employee_id", "department_id", "start_date", "end_date")
        .distinct()
    )
    pair_cols = [
        F.col(f"{side}.{column}").alias(f"{side}_{suffix}")
        for side in ("first", "second")
        for column, suffix in (
            ("department_id", "department_id"),
            ("start_date", "start"),
            ("end_date", "end"),
        )
    ]
    overlap_days = (
        days_between("second.start_date", F.least("first.end_date", "second.end_date"))
        + 1
    )
    pairs = find_overlapping_pairs(periods, "employee_id", "start_date", "end_date")
    return pairs.select("employee_id", *pair_cols, overlap_days.alias("overlap_days"))


def audit_customer_name_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Find full names shared by multiple customers, ignoring case and trailing spaces."""
    erp = Erp.at(spark, source)
    min_customer_id = F.min("first_customer_id").alias("first_customer_id")
    customer_count = F.sum("customer_count").alias("customer_count")
    customers_per_person = erp.customers.groupBy("person_id").agg(
        F.count("*").alias("customer_count"),
        F.min("customer_id").alias("first_customer_id"),
    )
    name_variants = (
        customers_per_person.join(erp.persons, "person_id")
        .groupBy("first_name", "middle_name", "last_name")
        .agg(customer_count, F.count("*").alias("persons"), min_customer_id)
    )
    return (
        name_variants.groupBy(
            [
                text_key(f"{part}_name").alias(f"{part}_key")
                for part in ("first", "middle", "last")
            ]
        )
        .agg(
            customer_count,
            F.sum("persons").alias("person_count"),
            F.count("*").alias("spelling_count"),
            min_customer_id,
        )
        .filter("customer_count > 1")
    )


def audit_order_sample(
    spark: SparkSession, source: str, fraction: float = 0.02, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of orders, stratified by territory and year, with sampling weights."""
    headers = Erp.at(spark, source).headers.select(
        "sales_order_id",
        "territory_id",
        F.year("order_date").alias("order_year"),
        "customer_id",
        "order_date",
    )
    sample = stratified_sample(
        headers, ["territory_id", "order_year"], "sales_order_id", fraction, seed
    )
    return sample.withColumnRenamed("stratum_size", "stratum_orders")


def audit_price_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find unit prices far from the product's modal price, such as those with a misplaced decimal point.

    The modal price is the most frequent positive price, with ties broken by the lowest price.
    """
    prices = (
        Erp.at(spark, source)
        .lines.filter("unit_price > 0")
        .groupBy("product_id", "unit_price")
        .agg(
            F.count("*").alias("line_count"), total_amount("line_total").alias("amount")
        )
    )
    modal_prices = (
        prices.filter(F.col("line_count") >= MIN_AGREEING_LINES)
        .groupBy("product_id")
        .agg(
            F.min_by("unit_price", F.struct(-F.col("line_count"), "unit_price")).alias(
                "usual_price"
            )
        )
    )
    price_cols = ("unit_price", "usual_price")
    return lookup(prices, modal_prices, "product_id", "inner").filter(
        F.greatest(*price_cols) >= F.least(*price_cols) * OUTLIER_FACTOR
    )


def audit_impossible_dates(spark: SparkSession, source: str) -> DataFrame:
    """Find records with out-of-order dates, which produce negative ages, tenure or lead times."""
    erp = Erp.at(spark, source)
    history_with_hire_date = erp.history.join(
        erp.employees.select("employee_id", "hire_date"), "employee_id", "left"
    )
    enriched_erp = erp.with_table("erp_department_history", history_with_hire_date)

    def find_date_violations(table_name: str) -> DataFrame:
        df = enriched_erp.table(table_name)
        date_diffs = [
            F.struct(
                F.lit(later_col).alias("column_name"),
                F.lit(earlier_col).alias("should_follow"),
                days_between(later_col, earlier_col).alias("days_early"),
            )
            for earlier_col, later_col in DATE_SEQUENCES[table_name]
        ]
        row_id = F.col(df.columns[0]).alias("row_id")
        return df.select(
            F.lit(table_name).alias("table_name"), row_id, F.inline(F.array(date_diffs))
        ).filter("days_early > 0")

    return (
        union_all(map(find_date_violations, DATE_SEQUENCES))
        .groupBy("table_name", "column_name", "should_follow", "row_id")
        .agg(
            F.count("*").alias("row_count"), F.max("days_early").alias("max_days_early")
        )
    )
