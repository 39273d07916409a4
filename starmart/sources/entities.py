"""Business entities built from ERP tables and shared across jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import amount_or_zero, total_amount
from starmart.operators.grouping import top_row_per_key
from starmart.operators.joins import lookup
from starmart.operators.spreading import repartition_by_keys, spread_lookup
from starmart.sources.erp import UPDATE_ORDER, Erp


def assignments(erp: Erp) -> DataFrame:
    """Return history rows whose employee and department exist, with the employee's attributes."""
    return join_assignments(erp.history, erp.employees, erp.departments)


def join_assignments(
    history: DataFrame, employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Build ``assignments`` from the given DataFrames, such as the staging copies of the three tables."""
    matched_history = history.join(departments, "department_id", "left_semi")
    return lookup(
        matched_history, employees.drop("modified_date"), "employee_id", "inner"
    )


def get_customers_with_names(erp: Erp) -> DataFrame:
    """Return customers that have a matching person record, with that person's title and names."""
    customers = erp.customers
    persons = erp.persons.drop("modified_date")
    return spread_lookup(
        customers,
        persons,
        "person_id",
        counting=customers,
        by=["customer_id"],
        null_safe=True,
    )


def order_lines(erp: Erp, how: str = "inner") -> DataFrame:
    """Join order lines to their header's customer, territory and dates.

    ``arrived_at`` is the later of the two modification times, which is the earliest a load can see the line.
    """
    headers = erp.headers.withColumnRenamed("modified_date", "arrived_at")
    joined = erp.lines.join(headers, "sales_order_id", how)
    return joined.withColumn("arrived_at", F.greatest("modified_date", "arrived_at"))


def repartition_by_order(erp: Erp, line_count: int | None = None) -> Erp:
    """Return an ``Erp`` with lines and headers repartitioned by their join key, sized for ``line_count`` lines."""
    line_count = erp.lines.count() if line_count is None else line_count
    headers, lines = (
        repartition_by_keys(df, ["sales_order_id"], line_count)
        for df in (erp.headers, erp.lines)
    )
    return erp.with_table("erp_order_header", headers).with_table(
        "erp_order_detail", lines
    )


def numbered_lines(erp: Erp) -> DataFrame:
    """Return order lines whose header and product exist, with the product number."""
    product_numbers = erp.products.select("product_id", "product_number")
    lines = order_lines(repartition_by_order(erp))
    return spread_lookup(
        lines, product_numbers, "product_id", counting=erp.lines, by=["sales_order_id"]
    )


def orders(erp: Erp, how: str = "inner") -> DataFrame:
    """Return order headers with the ``line_count``, ``quantity`` and ``revenue`` of their lines.

    Lines are aggregated before the join, so only one row per order is shuffled. With ``how="left"``,
    orders without lines are kept with zero totals.
    """
    totals = erp.lines.groupBy("sales_order_id").agg(
        F.count("*").alias("line_count"),
        F.sum("order_qty").alias("quantity"),
        F.sum("line_total").alias("revenue"),
    )
    joined = erp.headers.join(totals, "sales_order_id", how)
    return joined.fillna(0, ["line_count", "quantity"]).withColumn(
        "revenue", amount_or_zero("revenue")
    )


def get_basket_items(lines: DataFrame) -> DataFrame:
    """Return distinct (order, product) pairs as ``basket`` and ``item``."""
    return lines.selectExpr("sales_order_id AS basket", "product_id AS item").distinct()


def customer_activity(erp: Erp) -> DataFrame:
    """Return ``recency_days``, ``order_count`` and ``revenue`` for each customer with orders.

    Recency is measured from the customer's last order to the latest order date across all customers.
    """
    max_date = erp.headers.agg(F.max("order_date")).scalar()
    return (
        orders(erp, "left")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count("*").alias("order_count"),
            total_amount("revenue").alias("revenue"),
        )
        .select(
            "customer_id",
            F.datediff(max_date, "last_order").alias("recency_days"),
            "order_count",
            "revenue",
        )
    )


def get_latest_updates(updates: DataFrame, key: str) -> DataFrame:
    """Return the latest update for each key, tolerating duplicate and out-of-order updates."""
    return top_row_per_key(updates, [key], UPDATE_ORDER)


def as_initial_updates(originals: DataFrame) -> DataFrame:
    """Convert original rows to the update schema. Their null ``update_id`` ranks lowest in a tie."""
    return originals.select(F.lit(None).cast("bigint").alias("update_id"), "*")
