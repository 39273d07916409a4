"""Reconciliation of warehouse totals against the ERP, and of the staged load against the direct load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import (
    calendar_years_between,
    date_literal,
    fill_open_end,
    month_of,
    tenure_years,
)
from starmart.functions.money import (
    EXACT_AMOUNT,
    sum_money,
    to_money,
    total_amount,
    total_quantity,
)
from starmart.functions.text import comparison_key_for, text_key
from starmart.operators.constraints import first_matching_case
from starmart.operators.joins import lookup
from starmart.operators.spreading import repartition_by_keys
from starmart.plans.model import DATE_TRIPLE, REPORTING_DATE
from starmart.quality.checks import text_within_limits
from starmart.sources.entities import (
    assignments,
    get_latest_updates,
    order_lines,
    orders,
)
from starmart.sources.erp import UPDATE_ORDER, Erp

SALES_GRAIN = ("territory_id", "product_id", "customer_id", "order_date")


def reconcile_sales_lines(spark: SparkSession, source: str) -> DataFrame:
    """Total order line counts and amounts by entry month and outcome: loaded, or the first rejection reason."""
    erp = Erp.at(spark, source)
    keyed = erp.products.withColumn("number_key", text_key("product_number"))
    valid_keys = (
        keyed.filter(F.isnotnull("number_key") & text_within_limits("erp_product"))
        .select("number_key")
        .distinct()
    )
    products = lookup(
        keyed, valid_keys.withColumn("loadable", F.lit(True)), "number_key"
    ).select("product_id", F.isnotnull("loadable").alias("product_fits"))
    persons = erp.persons.select(
        "person_id", text_within_limits("erp_person").alias("person_fits")
    )
    customers = erp.customers.join(persons, "person_id", "left").select(
        "customer_id", F.lit(True).alias("has_customer"), "person_fits"
    )
    territories = erp.territories.select(
        "territory_id", text_within_limits("erp_territory").alias("territory_fits")
    )

    # Evaluate order-level checks once per header rather than once per line.
    order_rejection_reason = first_matching_case(
        {
            "no_customer": F.isnull("has_customer"),
            "no_person": F.isnull("person_fits"),
            "no_territory": F.isnull("territory_fits"),
            "bad_customer": ~F.col("person_fits"),
            "bad_territory": ~F.col("territory_fits"),
        }
    )
    headers = (
        erp.headers.join(customers, "customer_id", "left")
        .join(territories, "territory_id", "left")
        .select(
            "sales_order_id",
            F.lit(True).alias("has_order"),
            order_rejection_reason.alias("order_problem"),
        )
    )
    outcome = F.coalesce(
        first_matching_case(
            {"no_order": F.isnull("has_order"), "no_product": F.isnull("product_fits")}
        ),
        "order_problem",
        F.when(F.col("product_fits"), "loaded").otherwise("bad_product"),
    )
    return (
        erp.lines.join(headers, "sales_order_id", "left")
        .join(products, "product_id", "left")
        .groupBy(
            month_of(F.to_date("modified_date")).alias("entry_month"),
            outcome.alias("outcome"),
        )
        .agg(
            F.count("*").alias("line_count"), total_amount("line_total").alias("amount")
        )
    )


def reconcile_date_fanout(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much join fan-out inflates daily sales when the date key is looked up by order date alone."""
    date_triple_totals = (
        orders(Erp.at(spark, source), "left")
        .groupBy(*DATE_TRIPLE)
        .agg(F.sum("line_count").alias("lines"), F.sum("revenue").alias("amount"))
    )
    daily_totals = date_triple_totals.groupBy("order_date").agg(
        F.count("*").alias("triple_count"),
        F.sum("lines").alias("line_count"),
        total_amount("amount").alias("true_amount"),
    )
    inflated = (F.col("true_amount") * F.col("triple_count")).cast(EXACT_AMOUNT)
    return daily_totals.withColumns(
        {"loaded_amount": inflated, "excess_amount": inflated - F.col("true_amount")}
    )


def reconcile_money_rounding(spark: SparkSession, source: str) -> DataFrame:
    """Return sales totals that differ because staging rounds each line and the direct load rounds the sum."""
    erp = Erp.at(spark, source)
    return (
        repartition_by_keys(
            order_lines(erp).filter(F.isnotnull("line_total")),
            SALES_GRAIN,
            erp.lines.count(),
        )
        .groupBy(*SALES_GRAIN)
        .agg(
            F.count("*").alias("line_count"),
            sum_money(to_money("line_total")).alias("staged_total"),
            sum_money("line_total").alias("direct_total"),
        )
        .filter("line_count > 1 AND staged_total <> direct_total")
        .withColumn(
            "difference", to_money(F.col("staged_total") - F.col("direct_total"))
        )
    )


def reconcile_late_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return late-arriving sales that a nightly insert-only load drops because their key is already loaded."""
    arrivals = (
        order_lines(Erp.at(spark, source))
        .groupBy(*SALES_GRAIN, F.to_date("arrived_at").alias("arrival"))
        .agg(
            F.count("*").alias("lines"),
            F.sum("order_qty").alias("quantity"),
            F.sum("line_total").alias("amount"),
        )
    )
    return (
        arrivals.withColumn(
            "loaded_on", F.min("arrival").over(Window.partitionBy(*SALES_GRAIN))
        )
        .filter("arrival > loaded_on")
        .groupBy(*SALES_GRAIN, "loaded_on")
        .agg(
            F.max("arrival").alias("last_arrival"),
            F.sum("lines").alias("lost_lines"),
            total_quantity("quantity").alias("lost_qty"),
            total_amount("amount").alias("lost_amount"),
        )
    )


def reconcile_hr_variants(spark: SparkSession, source: str) -> DataFrame:
    """Compare tenure and age between the staged and direct HR facts, per department."""
    erp = Erp.at(spark, source)
    staged_years = tenure_years(
        "start_date", fill_open_end("end_date", date_literal(REPORTING_DATE))
    )
    direct_years = tenure_years(
        "start_date", fill_open_end("end_date", "latest_change")
    )
    staged_age = calendar_years_between("birth_date", "modified_date")
    direct_age = calendar_years_between("birth_date", "latest_change")
    return (
        assignments(erp)
        .filter(F.isnotnull("start_date"))
        .withColumn("latest_change", erp.employees.agg(F.max("modified_date")).scalar())
        .groupBy("department_id")
        .agg(
            F.count("*").alias("assignment_count"),
            F.count_if(staged_years != direct_years).alias("tenure_differs"),
            F.count_if(staged_age != direct_age).alias("age_differs"),
            F.sum(staged_years).cast("decimal(20,1)").alias("staged_years"),
            F.sum(direct_years).cast("decimal(20,1)").alias("direct_years"),
        )
    )


def find_stale_attributes(
    originals: DataFrame, updates: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per key and changed attribute, with the original and latest values as strings."""
    latest_updates = get_latest_updates(
        updates.select(key, *attributes, *UPDATE_ORDER), key
    )

    def pack_attributes(df: DataFrame, alias: str) -> DataFrame:
        attribute_structs = [
            F.struct(
                F.col(name).cast("string").alias("shown"),
                comparison_key_for(df, name).alias("compared"),
            ).alias(name)
            for name in attributes
        ]
        return df.select(key, F.struct(attribute_structs).alias(alias))

    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"stored.{name}.shown").alias("stored_value"),
            F.col(f"current.{name}.shown").alias("current_value"),
            F.equal_null(f"stored.{name}.compared", f"current.{name}.compared").alias(
                "is_same"
            ),
        )
        for name in attributes
    ]
    joined = pack_attributes(originals, "stored").join(
        pack_attributes(latest_updates, "current"), key
    )
    return (
        joined.select(key, F.inline(F.array(comparisons)))
        .filter("NOT is_same")
        .drop("is_same")
    )


def reconcile_employee_drift(spark: SparkSession, source: str) -> DataFrame:
    """Return employee attributes that have changed in the ERP but remain stale in an insert-only dimension."""
    erp = Erp.at(spark, source)
    return find_stale_attributes(
        erp.employees,
        erp.employee_updates,
        "employee_id",
        ["job_title", "birth_date", "gender"],
    )


def reconcile_product_drift(spark: SparkSession, source: str) -> DataFrame:
    """Return product numbers, names and flags that have changed in the ERP since the initial extract."""
    erp = Erp.at(spark, source)
    return find_stale_attributes(
        erp.products,
        erp.product_updates,
        "product_id",
        ["product_number", "name", "make_flag"],
    )
