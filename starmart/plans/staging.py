"""Standalone staging loads, each returning the staged rows."""

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.money import MONEY
from starmart.plans import model
from starmart.plans.builds import STAGING_LOADS
from starmart.sources.erp import Erp
from starmart.sources.extracts import read_text_extract
from starmart.warehouse.loads import replace
from starmart.warehouse.screening import rename_by_position
from starmart.warehouse.store import Warehouse
from starmart.warehouse.table import Field, Table

STG_ORDER_LINE = Table(
    model.STAGING_SALES,
    "stg_order_line",
    (
        Field("sales_order_id", "bigint"),
        Field("product_id", "bigint"),
        Field("order_qty", "int"),
        Field("unit_price", MONEY),
        Field("line_total", MONEY),
        Field("entry_date", "date"),
    ),
)


def stage_line_extract(
    warehouse: Warehouse, folder: str, **text_options: str
) -> DataFrame:
    """Load a delimited text extract of order lines into a typed staging table and return its rows.

    Totals are rounded to the money type and the modification timestamp is truncated to a date. A value
    that can't be parsed fails the load and leaves the table unchanged.
    """
    lines = read_text_extract(
        warehouse.spark, folder, "erp_order_detail", **text_options
    )
    replace(warehouse, STG_ORDER_LINE, rename_by_position(lines, STG_ORDER_LINE))
    return warehouse.read(STG_ORDER_LINE)


def stage_employees(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Stage employees whose strings fit the column length limits; values are never truncated."""
    return _stage_and_read(spark, source, location, model.STG_EMPLOYEE)


def stage_assignments(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Stage the assignment history as is, including duplicates and null end dates."""
    return _stage_and_read(spark, source, location, model.STG_DEPARTMENT_HISTORY)


def stage_products(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Stage products deduplicated by product number, ignoring case and padding."""
    return _stage_and_read(spark, source, location, model.STG_PRODUCT)


def stage_customers(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Stage customers with a matching person record whose title and names fit the column length limits."""
    return _stage_and_read(spark, source, location, model.STG_CUSTOMER)


def stage_dates(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Stage the distinct combinations of order, due and ship date."""
    return _stage_and_read(spark, source, location, model.STG_DATE)


def stage_sales_lines(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Stage each order line with its territory, product number, customer, order date and amounts."""
    return _stage_and_read(spark, source, location, model.STG_SALES).drop(
        "due_date", "ship_date"
    )


def _stage_and_read(
    spark: SparkSession, source: str, location: str | None, table: Table
) -> DataFrame:
    warehouse = Warehouse.at(spark, location)
    STAGING_LOADS[table](warehouse, Erp.at(spark, source))
    return warehouse.read(table)
