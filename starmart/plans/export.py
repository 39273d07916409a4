"""A denormalised export of all order lines, for tools that can't join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import MONEY
from starmart.operators.spreading import spread_lookup
from starmart.plans import model
from starmart.sources.entities import get_customers_with_names, order_lines
from starmart.sources.erp import Erp
from starmart.warehouse.journal import LoadRecord
from starmart.warehouse.loads import replace
from starmart.warehouse.store import Warehouse
from starmart.warehouse.table import Field, Table
from starmart.warehouse.views import StarView, publish_view, read_view

FLAT_SALES = Table(
    model.SALES,
    "flat_sales",
    (
        Field("sales_order_id", "bigint"),
        Field("product_id", "bigint"),
        Field("order_year", "int", computed=lambda: F.year("order_date")),
        Field("territory_id", "bigint"),
        Field("territory_name", "string"),
        Field("country", "string"),
        Field("territory_group", "string"),
        Field("product_number", "string"),
        Field("product_name", "string"),
        Field("customer_id", "bigint"),
        Field("first_name", "string"),
        Field("last_name", "string"),
        *model.STG_DATE.fields,
        Field("order_qty", "int"),
        Field("unit_price", MONEY),
        Field("line_total", "decimal(25,6)"),
    ),
    partition_by="order_year",
)
FLAT_SALES_VIEW = StarView(
    "flat_sales_view", FLAT_SALES, {name: f"fact.{name}" for name in FLAT_SALES.columns}
)


def export_flat_sales(warehouse: Warehouse, erp: Erp) -> LoadRecord:
    """Overwrite the export and publish its view. No line is dropped; unmatched attributes are null.

    There is one partition per order year and one for the lines without a header.
    """
    customers = get_customers_with_names(erp).select(
        F.col("customer_id").alias("named_id"), "first_name", "last_name"
    )
    territories = erp.territories.selectExpr(
        "territory_id",
        "name AS territory_name",
        "country_region_code AS country",
        "territory_group",
    )
    products = erp.products.selectExpr(
        "product_id", "product_number", "name AS product_name"
    )
    # Join customer names to the headers rather than the lines, to avoid a shuffle of the larger table.
    headers = (
        erp.headers.join(customers, F.col("customer_id") == F.col("named_id"), "left")
        .drop("customer_id")
        .withColumnRenamed("named_id", "customer_id")
    )
    lines = order_lines(erp.with_table("erp_order_header", headers), "left")
    lines = spread_lookup(
        lines, products, "product_id", "left", counting=erp.lines, by=["sales_order_id"]
    )
    enriched = lines.join(territories, "territory_id", "left")
    record = replace(warehouse, FLAT_SALES, enriched)
    publish_view(warehouse, FLAT_SALES_VIEW)
    return record


def sales_flat_export(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Export every order line with all its descriptive attributes, and return the published view."""
    warehouse = Warehouse.at(spark, location)
    export_flat_sales(warehouse, Erp.at(spark, source))
    return read_view(warehouse, FLAT_SALES_VIEW)
