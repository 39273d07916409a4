"""Pre-load data quality checks that report source rows violating warehouse constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import is_one_of, text_key, text_length
from starmart.operators.constraints import first_matching_case
from starmart.operators.grouping import union_all
from starmart.operators.joins import lookup
from starmart.operators.spreading import repartition_by_keys
from starmart.plans import model
from starmart.sources.entities import (
    as_initial_updates,
    get_latest_updates,
    get_customers_with_names,
    numbered_lines,
)
from starmart.sources.erp import Erp
from starmart.warehouse.table import Table


def _get_text_limits(table: Table, **source_names: str) -> dict[str, int]:
    return {
        source_names.get(field.name, field.name): field.limit
        for field in table.fields
        if field.limit
    }


# Maximum text lengths per source table, taken from the target warehouse columns.
TEXT_LIMITS = {
    "erp_employee": _get_text_limits(model.STG_EMPLOYEE),
    "erp_department": _get_text_limits(model.STG_DEPARTMENT),
    "erp_product": _get_text_limits(model.STG_PRODUCT),
    "erp_person": _get_text_limits(model.STG_CUSTOMER),
    "erp_territory": _get_text_limits(
        model.STG_TERRITORY, country="country_region_code"
    ),
}

# Nullable source columns that are required by a fact or a dimension key.
REQUIRED_COLUMNS = {
    "erp_department_history": ("department_id", "start_date"),
    "erp_order_header": ("territory_id",),
    "erp_product": ("product_number",),
}


def text_within_limits(source_table: str) -> Column:
    """Return a condition that is true when all of a row's text columns fit the warehouse length limits."""
    too_long = {
        name: text_length(name) > limit
        for name, limit in TEXT_LIMITS[source_table].items()
    }
    return first_matching_case(too_long).isNull()


def check_product_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return products whose number is null, duplicated within their batch, or used in an earlier batch.

    Batch 1 is the initial extract; batch 2 is the latest state of products that appear only in updates.
    """
    erp = Erp.at(spark, source)
    latest_updates = get_latest_updates(
        erp.product_updates.drop("name", "make_flag"), "product_id"
    )
    batches = (
        erp.products,
        latest_updates.join(erp.products, "product_id", "left_anti"),
    )
    products = union_all(
        df.select("product_id", F.lit(batch).alias("batch"), "product_number")
        for batch, df in enumerate(batches, start=1)
    ).withColumn("number_key", text_key("product_number"))
    is_first_batch = F.col("batch") == 1
    duplicate_keys = (
        products.groupBy("number_key")
        .agg(
            F.count_if(is_first_batch).alias("in_first"),
            F.count_if(~is_first_batch).alias("in_second"),
        )
        .filter("in_first + in_second > 1")
    )
    violation = first_matching_case(
        {
            "null_key": F.isnull("product_number"),
            "already_stored": ~is_first_batch & (F.col("in_first") > 0),
            "repeated": F.when(is_first_batch, F.col("in_first")).otherwise(
                F.col("in_second")
            )
            > 1,
        }
    )
    checked = lookup(products, duplicate_keys, "number_key").withColumn(
        "problem", violation
    )
    return checked.dropna(subset=["problem"]).select(
        "product_id", "batch", "product_number", "problem"
    )


def check_sales_grain(spark: SparkSession, source: str) -> DataFrame:
    """Return sales grain keys with a null column or multiple lines, which show why the fact is aggregated."""
    has_null_key = F.isnull("territory_id") | F.isnull("product_key")
    erp = Erp.at(spark, source)
    grain = ["territory_id", "product_key", "customer_id", "order_date"]
    lines = numbered_lines(erp).withColumn("product_key", text_key("product_number"))
    return (
        repartition_by_keys(lines, grain, erp.lines.count())
        .groupBy(*grain)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("sales_order_id").alias("order_count"),
        )
        .withColumn(
            "problem",
            first_matching_case(
                {"null_key": has_null_key, "repeated": F.col("line_count") > 1}
            ),
        )
        .dropna(subset=["problem"])
    )


def find_orphan_keys(
    child_df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    """Return the non-null values of ``column`` missing from ``parent_df``, with a row count for each.

    Aggregating before the join means each key is joined once, however many rows reference it.
    """
    key_counts = (
        child_df.dropna(subset=[column])
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(parent_df, column, "left_anti").withColumnRenamed(
        column, "missing_id"
    )


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return foreign keys in department history, order lines and order headers that have no parent row."""
    erp = Erp.at(spark, source)
    foreign_keys = [
        ("erp_department_history", "employee_id", erp.employees),
        ("erp_department_history", "department_id", erp.departments),
        ("erp_order_detail", "sales_order_id", erp.headers),
        ("erp_order_detail", "product_id", erp.products),
        ("erp_order_header", "territory_id", erp.territories),
        ("erp_order_header", "customer_id", get_customers_with_names(erp)),
    ]
    return union_all(
        find_orphan_keys(erp.table(table), column, parent_df).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"
        )
        for table, column, parent_df in foreign_keys
    )


def check_required_values(spark: SparkSession, source: str) -> DataFrame:
    """Count source rows with a null in a required column, by table, column and row ID."""
    erp = Erp.at(spark, source)
    nulls = union_all(
        _with_row_identifiers(erp, table)
        .filter(F.isnull(column))
        .selectExpr("table_name", f"'{column}' AS column_name", "row_id")
        for table, columns in REQUIRED_COLUMNS.items()
        for column in columns
    )
    return nulls.groupBy(*nulls.columns).agg(F.count("*").alias("row_count"))


def check_gender_codes(spark: SparkSession, source: str) -> DataFrame:
    """Return initial and updated employee rows with a gender code that the dimension would reject."""
    erp = Erp.at(spark, source)
    df = as_initial_updates(erp.employees).unionByName(erp.employee_updates)
    return (
        df.filter(~is_one_of("gender", model.GENDER_CODES))
        .select("employee_id", "update_id", "gender")
        .distinct()
    )


def check_text_lengths(spark: SparkSession, source: str) -> DataFrame:
    """Report source text values that exceed their warehouse column's length limit, scanning each table once."""
    erp = Erp.at(spark, source)

    def measure_invalid_rows(table: str) -> DataFrame:
        length_structs = [
            F.struct(
                F.lit(name).alias("column_name"),
                text_length(name).alias("text_length"),
                F.lit(limit).alias("max_length"),
            )
            for name, limit in TEXT_LIMITS[table].items()
        ]
        invalid_rows = _with_row_identifiers(erp, table).filter(
            ~text_within_limits(table)
        )
        return invalid_rows.select(
            "table_name", "row_id", F.inline(F.array(length_structs))
        )

    violations = union_all(map(measure_invalid_rows, TEXT_LIMITS)).filter(
        "text_length > max_length"
    )
    return violations.select(
        "table_name", "column_name", "row_id", "text_length", "max_length"
    )


def _with_row_identifiers(erp: Erp, table: str) -> DataFrame:
    df = erp.table(table)
    return df.withColumns({"table_name": F.lit(table), "row_id": F.col(df.columns[0])})
