"""Simulations of incremental insert-only loads: an initial load at a cutover date, then a catch-up load.

These show what a nightly schedule would have stored, and in which run, without keeping historical
ERP snapshots: a row is visible to the initial load if it was last modified before the cutover.
"""

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import time_literal
from starmart.operators.grouping import union_all
from starmart.plans import builds, hr, model, sales
from starmart.session import run_concurrently
from starmart.sources.entities import get_latest_updates
from starmart.sources.erp import Erp
from starmart.warehouse.loads import insert
from starmart.warehouse.store import Warehouse
from starmart.warehouse.table import LOAD_RUN, Field, Table

CUTOVER = date(2014, 1, 1)

ORDER_TABLES = ("erp_order_header", "erp_order_detail")

NUMBERED_HISTORY = Table(
    model.HR,
    "numbered_history",
    (Field("fact_id", "bigint"), *model.STG_DEPARTMENT_HISTORY.fields),
    key=("fact_id",),
    numbered_by=tuple(model.STG_DEPARTMENT_HISTORY.columns),
    partition_by=LOAD_RUN,
)


def replay_loads(
    warehouse: Warehouse,
    load: Callable[[Warehouse, Erp], object],
    snapshots: Iterable[Erp],
    table: Table,
) -> DataFrame:
    """Run ``load`` against each ERP snapshot in order and return the resulting ``table``."""
    for erp in snapshots:
        load(warehouse, erp)
    return warehouse.read(table)


def split_at_cutover(df: DataFrame, cutover: date) -> tuple[DataFrame, DataFrame]:
    """Split rows into those modified before the cutover and those modified on or after it."""
    is_before_cutover = F.col("modified_date") < time_literal(cutover)
    return df.filter(is_before_cutover), df.filter(~is_before_cutover)


def load_new_departments(
    spark: SparkSession, source: str, cutover: date = CUTOVER
) -> DataFrame:
    """Return the department dimension after two insert-only runs, with the run that inserted each row."""
    erp = Erp.at(spark, source)
    snapshots = [erp.saved_before(cutover, "erp_department"), erp]
    return replay_loads(
        Warehouse.scratch(spark), hr.load_departments, snapshots, model.DIM_DEPARTMENT
    )


def load_new_territories(
    spark: SparkSession, source: str, cutover: date = CUTOVER
) -> DataFrame:
    """Return the territory dimension after two insert-only runs, with the run that inserted each row."""
    erp = Erp.at(spark, source)
    snapshots = [erp.saved_before(cutover, "erp_territory"), erp]
    return replay_loads(
        Warehouse.scratch(spark), sales.load_territories, snapshots, model.DIM_TERRITORY
    )


def load_new_customers(
    spark: SparkSession, source: str, cutover: date = CUTOVER
) -> DataFrame:
    """Return the customer dimension after two insert-only runs. A customer loads only once its person record exists."""
    erp = Erp.at(spark, source)
    snapshots = [erp.saved_before(cutover, "erp_customer", "erp_person"), erp]
    return replay_loads(
        Warehouse.scratch(spark), sales.load_customers, snapshots, model.DIM_CUSTOMER
    )


def load_new_employees(spark: SparkSession, source: str) -> DataFrame:
    """Return the employee dimension after loading the initial extract and then the latest updates.

    Updates to existing employees are ignored, but a rejected employee is inserted if an update makes the row valid.
    """
    erp = Erp.at(spark, source)
    updated_erp = erp.with_table(
        "erp_employee", get_latest_updates(erp.employee_updates, "employee_id")
    )
    return replay_loads(
        Warehouse.scratch(spark),
        hr.load_employees,
        [erp, updated_erp],
        model.DIM_EMPLOYEE,
    )


def load_new_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the product dimension after loading the initial extract and then the latest updates.

    The key is the product number, so a renumbered product gets a second row.
    """
    erp = Erp.at(spark, source)
    updated_erp = erp.with_table(
        "erp_product", get_latest_updates(erp.product_updates, "product_id")
    )
    return replay_loads(
        Warehouse.scratch(spark),
        sales.load_products,
        [erp, updated_erp],
        model.DIM_PRODUCT,
    )


def load_new_dates(
    spark: SparkSession, source: str, cutover: date = CUTOVER
) -> DataFrame:
    """Return the date dimension after two non-idempotent runs, which duplicate triples with a null date."""
    erp = Erp.at(spark, source)
    snapshots = [erp.saved_before(cutover, *ORDER_TABLES), erp]
    return replay_loads(
        Warehouse.scratch(spark), sales.load_dates, snapshots, model.DIM_DATE
    )


def dim_date_repeatable_keys(
    spark: SparkSession, source: str, cutover: date = CUTOVER
) -> DataFrame:
    """Return the date dimension after three idempotent runs: one row per triple, with a deterministic key."""
    erp = Erp.at(spark, source)
    snapshots = [erp.saved_before(cutover, *ORDER_TABLES), erp, erp]
    return replay_loads(
        Warehouse.scratch(spark),
        partial(sales.load_dates, idempotent=True),
        snapshots,
        model.DIM_DATE,
    )


def load_new_assignments(
    spark: SparkSession, source: str, cutover: date = CUTOVER
) -> DataFrame:
    """Return the HR fact table after two direct runs, the second of which reinserts the open assignments."""
    return _replay_assignments(spark, source, cutover, idempotent=False)


def load_assignments_once(
    spark: SparkSession, source: str, cutover: date = CUTOVER
) -> DataFrame:
    """Return the HR fact table after two idempotent runs, which never reinsert an existing assignment."""
    return _replay_assignments(spark, source, cutover, idempotent=True)


def _replay_assignments(
    spark: SparkSession, source: str, cutover: date, idempotent: bool
) -> DataFrame:
    def load_snapshot(warehouse: Warehouse, snapshot: Erp) -> None:
        hr.load_dimensions(warehouse, snapshot)
        hr.load_assignments(warehouse, snapshot, idempotent)

    erp = Erp.at(spark, source)
    snapshots = [
        erp.saved_before(cutover, "erp_employee", "erp_department_history"),
        erp,
    ]
    return replay_loads(
        Warehouse.scratch(spark, check_text=False),
        load_snapshot,
        snapshots,
        model.FACT_EMPLOYEE_DEPARTMENT,
    )


def load_new_sales_facts(
    spark: SparkSession, source: str, cutover: date = CUTOVER
) -> DataFrame:
    """Return the sales facts after two direct runs, with the runs that inserted each fact and its date row."""
    erp = Erp.at(spark, source)
    warehouse = Warehouse.scratch(spark)
    master_data_loads = (
        sales.load_products,
        sales.load_customers,
        sales.load_territories,
    )
    run_concurrently(
        spark, [partial(load, warehouse, erp) for load in master_data_loads]
    )
    for snapshot in (erp.saved_before(cutover, *ORDER_TABLES), erp):
        sales.load_dates(warehouse, snapshot)
        sales.load_sales(warehouse, snapshot)
    dates = warehouse.read(model.DIM_DATE).withColumnRenamed(LOAD_RUN, "date_run")
    facts = warehouse.read(model.FACT_SALES).join(dates, "date_id")
    key_cols = [
        "territory_id",
        "product_number",
        "customer_id",
        *model.DATE_TRIPLE,
        "date_run",
    ]
    return facts.select(*key_cols, "order_qty", "unit_price", "line_total", LOAD_RUN)


def direct_rerun_growth(spark: SparkSession, source: str) -> DataFrame:
    """Run the direct builds twice on an unchanged ERP and count the rows inserted per star table and run.

    The second run should insert nothing. Any rows it does insert come from open assignments and null dates.
    """
    erp = Erp.at(spark, source)
    warehouse = Warehouse.scratch(spark)
    direct_builds = (builds.build_direct_sales, builds.build_direct_hr)
    for _ in range(2):
        run_concurrently(
            spark,
            [partial(build, warehouse, erp, reset=False) for build in direct_builds],
        )
    count_exprs = [
        f"count_if({LOAD_RUN} = 1) AS first_run_rows",
        f"count_if({LOAD_RUN} = 2) AS second_run_rows",
    ]
    return union_all(
        warehouse.read(table).selectExpr(f"'{table.name}' AS table_name", *count_exprs)
        for table in builds.STAR_TABLES
    )


def assignment_repeatable_keys(
    spark: SparkSession, source: str, cutover: date = CUTOVER
) -> DataFrame:
    """Assign history rows surrogate keys that are contiguous across loads and deterministic on any cluster."""
    warehouse = Warehouse.scratch(spark)
    for batch in split_at_cutover(Erp.at(spark, source).history, cutover):
        insert(warehouse, NUMBERED_HISTORY, batch)
    return warehouse.read(NUMBERED_HISTORY)
