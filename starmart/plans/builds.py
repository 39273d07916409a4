"""End-to-end builds of the star schemas, from an empty warehouse to published views."""

import logging
from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import hr, model, sales
from starmart.plans.model import HR, HR_VIEW, REPORTING_DATE, SALES, SALES_VIEW
from starmart.session import run_concurrently
from starmart.sources.erp import Erp
from starmart.warehouse.inspection import load_history, reject_counts, row_counts
from starmart.warehouse.journal import LoadRecord
from starmart.warehouse.loads import LoadRefused, insert
from starmart.warehouse.store import Warehouse
from starmart.warehouse.table import Table
from starmart.warehouse.views import publish_view, read_view

log = logging.getLogger(__name__)

VIEWS = {SALES: SALES_VIEW, HR: HR_VIEW}
SOURCES = {
    SALES: (
        "erp_product",
        "erp_person",
        "erp_customer",
        "erp_territory",
        "erp_order_header",
        "erp_order_detail",
    ),
    HR: ("erp_employee", "erp_department", "erp_department_history"),
}

STAGING_LOADS = {
    model.STG_SALES: sales.stage_sales,
    model.STG_PRODUCT: sales.stage_product,
    model.STG_CUSTOMER: sales.stage_customer,
    model.STG_TERRITORY: sales.stage_territory,
    model.STG_DATE: sales.stage_date,
    model.STG_EMPLOYEE: hr.stage_employee,
    model.STG_DEPARTMENT: hr.stage_department,
    model.STG_DEPARTMENT_HISTORY: hr.stage_department_history,
}
DIMENSION_BY_STAGING_TABLE = {
    model.STG_DATE: model.DIM_DATE,
    model.STG_PRODUCT: model.DIM_PRODUCT,
    model.STG_CUSTOMER: model.DIM_CUSTOMER,
    model.STG_TERRITORY: model.DIM_TERRITORY,
    model.STG_EMPLOYEE: model.DIM_EMPLOYEE,
    model.STG_DEPARTMENT: model.DIM_DEPARTMENT,
}
STAR_TABLES = (
    *DIMENSION_BY_STAGING_TABLE.values(),
    model.FACT_SALES,
    model.FACT_EMPLOYEE_DEPARTMENT,
)
TABLES = (*STAGING_LOADS, *STAR_TABLES)


def reset_warehouse(warehouse: Warehouse, erp: Erp, subjects: Collection[str]) -> None:
    """Check that the subjects' source tables exist, then reset the entire warehouse."""
    for subject in subjects:
        for name in SOURCES[subject]:
            erp.table(name)
    warehouse.reset()


def load_staged_dimension(warehouse: Warehouse, staged: Table) -> LoadRecord:
    """Load a dimension from its staging table, which is already deduplicated."""
    return insert(
        warehouse,
        DIMENSION_BY_STAGING_TABLE[staged],
        warehouse.read(staged),
        unique=True,
    )


def build_staged(
    warehouse: Warehouse,
    erp: Erp,
    subjects: Collection[str] = (HR, SALES),
    *,
    resume: bool = False,
    with_facts: bool = True,
    keep_going: bool = False,
    open_end: date = REPORTING_DATE,
    match_all_dates: bool = False,
) -> list[LoadRecord]:
    """Rebuild the warehouse through staging, publish its views and return the records of the loads that ran.

    A dimension depends only on its own staging table and a fact table only on its own star schema, so
    the small loads run while the order lines are being staged.

    Args:
        subjects: The star schemas to build: ``HR``, ``SALES`` or both.
        resume: Continue an interrupted build instead of resetting; committed loads are skipped.
        with_facts: If false, stop after the dimensions.
        keep_going: Log ``LoadRefused`` errors and continue with the other loads, instead of raising.
        open_end: The end date to use for open-ended assignments.
        match_all_dates: Count each line once, under its own order's dates. See ``sales.build_sales_facts``.
    """
    if unknown := set(subjects) - VIEWS.keys():
        raise ValueError(f"Unknown subjects: {sorted(unknown)}")
    fact_loads = {
        HR: partial(hr.load_staged_assignments, warehouse, open_end),
        SALES: partial(sales.load_staged_sales, warehouse, match_all_dates),
    }
    records = []

    def ensure_loaded(table: Table, load: Callable[[], LoadRecord]) -> None:
        warehouse.create(table)
        if not warehouse.last_load(table).committed:
            records.append(_run_ignoring_refusal(load) if keep_going else load())

    def load_staging_and_dimension(staged: Table) -> None:
        ensure_loaded(staged, partial(STAGING_LOADS[staged], warehouse, erp))
        if staged in DIMENSION_BY_STAGING_TABLE:
            ensure_loaded(
                DIMENSION_BY_STAGING_TABLE[staged],
                partial(load_staged_dimension, warehouse, staged),
            )

    def build_star(subject: str) -> None:
        staging_tables = [
            table
            for table in STAGING_LOADS
            if table.namespace == model.STAGING_SCHEMA_BY_SUBJECT[subject]
        ]
        run_concurrently(
            warehouse.spark,
            [partial(load_staging_and_dimension, table) for table in staging_tables],
        )
        if with_facts:
            ensure_loaded(VIEWS[subject].fact, fact_loads[subject])
            publish_view(warehouse, VIEWS[subject])

    if not resume:
        reset_warehouse(warehouse, erp, subjects)
    run_concurrently(
        warehouse.spark,
        [partial(build_star, subject) for subject in VIEWS if subject in subjects],
    )
    return records


def build_direct_hr(
    warehouse: Warehouse, erp: Erp, *, reset: bool = True, idempotent: bool = False
) -> list[LoadRecord]:
    """Load the HR star schema directly from the ERP and publish its view.

    With ``reset=False`` this is an incremental run; see ``hr.load_assignments`` for ``idempotent``.
    """
    if reset:
        reset_warehouse(warehouse, erp, [HR])
    records = [
        hr.load_employees(warehouse, erp),
        hr.load_departments(warehouse, erp),
        hr.load_assignments(warehouse, erp, idempotent),
    ]
    publish_view(warehouse, HR_VIEW)
    return records


def build_direct_sales(
    warehouse: Warehouse,
    erp: Erp,
    *,
    reset: bool = True,
    idempotent: bool = False,
    match_all_dates: bool = False,
) -> list[LoadRecord]:
    """Load the sales star schema directly from the ERP and publish its view.

    With ``reset=False`` this is an incremental run; see ``sales.load_dates`` for ``idempotent`` and
    ``sales.build_sales_facts`` for ``match_all_dates``.
    """
    if reset:
        reset_warehouse(warehouse, erp, [SALES])
    records = [
        sales.load_products(warehouse, erp),
        sales.load_customers(warehouse, erp),
        sales.load_territories(warehouse, erp),
        sales.load_dates(warehouse, erp, idempotent),
        sales.load_sales(warehouse, erp, match_all_dates, track_changes=not reset),
    ]
    publish_view(warehouse, SALES_VIEW)
    return records


def _run_ignoring_refusal(load: Callable[[], LoadRecord]) -> LoadRecord:
    try:
        return load()
    except LoadRefused as error:
        log.warning("%s", error)
        return error.record


def staged_warehouse_build(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Rebuild staging, both star schemas and both views, and return the row count of each table."""
    warehouse = Warehouse.at(spark, location)
    build_staged(warehouse, Erp.at(spark, source))
    return row_counts(warehouse, TABLES)


def staged_build_rejects(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Rebuild the warehouse and count the rejected rows by table and reason."""
    warehouse = Warehouse.at(spark, location)
    build_staged(warehouse, Erp.at(spark, source))
    return reject_counts(warehouse, TABLES)


def staged_build_all_or_nothing(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Rebuild in strict mode, where one invalid row fails its entire load, and report every load's outcome."""
    warehouse = Warehouse.at(spark, location, strict=True)
    build_staged(warehouse, Erp.at(spark, source), keep_going=True)
    return load_history(warehouse, TABLES).select(
        "table_name",
        "offered_rows",
        F.col("rejected_rows").alias("bad_rows"),
        F.col("written_rows").alias("stored_rows"),
    )


def staged_hr_star(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Build the HR star schema through staging and report each assignment with tenure and age."""
    warehouse = Warehouse.at(spark, location)
    build_staged(warehouse, Erp.at(spark, source), [HR])
    return read_view(warehouse, HR_VIEW)


def staged_sales_star(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Build the sales star schema through staging and report sales by territory, product, customer and dates."""
    warehouse = Warehouse.at(spark, location)
    build_staged(warehouse, Erp.at(spark, source), [SALES])
    return read_view(warehouse, SALES_VIEW)


def staged_sales_star_own_dates(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Build the staged sales report with each line counted once, under its own order's dates."""
    warehouse = Warehouse.at(spark, location)
    build_staged(warehouse, Erp.at(spark, source), [SALES], match_all_dates=True)
    return read_view(warehouse, SALES_VIEW)


def direct_hr_star(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Build the HR star schema without staging and report each assignment as of the latest employee change."""
    warehouse = Warehouse.at(spark, location)
    build_direct_hr(warehouse, Erp.at(spark, source))
    return read_view(warehouse, HR_VIEW)


def direct_sales_star(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Build the sales star schema without staging and report sales by territory, product, customer and dates."""
    warehouse = Warehouse.at(spark, location)
    build_direct_sales(warehouse, Erp.at(spark, source))
    return read_view(warehouse, SALES_VIEW)
