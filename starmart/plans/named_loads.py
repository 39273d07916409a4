"""Registry of individual loads and merges that a scheduler can run by name against a persistent warehouse."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import (
    dimensions,
    held_lines,
    hr,
    model,
    refresh,
    restatement,
    sales,
)
from starmart.sources.attach import register_external_tables
from starmart.sources.entities import as_initial_updates
from starmart.sources.erp import CATALOG_PREFIX, Erp
from starmart.warehouse.journal import LoadRecord
from starmart.warehouse.store import Warehouse
from starmart.warehouse.table import Table


class NamedLoad(NamedTuple):
    """A load function and its target table."""

    target: Table
    run: Callable[[Warehouse, Erp], LoadRecord]


def _update_employees(warehouse: Warehouse, erp: Erp) -> LoadRecord:
    return dimensions.update_star_employees(warehouse, erp.employee_updates)


def _merge_current_employees(warehouse: Warehouse, erp: Erp) -> LoadRecord:
    return dimensions.upsert_employees(
        warehouse, as_initial_updates(erp.employees).union(erp.employee_updates)
    )


def _merge_employee_versions(warehouse: Warehouse, erp: Erp) -> LoadRecord:
    updates = as_initial_updates(erp.employees).union(erp.employee_updates)
    return dimensions.merge_scd2_versions(
        warehouse, dimensions.EMPLOYEE_VERSIONS, updates
    )


def _merge_product_versions(warehouse: Warehouse, erp: Erp) -> LoadRecord:
    updates = as_initial_updates(erp.products).union(erp.product_updates)
    return dimensions.merge_scd2_versions(
        warehouse, dimensions.PRODUCT_VERSIONS, updates
    )


LOADS = {
    "departments": NamedLoad(model.DIM_DEPARTMENT, hr.load_departments),
    "employees": NamedLoad(model.DIM_EMPLOYEE, hr.load_employees),
    "assignments": NamedLoad(model.FACT_EMPLOYEE_DEPARTMENT, hr.load_assignments),
    "products": NamedLoad(model.DIM_PRODUCT, sales.load_products),
    "customers": NamedLoad(model.DIM_CUSTOMER, sales.load_customers),
    "territories": NamedLoad(model.DIM_TERRITORY, sales.load_territories),
    "dates": NamedLoad(model.DIM_DATE, sales.load_dates),
    "sales": NamedLoad(model.FACT_SALES, sales.load_sales),
    "employee_updates": NamedLoad(model.DIM_EMPLOYEE, _update_employees),
    "current_employees": NamedLoad(
        dimensions.DIM_EMPLOYEE_CURRENT, _merge_current_employees
    ),
    "employee_versions": NamedLoad(
        dimensions.EMPLOYEE_VERSIONS.table, _merge_employee_versions
    ),
    "product_versions": NamedLoad(
        dimensions.PRODUCT_VERSIONS.table, _merge_product_versions
    ),
    "customer_placeholders": NamedLoad(
        dimensions.DIM_CUSTOMER_COMPLETE, dimensions.merge_customers
    ),
    "month_summary": NamedLoad(
        refresh.PRODUCT_MONTH_SUMMARY, refresh.refresh_month_summary
    ),
    "sales_restatement": NamedLoad(
        refresh.FACT_SALES_CURRENT, restatement.restate_sales
    ),
    "complete_lines": NamedLoad(
        held_lines.COMPLETE_SALES, held_lines.load_complete_lines
    ),
}
_NIGHTLY_LOADS = "departments,employees,assignments,employee_updates,customer_placeholders,month_summary"


def run_load(
    spark: SparkSession,
    load: str,
    source: str,
    location: str,
    **settings: str | bool | None,
) -> LoadRecord:
    """Run one of ``LOADS`` from a folder or ``catalog:<namespace>`` into the warehouse at ``location``.

    The warehouse is opened without being reset, and ``settings`` are passed to ``Warehouse``.
    """
    if load not in LOADS:
        raise ValueError(f"There is no load {load!r}; choose from {', '.join(LOADS)}")
    return LOADS[load].run(
        Warehouse(spark, location, **settings), Erp.at(spark, source)
    )


def warehouse_named_loads(
    spark: SparkSession, source: str, loads: str = _NIGHTLY_LOADS, passes: int = 2
) -> DataFrame:
    """Simulate a load schedule on an empty warehouse and return target row counts before and after each load.

    The ERP is read through the catalog, as a scheduled job would read the live database.
    """
    if not source.startswith(CATALOG_PREFIX):
        source = register_external_tables(spark, source, f"erp_{uuid.uuid4().hex}")
    warehouse, results = Warehouse.scratch(spark), []
    for load_pass in range(1, passes + 1):
        for load_name in loads.split(","):
            rows_before = warehouse.read(LOADS[load_name].target).count()
            run_load(spark, load_name, source, warehouse.root)
            results.append(
                (
                    load_pass,
                    load_name,
                    rows_before,
                    warehouse.read(LOADS[load_name].target).count(),
                )
            )
    return spark.createDataFrame(
        results,
        "load_pass int, load_name string, rows_before bigint, rows_after bigint",
    )
