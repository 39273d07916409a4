"""Loads for the HR star schema, either through staging or directly from the ERP.

The two paths give the fact table different semantics. The staged load ends open assignments on a fixed
date and computes age as of the history row's ``modified_date``; the direct load uses the latest
``modified_date`` across all employees for both.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_literal, fill_open_end
from starmart.operators.joins import anti_join
from starmart.plans.model import (
    DIM_DEPARTMENT,
    DIM_EMPLOYEE,
    FACT_EMPLOYEE_DEPARTMENT,
    REPORTING_DATE,
    STG_DEPARTMENT,
    STG_DEPARTMENT_HISTORY,
    STG_EMPLOYEE,
)
from starmart.session import run_concurrently
from starmart.sources.entities import assignments, join_assignments
from starmart.sources.erp import Erp
from starmart.warehouse.journal import LoadRecord
from starmart.warehouse.loads import insert, insert_new, replace
from starmart.warehouse.store import Warehouse

ASSIGNMENT_KEY = ("employee_id", "department_id", "start_date")


def stage_employee(warehouse: Warehouse, erp: Erp) -> LoadRecord:
    """Copy the employees into staging. The gender code is not yet checked against its allowed values."""
    return replace(warehouse, STG_EMPLOYEE, erp.employees)


def stage_department(warehouse: Warehouse, erp: Erp) -> LoadRecord:
    """Copy the departments into staging."""
    return replace(warehouse, STG_DEPARTMENT, erp.departments)


def stage_department_history(warehouse: Warehouse, erp: Erp) -> LoadRecord:
    """Copy the assignment history into staging, including duplicates and open-ended assignments."""
    return replace(warehouse, STG_DEPARTMENT_HISTORY, erp.history)


def history_to_facts(history: DataFrame, open_end: date = REPORTING_DATE) -> DataFrame:
    """Convert history rows to facts as of their ``modified_date``, ending open assignments on ``open_end``."""
    with_end_date = history.withColumn(
        "end_date", fill_open_end("end_date", date_literal(open_end))
    )
    return with_end_date.withColumnRenamed("modified_date", "latest_modified_date")


def load_staged_assignments(
    warehouse: Warehouse, open_end: date = REPORTING_DATE
) -> LoadRecord:
    """Load the fact table from the staged history rows that match a staged employee and department."""
    history = join_assignments(
        *map(warehouse.read, (STG_DEPARTMENT_HISTORY, STG_EMPLOYEE, STG_DEPARTMENT))
    )
    return insert(
        warehouse, FACT_EMPLOYEE_DEPARTMENT, history_to_facts(history, open_end)
    )


def load_employees(warehouse: Warehouse, erp: Erp) -> LoadRecord:
    """Insert new employees into the dimension, omitting their national id, login and hire date."""
    return insert_new(warehouse, DIM_EMPLOYEE, erp.employees)


def load_departments(warehouse: Warehouse, erp: Erp) -> LoadRecord:
    """Insert new departments into the dimension."""
    return insert_new(warehouse, DIM_DEPARTMENT, erp.departments)


def load_dimensions(warehouse: Warehouse, erp: Erp) -> list[LoadRecord]:
    """Run the employee and department loads concurrently."""
    return run_concurrently(
        warehouse.spark,
        [partial(load, warehouse, erp) for load in (load_employees, load_departments)],
    )


def load_assignments(
    warehouse: Warehouse, erp: Erp, idempotent: bool = False
) -> LoadRecord:
    """Append the assignments that match no existing fact row, as of the latest employee change.

    The anti join keys include the end date, and open end dates are filled only after the join, so every run
    appends the open assignments again. ``idempotent`` omits the end date from the keys to avoid these duplicates.
    """
    incoming = assignments(erp)
    if warehouse.last_load(FACT_EMPLOYEE_DEPARTMENT).partitions:
        join_keys = ASSIGNMENT_KEY if idempotent else (*ASSIGNMENT_KEY, "end_date")
        existing = (
            warehouse.read(FACT_EMPLOYEE_DEPARTMENT).select(*join_keys).distinct()
        )
        incoming = anti_join(incoming, existing, join_keys, null_safe=join_keys)
    as_of = erp.employees.agg(F.max("modified_date")).scalar()
    with_as_of = incoming.withColumn("latest_modified_date", as_of)
    with_end_date = with_as_of.withColumn(
        "end_date", fill_open_end("end_date", "latest_modified_date")
    )
    return insert(warehouse, FACT_EMPLOYEE_DEPARTMENT, with_end_date)
