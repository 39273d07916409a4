"""Failure recovery scenarios: rolling back batches and resuming an interrupted build."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_of
from starmart.functions.money import total_amount, total_quantity
from starmart.operators.constraints import known_flag
from starmart.operators.grouping import union_all
from starmart.plans import hr, model
from starmart.plans.builds import build_staged
from starmart.plans.model import FACT_EMPLOYEE_DEPARTMENT
from starmart.sources.entities import assignments
from starmart.sources.erp import Erp
from starmart.warehouse.journal import LoadRecord
from starmart.warehouse.loads import LoadRefused, insert, replace
from starmart.warehouse.screening import prevalidate
from starmart.warehouse.store import Warehouse
from starmart.warehouse.table import Field, Table

log = logging.getLogger(__name__)

STG_ASSIGNMENT_BATCH = Table(
    model.STAGING_HR,
    "stg_assignment_batch",
    (
        *model.STG_DEPARTMENT_HISTORY.fields,
        Field("birth_date", "date"),
        *(
            Field(known_flag(column), "boolean")
            for column in FACT_EMPLOYEE_DEPARTMENT.references
        ),
        Field("batch_year", "int", computed=lambda: F.year("modified_date")),
    ),
    partition_by="batch_year",
)


class BatchOutcome(NamedTuple):
    """The load result of one yearly batch and a snapshot of the fact table after it."""

    year: int
    record: LoadRecord
    fact: DataFrame


def backfill_assignments(warehouse: Warehouse, erp: Erp) -> list[BatchOutcome]:
    """Append the history to the HR fact table in one transaction per ``modified_date`` year, oldest first.

    In strict mode a year with an invalid row is rolled back, and later years still run. The history is
    joined once and staged in yearly partitions, so that each batch reads only its own rows.
    """
    hr.load_dimensions(warehouse, erp)
    staging_record = replace(
        warehouse,
        STG_ASSIGNMENT_BATCH,
        prevalidate(warehouse, FACT_EMPLOYEE_DEPARTMENT, assignments(erp)),
    )
    outcomes = []
    for year in sorted(staging_record.partitions, key=int):
        batch = hr.history_to_facts(warehouse.read(STG_ASSIGNMENT_BATCH, [year]))
        try:
            record = insert(warehouse, FACT_EMPLOYEE_DEPARTMENT, batch)
        except LoadRefused as exc:
            log.warning("Assignments saved in %s were rolled back. %s", year, exc)
            record = exc.record
        outcomes.append(
            BatchOutcome(int(year), record, warehouse.read(FACT_EMPLOYEE_DEPARTMENT))
        )
    return outcomes


def sales_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute counts and sums of the sales fact table per territory and month, for reconciling two builds."""
    totals_by_date_key = (
        warehouse.read(model.FACT_SALES)
        .groupBy("territory_id", "date_id")
        .agg(
            F.count("*").alias("facts"),
            F.sum("order_qty").alias("quantity"),
            F.sum("line_total").alias("amount"),
        )
    )
    return (
        totals_by_date_key.join(warehouse.read(model.DIM_DATE), "date_id")
        .groupBy("territory_id", month_of("order_date").alias("order_month"))
        .agg(
            F.sum("facts").alias("fact_rows"),
            F.count("*").alias("date_keys"),
            total_quantity("quantity").alias("order_qty"),
            total_amount("amount").cast("decimal(38,4)").alias("line_total"),
        )
    )


def assignment_load_rollback(spark: SparkSession, source: str) -> DataFrame:
    """Backfill the HR fact table by year, rolling back any year with an invalid row, and report each batch."""
    warehouse = Warehouse.scratch(spark, strict=True, check_text=False)
    reports = [
        fact.selectExpr(
            f"{year} AS batch_year",
            f"{record.offered_rows}L AS offered_rows",
            f"{record.rejected_rows}L AS bad_rows",
            f"{record.committed} AS committed",
            "count(*) AS fact_rows",
        )
        for year, record, fact in backfill_assignments(warehouse, Erp.at(spark, source))
    ]
    schema = "batch_year int, offered_rows bigint, bad_rows bigint, committed boolean, fact_rows bigint"
    return union_all(reports) if reports else spark.createDataFrame([], schema)


def staged_sales_restart(spark: SparkSession, source: str) -> DataFrame:
    """Simulate a restart: stop a sales build before the fact load, resume it, and return control totals.

    The only state shared by the two runs is the files under the warehouse root.
    """
    interrupted = Warehouse.scratch(spark)
    build_staged(interrupted, Erp.at(spark, source), [model.SALES], with_facts=False)
    reopened = Warehouse(spark, interrupted.root, interrupted.name)
    build_staged(reopened, Erp.at(spark, source), [model.SALES], resume=True)
    return sales_control_totals(reopened)
