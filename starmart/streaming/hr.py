"""Streaming jobs for employee updates and department assignments."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.functions.dates import date_literal, fill_open_end
from starmart.operators.constraints import (
    REJECT_REASON_COLUMN,
    known_flag,
    reject_where,
)
from starmart.operators.joins import id_range, anti_join, filter_to_id_range
from starmart.plans import model
from starmart.plans.model import FACT_EMPLOYEE_DEPARTMENT
from starmart.scratch import checkpoint
from starmart.sources.erp import UPDATE_ORDER
from starmart.streaming.sink import MicroBatch, table_sink
from starmart.warehouse.loads import insert, merge, aggregate_combiner
from starmart.warehouse.screening import prevalidate
from starmart.warehouse.store import Warehouse
from starmart.warehouse.table import LOAD_RUN, Field, Table

_STATE_FIELDS = (
    Field("update_id", "bigint"),
    Field("job_title", "string"),
    Field("birth_date", "date"),
    Field("gender", "string"),
    Field("modified_date", "timestamp_ntz"),
)
EMPLOYEE_LATEST = Table(
    model.HR,
    "employee_latest",
    (
        Field("employee_id", "bigint"),
        *_STATE_FIELDS,
        Field("update_count", "bigint"),
        Field("id_range", "int", computed=lambda: id_range("employee_id")),
    ),
    key=("employee_id",),
    partition_by="id_range",
)
STG_SEEN_UPDATE = Table(
    model.STAGING_HR,
    "stg_seen_update",
    (Field("update_id", "bigint"),),
    partition_by=LOAD_RUN,
)
TABLES = (EMPLOYEE_LATEST, STG_SEEN_UPDATE)


def track_employees(warehouse: Warehouse, updates: DataFrame) -> DataStreamWriter:
    """Maintain each employee's latest state and update count, handling duplicate and out-of-order updates.

    Duplicates can arrive arbitrarily late, so seen ids are stored in a table rather than in unbounded streaming
    state. Each batch rewrites only the affected id-range partitions and re-aggregates only its own employees.
    """
    state_columns = [field.name for field in _STATE_FIELDS]

    def aggregate_latest_state(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("employee_id", "id_range")
        latest = F.max_by(F.struct(*state_columns), F.struct(*UPDATE_ORDER)).alias(
            "latest"
        )
        return grouped.agg(latest, F.sum("update_count").alias("update_count")).select(
            "*", "latest.*"
        )

    def load_batch(batch: MicroBatch) -> None:
        seen_ids = filter_to_id_range(
            warehouse.read(STG_SEEN_UPDATE), batch.rows, "update_id"
        )
        new_updates = checkpoint(
            anti_join(batch.rows.distinct(), seen_ids, ["update_id"])
        )
        if batch.is_new_to(EMPLOYEE_LATEST):
            deltas = new_updates.selectExpr("*", "1L AS update_count")
            merge(
                warehouse,
                EMPLOYEE_LATEST,
                deltas,
                aggregate_combiner(["employee_id"], aggregate_latest_state),
                marks=batch.marks,
            )
        insert(warehouse, STG_SEEN_UPDATE, new_updates, marks=batch.marks)

    return table_sink(
        warehouse,
        STG_SEEN_UPDATE,
        updates.select("employee_id", *state_columns),
        load_batch,
    )


def latest_employees(warehouse: Warehouse) -> DataFrame:
    """Return each streamed employee's latest state and update count."""
    return warehouse.read(EMPLOYEE_LATEST).drop("id_range")


def append_assignments(
    warehouse: Warehouse, history: DataFrame, open_end: date = model.REPORTING_DATE
) -> DataStreamWriter:
    """Append a stream of history rows to the HR fact table, validating each batch against the current dimensions.

    Invalid rows are written unchanged to the table's rejects in the same commit.
    """
    has_employee = known_flag("employee_id")
    has_department = known_flag("department_id")
    violations = {
        "no_employee": F.isnull(has_employee),
        "no_department": ~F.col(has_department),
        "no_start": F.isnull("start_date"),
    }
    end_date = fill_open_end(
        "end_date", F.when(F.isnull(REJECT_REASON_COLUMN), date_literal(open_end))
    )

    def load_batch(batch: MicroBatch) -> None:
        employees = warehouse.read(model.DIM_EMPLOYEE).selectExpr(
            "employee_id", "birth_date", f"true AS {has_employee}"
        )
        prevalidated = prevalidate(
            warehouse,
            FACT_EMPLOYEE_DEPARTMENT,
            batch.rows.join(employees, "employee_id", "left"),
        )
        fact_rows = reject_where(prevalidated, violations).withColumn(
            "end_date", end_date
        )
        insert(warehouse, FACT_EMPLOYEE_DEPARTMENT, fact_rows, marks=batch.marks)

    renamed_history = history.withColumnRenamed("modified_date", "latest_modified_date")
    return table_sink(warehouse, FACT_EMPLOYEE_DEPARTMENT, renamed_history, load_batch)


def assignment_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return all loaded and rejected HR fact rows, with ``outcome`` set to "loaded" or the reject reason."""
    all_rows = warehouse.read(FACT_EMPLOYEE_DEPARTMENT).unionByName(
        warehouse.rejected(FACT_EMPLOYEE_DEPARTMENT), allowMissingColumns=True
    )
    columns = [
        "employee_id",
        "department_id",
        "start_date",
        "end_date",
        "latest_modified_date",
        "years_worked",
        "age",
    ]
    return all_rows.select(
        *columns, F.coalesce(REJECT_REASON_COLUMN, F.lit("loaded")).alias("outcome")
    )
