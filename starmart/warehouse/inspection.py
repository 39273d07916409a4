"""Operational reports for a warehouse: row counts, reject counts and load history."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.constraints import REJECT_REASON_COLUMN
from starmart.operators.grouping import union_all
from starmart.warehouse.store import Warehouse
from starmart.warehouse.table import Table


def row_counts(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Return the row count of each table, computed from its data files."""
    return union_all(
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in tables
    )


def reject_counts(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Return the number of rejected rows per table and reject reason."""
    rejected_df = union_all(
        warehouse.rejected(table).select(
            F.lit(table.name).alias("table_name"), REJECT_REASON_COLUMN
        )
        for table in tables
    )
    return rejected_df.groupBy("table_name", REJECT_REASON_COLUMN).agg(
        F.count("*").alias("row_count")
    )


def load_history(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Return one row per load in the current build, with its input, rejected and written row counts."""
    journal_dirs = [
        warehouse.journal_folder(table)
        for table in tables
        if warehouse.last_load(table).run
    ]
    entries_df = (
        warehouse.spark.read.option("pathGlobFilter", "*.json")
        .schema(
            "table_name string, run int, committed boolean, accepted_rows bigint, rejected_rows bigint"
        )
        .json(journal_dirs)
    )
    return entries_df.selectExpr(
        "table_name",
        "run AS load_run",
        "committed",
        "accepted_rows + rejected_rows AS offered_rows",
        "rejected_rows",
        "if(committed, accepted_rows, 0) AS written_rows",
    )
