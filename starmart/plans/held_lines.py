"""Quarantines order lines until all the records they reference have arrived, and retries them on every run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.constraints import (
    REJECT_REASON_COLUMN,
    first_matching_case,
    reject_where,
)
from starmart.operators.grouping import union_all
from starmart.operators.joins import lookup, filter_to_id_range
from starmart.operators.spreading import join_and_lookup
from starmart.plans import changes, model
from starmart.plans.builds import SOURCES
from starmart.plans.incremental import CUTOVER
from starmart.sources.erp import Erp
from starmart.warehouse.journal import LoadRecord
from starmart.warehouse.loads import insert_or_quarantine
from starmart.warehouse.store import Warehouse
from starmart.warehouse.table import LOAD_RUN, Field, Table

_LINE_FIELDS = (
    Field("sales_order_id", "bigint"),
    Field("product_id", "bigint"),
    Field("order_qty", "int"),
    Field("unit_price", "decimal(19,4)"),
    Field("line_total", "decimal(25,6)"),
    Field("modified_date", "timestamp_ntz"),
)
_LINE_COLUMNS = [field.name for field in _LINE_FIELDS]
_ORDER_REFERENCES = ("customer", "person", "territory")

# Quarantined lines are stored as this table's rejects, so a single commit moves a line from quarantine to the table.
COMPLETE_SALES = Table(
    model.SALES,
    "complete_sales",
    (
        *_LINE_FIELDS,
        Field("territory_id", "bigint"),
        Field("product_number", "string"),
        Field("customer_id", "bigint"),
        *(Field(name, "date") for name in model.DATE_TRIPLE),
        Field("held_run", "int"),
        Field("first_reason", "string"),
    ),
    partition_by=LOAD_RUN,
)


def load_complete_lines(warehouse: Warehouse, erp: Erp) -> LoadRecord:
    """Validate new and quarantined lines. Load each, or quarantine it with its first missing reference as the reason.

    Afterwards the loaded and the quarantined lines together are exactly the lines processed so far.
    """
    last_load = warehouse.last_load(COMPLETE_SALES)
    source_stats = changes.take_census(erp, "lines")
    quarantined = warehouse.rejected(COMPLETE_SALES).select(
        *_LINE_COLUMNS, "held_run", "first_reason"
    )
    current_stats = source_stats["lines"]
    previous_stats = last_load.marks.get("lines", {})
    lines = quarantined.unionByName(
        _find_new_lines(warehouse, erp, current_stats, previous_stats),
        allowMissingColumns=True,
    )

    # The daily statistics bound the row count and id range of the new lines, so neither needs another scan.
    changed_days = changes.differing(current_stats, previous_stats)
    max_rows = last_load.rejected_rows + changes.row_count(current_stats, changed_days)
    id_bounds = warehouse.spark.range(1).select(
        F.explode(
            F.lit(changes.outermost_ids(current_stats, changed_days)).cast(
                "array<bigint>"
            )
        )
    )
    order_ids = quarantined.select("sales_order_id").union(id_bounds)
    headers = filter_to_id_range(
        erp.headers.drop("modified_date"), order_ids, "sales_order_id"
    )

    orders = _check_order_references(erp, headers)
    products = erp.products.selectExpr(
        "product_id", "product_number", "true AS has_product"
    )
    joined = join_and_lookup(
        lines,
        orders,
        "sales_order_id",
        products,
        "product_id",
        count=max_rows,
        count_parents=headers.count,
    )

    reject_conditions = {
        "no_order": F.isnull("order_lacks"),
        "no_product": F.isnull("has_product"),
    }
    reject_conditions |= {
        f"no_{name}": F.col("order_lacks") == name for name in _ORDER_REFERENCES
    }
    validated = reject_where(joined, reject_conditions)
    audit_cols = {
        "held_run": F.coalesce(
            "held_run", F.when(F.isnotnull(REJECT_REASON_COLUMN), last_load.run + 1)
        ),
        "first_reason": F.coalesce("first_reason", REJECT_REASON_COLUMN),
    }
    return insert_or_quarantine(
        warehouse, COMPLETE_SALES, validated.withColumns(audit_cols), marks=source_stats
    )


def get_held_line_history(warehouse: Warehouse) -> DataFrame:
    """Return every line ever quarantined, with its first run and reason, and its release run or current reason."""
    columns = [
        "sales_order_id",
        "product_id",
        "order_qty",
        "line_total",
        "held_run",
        "first_reason",
    ]
    loaded = warehouse.read(COMPLETE_SALES).selectExpr(
        *columns, f"{LOAD_RUN} AS released_run"
    )
    quarantined = warehouse.rejected(COMPLETE_SALES).selectExpr(
        *columns, f"{REJECT_REASON_COLUMN} AS open_reason"
    )
    return loaded.filter("held_run IS NOT NULL").unionByName(
        quarantined, allowMissingColumns=True
    )


def sales_rejects_replay(
    spark: SparkSession,
    source: str,
    cutover: date = CUTOVER,
    second_run: date = date(2014, 7, 1),
) -> DataFrame:
    """Replay three runs and return the history of lines missing an order, product, customer, person or territory."""
    erp = Erp.at(spark, source)
    warehouse = Warehouse.scratch(spark)
    for snapshot in (
        *(
            erp.saved_before(day, *SOURCES[model.SALES])
            for day in (cutover, second_run)
        ),
        erp,
    ):
        load_complete_lines(warehouse, snapshot)
    return get_held_line_history(warehouse)


def _check_order_references(erp: Erp, headers: DataFrame) -> DataFrame:
    """Add ``order_lacks`` to each header: the name of its first missing reference, or an empty string.

    References are looked up once per order, before the fan-out to lines. Customers use a shuffle hash join,
    because sorting the headers by customer would scatter their ids and dates, which then compress badly.
    """
    persons = erp.persons.selectExpr("person_id", "true AS has_person")
    customers = erp.customers.selectExpr(
        "customer_id", "person_id", "true AS has_customer"
    )
    customers = lookup(customers, persons, "person_id")
    joined = lookup(headers, customers.hint("shuffle_hash"), "customer_id")
    joined = lookup(
        joined,
        erp.territories.selectExpr("territory_id", "true AS has_territory"),
        "territory_id",
    )
    missing_reference = first_matching_case(
        {name: F.isnull(f"has_{name}") for name in _ORDER_REFERENCES}
    )
    return joined.select(
        *headers.columns, F.coalesce(missing_reference, F.lit("")).alias("order_lacks")
    )


def _find_new_lines(
    warehouse: Warehouse,
    erp: Erp,
    current_stats: changes.Census,
    previous_stats: changes.Census,
) -> DataFrame:
    """Return unprocessed lines. Lines have no key, so take new days in full and diff changed days by ``exceptAll``."""
    new_lines = changes.saved_on(
        erp.lines, current_stats.keys() - previous_stats.keys()
    )
    if (
        changed_days := changes.differing(current_stats, previous_stats)
        & previous_stats.keys()
    ):
        processed = union_all(
            read(COMPLETE_SALES).select(*_LINE_COLUMNS)
            for read in (warehouse.read, warehouse.rejected)
        )
        new_lines = new_lines.union(
            changes.saved_on(erp.lines, changed_days).exceptAll(
                changes.saved_on(processed, changed_days)
            )
        )
    return new_lines
