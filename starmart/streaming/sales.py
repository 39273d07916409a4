"""Streaming jobs for orders and order lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.functions.money import EXACT_AMOUNT, divide_money, to_money
from starmart.operators.joins import id_range, filter_to_id_range
from starmart.plans import model
from starmart.plans.sales import find_new_date_triples
from starmart.scratch import checkpoint
from starmart.streaming.sink import MicroBatch, table_sink
from starmart.warehouse.loads import (
    insert,
    merge,
    upsert_combiner,
    count_rows_by_partition,
    aggregate_combiner,
    replace,
)
from starmart.warehouse.store import Warehouse
from starmart.warehouse.table import LOAD_RUN, Field, Table

JOIN_WINDOW_HOURS = 24
INTAKE_WINDOW_DAYS = 7

_LINE_FIELDS = (
    Field("sales_order_id", "bigint"),
    Field("product_id", "bigint"),
    Field("order_qty", "int"),
    Field("line_total", "decimal(25,6)"),
    Field("modified_date", "timestamp_ntz"),
)
_ORDER_FIELDS = (
    Field("customer_id", "bigint"),
    Field("territory_id", "bigint"),
    Field("order_date", "date"),
)
_GRAIN = ("territory_id", "product_id", "customer_id", "order_date")

# Rounded totals and means can't be updated incrementally, so the fact table stores the underlying sums.
_MEASURE_FIELDS = (
    Field("line_count", "bigint"),
    Field("order_qty", "bigint"),
    Field("price_count", "bigint"),
    Field("price_sum", "decimal(32,4)"),
    Field("exact_total", EXACT_AMOUNT),
)
FACT_SALES_LIVE = Table(
    model.SALES,
    "fact_sales_live",
    (*_ORDER_FIELDS, Field("product_id", "bigint"), *_MEASURE_FIELDS),
    partition_by="order_date",
)
LINES_WITHOUT_ORDER = Table(
    model.STAGING_SALES,
    "lines_without_order",
    (*_LINE_FIELDS, Field("unit_price", "decimal(19,4)")),
    partition_by=LOAD_RUN,
)
WEEKLY_ORDER_INTAKE = Table(
    model.SALES,
    "weekly_order_intake",
    (
        Field("territory_id", "bigint"),
        Field("period_start", "date"),
        Field("order_count", "bigint"),
        Field("entered_late_count", "bigint"),
    ),
)
STG_SEEN_HEADER = Table(
    model.STAGING_SALES,
    "stg_seen_header",
    (
        Field("sales_order_id", "bigint"),
        *_ORDER_FIELDS,
        Field("entered_at", "timestamp_ntz"),
    ),
    partition_by=LOAD_RUN,
)

# Lines are partitioned by the batch in which their header was found. Pending lines use a negative partition
# value derived from their order id range, so a batch rewrites only the ranges it touches.
STG_PAIRED_LINE = Table(
    model.STAGING_SALES,
    "stg_paired_line",
    (
        *_LINE_FIELDS,
        Field("paired", "boolean"),
        *_ORDER_FIELDS,
        Field("settled_in", "bigint"),
    ),
    partition_by="settled_in",
    sorted_by=("sales_order_id",),
)
TABLES = (
    FACT_SALES_LIVE,
    LINES_WITHOUT_ORDER,
    WEEKLY_ORDER_INTAKE,
    STG_SEEN_HEADER,
    STG_PAIRED_LINE,
)


def upsert_sales(
    warehouse: Warehouse, lines: DataFrame, read_headers: Callable[[], DataFrame]
) -> DataStreamWriter:
    """Merge a stream of order lines into the live sales fact table.

    Each batch re-reads the headers, rewrites only the affected order date partitions and re-aggregates
    only its own keys. Lines without a matching header go to ``LINES_WITHOUT_ORDER``.
    """

    def sum_measures(df: DataFrame) -> DataFrame:
        return df.groupBy(*_GRAIN).agg(
            *[
                F.sum(field.name).cast(field.type).alias(field.name)
                for field in _MEASURE_FIELDS
            ]
        )

    combiner = aggregate_combiner(_GRAIN, sum_measures, "order_date")
    has_declared_types = {
        (field.name, field.type) for field in LINES_WITHOUT_ORDER.fields
    } <= set(lines.dtypes)

    def load_batch(batch: MicroBatch) -> None:
        headers = read_headers().select(
            "sales_order_id", *[field.name for field in _ORDER_FIELDS]
        )
        candidate_headers = filter_to_id_range(headers, batch.rows, "sales_order_id")
        joined = checkpoint(
            batch.rows.join(candidate_headers, "sales_order_id", "left")
        )
        if batch.is_new_to(LINES_WITHOUT_ORDER):
            insert(
                warehouse,
                LINES_WITHOUT_ORDER,
                joined.filter("order_date IS NULL"),
                marks=batch.marks,
            )
        deltas = joined.filter("order_date IS NOT NULL").selectExpr(
            *_GRAIN,
            "1L AS line_count",
            "order_qty",
            "if(unit_price IS NULL, 0L, 1L) AS price_count",
            "unit_price AS price_sum",
            "line_total AS exact_total",
        )
        if has_declared_types:
            # These are widening casts, so the merge can skip scanning the batch for cast failures.
            deltas = deltas.withColumns(
                {
                    field.name: F.col(field.name).cast(field.type)
                    for field in _MEASURE_FIELDS
                }
            )
        options = {"checkpointed": True, "name_partitions": True, "marks": batch.marks}
        merge(warehouse, FACT_SALES_LIVE, deltas, combiner, **options)

    return table_sink(warehouse, FACT_SALES_LIVE, lines, load_batch)


def live_sales(warehouse: Warehouse) -> DataFrame:
    """Return the live sales fact table, with the mean unit price and line total as money values."""
    return warehouse.read(FACT_SALES_LIVE).select(
        *_GRAIN,
        "line_count",
        "order_qty",
        divide_money("price_sum", "price_count").alias("unit_price"),
        to_money("exact_total").alias("line_total"),
    )


def grow_date_dimension(warehouse: Warehouse, headers: DataFrame) -> DataStreamWriter:
    """Insert new date triples from a stream of orders into the date dimension, with stable surrogate keys."""

    def load_batch(batch: MicroBatch) -> None:
        insert(
            warehouse,
            model.DIM_DATE,
            find_new_date_triples(warehouse, batch.rows, idempotent=True),
            marks=batch.marks,
        )

    return table_sink(
        warehouse, model.DIM_DATE, headers.select(*model.DATE_TRIPLE), load_batch
    )


def monitor_order_intake(warehouse: Warehouse, headers: DataFrame) -> DataStreamWriter:
    """Maintain order counts per territory over a seven-day window that slides daily.

    State holds one row per territory and day, so it stays small even though windows never expire.
    Spark fixes the state partition count at the first run's shuffle partition count, so start with a low value.
    """
    sliding_window = F.window(
        F.col("order_date").cast("timestamp_ntz"), f"{INTAKE_WINDOW_DAYS} days", "1 day"
    )
    counts = headers.groupBy("territory_id", sliding_window).agg(
        F.count("*").alias("order_count"),
        F.count_if(F.col("modified_date").cast("date") > F.col("order_date")).alias(
            "entered_late_count"
        ),
    )
    updated_counts = counts.withColumn(
        "period_start", F.col("window.start").cast("date")
    ).drop("window")

    def load_batch(batch: MicroBatch) -> None:
        combiner = upsert_combiner("territory_id", "period_start")
        merge(warehouse, WEEKLY_ORDER_INTAKE, batch.rows, combiner, marks=batch.marks)

    return table_sink(
        warehouse, WEEKLY_ORDER_INTAKE, updated_counts, load_batch
    ).outputMode("update")


def pair_lines_with_orders(
    warehouse: Warehouse, headers: DataFrame, lines: DataFrame
) -> DataStreamWriter:
    """Stage streamed lines, joined to their streamed headers if the two were saved within a day of each other.

    A watermarked stream-stream join would drop late rows and delay the newest. Instead, each line is
    staged immediately, unpaired if necessary, and resolved in the batch in which its header arrives.
    """
    tolerance = F.expr(f"INTERVAL {JOIN_WINDOW_HOURS} HOURS")
    in_window = F.col("modified_date").between(
        F.col("entered_at") - tolerance, F.col("entered_at") + tolerance
    )
    line_columns = [field.name for field in _LINE_FIELDS]
    pending_key = -1 - id_range("sales_order_id")

    def load_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(STG_SEEN_HEADER):
            insert(
                warehouse,
                STG_SEEN_HEADER,
                batch.rows.filter("is_header"),
                marks=batch.marks,
            )
        pending_partitions = count_rows_by_partition(batch.rows, pending_key)
        pending_lines = warehouse.read(STG_PAIRED_LINE, pending_partitions).select(
            *line_columns
        )
        lines_to_match = pending_lines.unionByName(
            batch.rows.filter("NOT is_header").select(*line_columns)
        )
        # A pending line can only match a header from this batch, so limit the lookup to the batch's id range.
        candidate_headers = filter_to_id_range(
            warehouse.read(STG_SEEN_HEADER), batch.rows, "sales_order_id"
        )
        staged = lines_to_match.join(
            candidate_headers, "sales_order_id", "left"
        ).select(
            *line_columns,
            F.coalesce(in_window, F.lit(False)).alias("paired"),
            *[
                F.when(in_window, F.col(field.name)).alias(field.name)
                for field in _ORDER_FIELDS
            ],
            F.when(F.isnull("entered_at"), pending_key)
            .otherwise(batch.number)
            .cast("bigint")
            .alias("settled_in"),
        )
        replace(
            warehouse,
            STG_PAIRED_LINE,
            staged,
            partitions=[*pending_partitions, str(batch.number)],
            marks=batch.marks,
        )

    combined_stream = (
        headers.withColumnRenamed("modified_date", "entered_at")
        .selectExpr(*STG_SEEN_HEADER.columns, "true AS is_header")
        .unionByName(
            lines.selectExpr(*line_columns, "false AS is_header"),
            allowMissingColumns=True,
        )
    )
    return table_sink(warehouse, STG_PAIRED_LINE, combined_stream, load_batch)


def paired_lines(warehouse: Warehouse) -> DataFrame:
    """Return all lines streamed so far, with the order's customer, territory and date for paired lines."""
    return warehouse.read(STG_PAIRED_LINE).drop("settled_in")
