"""Loads for the sales star schema, either through staging or directly from the ERP.

Staged loads round each line to the money type before summing; direct loads round the sum. Totals can
therefore differ in their last digit.
"""

from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import avg_money
from starmart.functions.text import text_key
from starmart.operators.constraints import (
    REJECT_REASON_COLUMN,
    accepted_rows,
    known_flag,
)
from starmart.operators.grouping import distinct_rows
from starmart.operators.joins import (
    broadcast_if_small,
    lookup,
    anti_join,
    filter_to_id_range,
)
from starmart.operators.spreading import (
    SLOT_COL,
    repartition_by_range,
    fits_one_task,
    lookup_for_grouping,
    spread_lookup,
)
from starmart.plans import changes
from starmart.plans.model import (
    DATE_TRIPLE,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_TERRITORY,
    FACT_SALES,
    STG_CUSTOMER,
    STG_DATE,
    STG_PRODUCT,
    STG_SALES,
    STG_TERRITORY,
)
from starmart.scratch import write_through
from starmart.session import run_concurrently
from starmart.sources.entities import (
    repartition_by_order,
    get_customers_with_names,
    numbered_lines,
)
from starmart.sources.erp import Erp
from starmart.warehouse.journal import LoadRecord
from starmart.warehouse.loads import insert, insert_new, replace
from starmart.warehouse.screening import (
    rename_by_position,
    prevalidate,
    prevalidate_by_value,
    validate_rows,
)
from starmart.warehouse.store import Warehouse
from starmart.warehouse.table import Table

_DAILY_GRAIN = ("product_number", "customer_id", "order_date", "territory_id")
# A purchase is all of a customer's orders on one day. A fact row never spans multiple purchases.
_PURCHASE_KEY = ("customer_id", "order_date")


def get_date_triples(headers: DataFrame) -> DataFrame:
    """Return the distinct combinations of order, due and ship date."""
    return distinct_rows(headers.select(*DATE_TRIPLE))


def prescreened_lines(
    warehouse: Warehouse,
    erp: Erp,
    is_whole: bool = True,
    fan_out: Callable[[], float] | None = None,
    count: int | None = None,
) -> DataFrame:
    """Return order lines with a matching header and product, prevalidated for ``build_sales_facts``.

    Foreign keys are checked once per header and per product, so validation does not shuffle the lines.
    If ``is_whole`` is false, the ERP is a subset whose headers may be small enough to broadcast.
    ``fan_out`` returns the number of date keys per line, so that tasks are sized by output fact rows.
    ``count`` is the number of lines, if known.
    """
    count = erp.lines.count() if count is None else count
    headers = prevalidate(warehouse, FACT_SALES, erp.headers.drop("modified_date"))
    product_numbers = _normalize_product_number(
        erp.products.select("product_id", "product_number")
    )
    repartitioned = repartition_by_order(
        erp.with_table("erp_order_header", headers), count
    )
    # Spark overestimates the size of the joined headers, and without the hint could broadcast the lines instead.
    order_lines = repartitioned.lines.join(
        repartitioned.headers.hint("merge") if is_whole else repartitioned.headers,
        "sales_order_id",
    )
    products = prevalidate(warehouse, FACT_SALES, product_numbers)
    return lookup_for_grouping(
        order_lines,
        products,
        "product_id",
        counting=erp.lines,
        group=_DAILY_GRAIN,
        fan_out=fan_out,
        count=count,
    )


def build_sales_facts(
    warehouse: Warehouse, lines: DataFrame, match_all_dates: bool = False
) -> DataFrame:
    """Aggregate order lines to one row per territory, product number, customer and date key.

    By default the date dimension is joined on order date alone, so a line fans out to every date triple
    with that date and sales are overcounted. ``match_all_dates`` joins on the full triple to count it once.

    Product numbers must already be normalized. Lines are summed, and the sums rounded and validated,
    before the date join fans them out.
    """
    date_cols = DATE_TRIPLE if match_all_dates else ("order_date",)
    passthrough_cols = [
        name
        for name in (*map(known_flag, FACT_SALES.references), SLOT_COL)
        if name in lines.columns
    ]
    totals = lines.groupBy(
        "territory_id", "product_number", "customer_id", *date_cols, *passthrough_cols
    ).agg(
        F.sum("order_qty").alias("order_qty"),
        avg_money("unit_price").alias("unit_price"),
        F.sum("line_total").alias("line_total"),
    )
    date_keys = warehouse.read(DIM_DATE).select("date_id", *date_cols)
    if match_all_dates:
        # Deduplicate: non-idempotent loads may have inserted a triple more than once.
        date_keys = date_keys.groupBy(*date_cols).agg(F.min("date_id").alias("date_id"))
    return lookup(
        prevalidate(warehouse, FACT_SALES, totals.drop(SLOT_COL)),
        date_keys,
        date_cols,
        "inner",
    )


def stage_product(warehouse: Warehouse, erp: Erp) -> LoadRecord:
    """Stage products, deduplicating by product number and keeping the lowest product id."""
    return replace(warehouse, STG_PRODUCT, erp.products, precedence="product_id")


def stage_customer(warehouse: Warehouse, erp: Erp) -> LoadRecord:
    """Stage customers that have a matching person record, with that person's title and names."""
    return replace(warehouse, STG_CUSTOMER, get_customers_with_names(erp))


def stage_territory(warehouse: Warehouse, erp: Erp) -> LoadRecord:
    """Copy the territories into staging."""
    return replace(warehouse, STG_TERRITORY, _get_territories(erp))


def stage_date(warehouse: Warehouse, erp: Erp) -> LoadRecord:
    """Stage the date triples of all orders."""
    return replace(warehouse, STG_DATE, get_date_triples(erp.headers))


def stage_sales(warehouse: Warehouse, erp: Erp) -> LoadRecord:
    """Stage order lines with a matching header, product and customer, casting amounts to the money type."""
    return replace(
        warehouse, STG_SALES, numbered_lines(_filter_to_known_customers(erp))
    )


def load_staged_sales(
    warehouse: Warehouse, match_all_dates: bool = False
) -> LoadRecord:
    """Load the sales fact table from the staged order lines.

    For large inputs, product and customer keys are validated before aggregation. Doing so afterwards could
    add two shuffles, each reintroducing skew from a top-selling product or a large customer. Tasks are
    sized by the fact rows they sort and write: one per date key matching a line's order date.
    """
    staged_lines = warehouse.read(STG_SALES)
    if fits_one_task(count := staged_lines.count()):
        lines = _normalize_product_number(staged_lines)
    else:
        lines = prevalidate_by_value(
            warehouse, FACT_SALES, staged_lines, ["product_number", "customer_id"]
        )
        count *= _estimate_date_key_fanout(warehouse, staged_lines, match_all_dates)
    facts = build_sales_facts(
        warehouse, repartition_by_range(lines, _DAILY_GRAIN, count), match_all_dates
    )
    return insert(warehouse, FACT_SALES, facts, unique=True, marks={"census": None})


def load_products(warehouse: Warehouse, erp: Erp) -> LoadRecord:
    """Insert new product numbers into the dimension, keeping the lowest product id among duplicates."""
    return insert_new(warehouse, DIM_PRODUCT, erp.products, precedence="product_id")


def load_customers(warehouse: Warehouse, erp: Erp) -> LoadRecord:
    """Insert new customers that have a matching person record into the dimension."""
    return insert_new(warehouse, DIM_CUSTOMER, get_customers_with_names(erp))


def load_territories(warehouse: Warehouse, erp: Erp) -> LoadRecord:
    """Insert new territories into the dimension."""
    return insert_new(warehouse, DIM_TERRITORY, _get_territories(erp))


def find_new_date_triples(
    warehouse: Warehouse, headers: DataFrame, idempotent: bool
) -> DataFrame:
    """Return the triples in ``headers`` missing from the dimension. The join is null-safe only if ``idempotent``."""
    triples = get_date_triples(headers)
    if not warehouse.last_load(DIM_DATE).partitions:
        return triples
    return anti_join(
        triples,
        warehouse.read(DIM_DATE),
        DATE_TRIPLE,
        null_safe=DATE_TRIPLE if idempotent else (),
    )


def load_dates(warehouse: Warehouse, erp: Erp, idempotent: bool = False) -> LoadRecord:
    """Insert new date triples into the dimension with generated surrogate keys.

    A triple with a null date never matches, so every run reinserts it with a new key, and the
    fact load then duplicates that day's sales. With ``idempotent`` it is inserted only once.
    """
    return insert(
        warehouse, DIM_DATE, find_new_date_triples(warehouse, erp.headers, idempotent)
    )


def load_sales(
    warehouse: Warehouse,
    erp: Erp,
    match_all_dates: bool = False,
    track_changes: bool = True,
) -> LoadRecord:
    """Insert sales facts with new keys. Late-arriving lines for an existing key are ignored.

    Each run saves a change-detection summary of the ERP (``census``), so the next run handles only two cases.
    Facts with a new date key can't exist yet and skip the existence check. For older date keys, only purchases
    whose orders, lines or dimension rows changed can yield new facts, so only those are checked against the table.
    Without ``track_changes`` no summary is saved, and both this run and the next compare the full history.
    """

    def build_facts(
        orders: Erp, header_count: int | None = None, line_count: int | None = None
    ) -> DataFrame:
        # Prevalidate customers so that a single join to the headers checks both the ERP and the dimension.
        customers = prevalidate(
            warehouse, FACT_SALES, erp.customers.select("customer_id")
        )
        matched_orders = _join_headers_to_customers(
            orders, customers, "inner", header_count
        )
        fan_out = partial(
            _estimate_date_key_fanout, warehouse, orders.headers, match_all_dates
        )
        lines = prescreened_lines(
            warehouse,
            matched_orders,
            is_whole=orders is erp,
            fan_out=fan_out,
            count=line_count,
        )
        return build_sales_facts(warehouse, lines, match_all_dates)

    if not track_changes:
        return insert_new(
            warehouse, FACT_SALES, build_facts(erp), unique=True, marks={"census": None}
        )
    previous_state = warehouse.last_load(FACT_SALES).marks
    source_summary = changes.take_census(
        erp, "headers", "lines", "products", "customers"
    )
    current_state = {
        "census": source_summary,
        "dimension_loads": dimension_loads(warehouse),
        "last_date_id": warehouse.last_load(DIM_DATE).last_key,
        "match_all_dates": match_all_dates,
    }
    if (
        not previous_state.get("census")
        or previous_state["match_all_dates"] != match_all_dates
    ):
        counts = [
            changes.row_count(source_summary[source], source_summary[source])
            for source in ("headers", "lines")
        ]
        return insert_new(
            warehouse,
            FACT_SALES,
            build_facts(erp, *counts),
            unique=True,
            marks=current_state,
        )

    changed_dates, filter_changed_purchases = _find_changed_purchases(
        warehouse, erp, current_state, previous_state
    )
    is_new_key = F.col("date_id") > previous_state["last_date_id"]
    needs_recheck = ~is_new_key & changes.is_listed("order_date", changed_dates)

    def build_new_facts() -> DataFrame:
        order_dates = changes.order_dates(warehouse.read(DIM_DATE).filter(is_new_key))
        return build_facts(
            changes.only_days(erp, order_dates),
            changes.row_count(source_summary["headers"], order_dates),
        ).filter(is_new_key)

    def build_candidate_facts() -> DataFrame:
        order_dates = changes.order_dates(
            warehouse.read(DIM_DATE).filter(needs_recheck)
        )
        headers = changes.ordered_on(erp.headers, order_dates).dropna(
            subset=["sales_order_id"]
        )
        headers = write_through(filter_changed_purchases(headers))
        orders = changes.only_orders(erp, headers)
        count = headers.count()
        if count and fits_one_task(count):
            # Materializing the lines of a few scattered orders is cheaper than rescanning all lines.
            orders = orders.with_table("erp_order_detail", write_through(orders.lines))
        return build_facts(orders, count).filter(needs_recheck)

    def read_existing_facts() -> DataFrame:
        return filter_changed_purchases(
            _read_facts_by_date_keys(warehouse, needs_recheck)
        ).drop("order_date")

    new_facts, candidate_facts, existing_facts = run_concurrently(
        warehouse.spark, [build_new_facts, build_candidate_facts, read_existing_facts]
    )
    return insert_new(
        warehouse,
        FACT_SALES,
        candidate_facts,
        unique=True,
        among=existing_facts,
        surely_new=new_facts,
        marks=current_state,
    )


def dimension_loads(warehouse: Warehouse) -> list[int]:
    """Return the latest load run that inserted rows into each of the product, customer and territory dimensions."""
    dimensions = (DIM_PRODUCT, DIM_CUSTOMER, DIM_TERRITORY)
    return [
        max(map(int, warehouse.last_load(dimension).partitions), default=0)
        for dimension in dimensions
    ]


def find_retryable_reject_dates(warehouse: Warehouse, fact: Table) -> set[str]:
    """Return the order dates of rejected facts whose missing dimension rows have since arrived."""
    retryable = accepted_rows(
        validate_rows(
            warehouse,
            fact,
            warehouse.rejected(fact).drop(REJECT_REASON_COLUMN),
            find_repeats=False,
        )
    )
    return changes.order_dates(
        warehouse.read(DIM_DATE).join(retryable.select("date_id").distinct(), "date_id")
    )


def _find_changed_purchases(
    warehouse: Warehouse,
    erp: Erp,
    current_state: Mapping[str, Any],
    previous_state: Mapping[str, Any],
) -> tuple[set[str], Callable[[DataFrame], DataFrame]]:
    """Return the order dates that may have new facts since the previous run, and a filter for headers or facts.

    The filter keeps changed purchases, plus all purchases on dates where the changed ones can't be identified.
    """
    source_summaries = current_state["census"], previous_state["census"]
    late_headers, full_reload_dates = changes.changed_headers(erp, *source_summaries)
    needs_full_reload = changes.is_listed("order_date", full_reload_dates)
    affected_orders = changes.concerned_orders(erp, *source_summaries).unionByName(
        late_headers
    )
    purchases = write_through(
        affected_orders.filter(~needs_full_reload).select(*_PURCHASE_KEY).distinct()
    )
    changed_dates = changes.changed_order_dates(erp, *source_summaries, purchases)
    if (
        dimensions_changed := current_state["dimension_loads"]
        != previous_state["dimension_loads"]
    ):
        changed_dates |= find_retryable_reject_dates(warehouse, FACT_SALES)
    if dimensions_changed or warehouse.strict:
        # A rejected fact may now pass, violate another constraint or fail the load, even if its orders are unchanged.
        date_rows = warehouse.read(DIM_DATE).filter(
            changes.is_listed("order_date", changed_dates - full_reload_dates)
        )
        rejected_purchases = (
            warehouse.rejected(FACT_SALES)
            .join(date_rows, "date_id")
            .select(*_PURCHASE_KEY)
        )
        purchases = write_through(purchases.union(rejected_purchases).distinct())
    change_flags = broadcast_if_small(purchases.withColumn("_changed", F.lit(True)))
    return changed_dates, lambda df: lookup(df, change_flags, _PURCHASE_KEY).filter(
        F.col("_changed") | needs_full_reload
    ).drop("_changed")


def _read_facts_by_date_keys(warehouse: Warehouse, predicate: Column) -> DataFrame:
    """Read facts and order dates for the matching date keys. Files are sorted by date key, so most are skipped."""
    date_keys = (
        warehouse.read(DIM_DATE).filter(predicate).select("date_id", "order_date")
    )
    facts_in_range = filter_to_id_range(
        warehouse.read(FACT_SALES), date_keys, "date_id"
    )
    return facts_in_range.join(broadcast_if_small(date_keys), "date_id")


def _estimate_date_key_fanout(
    warehouse: Warehouse, dated: DataFrame, match_all_dates: bool
) -> float:
    """Estimate the average number of date keys (at least 1) that each row joins to in ``build_sales_facts``."""
    if match_all_dates:
        return 1
    row_counts = dated.groupBy("order_date").agg(F.count("*").alias("rows"))
    key_counts = (
        warehouse.read(DIM_DATE).groupBy("order_date").agg(F.count("*").alias("keys"))
    )
    return (
        row_counts.join(key_counts, "order_date")
        .agg(F.sum(F.col("rows") * F.col("keys")) / F.sum("rows"))
        .first()[0]
        or 1
    )


def _get_territories(erp: Erp) -> DataFrame:
    return rename_by_position(erp.territories.drop("modified_date"), DIM_TERRITORY)


def _normalize_product_number(df: DataFrame) -> DataFrame:
    return df.withColumn("product_number", text_key("product_number"))


def _filter_to_known_customers(erp: Erp) -> Erp:
    """Drop orders of unknown customers from the ERP. Filtering headers rather than lines avoids the larger shuffle."""
    return _join_headers_to_customers(erp, erp.customers, "left_semi")


def _join_headers_to_customers(
    erp: Erp, customers: DataFrame, how: str, count: int | None = None
) -> Erp:
    """Return the ERP with its headers joined to ``customers``, splitting skewed customer keys across tasks."""
    headers = erp.headers
    joined = spread_lookup(
        headers,
        customers,
        "customer_id",
        how,
        counting=headers,
        by=["sales_order_id"],
        null_safe=True,
        count=count,
    )
    return erp.with_table("erp_order_header", joined)
