"""Tests that incremental insert-only loads process only changed data without losing accepted or rejected rows."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from starmart import Erp, Warehouse
from starmart.operators import joins
from starmart.plans import held_lines, model, sales
from starmart.plans.builds import build_direct_sales
from starmart.sources.entities import get_latest_updates
from tests.support import (
    MASTER_DATA,
    line,
    order,
    get_physical_plan,
    collect_sorted_rows,
    sample_data,
)

LATER_DATE = "2014-05-01"


def make_shipped_order(order_id, order_date, **overrides):
    return order(
        order_id, order_date, due_date=order_date, ship_date=order_date, **overrides
    )


def facts(warehouse, df):
    dated_df = df.select(*model.FACT_SALES.columns).join(
        warehouse.read(model.DIM_DATE), "date_id"
    )
    return collect_sorted_rows(dated_df, "order_date", "product_number", "customer_id")


def test_reject_is_recorded_even_if_product_number_exists(spark, warehouse):
    erp = Erp.from_folder(spark, sample_data("sf0.01"))
    updated_erp = erp.with_table(
        "erp_product", get_latest_updates(erp.product_updates, "product_id")
    )
    is_invalid = "product_number IS NULL OR length(rtrim(product_number)) > 25 OR length(rtrim(name)) > 50"
    for snapshot in (erp, updated_erp, updated_erp):
        sales.load_products(warehouse, snapshot)
    reject_counts_df = (
        warehouse.rejected(model.DIM_PRODUCT)
        .filter(is_invalid)
        .groupBy("load_run")
        .count()
    )
    assert collect_sorted_rows(reject_counts_df) == [
        (1, erp.products.filter(is_invalid).count()),
        (2, updated_erp.products.filter(is_invalid).count()),
    ]


def test_only_changed_dates_are_compared_with_existing_facts(
    warehouse, erp_of, monkeypatch
):
    headers = [make_shipped_order(1, "2013-01-01"), make_shipped_order(2, "2013-01-02")]
    lines = [line(1), line(2)]
    build_direct_sales(
        warehouse, erp_of(order_header=headers, order_detail=lines), reset=False
    )
    late_lines = [
        line(2, product_id=2, modified_date=LATER_DATE),
        line(3, modified_date=LATER_DATE),
    ]
    erp = erp_of(
        order_header=[*headers, make_shipped_order(3, "2013-01-03")],
        order_detail=lines + late_lines,
    )
    sales.load_dates(warehouse, erp)

    captured, insert_new = {}, sales.insert_new

    def insert_new_spy(warehouse, table, df, **options):
        captured.update(options, offered=df)
        return insert_new(warehouse, table, df, **options)

    monkeypatch.setattr(sales, "insert_new", insert_new_spy)
    assert sales.load_sales(warehouse, erp).accepted_rows == 2
    assert facts(warehouse, captured["offered"]) == [
        ("2013-01-02", "AB-1", 1),
        ("2013-01-02", "AB-2", 1),
    ]
    assert facts(warehouse, captured["among"]) == [("2013-01-02", "AB-1", 1)]
    assert facts(warehouse, captured["surely_new"]) == [("2013-01-03", "AB-1", 1)]
    assert sales.load_sales(warehouse, erp).offered_rows == 0
    assert all(
        captured[arg_name].isEmpty() for arg_name in ("offered", "among", "surely_new")
    )


def test_fact_files_are_sorted_by_date_key(spark, warehouse):
    build_direct_sales(warehouse, Erp.from_folder(spark, sample_data("sf0.001")))
    for file in warehouse.read(model.FACT_SALES).inputFiles():
        keys = (
            pq.ParquetFile(urlparse(file).path).read(["date_id"])["date_id"].to_pylist()
        )
        assert keys == sorted(keys)


@pytest.mark.parametrize("late", ["person", "customer", "product", "territory"])
def test_fact_is_backfilled_after_late_arriving_dimension(warehouse, erp_of, late):
    tables = MASTER_DATA | {
        "territory": [{"territory_id": 1}, {"territory_id": 2}],
        "order_header": [
            make_shipped_order(1, "2013-01-01"),
            make_shipped_order(2, "2013-06-01", customer_id=2, territory_id=2),
        ],
        "order_detail": [line(1), line(2, product_id=2)],
    }
    for snapshot in (tables | {late: tables[late][:1]}, tables):
        assert (
            build_direct_sales(warehouse, erp_of(**snapshot), reset=False)[
                -1
            ].accepted_rows
            == 1
        )
    assert facts(warehouse, warehouse.read(model.FACT_SALES)) == [
        ("2013-01-01", "AB-1", 1),
        ("2013-06-01", "AB-2", 2),
    ]


def test_held_lines_are_released_exactly_once(warehouse, erp_of):
    lines = [line(1, "1"), line(2, "2"), line(2, "2"), line(9, "3")]
    headers = [order(1), order(2, customer_id=2)]
    snapshots = [
        erp_of(order_header=headers[:1], order_detail=lines),
        erp_of(
            order_header=headers,
            order_detail=[*lines, line(2, "2")],
            person=MASTER_DATA["person"][:1],
        ),
        *[erp_of(order_header=headers, order_detail=[*lines, line(2, "2")])] * 2,
    ]
    load_records = [held_lines.load_complete_lines(warehouse, erp) for erp in snapshots]
    assert [
        (record.accepted_rows, record.rejected_rows) for record in load_records
    ] == [(1, 3), (0, 4), (3, 1), (0, 1)]
    history_df = held_lines.get_held_line_history(warehouse)
    assert collect_sorted_rows(
        history_df, "held_run", "first_reason", "released_run", "open_reason"
    ) == [
        (1, "no_order", None, "no_order"),
        *[(1, "no_order", 3, None)] * 2,
        (2, "no_person", 3, None),
    ]


def test_lines_with_null_order_id_stay_held(warehouse, erp_of):
    erp = erp_of(
        order_header=[order(1), order(None)], order_detail=[line(None), line(None)]
    )
    for _ in range(2):
        held_lines.load_complete_lines(warehouse, erp)
    assert (
        collect_sorted_rows(
            held_lines.get_held_line_history(warehouse), "held_run", "open_reason"
        )
        == [(1, "no_order")] * 2
    )


def test_late_line_or_order_reprocesses_only_affected_customer_facts(
    warehouse, erp_of, monkeypatch
):
    headers = [
        make_shipped_order(
            order_id, f"2013-01-0{1 + order_id // 2}", customer_id=1 + order_id % 2
        )
        for order_id in range(4)
    ]
    lines = [line(order_id) for order_id in range(4)]
    build_direct_sales(
        warehouse, erp_of(order_header=headers, order_detail=lines), reset=False
    )
    headers.append(make_shipped_order(4, "2013-01-02", modified_date=LATER_DATE))
    lines += [
        line(order_id, product_id=2, modified_date=LATER_DATE) for order_id in (1, 4)
    ]
    captured, insert_new = {}, sales.insert_new

    def insert_new_spy(warehouse, table, df, **options):
        captured.update(options, offered=df)
        return insert_new(warehouse, table, df, **options)

    monkeypatch.setattr(sales, "insert_new", insert_new_spy)
    assert (
        sales.load_sales(
            warehouse, erp_of(order_header=headers, order_detail=lines)
        ).accepted_rows
        == 2
    )
    assert facts(warehouse, captured["among"]) == [
        ("2013-01-01", "AB-1", 2),
        ("2013-01-02", "AB-1", 1),
    ]
    assert captured["offered"].count() == 4


def test_order_lines_are_counted_only_once_across_two_runs(
    spark, warehouse, erp_of, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    count_plans = []
    original_count = dataframe_cls.count
    monkeypatch.setattr(
        dataframe_cls,
        "count",
        lambda df: count_plans.append(get_physical_plan(df)) or original_count(df),
    )
    headers = [make_shipped_order(1, "2013-01-01"), make_shipped_order(2, LATER_DATE)]
    lines = [line(1), line(1, modified_date=LATER_DATE), line(2)]
    for row_limit in (1, 3):
        build_direct_sales(
            warehouse,
            erp_of(order_header=headers[:row_limit], order_detail=lines[:row_limit]),
            reset=False,
        )
    assert sum("erp_order_detail" in plan for plan in count_plans) == 1


@pytest.mark.parametrize(("broadcast_rows", "last_person"), [(0, 2), (100, 3)])
def test_incremental_sales_load_matches_full_history_load(
    spark, erp_of, monkeypatch, broadcast_rows, last_person
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    customers = [
        {"customer_id": customer_id, "person_id": customer_id}
        for customer_id in (1, 2, 2, 3, None)
    ]
    headers = {
        10 * day
        + index: make_shipped_order(
            10 * day + index, f"2013-01-0{day}", customer_id=customer_id
        )
        for day in range(1, 6)
        for index, customer_id in enumerate((1, 1, 2, 3, None))
    }
    lines = [
        line(order_id, modified_date=header["order_date"])
        for order_id, header in headers.items()
    ] + [line(25), line(35)]
    initial_erp = erp_of(
        order_header=headers.values(), order_detail=lines, customer=customers
    )
    # Insert lines for day 1 and orders for days 2 and 3, update orders on days 3 and 4, and delete one on day 5.
    lines += [
        line(order_id, None, product_id=2, modified_date=LATER_DATE)
        for order_id in (10, 10, 11, 13, 14, 99)
    ]
    late_orders = [
        make_shipped_order(
            order_id,
            f"2013-01-0{order_id // 10}",
            territory_id=None,
            modified_date=LATER_DATE,
        )
        for order_id in (25, 25, 35)
    ]
    headers[32] |= {"territory_id": 7}
    headers[42] |= {"territory_id": 7, "modified_date": LATER_DATE}
    del headers[50]
    persons = [{"person_id": index + 1} for index in range(last_person)]
    updated_erp = erp_of(
        order_header=[*headers.values(), *late_orders],
        order_detail=lines,
        customer=customers,
        person=persons,
    )

    tracked = Warehouse.scratch(spark)
    untracked = Warehouse.scratch(spark)
    for warehouse in (tracked, untracked):
        build_direct_sales(warehouse, initial_erp, reset=False)
        sales.load_customers(warehouse, updated_erp)
        for erp in (updated_erp, erp_of()):
            sales.load_sales(warehouse, erp, track_changes=warehouse is tracked)
    for read in (Warehouse.read, Warehouse.rejected):
        assert read(tracked, model.FACT_SALES).filter("load_run = 2").count()
        assert collect_sorted_rows(
            read(tracked, model.FACT_SALES)
        ) == collect_sorted_rows(read(untracked, model.FACT_SALES))


def test_late_order_with_null_id_inserts_no_facts(warehouse, erp_of):
    headers = [
        make_shipped_order(1, "2013-01-01"),
        make_shipped_order(None, "2013-01-01", customer_id=2, modified_date=LATER_DATE),
    ]
    lines = [line(1), line(None, modified_date=LATER_DATE)]
    for row_limit in (1, 2):
        build_direct_sales(
            warehouse,
            erp_of(order_header=headers[:row_limit], order_detail=lines[:row_limit]),
            reset=False,
        )
    assert facts(warehouse, warehouse.read(model.FACT_SALES)) == [
        ("2013-01-01", "AB-1", 1)
    ]
