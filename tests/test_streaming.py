"""Streaming jobs process rows exactly once, even when each batch crashes right after one of its commits."""

import uuid
from collections import Counter
from datetime import date, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starmart import Erp, Warehouse
from starmart.plans import model
from starmart.plans.hr import load_dimensions
from starmart.streaming import hr, sales
from tests.support import (
    arrow_table,
    make_assignment,
    line,
    order,
    get_physical_plan,
    rewritten,
    collect_sorted_rows,
    watching_writes,
)


class CrashingWarehouse(Warehouse):
    """A warehouse that fails after its first commit, before Spark checkpoints the batch as complete."""

    def commit(self, table, record):
        super().commit(table, record)
        raise ConnectionError("the cluster went away")


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes files to the inboxes and runs a job twice: once to crash, then to recover."""

    def run(job, **tables):
        tables = {f"erp_{name}": rows for name, rows in tables.items()}
        for name, rows in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                arrow_table(name, rows), tmp_path / name / f"{uuid.uuid4().hex}.parquet"
            )

        def run_query(warehouse_cls):
            streams = map(Erp.from_inbox(spark, str(tmp_path)).table, tables)
            writer = job(warehouse_cls(spark, warehouse.root, warehouse.name), *streams)
            writer.trigger(availableNow=True).start().awaitTermination()

        with pytest.raises(StreamingQueryException, match="the cluster went away"):
            run_query(CrashingWarehouse)
        run_query(Warehouse)

    return run


def test_late_lines_are_merged_into_existing_fact(warehouse, erp_of, deliver):
    job = partial(
        sales.upsert_sales,
        read_headers=lambda: erp_of(order_header=[order(1, territory_id=None)]).headers,
    )
    deliver(
        job,
        order_detail=[
            line(1, "1.00005", unit_price="1"),
            line(9),
            line(1, None, product_id=2),
        ],
    )
    deliver(
        job,
        order_detail=[
            line(1, "1.00005", unit_price="2"),
            line(1, None, unit_price="2"),
            line(9),
        ],
    )
    facts = collect_sorted_rows(
        sales.live_sales(warehouse),
        "product_id",
        "line_count",
        "unit_price",
        "line_total",
    )
    assert facts == [(1, 3, "1.6666", "2.0001"), (2, 1, None, None)]
    assert collect_sorted_rows(
        warehouse.read(sales.LINES_WITHOUT_ORDER), "sales_order_id"
    ) == [(9,), (9,)]


def test_date_dimension_keys_are_stable_across_batches(warehouse, deliver):
    deliver(sales.grow_date_dimension, order_header=[order(1), order(2)])
    deliver(sales.grow_date_dimension, order_header=[order(3), order(4, "2011-01-01")])
    assert collect_sorted_rows(
        warehouse.read(model.DIM_DATE), "date_id", "order_date"
    ) == [(1, "2013-01-01"), (2, "2011-01-01")]


def test_order_is_counted_in_seven_sliding_windows_even_when_late(warehouse, deliver):
    deliver(
        sales.monitor_order_intake,
        order_header=[order(1, "2013-01-10", modified_date="2013-01-10 23:59")],
    )
    deliver(
        sales.monitor_order_intake,
        order_header=[order(2, "2013-01-09", modified_date="2014-06-01")],
    )
    intake = collect_sorted_rows(
        warehouse.read(sales.WEEKLY_ORDER_INTAKE),
        "period_start",
        "order_count",
        "entered_late_count",
    )
    shared_windows = [(f"2013-01-0{day}", 2, 1) for day in range(4, 10)]
    assert intake == [("2013-01-03", 1, 1), *shared_windows, ("2013-01-10", 1, 0)]


def test_lines_join_orders_by_event_time_not_arrival_time(warehouse, deliver):
    event_time = "2013-01-02 12:00"
    early_lines = [
        line(2, "1", modified_date="2013-01-01 12:00"),
        line(3, "2", modified_date=event_time),
    ]
    late_lines = [
        line(1, "3", modified_date="2013-01-03 12:00"),
        line(1, "4", modified_date="2013-01-03 12:00:00.000001"),
    ]
    deliver(
        sales.pair_lines_with_orders,
        order_header=[order(1, modified_date=event_time)],
        order_detail=early_lines,
    )
    assert collect_sorted_rows(sales.paired_lines(warehouse), "paired") == [
        (False,),
        (False,),
    ]
    deliver(
        sales.pair_lines_with_orders,
        order_header=[order(2, modified_date=event_time)],
        order_detail=late_lines,
    )
    staged = sales.paired_lines(warehouse).selectExpr(
        "int(line_total)", "paired", "customer_id"
    )
    assert collect_sorted_rows(staged) == [
        (1, True, 1),
        (2, False, None),
        (3, True, 1),
        (4, False, None),
    ]


def test_duplicate_and_stale_updates_do_not_overwrite_latest_record(warehouse, deliver):
    latest_update = {
        "update_id": 5,
        "employee_id": 1,
        "job_title": None,
        "modified_date": "2014-01-01",
    }
    stale_update = {
        "update_id": 6,
        "employee_id": 1,
        "job_title": "Clerk",
        "modified_date": "2013-01-01",
    }
    deliver(hr.track_employees, employee_update=[latest_update, latest_update])
    deliver(hr.track_employees, employee_update=[stale_update, latest_update])
    deliver(hr.track_employees, employee_update=[])
    assert collect_sorted_rows(
        warehouse.read(hr.EMPLOYEE_LATEST), "update_id", "job_title", "update_count"
    ) == [(5, None, 2)]


def test_every_assignment_is_loaded_or_rejected(warehouse, erp_of, deliver):
    load_dimensions(warehouse, erp_of())
    deliver(
        hr.append_assignments,
        department_history=[
            make_assignment("2010-01-01"),
            make_assignment(None, employee_id=9),
        ],
    )
    second_batch = [
        make_assignment("2010-01-01"),
        make_assignment(None, department_id=None),
        make_assignment(None),
    ]
    deliver(hr.append_assignments, department_history=second_batch)
    assert collect_sorted_rows(
        hr.assignment_outcomes(warehouse), "outcome", "end_date", "years_worked", "age"
    ) == [
        *[("loaded", "2014-12-26", "5.0", 30)] * 2,
        *[
            (reason, None, None, None)
            for reason in ("no_department", "no_employee", "no_start")
        ],
    ]


SPARSE_IDS = [1, 100_000, 200_000]


def test_small_line_batch_rewrites_only_its_order_date_partition(
    warehouse, erp_of, deliver
):
    headers = erp_of(
        order_header=[order(day, f"2013-01-0{day}") for day in (1, 2, 3)]
    ).headers
    job = partial(sales.upsert_sales, read_headers=lambda: headers)
    deliver(job, order_detail=[line(1), line(2), line(2, product_id=2), line(3)])
    previous_load = warehouse.last_load(sales.FACT_SALES_LIVE)
    deliver(job, order_detail=[line(2)])
    assert rewritten(previous_load, warehouse.last_load(sales.FACT_SALES_LIVE)) == {
        "2013-01-02"
    }
    assert collect_sorted_rows(sales.live_sales(warehouse), "line_count") == [
        (1,),
        (1,),
        (1,),
        (2,),
    ]


def test_small_update_batch_rewrites_only_its_employee_range_partition(
    warehouse, deliver
):
    deliver(
        hr.track_employees,
        employee_update=[
            {"update_id": emp_id, "employee_id": emp_id} for emp_id in SPARSE_IDS
        ],
    )
    previous_load = warehouse.last_load(hr.EMPLOYEE_LATEST)
    deliver(
        hr.track_employees,
        employee_update=[{"update_id": 2, "employee_id": SPARSE_IDS[1]}],
    )
    assert (
        len(rewritten(previous_load, warehouse.last_load(hr.EMPLOYEE_LATEST)))
        == 1
        < len(previous_load.partitions)
    )
    assert collect_sorted_rows(
        hr.latest_employees(warehouse), "employee_id", "update_count"
    ) == list(zip(SPARSE_IDS, [1, 2, 1]))


def test_header_rewrites_only_unmatched_lines_in_its_range_partition(
    warehouse, deliver
):
    deliver(
        sales.pair_lines_with_orders,
        order_header=[],
        order_detail=[line(order_id) for order_id in SPARSE_IDS],
    )
    previous_load = warehouse.last_load(sales.STG_PAIRED_LINE)
    deliver(
        sales.pair_lines_with_orders,
        order_header=[order(SPARSE_IDS[1])],
        order_detail=[],
    )
    assert (
        len(
            previous_load.partitions.keys()
            - rewritten(previous_load, warehouse.last_load(sales.STG_PAIRED_LINE))
        )
        == 2
    )
    paired = collect_sorted_rows(
        sales.paired_lines(warehouse), "sales_order_id", "paired"
    )
    assert paired == list(zip(SPARSE_IDS, [False, True, False]))


def test_line_batch_is_aggregated_only_once(spark, warehouse, erp_of, deliver):
    headers = erp_of(order_header=[order(1)]).headers
    plans = []
    with watching_writes(spark, lambda df: plans.append(get_physical_plan(df))):
        deliver(
            partial(sales.upsert_sales, read_headers=lambda: headers),
            order_detail=[line(1), line(1)],
        )
    assert sum("HashAggregate" in plan for plan in plans) == 1
    assert collect_sorted_rows(
        sales.live_sales(warehouse), "line_count", "line_total"
    ) == [(2, "2.0000")]


def test_batch_spanning_many_ranges_colocates_lines_by_order(warehouse, deliver):
    ids = range(0, 12_000_000, 100_000)
    lines = [line(order_id, str(total)) for order_id in ids for total in range(5)]
    deliver(
        sales.pair_lines_with_orders,
        order_header=[order(order_id) for order_id in ids],
        order_detail=lines,
    )
    order_files = set(
        collect_sorted_rows(
            sales.paired_lines(warehouse).selectExpr(
                "sales_order_id", "input_file_name()"
            )
        )
    )
    assert (
        len(ids) <= len(order_files) < len(ids) + len({file for _, file in order_files})
    )


CONSECUTIVE_DATES = [str(date(2013, 1, 1) + timedelta(offset)) for offset in range(105)]


def test_batch_spanning_many_dates_is_materialized_and_merged_once(
    spark, warehouse, erp_of, deliver
):
    orders = [
        order(number, day, territory_id=None)
        for number, day in enumerate(CONSECUTIVE_DATES)
    ]
    headers = erp_of(order_header=[*orders, orders[0], order(500, None)]).headers
    plans = []
    job = partial(sales.upsert_sales, read_headers=lambda: headers)
    lines = [
        line(number, None) for number in (*range(len(CONSECUTIVE_DATES)), 500, None)
    ]
    deliver(job, order_detail=lines)
    with watching_writes(spark, lambda df: plans.append(get_physical_plan(df))):
        deliver(job, order_detail=lines)
    deliver(job, order_detail=[])
    assert (
        "rangepartitioning" not in plans[-1]
        and plans[-1].count("Scan ExistingRDD") == 1
    )
    assert sum("price_sum" in plan for plan in plans) == 1
    facts = collect_sorted_rows(
        sales.live_sales(warehouse),
        "order_date",
        "territory_id",
        "line_count",
        "line_total",
    )
    assert facts == [
        (day, None, 4 if day == CONSECUTIVE_DATES[0] else 2, None)
        for day in CONSECUTIVE_DATES
    ]
    assert collect_sorted_rows(
        warehouse.read(sales.LINES_WITHOUT_ORDER), "sales_order_id"
    ) == [(None,), (None,), (500,), (500,)]


def test_skewed_date_among_many_is_balanced_across_tasks(warehouse, erp_of, deliver):
    headers = erp_of(
        order_header=[
            order(number, day) for number, day in enumerate(CONSECUTIVE_DATES)
        ]
    ).headers
    lines = [
        *map(line, range(1, len(CONSECUTIVE_DATES))),
        *(line(0, product_id=product) for product in range(2000)),
    ]
    deliver(
        partial(sales.upsert_sales, read_headers=lambda: headers), order_detail=lines
    )
    files = [
        file
        for (file,) in sales.live_sales(warehouse)
        .selectExpr("input_file_name()")
        .collect()
    ]
    rows_per_task = Counter(file.rpartition("/")[2].partition(".")[0] for file in files)
    assert len(files) == len(lines) and max(rows_per_task.values()) < len(lines) / 5
    assert len(set(files)) < len(CONSECUTIVE_DATES) + len(rows_per_task)
