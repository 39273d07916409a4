"""Tests for builds with invalid rows or ambiguous dates, checked against hand-computed results."""

from starmart.plans import builds, recovery
from tests.support import make_assignment, line, order


def test_invalid_row_leaves_table_and_dependent_facts_empty(report):
    outcomes = report(
        builds.staged_build_all_or_nothing,
        ["table_name", "offered_rows", "bad_rows", "stored_rows"],
        employee=[{"employee_id": 1, "gender": "f"}, {"employee_id": 2, "gender": "X"}],
        product=[
            {"product_id": i, "product_number": number}
            for i, number in enumerate(["AB", "CD", "ab "])
        ],
        department_history=[
            make_assignment("2010-01-01"),
            make_assignment("2010-01-01", employee_id=9),
        ],
        order_header=[order(1), order(2, ship_date="2013-01-05")],
        order_detail=[line(1), line(1), line(9)],
    )
    assert {table: tuple(counts) for table, *counts in outcomes} == {
        **dict.fromkeys(
            [
                "stg_employee",
                "stg_department",
                "stg_department_history",
                "stg_customer",
            ],
            (2, 0, 2),
        ),
        **dict.fromkeys(
            ["stg_date", "stg_sales", "dim_department", "dim_customer", "dim_date"],
            (2, 0, 2),
        ),
        **dict.fromkeys(["stg_territory", "dim_territory"], (1, 0, 1)),
        "stg_product": (3, 2, 0),
        "dim_product": (0, 0, 0),
        "fact_sales": (2, 2, 0),
        "dim_employee": (2, 1, 0),
        "fact_employee_department": (1, 1, 0),
    }


def test_invalid_batch_is_rolled_back_and_later_batches_still_run(report):
    batches = {
        2010: [make_assignment("2010-01-01")] * 2,
        2011: [make_assignment("2011-01-01"), make_assignment(None)],
        2012: [make_assignment("2012-01-01"), make_assignment(None, employee_id=9)],
        2013: [make_assignment("2013-01-01", department_id=9)],
    }
    history = [
        row | {"modified_date": f"{year}-12-31 23:59"}
        for year, rows in batches.items()
        for row in rows
    ]
    columns = ["batch_year", "offered_rows", "bad_rows", "committed", "fact_rows"]
    outcomes = report(
        recovery.assignment_load_rollback, columns, department_history=history
    )
    assert outcomes == [
        (2010, 2, 0, True, 2),
        (2011, 2, 1, False, 2),
        (2012, 1, 0, True, 3),
    ]


def test_joining_on_each_orders_own_dates_avoids_fanout(report):
    facts = report(
        builds.staged_sales_star_own_dates,
        ["ship_date", "total_order_qty", "total_sales"],
        order_header=[order(1), order(2), order(3, ship_date="2013-01-05")],
        order_detail=[line(1, "1"), line(2, "2"), line(3, "4")],
    )
    assert facts == [(None, 2, "3.0000"), ("2013-01-05", 1, "4.0000")]
