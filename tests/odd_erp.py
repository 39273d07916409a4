"""A small ERP dataset consisting mostly of edge cases. All people and identifiers are synthetic.

It guarantees only the invariants every job may rely on: master tables have unique ids, parent keys and
modification timestamps are non-null, orders have a customer and a date, and updates sharing an id are exact duplicates.
"""

import random
from datetime import date, timedelta

# Ids may be negative or zero, and may need all 64 bits.
IDS = [-(2**63), -7, 0, *range(1, 12), 2**40, 2**63 - 1]
UNKNOWN_ID = 999

# Dates and timestamps on both sides of the boundaries that jobs depend on.
DAYS = [
    *(
        "1969-12-31",
        "2011-12-31",
        "2012-01-01",
        "2012-02-29",
        "2012-03-01",
        "2013-03-01",
        "2013-03-28",
    ),
    *(
        "2013-03-29",
        "2013-12-31",
        "2014-01-01",
        "2014-01-02",
        "2014-07-01",
        "2014-12-26",
        "2014-12-27",
        "2015-01-01",
    ),
]
TIMES = [
    *(
        "2012-09-30 02:30",
        "2013-02-28 23:59:59.999999",
        "2013-03-01",
        "2013-12-31",
        "2013-12-31 23:59:59.999999",
    ),
    *("2014-01-01", "2014-01-02", "2014-01-02 00:00:00.000001", "2014-12-26 09:17:08"),
]
AMOUNTS = [
    None,
    "0",
    "1.00005",
    "-1.00005",
    "0.000049",
    "2.5",
    "19.999999",
    "123456789012.345678",
]
PRICES = [None, "0", "1", "2", "-2", "0.0001", "99999999999.9999"]
GENDERS = [None, "M", "M", "F", "F", "m", "F ", "u", " M", "X", "", "n/a"]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate table rows for ``write_erp``. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_text(max_length: int) -> str | None:
        within_limit = [
            None,
            "",
            "  ",
            "ab",
            "AB",
            "Ab  ",
            " ab",
            "áb",
            "ÁB",
            "ab\t",
            "cd",
            "ef",
            "😀" * max_length + "  ",
        ]
        return choice([*within_limit, "x" * (max_length + 1)])

    def random_foreign_key(*extra_ids: int | None) -> int | None:
        return choice([*IDS, *[1] * 8, UNKNOWN_ID, *extra_ids])

    def add_modified_date(rows: list[dict]) -> list[dict]:
        return [{**row, "modified_date": choice(TIMES)} for row in rows]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(all_rows, len(all_rows))

    def make_employee(employee_id: int) -> dict:
        return {
            "employee_id": employee_id,
            "national_id_number": choice([random_text(15), str(employee_id % 1000)]),
            "login_id": choice([random_text(256), f"user{employee_id}"]),
            "job_title": random_text(50),
            "birth_date": choice(
                [None, "1900-01-01", "1980-12-31", "2004-01-01", "2021-06-01"]
            ),
            "gender": choice(GENDERS),
            "hire_date": choice([None, *DAYS]),
        }

    def make_product(product_id: int) -> dict:
        product_number = choice([random_text(25), f"P-{product_id}"])
        make_flag = choice([None, True, False])
        return {
            "product_id": product_id,
            "product_number": product_number,
            "name": random_text(50),
            "make_flag": make_flag,
        }

    def make_person(person_id: int) -> dict:
        names = {
            f"{part}_name": choice([random_text(50), "ab", "Ab "])
            for part in ("first", "middle", "last")
        }
        return {"person_id": person_id, "title": random_text(10), **names}

    def make_territory(territory_id: int) -> dict:
        names = {
            "name": random_text(50),
            "country_region_code": random_text(10),
            "territory_group": random_text(50),
        }
        return {"territory_id": territory_id, **names}

    def make_history_row() -> dict:
        period = {
            "start_date": choice([None, *DAYS, *DAYS]),
            "end_date": choice([*[None] * 5, *DAYS, "2099-12-31"]),
        }
        return {
            "employee_id": random_foreign_key(),
            "department_id": random_foreign_key(None),
            **period,
        }

    def make_order_header(sales_order_id: int) -> dict:
        order_date = choice(DAYS[1:])
        offset_dates = [
            None,
            *(
                str(date.fromisoformat(order_date) + timedelta(days))
                for days in (-1, 0, 12, 13)
            ),
        ]
        dates = {
            "order_date": order_date,
            "due_date": choice(offset_dates),
            "ship_date": choice(offset_dates),
        }
        return {
            "sales_order_id": sales_order_id,
            "customer_id": random_foreign_key(),
            "territory_id": random_foreign_key(None),
            **dates,
        }

    def make_order_line() -> dict:
        quantity = choice([None, 0, 1, 3, -2, 2**31 - 1])
        measures = {
            "order_qty": quantity,
            "unit_price": choice(PRICES),
            "line_total": choice(AMOUNTS),
        }
        return {
            "sales_order_id": random_foreign_key(*extra_order_ids),
            "product_id": random_foreign_key(),
            **measures,
        }

    def make_updates(make_row) -> list[dict]:
        return add_duplicates(
            add_modified_date(
                [
                    {"update_id": update_id, **make_row(random_foreign_key(500, 501))}
                    for update_id in range(-3, 70)
                ]
            )
        )

    extra_order_ids = range(100, 150)
    return {
        "employee": add_modified_date(
            [make_employee(employee_id) for employee_id in IDS]
        ),
        "employee_update": make_updates(make_employee),
        "department": add_modified_date(
            [
                {
                    "department_id": department_id,
                    "name": random_text(50),
                    "group_name": random_text(50),
                }
                for department_id in IDS
            ]
        ),
        "department_history": add_duplicates(
            add_modified_date([make_history_row() for _ in range(120)])
        ),
        "product": add_modified_date([make_product(product_id) for product_id in IDS]),
        "product_update": make_updates(make_product),
        "person": add_modified_date([make_person(person_id) for person_id in IDS]),
        "customer": add_modified_date(
            [
                {"customer_id": customer_id, "person_id": random_foreign_key(None)}
                for customer_id in IDS
            ]
        ),
        "territory": add_modified_date(
            [make_territory(territory_id) for territory_id in IDS]
        ),
        "order_header": add_modified_date(
            [make_order_header(order_id) for order_id in (*IDS, *extra_order_ids, 200)]
        ),
        "order_detail": add_duplicates(
            add_modified_date([make_order_line() for _ in range(500)])
        ),
    }
