"""Report edge cases with hand-computed results, to catch errors that a job and its reference SQL could share."""

from starmart.reports import (
    customers,
    fulfilment,
    mobility,
    products,
    territories,
    workforce,
)
from tests.support import make_assignment, line, order


def test_abc_class_uses_cumulative_revenue_of_higher_ranked_products(report):
    revenues = ["70", "10", "10", "5", "5", "0", "-40"]
    classes = report(
        products.product_abc_classes,
        ["product_id", "int(running_revenue)", "abc_class"],
        product=[{"product_id": product_id} for product_id in range(len(revenues))],
        order_detail=[
            line(1, revenue, product_id=product_id)
            for product_id, revenue in enumerate(revenues)
        ],
    )
    expected = zip(
        range(7),
        [70, 80, 90, 95, 100, 100, 60],
        ["A", "A", "B", "B", "C", "none", "none"],
    )
    assert classes == list(expected)


def test_rolling_demand_window_includes_27_preceding_days(report):
    demand = report(
        products.product_rolling_demand,
        ["order_date", "quantity_28d", "selling_days_28d", "days_since_previous"],
        order_header=[order(day, f"2013-01-{day:02d}") for day in (1, 28, 29)],
        order_detail=[
            line(1, order_qty=10),
            line(28, order_qty=-3),
            line(29, order_qty=None),
        ],
    )
    assert demand == [
        ("2013-01-01", 10, 1, None),
        ("2013-01-28", 7, 2, 27),
        ("2013-01-29", -3, 2, 1),
    ]


def test_make_flag_update_takes_effect_next_day_even_if_null(report):
    updates = [
        (1, False, "2013-01-02 00:00"),
        (3, None, "2013-01-03 23:59"),
        (2, True, "2013-01-03 23:59"),
    ]
    revenue_split = report(
        territories.make_or_buy_as_ordered,
        [
            "int(made_revenue)",
            "int(bought_revenue)",
            "int(unknown_revenue)",
            "reflagged_lines",
        ],
        product=[{"product_id": 1, "make_flag": True}],
        product_update=[
            {"update_id": i, "product_id": 1, "make_flag": flag, "modified_date": ts}
            for i, flag, ts in updates
        ],
        order_header=[order(day, f"2013-01-0{day}") for day in (2, 3, 4)],
        order_detail=[line(2, "1"), line(3, "10"), line(4, "100")],
    )
    assert revenue_split == [(1, 10, 100, 2)]


def test_prior_year_ratio_uses_calendar_month_not_row_offset(report):
    trend = report(
        territories.sales_monthly_trend,
        ["order_month", "int(year_to_date)", "prior_year_ratio"],
        order_header=[
            order(1, "2012-03-31"),
            order(2, "2013-02-01"),
            order(3, "2013-03-01"),
        ],
        order_detail=[line(1, "4"), line(2, "5"), line(3, "6")],
    )
    assert trend == [
        ("2012-03-01", 4, None),
        ("2013-02-01", 5, None),
        ("2013-03-01", 11, 1.5),
    ]


def test_rollup_counts_distinct_customers_and_separates_null_keys_from_subtotals(
    report,
):
    totals = report(
        territories.sales_territory_rollup,
        ["depth", "territory_id", "order_count", "customer_count"],
        order_header=[order(1), order(2, territory_id=None), order(3, customer_id=2)],
        order_detail=[line(1), line(1), line(2)],
    )
    assert totals == [
        (0, None, 2, 1),
        (1, None, 2, 1),
        (2, None, 2, 1),
        (3, None, 1, 1),
        (3, 1, 1, 1),
    ]


def test_rfm_scores_use_minimum_rank_for_ties(report):
    revenues = [None, "0", "7", "7", "9"]
    scores = report(
        customers.customer_rfm_scores,
        ["customer_id", "recency_score", "frequency_score", "revenue_score"],
        order_header=[order(i, f"2013-01-0{5 - i}", customer_id=i) for i in range(5)],
        order_detail=[line(i, revenue) for i, revenue in enumerate(revenues)],
    )
    assert scores == [
        (0, 5, 1, 1),
        (1, 4, 1, 1),
        (2, 3, 1, 3),
        (3, 2, 1, 3),
        (4, 1, 1, 5),
    ]


def test_order_is_open_until_ship_date_and_overdue_after_due_date(report):
    backlog = report(
        fulfilment.open_order_backlog,
        ["day(snapshot_date)", "open_orders", "overdue_orders", "int(open_amount)"],
        order_header=[
            order(1, "2013-01-01", due_date="2013-01-02", ship_date="2013-01-04"),
            order(2, "2013-01-05"),
            order(3, "2013-01-06", due_date="2013-01-01", ship_date="2013-01-06"),
        ],
        order_detail=[line(1, "8"), line(3, "100")],
    )
    assert backlog == [
        (1, 1, 0, 8),
        (2, 1, 0, 8),
        (3, 1, 1, 8),
        (5, 1, 0, 0),
        (6, 1, 0, 0),
    ]


def test_backdated_and_unshipped_orders_have_no_lead_time(report):
    ship_dates = [
        None,
        "2013-01-09",
        "2013-01-10",
        "2013-01-12",
        "2013-01-13",
        "2013-01-25",
    ]
    punctuality = report(
        fulfilment.shipping_punctuality,
        ["* EXCEPT (territory_id, order_month)"],
        order_header=[
            order(i, "2013-01-10", due_date="2013-01-12", ship_date=day)
            for i, day in enumerate(ship_dates)
        ],
    )
    assert punctuality == [(6, 1, 1, 2, 5.0, 2, 15)]


def test_headcount_counts_distinct_employees_active_at_month_start(report):
    periods = [
        ("2013-01-01", "2013-02-01"),
        ("2013-01-15", "2013-02-28"),
        ("2013-03-02", "2013-04-01"),
    ]
    headcount = report(
        mobility.hr_headcount_monthly,
        ["snapshot_date", "headcount", "headcount_change"],
        department_history=[
            make_assignment(*period)
            for period in (*periods, ("2014-12-01", "2099-12-31"))
        ],
    )
    assert headcount == [
        ("2013-01-01", 1, 1),
        ("2013-02-01", 1, 0),
        ("2013-04-01", 1, 1),
        ("2014-12-01", 1, 1),
    ]


def test_employment_spell_spans_transfers_but_splits_on_one_day_gap(report):
    spells = report(
        mobility.hr_employment_spells,
        ["spell_number", "spell_start", "spell_end", "department_count"],
        department_history=[
            make_assignment("2010-01-01", "2010-12-31"),
            make_assignment("2010-02-01", "2010-02-02", department_id=None),
            make_assignment("2011-01-01", "2011-06-30", department_id=2),
            make_assignment("2011-07-02"),
        ],
    )
    assert spells == [
        (1, "2010-01-01", "2011-06-30", 2),
        (2, "2011-07-02", "2014-12-26", 1),
    ]


def test_turnover_distinguishes_transfers_from_departures(report):
    turnover = report(
        mobility.hr_yearly_turnover,
        [
            "report_year",
            "department_id",
            "stayed_count",
            "moved_count",
            "left_count",
            "joined_count",
        ],
        department_history=[
            make_assignment("2010-01-01", "2011-12-31"),
            make_assignment("2011-06-01", "2012-01-01", department_id=2),
        ],
    )
    joined = (0, 0, 0, 1)
    stayed = (1, 0, 0, 0)
    moved = (0, 1, 0, 0)
    left = (0, 0, 1, 0)
    assert turnover == [
        (2009, 1, *joined),
        (2010, 1, *stayed),
        (2011, 1, *moved),
        (2011, 2, *joined),
        (2012, 2, *left),
    ]


def test_roster_selects_latest_start_date_then_lowest_department_id(report):
    roster = report(
        workforce.hr_roster_as_of,
        ["department_name", "start_date", "age"],
        department_history=[
            make_assignment("2010-01-01"),
            make_assignment("2012-01-01", department_id=2),
            make_assignment("2012-01-01", "2014-12-26"),
            make_assignment("2013-01-01", department_id=9),
            make_assignment("2014-12-27", department_id=2),
        ],
    )
    assert roster == [("Sales", "2012-01-01", 34)]


def test_job_title_mix_uses_most_frequent_spelling(report):
    staff = [
        ("clerk", "f "),
        ("clerk", "M"),
        ("Clerk ", " M"),
        ("buyer", None),
        ("Buyer", None),
        (None, "F"),
    ]
    title_mix = report(
        workforce.hr_job_title_mix,
        ["*"],
        employee=[
            {"employee_id": i, "job_title": title, "gender": gender}
            for i, (title, gender) in enumerate(staff)
        ],
    )
    assert title_mix == [
        (None, None, 1, 1, 0, 0),
        ("buyer", "Buyer", 2, 0, 0, 2),
        ("clerk", "clerk", 3, 1, 1, 1),
    ]


def test_price_realisation_excludes_returns_and_null_amounts(report):
    lines = [
        line(1, "0.9", unit_price="1"),
        line(1, "2", unit_price="2"),
        line(1, "15", unit_price="2", order_qty=8),
    ]
    excluded = [
        line(1),
        *(
            row | {"unit_price": "9"}
            for row in (line(1, "-9", order_qty=-1), line(1, None), line(9))
        ),
    ]
    columns = [
        "quantity",
        "min_price",
        "max_price",
        "mean_price",
        "weighted_price",
        "rebate_amount",
    ]
    prices = report(
        products.product_price_realisation,
        columns,
        order_header=[order(1)],
        order_detail=lines + excluded,
    )
    assert prices == [(10, "1.0000", "2.0000", "1.6666", 1.9, "1.100000")]


def test_retention_counts_distinct_customers_per_calendar_month(report):
    headers = [order(1, "2012-12-31"), order(2, "2013-01-01"), order(3, "2013-01-31")]
    headers.append(order(4, "2012-12-01", customer_id=9))
    cohorts = report(
        customers.customer_cohort_retention,
        [
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            "retention",
            "int(revenue)",
        ],
        order_header=headers,
        order_detail=[line(2, "3"), line(3, "4"), line(4, None)],
    )
    assert cohorts == [("2012-12-01", 0, 2, 2, 1.0, 0), ("2012-12-01", 1, 1, 2, 0.5, 7)]


def test_cube_totals_do_not_double_count_employees_in_multiple_groups(report):
    cube = report(
        workforce.hr_age_gender_cube,
        ["total_mask", "group_name", "gender", "age_band", "employee_count"],
        employee=[
            {"employee_id": 1, "gender": "F ", "birth_date": "2015-01-01"},
            {"employee_id": 2},
        ],
        department=[{"department_id": 1, "group_name": "Trade"}, {"department_id": 2}],
        department_history=[
            make_assignment("2014-12-26"),
            make_assignment("2010-01-01", "2014-12-26", department_id=2),
            make_assignment("2010-01-01", "2014-12-25", employee_id=2),
        ],
    )
    assert len(cube) == 12
    assert cube[:2] == [(0, None, "f", -10, 1), (0, "trade", "f", -10, 1)]
    assert cube[-1] == (7, None, None, None, 1)


def test_tenure_quantiles_are_not_interpolated(report):
    history = [
        make_assignment("2010-01-01", f"{year}-01-01") for year in (2009, 2011, 2012)
    ] + [make_assignment("2004-12-26")]
    columns = [
        "assignment_count",
        "open_count",
        "employee_count",
        "mean_years",
        "median_years",
        "p90_years",
    ]
    tenures = report(
        workforce.hr_tenure_by_department,
        columns,
        department_history=[*history, make_assignment(None)],
    )
    assert tenures == [(4, 1, 1, 3.0, "1.0", "10.0")]


def test_transfers_are_department_changes_between_consecutive_assignments(report):
    assignments = [
        (1, "2010-01-01"),
        (1, "2012-12-22"),
        *[(2, "2013-01-01")] * 2,
        (9, "2013-01-02"),
        (1, "2013-01-04"),
    ]
    transfers = report(
        mobility.hr_department_transfers,
        [
            "from_department_id",
            "to_department_id",
            "transfer_year",
            "transfer_count",
            "mean_days_before",
        ],
        department_history=[
            make_assignment(start, department_id=department)
            for department, start in assignments
        ],
    )
    assert transfers == [(1, 2, 2013, 1, 10.0), (2, 1, 2013, 1, 3.0)]


def test_revenue_per_head_uses_headcount_at_month_start(report):
    monthly_metrics = report(
        mobility.revenue_per_head_monthly,
        ["month(order_month)", "int(revenue)", "headcount", "revenue_per_head"],
        order_header=[order(month, f"2013-0{month}-15") for month in (1, 2, 3)],
        order_detail=[line(1, "7"), line(2, "4"), line(2, "4")],
        department_history=[
            make_assignment("2013-01-02", "2013-03-01"),
            make_assignment("2013-02-01", department_id=2),
        ],
    )
    assert monthly_metrics == [(1, 7, 0, None), (2, 8, 1, 8.0), (3, 0, 1, 0.0)]
