"""Data quality tests with hand-computed results and injected errors, so that an empty result cannot pass."""

from starmart.quality import audits, checks, profiles, reconciliation
from tests.support import make_assignment, line, order


def product(product_id, product_number, **fields):
    return {"product_id": product_id, "product_number": product_number, **fields}


def test_product_key_check_reports_first_matching_problem(report):
    updates = [
        product(1, None),
        product(5, "zz"),
        product(5, "ab"),
        product(6, "AB"),
        product(7, ""),
        product(8, " "),
    ]
    problems = report(
        checks.check_product_keys,
        ["product_id", "problem"],
        product=[
            product(1, "ab"),
            product(2, "AB "),
            product(3, " ab"),
            product(4, None),
        ],
        product_update=[
            {"update_id": update_id, **row} for update_id, row in enumerate(updates)
        ],
    )
    duplicates = dict.fromkeys([1, 2, 7, 8], "repeated")
    assert dict(problems) == {
        4: "null_key",
        5: "already_stored",
        6: "already_stored",
        **duplicates,
    }


def test_foreign_key_check_flags_orphans_and_ignores_nulls(report):
    orphans = report(
        checks.check_foreign_keys,
        ["column_name", "missing_id", "row_count"],
        person=[{"person_id": 1}],
        order_header=[order(1, customer_id=2, territory_id=None)],
        order_detail=[line(9), line(9)],
        department_history=[make_assignment(None, department_id=None)],
    )
    assert orphans == [("customer_id", 2, 1), ("sales_order_id", 9, 2)]


def test_text_length_check_counts_characters_excluding_trailing_spaces(report):
    titles = ["é" * 10 + "  ", " " + "x" * 10, None]
    persons = [
        {"person_id": person_id, "title": title}
        for person_id, title in enumerate(titles)
    ]
    assert report(checks.check_text_lengths, ["*"], person=persons) == [
        ("erp_person", "title", 1, 11, 10)
    ]


def test_overlap_audit_flags_single_day_overlap_and_ignores_duplicates(report):
    history = [
        make_assignment("2014-01-01"),
        make_assignment("2014-01-01", "2014-12-26"),
        make_assignment("2014-12-26", "2015-06-01"),
    ]
    overlaps = report(
        audits.audit_assignment_overlaps,
        ["second_start", "overlap_days"],
        department_history=history,
    )
    assert overlaps == [("2014-12-26", 1)]


def test_price_outlier_audit_flags_decimal_errors_but_not_price_changes(report):
    lines = [
        line(1, unit_price=price)
        for price in ("12", "12", "12", "13", "120", "1.2", "0", None)
    ]
    rarely_sold = [
        line(1, product_id=2, unit_price=price) for price in ("1", "1", "100")
    ]
    outliers = report(
        audits.audit_price_outliers,
        ["unit_price", "usual_price"],
        order_detail=lines + rarely_sold,
    )
    assert outliers == [("1.2000", "12.0000"), ("120.0000", "12.0000")]


def test_date_audit_flags_out_of_order_dates_but_allows_equal_dates(report):
    headers = [order(1, "2013-01-10", due_date="2013-01-10", ship_date="2013-01-07")]
    violations = report(
        audits.audit_impossible_dates,
        ["column_name", "max_days_early"],
        order_header=headers,
    )
    assert violations == [("ship_date", 3)]


def test_sales_reconciliation_assigns_one_outcome_per_line(report):
    outcomes = report(
        reconciliation.reconcile_sales_lines,
        ["outcome", "line_count"],
        product=[
            product(1, "ab", name="x" * 51),
            product(2, "AB"),
            product(3, "cd", name="x" * 51),
        ],
        person=[{"person_id": 1}],
        order_header=[
            order(1),
            order(2, customer_id=2, territory_id=None),
            order(3, territory_id=9),
        ],
        order_detail=[
            line(1),
            line(1, product_id=3),
            line(2),
            line(2, product_id=9),
            line(3),
            line(9, product_id=9),
        ],
    )
    reasons = (
        "bad_product",
        "loaded",
        "no_order",
        "no_person",
        "no_product",
        "no_territory",
    )
    assert outcomes == [(reason, 1) for reason in reasons]


def test_line_arrival_date_is_never_before_header_arrival_date(report):
    tables = {
        "order_header": [order(1, "2013-01-29", modified_date="2013-01-31 08:00")],
        "order_detail": [
            line(1, modified_date=ts)
            for ts in ("2013-01-29", "2013-01-31 23:59", "2013-02-01")
        ],
    }
    assert report(
        reconciliation.reconcile_late_lines, ["loaded_on", "lost_lines"], **tables
    ) == [("2013-01-31", 1)]
    delays = report(
        profiles.profile_arrival_delays,
        ["median_days", "max_days", "int(amount_after_close)"],
        **tables
    )
    assert delays == [(2, 3, 1)]


def test_order_without_lines_still_causes_date_join_fanout(report):
    tables = {
        "order_header": [order(1), order(2, ship_date="2013-01-05"), order(3)],
        "order_detail": [line(1, "7")],
    }
    assert report(
        reconciliation.reconcile_date_fanout,
        ["triple_count", "int(excess_amount)"],
        **tables
    ) == [(2, 7)]


def test_grain_check_normalizes_keys_and_prioritizes_null_key_violations(report):
    other_product_lines = [
        line(1, product_id=product_id) for product_id in (3, 4, 4, 9, 9)
    ]
    violations = report(
        checks.check_sales_grain,
        ["territory_id", "product_key", "line_count", "order_count", "problem"],
        product=[
            product(1, "AB"),
            product(2, "ab "),
            product(3, " ab"),
            product(4, None),
        ],
        order_header=[order(1), order(2), order(3, territory_id=None)],
        order_detail=[
            line(1),
            line(1),
            line(2, product_id=2),
            line(3),
            *other_product_lines,
        ],
    )
    assert violations == [
        (None, "ab", 1, 1, "null_key"),
        (1, None, 2, 1, "null_key"),
        (1, "ab", 3, 2, "repeated"),
    ]


def test_required_value_check_counts_each_null_column_separately(report):
    missing = report(
        checks.check_required_values,
        ["column_name", "row_id", "row_count"],
        department_history=[
            make_assignment(None),
            make_assignment(None, department_id=None),
            make_assignment("2010-01-01"),
        ],
        order_header=[order(7, territory_id=None), order(8)],
        product=[product(3, None), product(4, "")],
    )
    assert missing == [
        ("department_id", 1, 1),
        ("product_number", 3, 1),
        ("start_date", 1, 2),
        ("territory_id", 7, 1),
    ]


def test_gender_check_accepts_only_valid_codes_and_null(report):
    genders = ["m", "F ", "U", None, " M", "", "Ú"]
    violations = report(
        checks.check_gender_codes,
        ["employee_id", "update_id", "gender"],
        employee=[
            {"employee_id": employee_id, "gender": gender}
            for employee_id, gender in enumerate(genders)
        ],
        employee_update=[{"update_id": 9, "employee_id": 0, "gender": "X"}] * 2,
    )
    assert violations == [(0, 9, "X"), (4, None, " M"), (5, None, ""), (6, None, "Ú")]


def test_lines_are_duplicates_only_if_modified_date_matches(report):
    lines = (
        [line(1, "2.5", order_qty=4)] * 3
        + [line(2, None)] * 2
        + [line(3), line(3, modified_date="2011-01-01")]
    )
    columns = ["sales_order_id", "copies", "surplus_qty", "surplus_amount"]
    assert report(audits.audit_repeated_lines, columns, order_detail=lines) == [
        (1, 3, 8, "5.000000"),
        (2, 2, 1, None),
    ]


def test_duplicate_name_audit_counts_customers_persons_and_spellings(report):
    names = [("Ann", None), ("ANN ", None), ("Ann", None), ("Ann", ""), ("Änn", None)]
    duplicates = report(
        audits.audit_customer_name_duplicates,
        [
            "first_key",
            "middle_key",
            "customer_count",
            "person_count",
            "spelling_count",
            "first_customer_id",
        ],
        person=[
            {"person_id": i, "first_name": name[0], "middle_name": name[1]}
            for i, name in enumerate(names)
        ],
        customer=[
            {"customer_id": 10 + i, "person_id": person}
            for i, person in enumerate([3, 0, 0, 1, 2, 4, 9, 9])
        ],
    )
    assert duplicates == [("ann", None, 4, 3, 2, 11)]


def test_column_profile_ignores_case_and_trailing_spaces(report):
    profile = report(
        profiles.profile_source_columns,
        [
            "table_name",
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
            "max_length",
        ],
        product=[
            product(1, "ab"),
            product(2, "AB    "),
            product(3, " áb"),
            product(4, None),
        ],
    )
    product_stats = {
        column: tuple(stats)
        for table, column, *stats in profile
        if table == "erp_product"
    }
    assert product_stats["product_number"] == (4, 1, 2, 3)
    assert product_stats["product_id"] == (4, 0, 4, None)
    assert product_stats["name"] == (4, 4, 0, None)
    assert ("erp_order_detail", "order_qty", 0, 0, 0, None) in profile


def test_sum_of_rounded_lines_differs_from_rounded_sum(report):
    totals = {
        1: ["0.00005", "0.00005", None],
        2: ["-0.00004", "-0.00004"],
        3: ["0.00005", "1"],
    }
    mismatches = report(
        reconciliation.reconcile_money_rounding,
        ["product_id", "line_count", "staged_total", "direct_total", "difference"],
        order_header=[order(1)],
        order_detail=[
            line(1, total, product_id=product_id)
            for product_id in totals
            for total in totals[product_id]
        ],
    )
    assert mismatches == [
        (1, 2, "0.0002", "0.0001", "0.0001"),
        (2, 2, "0.0000", "-0.0001", "0.0001"),
    ]


def test_staged_and_direct_hr_loads_differ_on_open_ended_and_old_assignments(report):
    history = [
        make_assignment("2013-12-26", modified_date="2014-01-01"),
        make_assignment("2010-01-01", "2012-01-01"),
    ]
    columns = [
        "assignment_count",
        "tenure_differs",
        "age_differs",
        "staged_years",
        "direct_years",
    ]
    comparison = report(
        reconciliation.reconcile_hr_variants,
        columns,
        department_history=[*history, make_assignment(None)],
    )
    assert comparison == [(2, 1, 1, "3.0", "2.5")]


def test_employee_drift_uses_latest_update_and_ignores_case(report):
    drift = report(
        reconciliation.reconcile_employee_drift,
        ["column_name", "stored_value", "current_value"],
        employee=[{"employee_id": 1, "job_title": "Clerk", "birth_date": "1980-06-15"}],
        employee_update=[
            {
                "update_id": 1,
                "employee_id": 1,
                "job_title": "CLERK ",
                "gender": "F",
                "modified_date": "2014-01-01",
            },
            {
                "update_id": 2,
                "employee_id": 1,
                "job_title": "Buyer",
                "modified_date": "2013-01-01",
            },
            {"update_id": 3, "employee_id": 2, "job_title": "Chief"},
        ],
    )
    assert drift == [("birth_date", "1980-06-15", None), ("gender", None, "F")]


def test_product_drift_detects_accent_and_flag_changes(report):
    drift = report(
        reconciliation.reconcile_product_drift,
        ["column_name", "stored_value", "current_value"],
        product=[product(1, "AB", name="Cafe", make_flag=True)],
        product_update=[
            product(1, "ZZ", update_id=1),
            product(1, "ab ", name="Café", make_flag=False, update_id=2),
        ],
    )
    assert drift == [("make_flag", "true", "false"), ("name", "Cafe", "Café")]
