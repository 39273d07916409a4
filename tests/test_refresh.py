"""Tests that refreshes and slowly changing dimensions match a single full load and avoid unnecessary rewrites."""

import pytest

from starmart.plans import dimensions, export
from starmart.sources.entities import as_initial_updates
from starmart.warehouse.views import read_view
from tests.support import line, order, collect_sorted_rows

LATER_DATE = "2014-05-01"


def test_employee_upsert_skips_stale_updates_and_rejects_invalid_ones(
    warehouse, erp_of
):
    updates = [
        {"update_id": 1, "job_title": "Buyer", "modified_date": LATER_DATE},
        {"update_id": 2, "job_title": "Clerk", "modified_date": "2013-01-01"},
        {
            "update_id": 3,
            "job_title": "Chief",
            "modified_date": LATER_DATE,
            "gender": "X",
        },
    ]
    for update in updates:
        dimensions.upsert_employees(
            warehouse,
            erp_of(employee_update=[{"employee_id": 1, **update}]).employee_updates,
        )
    assert collect_sorted_rows(
        warehouse.read(dimensions.DIM_EMPLOYEE_CURRENT), "job_title", "update_id"
    ) == [("Buyer", 1)]
    assert collect_sorted_rows(
        warehouse.rejected(dimensions.DIM_EMPLOYEE_CURRENT), "update_id"
    ) == [(3,)]


def test_late_arriving_update_splits_scd2_product_version(warehouse, erp_of):
    def make_update(update_id, name, year):
        row = {
            "update_id": update_id,
            "product_id": 1,
            "name": name,
            "modified_date": f"{year}-01-01",
        }
        return erp_of(product_update=[row]).product_updates

    def read_history():
        versions_df = warehouse.read(dimensions.PRODUCT_VERSIONS.table)
        return collect_sorted_rows(
            versions_df.selectExpr(
                "version", "name", "year(valid_from)", "year(valid_to)"
            )
        )

    initial_df = as_initial_updates(
        erp_of(product=[{"product_id": 1, "name": "Bell"}]).products
    )
    for updates_df in (initial_df, make_update(1, "BELL", 2013)):
        dimensions.merge_scd2_versions(
            warehouse, dimensions.PRODUCT_VERSIONS, updates_df
        )
    assert read_history() == [(1, "Bell", 2010, None)]
    for _ in range(2):
        dimensions.merge_scd2_versions(
            warehouse, dimensions.PRODUCT_VERSIONS, make_update(2, "Horn", 2012)
        )
        assert read_history() == [
            (1, "Bell", 2010, 2012),
            (2, "Horn", 2012, 2013),
            (3, "BELL", 2013, None),
        ]


def test_placeholder_customer_is_backfilled_from_late_arriving_person(
    warehouse, erp_of
):
    headers = [order(1, customer_id=2), order(2, customer_id=9)]
    persons = [
        {"person_id": 1, "last_name": "One"},
        {"person_id": 2, "last_name": "Two"},
    ]
    for snapshot in (persons[:1], persons, persons):
        dimensions.merge_customers(
            warehouse, erp_of(person=snapshot, order_header=headers)
        )
    customers = collect_sorted_rows(
        warehouse.read(dimensions.DIM_CUSTOMER_COMPLETE),
        "customer_id",
        "last_name",
        "status",
    )
    assert customers == [
        (1, "One", "complete"),
        (2, "Two", "filled"),
        (9, None, "placeholder"),
    ]


def test_export_overwrites_previous_export(warehouse, erp_of):
    export.export_flat_sales(
        warehouse, erp_of(order_header=[order(1, "2011-01-01")], order_detail=[line(1)])
    )
    load_record = export.export_flat_sales(
        warehouse, erp_of(order_header=[order(2)], order_detail=[line(2), line(3)])
    )
    exported = collect_sorted_rows(
        read_view(warehouse, export.FLAT_SALES_VIEW),
        "sales_order_id",
        "order_year",
        "product_number",
    )
    assert exported == [(2, 2013, "AB-1"), (3, None, "AB-1")]
    assert len(load_record.partitions) == 2
