"""Tests that sketches and samples stay within their error bounds, compared with exact results."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from starmart.quality.audits import audit_order_sample
from starmart.reports import estimates
from tests.support import line, order, collect_sorted_rows


@pytest.fixture(scope="module")
def tables():
    """Generate enough orders and products, including edge cases, to put the sketches in estimation mode."""
    rng = random.Random(0)
    headers = [
        order(
            order_id,
            rng.choice(["2012-12-31", "2013-01-01", "2013-01-31", "2013-02-01"]),
            customer_id=rng.choice([-1, rng.randrange(30_000), rng.randrange(30_000)]),
            territory_id=rng.choice([1, 1, 1, 2, None]),
        )
        for order_id in range(40_000)
    ]
    popular_product_ids = [1] * 200 + [2] * 11 + [3] * 4
    lines = [
        line(
            rng.randrange(41_000),
            rng.choice([None, "-5", *[f"{rng.lognormvariate(4, 2):.6f}"] * 8]),
            product_id=(
                rng.choice(popular_product_ids)
                if rng.random() < len(popular_product_ids) / 1000
                else rng.randrange(10, 20_000)
            ),
        )
        for _ in range(80_000)
    ]
    return {
        "order_header": [*headers, order(-1, "2011-05-05", territory_id=99)],
        "order_detail": lines + lines[:500],
    }


@pytest.fixture(scope="module")
def source(source_of, tables):
    return source_of(**tables)


def get_stratum(header):
    return header["territory_id"], int(header["order_date"][:4])


def test_approx_distinct_customers_within_error_bounds(spark, source, tables):
    customers_by_group = defaultdict(list)
    for header in tables["order_header"]:
        territory = header["territory_id"]
        month = f"{header['order_date'][:7]}-01"
        grains = {
            "territory_month": (territory, month),
            "territory": (territory, None),
            "month": (None, month),
        }
        for grain, group_key in (grains | {"all": (None, None)}).items():
            customers_by_group[grain, *group_key].append(header["customer_id"])
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(estimates.approx_customer_reach(spark, source))
    }
    assert actual == {
        group_key: (len(ids), pytest.approx(len(set(ids)), rel=0.03))
        for group_key, ids in customers_by_group.items()
    }


def test_approx_order_value_quantiles_within_error_bounds(spark, source, tables):
    order_totals = defaultdict(Decimal)
    totals_by_stratum = defaultdict(list)
    for row in tables["order_detail"]:
        order_totals[row["sales_order_id"]] += Decimal(row["line_total"] or 0)
    for header in tables["order_header"]:
        if header["sales_order_id"] in order_totals:
            totals_by_stratum[get_stratum(header)].append(
                order_totals[header["sales_order_id"]]
            )
    actual = estimates.approx_order_value_quantiles(spark, source).collect()
    assert {row[:2]: row.order_count for row in actual} == {
        stratum: len(totals) for stratum, totals in totals_by_stratum.items()
    }
    for row in actual:
        sorted_totals = sorted(totals_by_stratum[row[:2]])
        for column, quantile in estimates.ORDER_VALUE_QUANTILES.items():
            min_rank = math.floor((quantile - 0.002) * len(sorted_totals))
            max_rank = math.ceil((quantile + 0.002) * len(sorted_totals))
            assert (
                sorted_totals[min_rank - 1]
                <= row[column]
                <= sorted_totals[max_rank - 1]
            )


def test_approx_heavy_hitter_products_within_error_bounds(spark, source, tables):
    counts = Counter(row["product_id"] for row in tables["order_detail"])
    total = counts.total()
    assert counts[2] >= 0.01 * total > 2 * counts[3]
    expected = [
        (product_id, pytest.approx(counts[product_id], abs=0.002 * total), total)
        for product_id in (1, 2)
    ]
    assert (
        collect_sorted_rows(estimates.approx_heavy_products(spark, source)) == expected
    )


def test_order_sample_represents_every_stratum(spark, source, tables):
    stratum_by_order = {
        header["sales_order_id"]: get_stratum(header)
        for header in tables["order_header"]
    }
    sample_weights = defaultdict(dict)
    for row in audit_order_sample(spark, source).collect():
        assert stratum_by_order[row.sales_order_id] == (
            row.territory_id,
            row.order_year,
        )
        sample_weights[row.territory_id, row.order_year][
            row.sales_order_id
        ] = row.weight
    for stratum, size in Counter(stratum_by_order.values()).items():
        assert len(sample_weights[stratum]) == pytest.approx(0.02 * size, abs=1)
        assert sum(sample_weights[stratum].values()) == pytest.approx(size)
