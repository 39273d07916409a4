"""Tests that models recover synthetic patterns in held-out data, with no leakage from after the training cutoff."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from statistics import mean

import numpy as np
import pytest

from starmart.learning.attrition import department_exit_forecast
from starmart.learning.classifier import fit_classifier
from starmart.learning.customers import customer_repurchase_scores, customer_segments
from starmart.learning.recommendations import product_recommendations
from starmart.learning.revenue import territory_revenue_forecast
from starmart.learning.shipments import late_shipment_risk
from tests.support import (
    make_assignment,
    connect_duckdb,
    line,
    order,
    collect_sorted_rows,
    sample_data,
)

DAYS = [date(2011, 1, 1) + timedelta(offset) for offset in range(4 * 365)]


@pytest.fixture
def pick():
    return random.Random(0)


def area_under_curve(scored):
    """Compute ROC AUC from (label, score) pairs: the probability that a positive scores higher than a negative."""
    negative_scores = sorted(score for label, score in scored if not label)
    ranks = [
        bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
        for label, score in scored
        if label
    ]
    return mean(ranks) / 2 / len(negative_scores)


def calibration_gap(scored):
    return abs(mean(score - label for label, score in scored))


def collect_predictions(df, *key):
    """Return the values of the DataFrame's last column, sorted by the key columns."""
    return [row[-1] for row in collect_sorted_rows(df, *key, df.columns[-1])]


def test_segments_recover_distinct_customer_profiles(spark, source_of, pick):
    profiles = [
        (1, "10", 700),
        (1, "9000", 700),
        (1, None, 0),
        (12, "-3", 700),
        (12, "10", 30),
        (12, "9000", 0),
    ]
    headers, lines = [], []
    for customer in range(120):
        order_count, amount, days_ago = profiles[customer % len(profiles)]
        for _ in range(order_count):
            day = DAYS[-1 - round(days_ago * pick.uniform(0.9, 1.1))]
            lines.append(line(len(headers), amount))
            headers.append(order(len(headers), str(day), customer_id=customer))
    rows = collect_sorted_rows(
        customer_segments(spark, source_of(order_header=headers, order_detail=lines))
    )
    profile_segments = {
        (customer % len(profiles), segment) for customer, *_, segment in rows
    }
    assert sorted(segment for _, segment in profile_segments) == list(
        range(len(profiles))
    )


def test_repurchase_scores(spark, source_of, pick):
    headers = []
    for customer in range(-1, 600):
        active_days = DAYS[: pick.choice([len(DAYS), pick.randrange(100, len(DAYS))])]
        for day in pick.choices(active_days, k=pick.choice([1, 3, 20])):
            headers.append(
                order(len(headers), str(day), customer_id=customer, territory_id=None)
            )
    scores_df = customer_repurchase_scores(spark, source_of(order_header=headers))
    scored = collect_sorted_rows(scores_df, "repurchased", "probability")
    assert area_under_curve(scored) > 0.8
    assert calibration_gap(scored) < 0.1

    pre_cutoff_headers = [
        header for header in headers if header["order_date"] < "2014-07-01"
    ]
    pre_cutoff_scores_df = customer_repurchase_scores(
        spark, source_of(order_header=pre_cutoff_headers)
    )
    assert collect_predictions(pre_cutoff_scores_df, "customer_id") == pytest.approx(
        collect_predictions(scores_df, "customer_id")
    )


def test_late_shipment_risk(spark, source_of, pick):
    late_rates = {1: 0.05, 2: 0.5, None: 0.2}
    headers = [order(-1), order(-2, "2014-05-05", due_date="2014-05-06")]
    lines = [line(-3)]
    for order_id in range(3000):
        day = pick.choice(DAYS)
        territory = pick.choice(list(late_rates))
        line_count = pick.choice([0, 1, 8])
        lead_days = (
            15
            if pick.random() < late_rates[territory] + 0.04 * line_count
            else pick.choice([-1, 7, 12])
        )
        dates = {
            "due_date": str(day + timedelta(12)),
            "ship_date": str(day + timedelta(lead_days)),
        }
        headers.append(order(order_id, str(day), territory_id=territory, **dates))
        lines += [line(order_id)] * line_count
    headers.append(
        order(
            -4,
            "2014-05-05",
            territory_id=77,
            due_date="2014-05-06",
            ship_date="2014-05-06",
        )
    )
    risks_df = late_shipment_risk(
        spark, source_of(order_header=headers, order_detail=lines)
    )
    scored = collect_sorted_rows(risks_df, "shipped_late", "probability")
    assert area_under_curve(scored) > 0.75
    assert calibration_gap(scored) < 0.05

    for header in headers:
        if header["order_date"] >= "2014" and "ship_date" in header:
            header["ship_date"] = header["order_date"]
    masked_risks_df = late_shipment_risk(
        spark, source_of(order_header=headers, order_detail=lines)
    )
    assert collect_predictions(masked_risks_df, "sales_order_id") == pytest.approx(
        collect_predictions(risks_df, "sales_order_id")
    )


def test_exit_forecast_beats_overall_rate_baseline(spark, source_of, pick):
    mean_tenure_days = {1: 400, 2: 4000}
    employees, history = [], [
        make_assignment(None),
        make_assignment("2013-05-05", "2012-01-01"),
    ]
    for employee in range(1500):
        department = pick.choice(list(mean_tenure_days))
        start = pick.choice(DAYS)
        end = start + timedelta(pick.expovariate(1 / mean_tenure_days[department]))
        employees.append(
            {
                "employee_id": employee,
                "birth_date": pick.choice([None, "1970-01-01", "2030-01-01"]),
            }
        )
        history += [
            make_assignment(
                str(start), str(end), employee_id=employee, department_id=department
            )
        ] * 2
    forecast_df = department_exit_forecast(
        spark, source_of(employee=employees, department_history=history)
    )
    rows = forecast_df.collect()
    overall_rate = sum(row.actual_exits for row in rows) / sum(
        row.opening_count for row in rows
    )
    baseline_error = sum(
        abs(row.opening_count * overall_rate - row.actual_exits) for row in rows
    )
    assert (
        sum(abs(row.expected_exits - row.actual_exits) for row in rows)
        < baseline_error / 3
    )

    censored_history = [
        row | {"end_date": None} if (row["end_date"] or "") >= "2014" else row
        for row in history
    ]
    censored_forecast_df = department_exit_forecast(
        spark, source_of(employee=employees, department_history=censored_history)
    )
    assert collect_predictions(censored_forecast_df, "department_id") == pytest.approx(
        collect_predictions(forecast_df, "department_id")
    )


def test_revenue_forecast_captures_trend_and_seasonality(spark, source_of, pick):
    territories = [{"territory_id": territory_id} for territory_id in (1, 2, 3)]
    headers = [order(-1, territory_id=None), order(-2, "1900-01-01")]
    lines = [line(-1, "1000000"), line(-2), line(2, None)]
    for territory in (1, 2):
        for day in (day for day in DAYS if day.day == 28):
            revenue = (
                1000
                * territory
                * (day.year - 2008)
                * (2 if day.month > 10 else 1)
                * pick.uniform(0.97, 1.03)
            )
            lines.append(line(len(headers), f"{revenue:.2f}"))
            headers.append(order(len(headers), str(day), territory_id=territory))

    def run_forecast(order_headers):
        source = source_of(
            territory=territories, order_header=order_headers, order_detail=lines
        )
        return territory_revenue_forecast(spark, source)

    forecast_df = run_forecast(headers)
    key = ("territory_id", "forecast_month")
    actual = [
        float(amount)
        for *_, amount in collect_sorted_rows(forecast_df, *key, "actual_revenue")
    ]
    assert len(actual) == 36
    assert collect_predictions(forecast_df, *key) == pytest.approx(actual, rel=0.08)
    pre_cutoff_forecast_df = run_forecast(
        [header for header in headers if header["order_date"] < "2014"]
    )
    assert collect_predictions(pre_cutoff_forecast_df, *key) == pytest.approx(
        collect_predictions(forecast_df, *key)
    )


def test_recommendations_recover_held_out_purchases(spark, source_of, pick):
    catalogue = range(120)
    set_size = 6
    heavy_buyer = -1
    headers, lines = [order(-1, customer_id=heavy_buyer)], [
        line(-1, product_id=product) for product in range(4, 125)
    ]
    purchase_history = {heavy_buyer: set(range(4, 120))}
    held_out = {}
    for customer in range(300):
        set_start = pick.randrange(0, len(catalogue), set_size)
        *purchased, held_out[customer] = pick.sample(
            range(set_start, set_start + set_size), 4
        )
        purchase_history[customer] = set(purchased)
        for day, products in (
            ("2014-06-30", purchased * 2),
            ("2014-07-01", [held_out[customer]]),
        ):
            lines += [
                line(len(headers), None, product_id=product, order_qty=None)
                for product in products
            ]
            headers.append(order(len(headers), day, customer_id=customer))

    def get_recommendations(order_headers):
        source = source_of(
            product=[{"product_id": product_id} for product_id in catalogue],
            order_header=order_headers,
            order_detail=lines,
        )
        recommendations = defaultdict(list)
        for customer, rank, product in collect_sorted_rows(
            product_recommendations(spark, source)
        ):
            recommendations[customer].append(product)
            assert rank == len(recommendations[customer])
        return recommendations

    recommendations = get_recommendations(headers)
    assert {
        customer: len(set(products) - purchase_history[customer])
        for customer, products in recommendations.items()
    } == {
        customer: 4 if customer == heavy_buyer else 10 for customer in purchase_history
    }
    assert (
        mean(
            product in recommendations[customer][:3]
            for customer, product in held_out.items()
        )
        > 0.9
    )
    assert (
        get_recommendations(
            [header for header in headers if header["order_date"] < "2014-07-01"]
        )
        == recommendations
    )


@pytest.fixture
def forecast_total(spark, source_of):
    """Return a function that forecasts the 2014 total from revenue keyed by (year, month)."""

    def run_forecast(revenue):
        headers = [
            order(order_id, str(date(*month, 1)))
            for order_id, month in enumerate(revenue)
        ]
        lines = [
            line(order_id, str(amount))
            for order_id, amount in enumerate(revenue.values())
        ]
        return sum(
            collect_predictions(
                territory_revenue_forecast(
                    spark, source_of(order_header=headers, order_detail=lines)
                )
            )
        )

    return run_forecast


def test_forecast_uses_all_years_of_history(forecast_total):
    flat_revenue = {
        (year, month): 100 for year in range(2006, 2014) for month in range(1, 13)
    }
    assert forecast_total(flat_revenue) == pytest.approx(1200)
    assert (
        1100
        < forecast_total(flat_revenue | {(2006, month): 200 for month in range(1, 13)})
        < 1199
    )


def test_missing_month_is_zero_filled_without_dropping_its_year(forecast_total):
    revenue = {
        (year, month): 1000 if year == 2013 else 100
        for year in (2011, 2012, 2013)
        for month in range(1, 13)
    }
    zero_filled_total = forecast_total(revenue | {(2013, 8): 0})
    assert 0.9 < zero_filled_total / forecast_total(revenue) < 0.95
    del revenue[2013, 8]
    assert forecast_total(revenue) == pytest.approx(zero_filled_total)


def test_partial_year_of_history_is_extrapolated_to_all_months(forecast_total):
    assert forecast_total({(2013, 11): 100, (2013, 12): 300}) == pytest.approx(2400)


def test_classifier_learns_per_category_rates_at_high_cardinality(spark):
    train_df = spark.range(110_000).selectExpr(
        "id % 1100 AS department", "(id < 11000) = (id % 2 = 0) AS exits"
    )
    model = fit_classifier(train_df, "exits", categories=["department"])
    rates = collect_predictions(
        model.score(spark.range(1101).toDF("department")), "department"
    )
    assert rates == pytest.approx([0.1, 0.9] * 550 + [0.5], abs=0.02)


class TestAccuracyOnTheLargestSample:
    @pytest.fixture
    def source(self):
        return sample_data("sf0.1")

    def test_segments(self, spark, source):
        rows = np.array(collect_sorted_rows(customer_segments(spark, source)), float)
        features, segments = np.log1p(rows[:, 1:4].clip(0)), rows[:, 4].astype(int)
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(6)]
        )
        assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (
            features**2
        ).sum()
        assert (
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == segments
        ).mean() >= 0.95

    def test_repurchases(self, spark, source):
        scored = collect_sorted_rows(
            customer_repurchase_scores(spark, source), "repurchased", "probability"
        )
        assert area_under_curve(scored) >= 0.8
        assert calibration_gap(scored) <= 0.1

    def test_late_shipments(self, spark, source):
        scored = collect_sorted_rows(
            late_shipment_risk(spark, source), "shipped_late", "probability"
        )
        assert area_under_curve(scored) >= 0.65
        assert calibration_gap(scored) <= 0.06

    def test_exit_forecast_beats_observed_overall_rate_baseline(self, spark, source):
        _, headcount, actual, predicted = np.array(
            collect_sorted_rows(department_exit_forecast(spark, source))
        ).T
        assert (
            abs(predicted - actual).sum()
            < abs(headcount * actual.sum() / headcount.sum() - actual).sum()
        )

    def test_revenue_forecast_beats_prior_year_baseline(self, spark, source):
        forecast_df = territory_revenue_forecast(spark, source)
        actual, prior_year, predicted = np.array(
            collect_sorted_rows(forecast_df, *forecast_df.columns[2:]), float
        ).T
        assert abs(predicted - actual).sum() < abs(prior_year - actual).sum()

    def test_recommendations_beat_bestseller_baseline(self, spark, source):
        connection = connect_duckdb(source)
        connection.register(
            "recommended", product_recommendations(spark, source).toArrow()
        )
        hits, bestseller_hits = connection.sql("""
            WITH bought AS (
                SELECT customer_id, product_id, min(order_date) < DATE '2014-07-01' AS is_earlier
                FROM erp_order_detail JOIN erp_order_header USING (sales_order_id) JOIN erp_product USING (product_id)
                GROUP BY ALL
            ), ranked AS (
                SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS place
                FROM bought WHERE is_earlier GROUP BY product_id
            ), offered AS (
                SELECT is_earlier, place - count_if(is_earlier) OVER (PARTITION BY customer_id ORDER BY place) AS place
                FROM bought JOIN ranked USING (product_id)
                WHERE customer_id IN (SELECT customer_id FROM recommended)
            )
            SELECT (SELECT count(*) FROM recommended JOIN bought USING (customer_id, product_id) WHERE NOT is_earlier),
                   (SELECT count(*) FROM offered WHERE NOT is_earlier AND place <= 10)
        """).fetchall()[0]
        assert hits > bestseller_hits > 0
