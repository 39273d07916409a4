"""Checks each job's plan scalability and parity with its reference SQL, if any, on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart.jobs import get_jobs, get_reference_sql
from starmart.scratch import checkpoint, write_through
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    sample_data,
    watching_writes,
)

JOBS = get_jobs()

# These jobs produce approximate or model-based results. Other test modules measure their accuracy.
JOBS_WITHOUT_SQL = {
    "approx_customer_reach",
    "approx_heavy_products",
    "approx_order_value_quantiles",
    "audit_order_sample",
    "customer_fuzzy_matching",
    "customer_repurchase_scores",
    "customer_segments",
    "department_exit_forecast",
    "late_shipment_risk",
    "product_recommendations",
    "territory_revenue_forecast",
}
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable(frame):
    plan = get_physical_plan(frame)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


def check_job(spark, name, source):
    result_df = JOBS[name](spark, source)
    assert_scalable(result_df)
    if name in JOBS_WITHOUT_SQL:
        result_df.collect()
    else:
        assert_matches_sql(result_df, get_reference_sql(JOBS[name]), source)


@pytest.fixture(scope="module")
def checks(request, spark, odd_source, empty_source):
    """Run the selected checks concurrently, since a single job leaves Spark mostly idle at this data size."""
    sources = {
        "sample": sample_data("sf0.001"),
        "odd": odd_source,
        "empty": empty_source,
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    with watching_writes(spark, assert_scalable):
        yield {
            (case["name"], case["tables"]): pool.submit(
                check_job, spark, case["name"], sources[case["tables"]]
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("store", [checkpoint, write_through])
def test_unscalable_intermediate_plan_is_detected(spark, store):
    with watching_writes(spark, assert_scalable), pytest.raises(AssertionError):
        store(spark.range(2).crossJoin(spark.range(2).toDF("other")))
