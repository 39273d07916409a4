"""Large inputs are balanced across tasks by row count, regardless of key skew, without changing results."""

import re
from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart import Erp, Warehouse
from starmart.jobs import get_jobs, get_reference_sql
from starmart.learning import recommendations
from starmart.operators import joins, spreading
from starmart.plans import held_lines, model, sales
from starmart.plans.builds import build_direct_sales, build_staged
from starmart.scratch import get_checkpoint_dir
from starmart.sources import entities
from tests.support import (
    assert_matches_sql,
    line,
    order,
    get_physical_plan,
    collect_sorted_rows,
    watching_writes,
)

ORDER_COUNT = 1000
PRODUCT_COUNT = 200
ORDER_HEADERS = [
    order(
        number,
        f"{2013 + number % 2}-01-{1 + number % 23:02d}",
        customer_id=1 + number % 29,
        ship_date="2014-02-01" if number % 3 else None,
    )
    for number in range(ORDER_COUNT)
]
# Product 1 is in every order. Product 0 is unknown, 2 has the same product number as 1, and 3 and 4 have null numbers.
ORDER_LINES = [
    line(number, "1.00005", product_id=product, unit_price=str(number % 7))
    for number in range(ORDER_COUNT)
    for product in (1, number % PRODUCT_COUNT, number % PRODUCT_COUNT + 1)
]
PRODUCT_NUMBERS = {
    product: f"AB-{product}" for product in range(1, PRODUCT_COUNT + 1)
} | {2: "ab-1 ", 3: None, 4: None}
TABLES = {
    "order_header": ORDER_HEADERS,
    "order_detail": ORDER_LINES,
    "product": [
        {"product_id": product, "product_number": number}
        for product, number in PRODUCT_NUMBERS.items()
    ],
    "customer": [
        {"customer_id": number, "person_id": number} for number in range(1, 30)
    ],
    "person": [{"person_id": number} for number in range(1, 29)],
}


@pytest.fixture(scope="module")
def busy_source(source_of):
    return source_of(**TABLES)


@pytest.fixture(scope="module")
def lopsided_source(source_of):
    """Skewed source: customer 1 has half the orders, each order date has six ship dates, customer 2 is duplicated."""
    headers = [
        order(
            number,
            customer_id=1 if number % 2 else number // 2,
            ship_date=f"2013-02-0{1 + number % 6}",
        )
        for number in range(ORDER_COUNT)
    ]
    return source_of(
        order_header=headers,
        order_detail=[
            line(number, product_id=1 + number // 2) for number in range(ORDER_COUNT)
        ],
        product=[
            {"product_id": number, "product_number": f"AB-{number}"}
            for number in range(1, 501)
        ],
        customer=[
            {"customer_id": number, "person_id": 1} for number in (2, *range(1, 490))
        ],
    )


@pytest.fixture
def header_shares(monkeypatch):
    """Record the largest task's share of the headers each time a load joins them to customers."""
    shares = []

    def record_share(original_func, *args, **kwargs):
        shares.append(get_max_task_share(args[-1].headers))
        return original_func(*args, **kwargs)

    for name in ("numbered_lines", "prescreened_lines"):
        monkeypatch.setattr(sales, name, partial(record_share, getattr(sales, name)))
    return shares


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the task size and broadcast thresholds so a few thousand rows are treated like many millions."""
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 300)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 50)


@pytest.fixture
def few_partitions(configure):
    """Use two shuffle partitions and disable auto-broadcast to simulate tables too large for either setting."""
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def get_max_task_share(df):
    row_counts = Counter(
        row[-1] for row in df.select("*", F.spark_partition_id()).collect()
    )
    return max(row_counts.values()) / row_counts.total()


def list_parquet_files(spark, table):
    return set(
        Path(get_checkpoint_dir(spark)).glob(f"*/build-*/*/{table}/load-*/**/*.parquet")
    )


def get_max_writer_share(files):
    row_counts = Counter()
    for file in files:
        row_counts[file.name.partition(".")[0]] += pq.read_metadata(file).num_rows
    return max(row_counts.values()) / row_counts.total()


def get_last_write_plan(spark, run_load):
    plans = []
    with watching_writes(spark, lambda df: plans.append(get_physical_plan(df))):
        run_load()
    return plans[-1]


def get_order_join_partition_count(plan):
    return min(
        map(
            int,
            re.findall(r"Exchange hashpartitioning\(sales_order_id#\w+, (\d+)\)", plan),
        )
    )


def test_fan_out_join_is_balanced_by_output_size(spark, small_tasks):
    left_df = spark.range(0, 600, 1, 1).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id AS owner"
    )
    right_df = spark.range(0, 620, 1, 1).selectExpr(
        "if(id < 600, id, 0) AS key", "id AS other"
    )
    expected = left_df.join(right_df, "key")
    actual = spreading.size_balanced_join(
        left_df,
        right_df,
        "key",
        "owner",
        expected.groupBy("key").agg(F.count("*").alias("size")),
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
    assert get_max_task_share(actual) < 0.2


def test_partitioned_scoring_does_not_change_recommendations(
    spark, busy_source, monkeypatch
):
    expected = collect_sorted_rows(
        recommendations.product_recommendations(spark, busy_source)
    )
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 300)
    monkeypatch.setattr(recommendations, "_OWNED_PER_SHARE", 10)
    actual = recommendations.product_recommendations(spark, busy_source)
    assert len(expected) == 290 and collect_sorted_rows(actual) == expected
    assert any(
        "share#" in node and "REPARTITION_BY_NUM" in node
        for node in get_physical_plan(actual).splitlines()
    )


@pytest.mark.parametrize(
    ("how", "null_safe"), [("inner", False), ("left", False), ("left", True)]
)
def test_spread_lookup_matches_join_on_hot_null_unknown_and_duplicate_keys(
    spark, small_tasks, how, null_safe
):
    key_expr = "CASE id % 6 WHEN 0 THEN 0 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id % 125 END AS key"
    df = spark.range(0, 3000, 1, 1).selectExpr(key_expr, "id")
    lookup_df = spark.range(110).selectExpr(
        "nullif(id % 100, 50) AS key", "nullif(id, 20) AS value"
    )
    actual = spreading.spread_lookup(
        df, lookup_df, "key", how, counting=df, by=["id"], null_safe=null_safe
    )
    expected = (
        joins.lookup(df, lookup_df, "key", how)
        if null_safe
        else df.join(lookup_df, "key", how)
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
    assert get_max_task_share(actual) < 0.2


def test_lookup_and_group_by_share_one_shuffle(spark, small_tasks):
    df = spark.range(0, 3000, 1, 1).selectExpr(
        "if(id % 3 = 0, 0, id % 125) AS key", "id % 41 AS day"
    )
    lookup_df = spark.range(105).selectExpr(
        "id % 100 AS key", "if(id % 30 = 9, NULL, id % 90) AS name"
    )
    joined = spreading.lookup_for_grouping(
        df, lookup_df, "key", counting=df, group=["name", "day"]
    )
    counts = (
        joined.groupBy("name", "day", spreading.SLOT_COL)
        .count()
        .drop(spreading.SLOT_COL)
    )
    assert "Exchange" not in get_physical_plan(counts).partition("SortMergeJoin")[0]
    assert collect_sorted_rows(counts) == collect_sorted_rows(
        df.join(lookup_df, "key").groupBy("name", "day").count()
    )


@pytest.mark.parametrize(
    "name",
    [
        "reconcile_money_rounding",
        "check_sales_grain",
    ],
)
def test_lines_are_repartitioned_before_aggregation(
    spark, small_tasks, busy_source, name
):
    job = get_jobs()[name]
    result = job(spark, busy_source)
    _, _, upstream_plan = get_physical_plan(result).partition("Exchange")
    assert (
        "REPARTITION_BY_NUM" in upstream_plan.splitlines()[0]
        and "Aggregate" not in upstream_plan
    )
    assert_matches_sql(result, get_reference_sql(job), busy_source)


def test_staging_sizes_order_join_by_line_count(
    spark, small_tasks, few_partitions, warehouse, busy_source
):
    plan = get_last_write_plan(
        spark, lambda: sales.stage_sales(warehouse, Erp.at(spark, busy_source))
    )
    assert (
        get_order_join_partition_count(plan)
        >= len(ORDER_LINES) / spreading.ROWS_PER_TASK
    )


def test_name_variants_are_counted_without_sorting_facts_or_extra_joins(
    spark, few_partitions, source_of
):
    names = ["Ann", "ANN ", " Ann", "Änn", "", None]
    persons = [
        {"person_id": number, "first_name": names[number % len(names)]}
        for number in range(1, 29)
    ]
    job = get_jobs()["warehouse_views_sql"]
    source = source_of(**TABLES | {"person": persons})
    result = job(spark, source)
    plan = get_physical_plan(result)
    count_nodes = [node for node in plan.splitlines() if "partial_count(1)" in node]
    assert (
        len(count_nodes) == plan.count("HashJoin") == 5 and "SortMergeJoin" not in plan
    )
    assert all("HashAggregate" in node for node in count_nodes)
    assert_matches_sql(result, get_reference_sql(job), source)


def test_staged_lines_use_zstd_compression(spark, warehouse, busy_source):
    existing_files = list_parquet_files(spark, "stg_sales")
    sales.stage_sales(warehouse, Erp.at(spark, busy_source))
    new_files = list_parquet_files(spark, "stg_sales") - existing_files
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in new_files
    } == {"ZSTD"}


def test_foreign_key_checks_do_not_shuffle_staged_facts(
    spark, small_tasks, few_partitions, warehouse, busy_source
):
    build_staged(warehouse, Erp.at(spark, busy_source), [model.SALES], with_facts=False)
    plan = get_last_write_plan(spark, lambda: sales.load_staged_sales(warehouse))
    assert not re.search(
        r"Exchange hashpartitioning\((coalesce\()?(product_number|customer_id|lower)",
        plan,
    )
    reasons = warehouse.rejected(model.FACT_SALES).select("reject_reason").distinct()
    assert collect_sorted_rows(reasons) == [
        ("missing:product_number",),
        ("unknown:customer_id",),
    ]


def test_resumed_load_matches_uninterrupted_load_with_many_unknown_keys(
    spark, erp_of, monkeypatch
):
    too_long = {5: "XY-5", 6: "xy-5 ", 7: "XY-7"}
    products = [
        {
            "product_id": product,
            "product_number": number,
            "name": "x" * 51 if product in too_long else None,
        }
        for product, number in (PRODUCT_NUMBERS | too_long).items()
    ]
    erp, baseline, resumed = erp_of(**TABLES | {"product": products}), *map(
        Warehouse.scratch, (spark, spark)
    )
    build_staged(baseline, erp, [model.SALES])
    build_staged(resumed, erp, [model.SALES], with_facts=False)
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 300)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    plan = get_last_write_plan(
        spark, lambda: build_staged(resumed, erp, [model.SALES], resume=True)
    )
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan
    for read in (Warehouse.read, Warehouse.rejected):
        assert collect_sorted_rows(
            read(resumed, model.FACT_SALES)
        ) == collect_sorted_rows(read(baseline, model.FACT_SALES))


def test_hot_key_uses_bounded_number_of_slots(spark, small_tasks):
    df = spark.range(0, 3000, 1, 1).selectExpr("0L AS key", "id")
    lookup_df = spark.range(100).selectExpr("id AS key", "string(id) AS name")
    joined = spreading.lookup_for_grouping(
        df, lookup_df, "key", counting=df, group=["name", "id"]
    )
    assert (
        joined.select(spreading.SLOT_COL).distinct().count()
        <= 32 * joined.rdd.getNumPartitions()
    )
    assert get_max_task_share(joined) < 0.2


def test_rerun_sizes_order_join_by_line_count(
    spark, small_tasks, few_partitions, warehouse, busy_source
):
    erp = Erp.at(spark, busy_source)
    build_direct_sales(warehouse, erp, reset=False)
    sales.load_dates(warehouse, erp)
    plan = get_last_write_plan(spark, lambda: sales.load_sales(warehouse, erp))
    assert (
        get_order_join_partition_count(plan)
        >= len(ORDER_LINES) / spreading.ROWS_PER_TASK
    )


def test_restart_sizes_tasks_by_output_row_count(spark, small_tasks, lopsided_source):
    job = get_jobs()["staged_sales_restart"]
    existing_files = list_parquet_files(spark, "fact_sales")
    assert collect_sorted_rows(
        job(spark, lopsided_source), "fact_rows", "date_keys", "order_qty"
    ) == [(987 * 6, 6, 988 * 6)]
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in list_parquet_files(spark, "fact_sales") - existing_files
    ]
    assert max(row_counts) < 1.5 * spreading.ROWS_PER_TASK


def test_staging_balances_customer_skew(
    spark, small_tasks, few_partitions, header_shares, warehouse, lopsided_source
):
    assert (
        sales.stage_sales(warehouse, Erp.at(spark, lopsided_source)).accepted_rows
        == 989
    )
    assert max(header_shares) < 0.4


def test_customers_with_null_or_hot_person_id_are_balanced_across_tasks(
    small_tasks, few_partitions, erp_of
):
    customers = [
        {"customer_id": number, "person_id": (None, 1, 1, number)[number % 4]}
        for number in range(2000)
    ]
    actual = entities.get_customers_with_names(
        erp_of(
            customer=customers, person=[{"person_id": number} for number in range(1000)]
        )
    )
    expected = [
        (row["customer_id"], row["person_id"])
        for row in customers
        if row["person_id"] in range(1000)
    ]
    assert collect_sorted_rows(actual, "customer_id", "person_id") == expected
    assert get_max_task_share(actual) < 0.25


@pytest.mark.parametrize("null_safe", [False, True])
def test_spread_lookup_semi_join_returns_each_matching_row_once(
    spark, small_tasks, null_safe
):
    key_expr = "CASE id % 6 WHEN 0 THEN 0 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id % 125 END AS key"
    df = spark.range(0, 3000, 1, 1).selectExpr(key_expr, "id")
    lookup_df = spark.range(160).selectExpr(
        "nullif(id % 100, 50) AS key", "id AS value"
    )
    actual = spreading.spread_lookup(
        df, lookup_df, "key", "left_semi", counting=df, by=["id"], null_safe=null_safe
    )
    expected = (
        joins.lookup(df, lookup_df, "key", "left_semi")
        if null_safe
        else df.join(lookup_df, "key", "left_semi")
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
    assert get_max_task_share(actual) < 0.2


def test_direct_loads_size_tasks_by_output_row_count(
    spark, small_tasks, lopsided_source
):
    job = get_jobs()["direct_rerun_growth"]
    existing_files = list_parquet_files(spark, "fact_sales")
    assert ("fact_sales", 987 * 6, 987 * 6) in collect_sorted_rows(
        job(spark, lopsided_source)
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in list_parquet_files(spark, "fact_sales") - existing_files
    ]
    assert max(row_counts) < 2 * spreading.ROWS_PER_TASK


def test_direct_load_balances_customer_skew(
    spark, small_tasks, few_partitions, header_shares, lopsided_source
):
    warehouse = Warehouse.scratch(spark)
    build_direct_sales(warehouse, Erp.at(spark, lopsided_source))
    assert collect_sorted_rows(
        warehouse.read(model.FACT_SALES).agg(F.count("*"), F.sum("order_qty"))
    ) == [(987 * 6, 988 * 6)]
    assert max(header_shares) < 0.4


def test_held_lines_are_shuffled_once_with_large_product_table(
    spark, small_tasks, warehouse, busy_source
):
    written_dfs = []
    with watching_writes(spark, written_dfs.append):
        held_lines.load_complete_lines(warehouse, Erp.at(spark, busy_source))
    plan = spark._jvm.PythonSQLUtils.explainString(
        written_dfs[-1]._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert sum("line_total" in columns for columns in shuffle_inputs) == 1


@pytest.mark.parametrize("count", [0, 3000])
def test_join_and_lookup_matches_two_joins_on_hot_null_unknown_and_duplicate_keys(
    spark, small_tasks, count
):
    parent_expr = (
        "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 350 END AS parent"
    )
    key_expr = "CASE id % 17 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 125 END AS key"
    df = spark.range(0, 3000, 1, 1).selectExpr(
        parent_expr, key_expr, "id % 2 AS quantity"
    )
    parent_df = spark.range(310).selectExpr(
        "nullif(id % 300, 50) AS parent", "nullif(id, 22) AS owner"
    )
    lookup_df = spark.range(110).selectExpr(
        "nullif(id % 100, 50) AS key", "nullif(id, 20) AS value"
    )
    size_kwargs = {"count": count, "count_parents": parent_df.count}
    joined = spreading.join_and_lookup(
        df, parent_df, "parent", lookup_df, "key", **size_kwargs
    )
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        joins.lookup(df.join(parent_df, "parent", "left"), lookup_df, "key")
    )
    assert not count or get_max_task_share(joined) < 0.2


@pytest.mark.parametrize(
    "emptied", ["order_header", "order_detail", "customer", "person", "territory"]
)
def test_large_rejects_replay_handles_empty_source_table(
    spark, small_tasks, source_of, emptied
):
    job = get_jobs()["sales_rejects_replay"]
    source = source_of(**TABLES | {emptied: []})
    assert_matches_sql(job(spark, source), get_reference_sql(job), source)
