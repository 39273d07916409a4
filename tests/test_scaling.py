"""Tests for scalability and fault tolerance on a cluster: pruning, data skew and task retries."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from starmart.operators.baskets import find_frequent_pairs
from starmart.operators.joins import lookup
from starmart.operators.ordering import with_global_row_number
from starmart.operators.periods import find_overlapping_pairs
from starmart.plans import sales
from starmart.plans.incremental import NUMBERED_HISTORY
from starmart.plans.model import STG_DEPARTMENT_HISTORY
from starmart.reports.products import product_abc_classes
from starmart.reports.territories import sales_monthly_trend, top_products_by_territory
from starmart.session import tune_shuffle_partitions
from starmart.warehouse.loads import insert, replace
from starmart.warehouse.screening import rename_by_position
from tests.support import (
    line,
    order,
    get_physical_plan,
    collect_sorted_rows,
    watching_writes,
)

NUM_ROWS = 60_000


@pytest.fixture
def cluster_like(configure):
    """Lower Spark's thresholds so that small tables get the same query plans as large ones."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )


def largest_partition_fraction(df):
    partition_sizes = (
        df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("payload")).collect()
    )
    return max(size for _, size, _ in partition_sizes) / NUM_ROWS


def get_scan_details(df, field_name):
    return " ".join(re.findall(rf"{field_name}: (\[.*?\]|\S+)", get_physical_plan(df)))


def test_lookup_against_aggregate_splits_skewed_partition(cluster_like, skewed):
    assert (
        largest_partition_fraction(
            lookup(skewed, skewed.groupBy("key").count(), "key", "inner")
        )
        < 0.1
    )


def test_global_row_number_distributes_skewed_key_across_partitions(
    cluster_like, skewed
):
    assert (
        largest_partition_fraction(with_global_row_number(skewed, "number", ["key"]))
        < 0.1
    )


def test_frequent_pairs_avoids_pair_explosion_on_large_basket(spark):
    large_basket_df = spark.range(NUM_ROWS).selectExpr("-1L AS basket", "id AS item")
    two_item_baskets_df = spark.range(2 * NUM_ROWS).selectExpr(
        "id DIV 2 AS basket", f"id % {NUM_ROWS} AS item"
    )
    pairs_df = find_frequent_pairs(
        large_basket_df.union(two_item_baskets_df), min_baskets=3
    )
    assert collect_sorted_rows(
        pairs_df.groupBy(F.expr("item_b - item_a"), "baskets").count()
    ) == [(1, 3, NUM_ROWS // 2)]


def test_overlap_detection_avoids_pair_explosion_on_key_with_many_periods(spark):
    periods_df = spark.range(NUM_ROWS).selectExpr(
        "1 AS key", "DATE '1900-01-01' + int(id) AS start", "start + 1 AS finish"
    )
    assert (
        find_overlapping_pairs(periods_df, "key", "start", "finish").count()
        == NUM_ROWS - 1
    )


@pytest.mark.parametrize(
    ("load", "table"), [(replace, STG_DEPARTMENT_HISTORY), (insert, NUMBERED_HISTORY)]
)
def test_task_retries_do_not_affect_loaded_rows_or_counts(
    spark, warehouse, load, table
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor went away")

    source_df = spark.range(0, NUM_ROWS, 1, 2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    load_record = load(
        warehouse, table, rename_by_position(source_df, table, ["employee_id"])
    )
    id_col = table.columns[0]
    counts_df = warehouse.read(table).agg(
        F.count("*"), F.count_distinct(id_col), F.max(id_col) - F.min(id_col) + 1
    )
    assert (load_record.accepted_rows, *counts_df.first()) == (NUM_ROWS,) * 4


@pytest.mark.parametrize(
    ("source_bytes", "partitions"), [(2**20, "8"), (2**40, "16384"), (2**50, "200000")]
)
def test_shuffle_partitions_scale_with_source_size(
    spark, configure, source_bytes, partitions
):
    configure({"spark.sql.shuffle.partitions": "8"})
    tune_shuffle_partitions(spark, source_bytes)
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions


def test_scans_prune_unused_columns(spark, odd_source):
    read_schemas = get_scan_details(
        sales_monthly_trend(spark, odd_source), "ReadSchema"
    )
    assert set(re.findall(r"(\w+):", read_schemas)) == {
        "sales_order_id",
        "line_total",
        "territory_id",
        "order_date",
    }


def test_direct_load_shuffles_headers_by_customer_once(
    spark, cluster_like, warehouse, erp_of
):
    erp = erp_of(order_header=[order(1)], order_detail=[line(1)])
    plans = []
    sales.load_customers(warehouse, erp)
    with watching_writes(spark, lambda df: plans.append(get_physical_plan(df))):
        sales.load_sales(warehouse, erp)
    operators = plans[-1].splitlines()
    indents = [len(re.match(r"[ :+-]*", operator)[0]) for operator in operators]
    scan_index = next(
        i for i, operator in enumerate(operators) if "erp_order_header" in operator
    )
    ancestors = [
        operators[i]
        for i in range(scan_index)
        if indents[i] < min(indents[i + 1 : scan_index + 1])
    ]
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((?:coalesce\()?customer_id",
                " ".join(ancestors),
            )
        )
        == 1
    )


def test_rankings_avoid_sorting_entire_group_in_one_task(spark, odd_source):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(top_products_by_territory(spark, odd_source)),
    )
    windows = [
        node
        for node in get_physical_plan(
            product_abc_classes(spark, odd_source)
        ).splitlines()
        if " Window " in node
    ]
    assert windows and all("_block" in window for window in windows)
