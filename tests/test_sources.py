"""Tests for reading ERP data from a catalog and CSV extracts, and for the shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from starmart import Erp
from starmart.plans.staging import STG_ORDER_LINE, stage_line_extract
from starmart.scratch import CHECKPOINT_SETTING, get_checkpoint_dir, write_through
from tests.support import collect_sorted_rows

HEADER = "sales_order_id|product_id|order_qty|unit_price|line_total|modified_date"
VALID_LINE = "9223372036854775807|2|-3||1.00005|2012-09-30 02:30:00"


@pytest.fixture
def extract_of(tmp_path_factory):
    def write_extract(*lines):
        extract_dir = tmp_path_factory.mktemp("extract")
        (extract_dir / "lines.csv").write_text("\n".join(lines))
        return str(extract_dir)

    return write_extract


def test_extract_values_are_cast_to_staging_types(warehouse, extract_of):
    staged_df = stage_line_extract(warehouse, extract_of(HEADER, VALID_LINE))
    assert collect_sorted_rows(staged_df) == [
        (2**63 - 1, 2, -3, None, "1.0001", "2012-09-30")
    ]


# These extracts are synthetic and intentionally corrupted.
@pytest.mark.parametrize(
    "lines",
    [
        (HEADER, VALID_LINE.replace("-3", "three")),
        (HEADER, VALID_LINE.replace("09-30", "09-31")),
        (HEADER, "1|2|3"),
        (HEADER.replace("product_id|order_qty", "order_qty|product_id"), VALID_LINE),
    ],
)
def test_corrupt_extract_raises_and_leaves_table_unchanged(
    warehouse, extract_of, lines
):
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        stage_line_extract(warehouse, extract_of(*lines, VALID_LINE))
    assert warehouse.read(STG_ORDER_LINE).isEmpty()


@pytest.mark.parametrize("amount", ["12,50", "1.234,56", "1,,2", "1e30", "twelve"])
def test_malformed_amount_raises_and_leaves_table_unchanged(
    warehouse, extract_of, amount
):
    rows_before = collect_sorted_rows(
        stage_line_extract(warehouse, extract_of(HEADER, VALID_LINE))
    )
    with pytest.raises(Exception, match="Malformed amount: line_total"):
        stage_line_extract(
            warehouse, extract_of(HEADER, VALID_LINE.replace("1.00005", amount))
        )
    assert collect_sorted_rows(warehouse.read(STG_ORDER_LINE)) == rows_before


def test_catalog_tables_are_read_with_declared_schema(spark):
    spark.sql("CREATE SCHEMA operations")
    spark.sql(
        "CREATE VIEW operations.erp_customer AS "
        "SELECT 2 AS person_id, 'extra' AS remark, 1 AS customer_id, TIMESTAMP_NTZ '2013-01-01' AS modified_date"
    )
    customers_df = Erp.from_catalog(spark, "operations").customers
    assert customers_df.dtypes[:2] == [
        ("customer_id", "bigint"),
        ("person_id", "bigint"),
    ]
    assert collect_sorted_rows(customers_df) == [(1, 2, "2013-01-01 00:00:00")]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in write_through(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
