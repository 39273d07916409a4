"""Tests for the CLI, run in-process using the shared test Spark session."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from starmart.cli import main
from starmart.plans import model
from starmart.plans.named_loads import LOADS
from starmart.sources.attach import register_external_tables
from starmart.streaming.sales import LINES_WITHOUT_ORDER, live_sales
from tests.support import arrow_table, make_assignment, line, order, collect_sorted_rows


@pytest.fixture
def source(spark, source_of):
    history = [make_assignment("2010-01-01"), make_assignment(None)]
    return source_of(
        department_history=history,
        order_header=[order(1)],
        order_detail=[line(1), line(9)],
    )


@pytest.fixture
def target(warehouse):
    return ["--warehouse", warehouse.root, "--name", warehouse.name]


def test_build_then_status(spark, source, warehouse, target, capsys):
    assert main(["build", "--source", source, *target]) == 0
    assert spark.table(f"{warehouse.name}__sales.sales_view").count() == 1
    assert main(["status", *target]) == 0
    assert "missing:start_date" in capsys.readouterr().out


def test_rejected_load_returns_nonzero_exit_code(source, warehouse, target):
    assert (
        main(["load", "--source", source, *target, "--subjects", "hr", "--strict"]) == 1
    )
    assert warehouse.read(model.FACT_EMPLOYEE_DEPARTMENT).isEmpty()


def test_refresh_then_report(spark, source, target, tmp_path):
    assert main(["refresh", "--source", source, *target, "--subjects", "hr"]) == 0
    assert (
        main(
            ["report", "hr", "--current", *target, "--output", str(tmp_path / "report")]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "report")), "department_name", "is_open"
    ) == [("Sales", True)]
    with pytest.raises(SystemExit, match="fact_sales has not been loaded"):
        main(["report", "sales", *target])


def test_stream_loads_each_file_exactly_once(source, warehouse, target, tmp_path):
    (tmp_path / "erp_order_detail").mkdir()
    new_lines = arrow_table("erp_order_detail", [line(1), line(1), line(9)])
    pq.write_table(new_lines, tmp_path / "erp_order_detail" / "new.parquet")
    for _ in range(2):
        assert (
            main(
                [
                    "stream",
                    "sales",
                    "--inbox",
                    str(tmp_path),
                    "--source",
                    source,
                    *target,
                ]
            )
            == 0
        )
    assert collect_sorted_rows(live_sales(warehouse), "line_count") == [(2,)]
    assert main(["compact", "lines_without_order", *target]) == 0
    assert collect_sorted_rows(
        warehouse.read(LINES_WITHOUT_ORDER), "sales_order_id", "load_run"
    ) == [(9, 2)]


def test_run_validates_and_passes_job_parameters(spark, source, tmp_path):
    command = [
        "run",
        "hr_roster_as_of",
        "--source",
        source,
        "--output",
        str(tmp_path / "roster"),
    ]
    with pytest.raises(SystemExit, match="takes day"):
        main([*command, "--set", "date=2012-01-01"])
    assert main([*command, "--set", "day=2012-01-01"]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "roster")), "years_in_post"
    ) == [("2.0",)]


def test_list_and_run(spark, source, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "check_foreign_keys: The ids" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "check_foreign_keys",
                "--source",
                source,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        ("erp_order_detail", "sales_order_id", 9, 1)
    ]


def test_stream_reads_orders_added_after_startup(
    warehouse, target, tmp_path, monkeypatch
):
    def write_order_files(order_id):
        row_by_dir = {
            "erp/erp_order_header.parquet": order(order_id),
            "erp_order_detail": line(order_id),
        }
        for table_dir, row in row_by_dir.items():
            (tmp_path / table_dir).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                arrow_table((tmp_path / table_dir).stem, [row]), tmp_path / "draft"
            )
            (tmp_path / "draft").rename(tmp_path / table_dir / f"{order_id}.parquet")

    def process_two_batches(query):
        query.processAllAvailable()
        write_order_files(2)
        query.processAllAvailable()
        query.stop()

    write_order_files(1)
    monkeypatch.setattr(StreamingQuery, "awaitTermination", process_two_batches)
    input_args = ["--inbox", str(tmp_path), "--source", str(tmp_path / "erp")]
    assert main(["stream", "sales", *input_args, *target, "--every", "1 second"]) == 0
    assert collect_sorted_rows(live_sales(warehouse), "line_count") == [(2,)]


@pytest.mark.parametrize("from_catalog", [False, True])
def test_named_loads_can_be_rerun_on_existing_warehouse(
    spark, source_of, warehouse, target, from_catalog
):
    updates = [
        {
            "update_id": 1,
            "employee_id": 1,
            "job_title": "Buyer",
            "modified_date": "2014-07-01",
        },
        {
            "update_id": 2,
            "employee_id": 1,
            "job_title": "Chief",
            "modified_date": "2014-08-01",
            "gender": "X",
        },
        {"update_id": 3, "employee_id": 2, "job_title": "Clerk"},
    ]
    source = source_of(employee_update=updates)
    if from_catalog:
        source = register_external_tables(spark, source, f"{warehouse.name}_erp")
    for load_name in ["employees", "employee_updates"] * 2:
        assert main(["apply", load_name, "--source", source, *target]) == 0
    assert collect_sorted_rows(
        warehouse.read(model.DIM_EMPLOYEE), "employee_id", "job_title"
    ) == [(1, "Buyer"), (2, "Clerk")]
    assert collect_sorted_rows(warehouse.rejected(model.DIM_EMPLOYEE), "job_title") == [
        ("Chief",)
    ]
    assert warehouse.last_load(model.DIM_DEPARTMENT).run == 0


def test_every_named_load_populates_its_target_table(source, warehouse, target):
    for name, load in LOADS.items():
        assert main(["apply", name, "--source", source, *target]) == 0
        assert warehouse.last_load(load.target).partitions, name


def test_sql_on_nocase_view_is_case_insensitive(spark, source_of, warehouse, target):
    codes = ["DE", "de ", " DE", "DÉ"]
    territories = [
        {"territory_id": n, "country_region_code": code} for n, code in enumerate(codes)
    ]
    order_tables = {
        "order_header": [order(n, territory_id=n) for n in range(4)],
        "order_detail": [line(n) for n in range(4)],
    }
    assert (
        main(
            [
                "build",
                "--source",
                source_of(territory=territories, **order_tables),
                *target,
                "--subjects",
                "sales",
            ]
        )
        == 0
    )
    view = f"{warehouse.name}__sales.sales_view"
    assert collect_sorted_rows(
        spark.sql(f"SELECT count(*) FROM {view}_nocase GROUP BY country")
    ) == [(1,), (1,), (2,)]
    assert collect_sorted_rows(
        spark.sql(f"SELECT country FROM {view}_nocase WHERE country = 'De'")
    ) == [("DE",), ("de ",)]
    assert dict(spark.table(view).dtypes)["country"] == "string"
