"""Helpers for building small ERP test datasets and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starmart.session import get_session
from starmart.sources.erp import SCHEMAS
from starmart.warehouse.journal import LoadRecord

_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "boolean": (pa.bool_(), bool),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    "decimal(19,4)": (pa.decimal128(19, 4), Decimal),
    "decimal(25,6)": (pa.decimal128(25, 6), Decimal),
}
_DUCKDB_TO_SPARK_TYPE = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "bigint[]": "array<bigint>",
}

BASELINE_DATE = "2010-01-01"

# Master data referenced by the rows that ``order``, ``line`` and ``make_assignment`` build.
MASTER_DATA = {
    "employee": [
        {
            "employee_id": 1,
            "birth_date": "1980-06-15",
            "modified_date": "2014-06-30 09:00",
        }
    ],
    "department": [
        {"department_id": 1, "name": "Sales"},
        {"department_id": 2, "name": "Stores"},
    ],
    "product": [
        {"product_id": 1, "product_number": "AB-1"},
        {"product_id": 2, "product_number": "AB-2"},
    ],
    "person": [{"person_id": 1}, {"person_id": 2}],
    "customer": [
        {"customer_id": 1, "person_id": 1},
        {"customer_id": 2, "person_id": 2},
    ],
    "territory": [{"territory_id": 1, "name": "North"}],
}


def local_session(base_dir: Path) -> SparkSession:
    """Create a local session that writes only under ``base_dir``, retries tasks once and has a large UTC offset."""
    spark = get_session(
        "starmart-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_data(name: str) -> str:
    """Return the directory of the named sample ERP dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from ERP rows. Omitted columns are null; pass dates, timestamps and decimals as strings."""
    rows = [{"modified_date": BASELINE_DATE, **row} for row in rows]
    columns = {}
    for column_ddl in SCHEMAS[table_name].split(", "):
        column, spark_type = column_ddl.split()
        arrow_type, parse = _TYPES[spark_type]
        values = [
            None if row.get(column) is None else parse(row[column]) for row in rows
        ]
        columns[column] = pa.array(values, arrow_type)
    assert all(
        row.keys() <= columns.keys() for row in rows
    ), f"unknown column in {table_name}"
    return pa.table(columns)


def write_erp(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all ERP tables as Parquet. Name tables without their ``erp_`` prefix; omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    assert {f"erp_{name}" for name in tables} <= SCHEMAS.keys()
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name.removeprefix("erp_"), [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def order(
    sales_order_id: int, order_date: str = "2013-01-01", **values: object
) -> dict:
    """Build an order header row. Defaults to customer 1 in territory 1, with no due or ship date."""
    return {
        "sales_order_id": sales_order_id,
        "customer_id": 1,
        "territory_id": 1,
        "order_date": order_date,
        **values,
    }


def line(sales_order_id: int, line_total: str | None = "1", **values: object) -> dict:
    """Build an order line row. Defaults to one unit of product 1."""
    return {
        "sales_order_id": sales_order_id,
        "product_id": 1,
        "order_qty": 1,
        "line_total": line_total,
        **values,
    }


def make_assignment(
    start_date: str | None, end_date: str | None = None, **values: object
) -> dict:
    """Build a department history row. Defaults to employee 1 in department 1."""
    return {
        "employee_id": 1,
        "department_id": 1,
        "start_date": start_date,
        "end_date": end_date,
        **values,
    }


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the ERP tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting dates, timestamps and decimals to strings."""
    selected_df = df.select(*columns) if columns else df
    rows = [
        tuple(str(v) if isinstance(v, date | Decimal) else v for v in row)
        for row in selected_df.collect()
    ]
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match as multisets, comparing doubles to nine significant digits and other values exactly."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, source: str) -> None:
    """Assert that ``df`` has the schema and rows that ``sql`` returns in DuckDB for the same ERP data."""
    expected = connect_duckdb(source).sql(sql)
    duckdb_types = [str(dtype).lower().replace(" ", "") for dtype in expected.types]
    expected_dtypes = [
        (name, _DUCKDB_TO_SPARK_TYPE.get(dtype, dtype))
        for name, dtype in zip(expected.columns, duckdb_types)
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(df.collect(), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. ``explain`` only prints it, and capturing stdout is not thread-safe."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_writes(
    spark: SparkSession, inspect: Callable[[DataFrame], None]
) -> Iterator[None]:
    """Call ``inspect`` on every DataFrame before it is written as Parquet or checkpointed, in any thread."""
    df_class = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = df_class.checkpoint

    def patched_write(writer: DataFrameWriter, *args: object) -> None:
        inspect(writer._df)
        original_write(writer, *args)

    def patched_checkpoint(df: DataFrame) -> DataFrame:
        inspect(df)
        return original_checkpoint(df)

    with (
        patch.object(DataFrameWriter, "parquet", patched_write),
        patch.object(df_class, "checkpoint", patched_checkpoint),
    ):
        yield


def rewritten(before: LoadRecord, after: LoadRecord) -> set[str]:
    """Return the partitions whose files differ between two journal entries."""
    return {
        partition
        for partition, _ in before.partitions.items() ^ after.partitions.items()
    }


def _values_match(got: object, wanted: object) -> bool:
    both_doubles = isinstance(got, float) and isinstance(wanted, float)
    return (
        math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
        if both_doubles
        else got == wanted
    )


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.6g}") if isinstance(value, float) else value,
        )
        for value in row
    ]
