"""Loads validate their rows, commit atomically, and are published to the catalog."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starmart import LoadRefused, Warehouse
from starmart.operators.constraints import REJECT_REASON_COLUMN
from starmart.warehouse.inspection import load_history, reject_counts
from starmart.warehouse.loads import (
    compact,
    insert,
    insert_new,
    merge,
    upsert_combiner,
    replace,
)
from starmart.warehouse.screening import rename_by_position
from starmart.warehouse.table import LOAD_RUN, Field, Table
from starmart.warehouse.views import StarView, publish_view, read_view
from tests.support import collect_sorted_rows

COLOUR = Table(
    "shop",
    "colour",
    (
        Field("code", "string", limit=3),
        Field("tone", "string", allowed=("warm", "cold")),
    ),
    key=("code",),
    partition_by=LOAD_RUN,
)
SALE = Table(
    "shop",
    "sale",
    (
        Field("sale_id", "bigint"),
        Field("code", "string", references=COLOUR),
        Field("units", "int", required=True),
        Field("pairs", "int", computed=lambda: F.col("units") / 2),
    ),
    key=("sale_id",),
    numbered_by=("units",),
    partition_by=LOAD_RUN,
)
STOCK = Table(
    "shop",
    "stock",
    (Field("item", "int"), Field("units", "int"), Field("shelf", "string")),
    ("item",),
    (),
    "shelf",
)
NOTE = Table("shop", "note", (Field("text", "string", limit=3),))
SALE_VIEW = StarView("sale_view", SALE, {"units": "fact.units", "tone": "colour.tone"})


@pytest.fixture
def rows_for(spark):
    def create_df(table, *rows):
        return spark.createDataFrame(
            rows,
            ", ".join(f"{field.name} {field.type}" for field in table.supplied_fields),
        )

    return create_df


def fail_sql_containing(spark, substring):
    """Return a context manager that makes `spark.sql` fail for statements containing the substring."""
    original_sql = spark.sql

    def failing_sql(statement):
        if substring in statement:
            raise ConnectionError("the metastore went away")
        return original_sql(statement)

    return patch.object(spark, "sql", failing_sql)


def read_catalog_rows(warehouse, table):
    return collect_sorted_rows(
        warehouse.spark.table(warehouse.qualified(table.namespace, table.name)),
        *table.columns,
    )


def stored(warehouse, table):
    """Return the table's rows, asserting that the journal and the catalog agree."""
    rows = collect_sorted_rows(warehouse.read(table), *table.columns)
    assert rows == read_catalog_rows(warehouse, table)
    return rows


def test_new_table_is_empty_with_declared_schema(warehouse):
    warehouse.create(STOCK, NOTE)
    assert stored(warehouse, STOCK) == stored(warehouse, NOTE) == []
    assert warehouse.read(STOCK).dtypes == [
        ("item", "int"),
        ("units", "int"),
        ("shelf", "string"),
    ]


def test_invalid_rows_are_rejected_with_reason(warehouse, rows_for):
    insert(warehouse, COLOUR, rows_for(COLOUR, ("red", "warm")))
    input_rows = [
        ("sky  ", "COLD"),
        ("tan", None),
        (None, None),
        ("pink", None),
        ("ash", "dull"),
        ("RED", None),
    ]
    record = insert(
        warehouse, COLOUR, rows_for(COLOUR, *input_rows, ("jet", None), ("JET", None))
    )
    assert (record.run, record.accepted_rows, record.rejected_rows) == (2, 2, 6)
    assert stored(warehouse, COLOUR) == [
        ("red", "warm"),
        ("sky  ", "COLD"),
        ("tan", None),
    ]
    assert dict(
        collect_sorted_rows(warehouse.rejected(COLOUR), "code", REJECT_REASON_COLUMN)
    ) == {
        None: "missing:code",
        "pink": "too_long:code",
        "ash": "not_allowed:tone",
        "RED": "already_stored:code",
        "jet": "repeated:code",
        "JET": "repeated:code",
    }


def test_strict_warehouse_refuses_entire_load(strict_warehouse, rows_for):
    insert(strict_warehouse, COLOUR, rows_for(COLOUR, ("red", None)))
    with pytest.raises(LoadRefused, match="too_long:code") as exc_info:
        insert(
            strict_warehouse, COLOUR, rows_for(COLOUR, ("sky", None), ("pink", None))
        )
    assert exc_info.value.reasons == {"too_long:code": 1}
    assert stored(strict_warehouse, COLOUR) == [("red", None)]
    expected_history = [("colour", 1, True, 1, 0, 1), ("colour", 2, False, 2, 1, 0)]
    assert (
        collect_sorted_rows(load_history(strict_warehouse, [COLOUR, SALE]))
        == expected_history
    )
    assert collect_sorted_rows(reject_counts(strict_warehouse, [COLOUR, SALE])) == [
        ("colour", "too_long:code", 1)
    ]


def test_refused_replace_preserves_existing_rows(strict_warehouse, rows_for):
    replace(strict_warehouse, NOTE, rows_for(NOTE, ("old",)))
    with pytest.raises(LoadRefused):
        replace(strict_warehouse, NOTE, rows_for(NOTE, ("new",), ("too long",)))
    assert stored(strict_warehouse, NOTE) == [("old",)]


def test_failed_job_does_not_publish_partial_output(spark, warehouse, rows_for):
    replace(warehouse, NOTE, rows_for(NOTE, ("old",)))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id = 99, raise_error('broken source'), string(id)) AS text"
    )
    with pytest.raises(Exception, match="broken source"):
        replace(warehouse, NOTE, failing_df)
    assert stored(warehouse, NOTE) == [("old",)]


def test_concurrent_writer_that_commits_second_fails(spark, warehouse, rows_for):
    def combine_with_concurrent_write(existing_df, batch_df):
        replace(
            Warehouse(spark, warehouse.root, f"{warehouse.name}_rival"),
            NOTE,
            rows_for(NOTE, ("won",)),
        )
        return batch_df

    with pytest.raises(FileExistsError):
        merge(warehouse, NOTE, rows_for(NOTE, ("out",)), combine_with_concurrent_write)
    assert collect_sorted_rows(warehouse.read(NOTE)) == [("won",)]


def test_surrogate_keys_are_contiguous_across_loads(warehouse, rows_for):
    insert(
        warehouse, SALE, rows_for(SALE, (None, 8), ("tan", 1), (None, 4), (None, None))
    )
    insert(warehouse, SALE, rows_for(SALE))
    insert(warehouse, SALE, rows_for(SALE, (None, 2), (None, 2)))
    assert stored(warehouse, SALE) == [
        (1, None, 4, 2),
        (2, None, 8, 4),
        (3, None, 2, 1),
        (4, None, 2, 1),
    ]
    assert collect_sorted_rows(warehouse.rejected(SALE), REJECT_REASON_COLUMN) == [
        ("missing:units",),
        ("unknown:code",),
    ]


def test_compaction_preserves_rows_keys_rejects_and_marks(warehouse, rows_for):
    for batch_id in range(2):
        insert(
            warehouse,
            SALE,
            rows_for(SALE, (None, 8 - 2 * batch_id), (None, None)),
            marks={"batch": batch_id},
        )
    record = compact(warehouse, SALE)
    assert (list(record.partitions), record.marks) == (["3"], {"batch": 1})
    insert(warehouse, SALE, rows_for(SALE, (None, 2)))
    assert stored(warehouse, SALE) == [
        (1, None, 8, 4),
        (2, None, 6, 3),
        (3, None, 2, 1),
    ]
    assert warehouse.rejected(SALE).count() == 2


def test_values_are_cast_or_rejected(spark, warehouse):
    input_df = spark.createDataFrame([("6",), ("six",), ("3000000000",)], "text string")
    insert(warehouse, SALE, rename_by_position(input_df, SALE, ["units"]))
    assert stored(warehouse, SALE) == [(1, None, 6, 3)]
    assert (
        collect_sorted_rows(warehouse.rejected(SALE), REJECT_REASON_COLUMN)
        == [("unconvertible:units",)] * 2
    )


def test_insert_new_does_not_update_existing_rows(warehouse, rows_for):
    insert_new(warehouse, COLOUR, rows_for(COLOUR, ("red", "warm")))
    insert_new(warehouse, COLOUR, rows_for(COLOUR, ("RED ", "cold"), ("sky", "cold")))
    assert collect_sorted_rows(warehouse.read(COLOUR)) == [
        ("red", "warm", 1),
        ("sky", "cold", 2),
    ]


def test_null_key_fails_only_initial_strict_load(strict_warehouse, rows_for):
    input_df = rows_for(COLOUR, ("sky", None), (None, None))
    with pytest.raises(LoadRefused, match="missing:code"):
        insert_new(strict_warehouse, COLOUR, input_df)
    insert_new(strict_warehouse, COLOUR, rows_for(COLOUR, ("red", None)))
    insert_new(strict_warehouse, COLOUR, input_df)
    assert stored(strict_warehouse, COLOUR) == [("red", None), ("sky", None)]


def test_merge_rewrites_only_affected_partitions(warehouse, rows_for):
    first_load = replace(
        warehouse,
        STOCK,
        rows_for(STOCK, (1, 1, "top"), (2, 1, "it's a/b"), (3, 1, None), (4, 1, None)),
    )
    second_load = merge(
        warehouse,
        STOCK,
        rows_for(STOCK, (2, 5, "it's a/b"), (3, 5, None)),
        upsert_combiner("item"),
    )
    assert stored(warehouse, STOCK) == [
        (1, 1, "top"),
        (2, 5, "it's a/b"),
        (3, 5, None),
        (4, 1, None),
    ]
    assert first_load.partitions.items() & second_load.partitions.items() == {
        ("top", first_load.partitions["top"])
    }


def test_replace_with_empty_input_clears_partition(warehouse, rows_for):
    replace(warehouse, STOCK, rows_for(STOCK, (1, 1, "top"), (2, 1, "low")))
    replace(warehouse, STOCK, rows_for(STOCK), partitions=["low"])
    assert stored(warehouse, STOCK) == [(1, 1, "top")]
    with pytest.raises(ValueError, match="outside the replaced partitions"):
        replace(warehouse, STOCK, rows_for(STOCK, (3, 1, "top")), partitions=["low"])


def test_reads_have_snapshot_isolation(warehouse, rows_for):
    first_load = replace(warehouse, NOTE, rows_for(NOTE, ("old",)))
    snapshot = warehouse.read(NOTE)
    replace(warehouse, NOTE, rows_for(NOTE, ("new",)))
    assert (collect_sorted_rows(snapshot), stored(warehouse, NOTE)) == (
        [("old",)],
        [("new",)],
    )
    (stale_folder,) = warehouse.stale_folders([NOTE])
    assert [
        folder.startswith(Path(stale_folder).name)
        for folder in first_load.partitions.values()
    ] == [True]


def test_view_keeps_all_facts_and_reflects_later_loads(warehouse, rows_for):
    publish_view(warehouse, SALE_VIEW)
    assert collect_sorted_rows(read_view(warehouse, SALE_VIEW)) == []
    insert(warehouse, COLOUR, rows_for(COLOUR, ("red", "warm")))
    insert(warehouse, SALE, rows_for(SALE, ("RED", 1), (None, 2)))
    assert collect_sorted_rows(read_view(warehouse, SALE_VIEW)) == [
        (1, "warm"),
        (2, None),
    ]


def test_reopened_warehouse_resumes_without_dropping_tables(spark, tmp_path, rows_for):
    root = str(tmp_path / "with space")
    insert(Warehouse(spark, root, "reopened"), SALE, rows_for(SALE, (None, 2)))
    reopened = Warehouse(spark, root, "reopened")
    with fail_sql_containing(spark, "DROP TABLE"):
        insert(reopened, SALE, rows_for(SALE, (None, 4)))
    assert stored(reopened, SALE) == [(1, None, 2, 1), (2, None, 4, 2)]


@pytest.mark.parametrize(
    "step", ["SET LOCATION", "DROP IF EXISTS", "SET TBLPROPERTIES"]
)
def test_stale_catalog_is_resynced_after_crash(spark, warehouse, rows_for, step):
    replace(warehouse, STOCK, rows_for(STOCK, (1, 1, "top"), (2, 1, "low")))
    with fail_sql_containing(spark, step), pytest.raises(ConnectionError):
        replace(warehouse, STOCK, rows_for(STOCK, (1, 2, "top"), (3, 2, "new")))
    reopened = Warehouse(spark, warehouse.root)
    reopened.create(STOCK)
    assert stored(reopened, STOCK) == [(1, 2, "top"), (3, 2, "new")]


def test_reset_clears_only_target_warehouse_without_deleting_files(
    spark, tmp_path, rows_for
):
    target = Warehouse(spark, str(tmp_path / "one"), "mart")
    other = Warehouse(spark, str(tmp_path / "two"), "mart_two")
    for warehouse in (target, other):
        insert(warehouse, SALE, rows_for(SALE, (None, 2)))
        publish_view(warehouse, SALE_VIEW)
    existing_files = set(tmp_path.rglob("*"))
    target.reset()
    assert existing_files <= set(tmp_path.rglob("*"))
    assert (
        collect_sorted_rows(Warehouse(spark, target.root, target.name).read(SALE)) == []
    )
    with pytest.raises(AnalysisException):
        read_view(target, SALE_VIEW)
    assert collect_sorted_rows(read_view(other, SALE_VIEW)) == [(2, None)]
    insert(target, SALE, rows_for(SALE, (None, 4)))
    assert stored(target, SALE) == [(1, None, 4, 2)]


def test_warehouse_with_conflicting_name_cannot_overwrite_or_reset_original(
    spark, tmp_path, rows_for
):
    original, conflicting = (
        Warehouse(spark, str(tmp_path / parent / "Shop-DWH"))
        for parent in ("live", "trial")
    )
    replace(original, NOTE, rows_for(NOTE, ("old",)))
    for operation in (conflicting.reset, lambda: conflicting.create(NOTE)):
        with pytest.raises(ValueError, match="shop_dwh__shop belongs to"):
            operation()
    assert stored(original, NOTE) == [("old",)]


def test_invalid_arguments_fail_fast(spark, warehouse, rows_for):
    with pytest.raises(ValueError, match="no column size"):
        Table("shop", "shoe", NOTE.fields, key=("size",))
    with pytest.raises(ValueError, match="warehouse name"):
        Warehouse(spark, warehouse.root, "two__parts")
    with pytest.raises(ValueError, match="declared to be rewritten"):
        insert(warehouse, NOTE, rows_for(NOTE))
    with pytest.raises(ValueError, match="lack code, tone"):
        insert(warehouse, COLOUR, rows_for(NOTE))


def test_merge_across_many_partitions_preserves_nulls_and_rejects(warehouse, rows_for):
    rows = [
        (item, 1, shelf)
        for item, shelf in enumerate([None, 'it\'s "a/b"', *map(str, range(100))])
    ]
    replace(warehouse, STOCK, rows_for(STOCK, (0, 7, None), (500, 7, None)))
    record = merge(
        warehouse,
        STOCK,
        rows_for(STOCK, *rows, (None, 1, "unused")),
        upsert_combiner("item"),
    )
    assert (stored(warehouse, STOCK), record.rejected_rows) == (
        [*rows, (500, 7, None)],
        1,
    )
