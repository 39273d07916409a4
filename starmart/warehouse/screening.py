"""Validates incoming rows against a table's schema and constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import comparison_key_for, is_one_of, text_length
from starmart.operators.constraints import (
    REJECT_REASON_COLUMN,
    known_flag,
    reject_duplicate_keys,
    reject_where,
    resolve_reference,
)
from starmart.operators.joins import is_broadcastable, lookup
from starmart.scratch import write_through
from starmart.warehouse.store import Warehouse
from starmart.warehouse.table import Table


def rename_by_position(
    df: DataFrame, table: Table, columns: Sequence[str] | None = None
) -> DataFrame:
    """Map the columns of ``df`` to table columns by position, like ``INSERT INTO table (columns)``.

    ``columns`` defaults to the table's columns in declared order, excluding generated and computed
    ones. Columns omitted from an explicit list are filled with nulls.
    """
    renamed_df = df.toDF(*(columns or [field.name for field in table.supplied_fields]))
    missing_fields = [
        field for field in table.supplied_fields if field.name not in renamed_df.columns
    ]
    return renamed_df.withColumns(
        {field.name: F.lit(None).cast(field.type) for field in missing_fields}
    )


def conform_types(df: DataFrame, table: Table) -> DataFrame:
    """Cast columns to their declared types, rejecting rows where a cast fails."""
    source_types = dict(df.dtypes)
    casts = {
        field.name: F.col(field.name).try_cast(field.type)
        for field in table.supplied_fields
        if source_types.get(field.name, field.type) != field.type
    }
    cast_failures = {
        f"unconvertible:{name}": F.isnotnull(name) & value.isNull()
        for name, value in casts.items()
    }
    return reject_where(df, cast_failures).withColumns(casts) if casts else df


def prevalidate(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Cast types and resolve foreign keys for the table columns already present in ``df``.

    ``validate_rows`` handles any remaining columns. A load can call this earlier on a smaller input, such
    as products before they are joined to line items, and carry the ``known_flag`` columns forward.
    """
    df = conform_types(df, table)
    input_cols = df.columns
    for column, parent in table.references.items():
        if column in input_cols and known_flag(column) not in input_cols:
            df = resolve_reference(df, column, warehouse.read(parent), parent.key[0])
    return df


def prevalidate_by_value(
    warehouse: Warehouse, table: Table, stored_df: DataFrame, fk_cols: Sequence[str]
) -> DataFrame:
    """Resolve foreign keys of a large stored dataset once per distinct value.

    Unmatched text is replaced by its comparison key. Rows are joined only to values that are missing from
    the parent table or spelled differently there. These are usually few enough to broadcast even when the
    parent is too large. Otherwise a shuffle hash join is used, so that no task has to sort a skewed key.
    """
    df = stored_df
    for column in fk_cols:
        is_known = F.col(known_flag(column))
        values_df = stored_df.select(column).distinct()
        values_df = values_df.select(
            F.col(column).alias("_given"),
            comparison_key_for(values_df, column).alias(column),
        )
        mismatched_df = prevalidate(warehouse, table, values_df).filter(
            ~is_known | (F.col(column) != F.col("_given"))
        )
        mismatched_df = write_through(
            mismatched_df.select("_given", column, is_known).toDF(
                column, "_resolved", "_known"
            )
        )
        resolved = {
            column: F.coalesce("_resolved", column),
            known_flag(column): F.coalesce("_known", F.lit(True)),
        }
        df = lookup(
            df,
            mismatched_df.hint(
                "broadcast" if is_broadcastable(mismatched_df) else "shuffle_hash"
            ),
            column,
        )
        df = df.withColumns(resolved).drop("_resolved", "_known")
    return df


def null_violations(table: Table) -> dict[str, Column]:
    """Return conditions, by reject reason, that detect nulls in required and key columns."""
    required_cols = [
        field.name
        for field in table.supplied_fields
        if field.required or field.name in table.key
    ]
    return {f"missing:{name}": F.isnull(name) for name in required_cols}


def text_violations(table: Table) -> dict[str, Column]:
    """Return conditions, by reject reason, that detect text that is too long or not an allowed value."""
    violations = {}
    for field in table.supplied_fields:
        if field.limit is not None:
            violations[f"too_long:{field.name}"] = text_length(field.name) > field.limit
        if field.allowed:
            violations[f"not_allowed:{field.name}"] = ~is_one_of(
                field.name, field.allowed
            )
    return violations


def foreign_key_violations(table: Table) -> dict[str, Column]:
    """Return conditions, by reject reason, that detect unmatched non-null foreign keys in prevalidated rows."""
    return {
        f"unknown:{name}": F.expr(f"{name} IS NOT NULL AND NOT {known_flag(name)}")
        for name in table.references
    }


def validate_rows(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    *,
    find_repeats: bool = True,
    precedence: str | None = None,
) -> DataFrame:
    """Cast types, tag each invalid row with its first violation, and populate computed columns for valid rows.

    Args:
        find_repeats: Check for duplicate keys. Disable this to avoid a shuffle when the rows are
            already grouped by the key.
        precedence: A unique tiebreaker column for duplicate keys; the row with the lowest value is
            kept. Ignored in strict mode, which rejects every row with a duplicate key.
    """
    if missing_cols := [
        field.name for field in table.supplied_fields if field.name not in df.columns
    ]:
        raise ValueError(f"The rows for {table.name} lack {', '.join(missing_cols)}")
    violations = (
        null_violations(table)
        | (text_violations(table) if warehouse.check_text else {})
        | foreign_key_violations(table)
    )
    validated_df = reject_where(prevalidate(warehouse, table, df), violations)
    if find_repeats and table.natural_key:
        validated_df = reject_duplicate_keys(
            validated_df, table.natural_key, None if warehouse.strict else precedence
        )
    computed_cols = {
        field.name: F.when(F.isnull(REJECT_REASON_COLUMN), field.computed()).cast(
            field.type
        )
        for field in table.fields
        if field.computed
    }
    return validated_df.withColumns(computed_cols) if computed_cols else validated_df
