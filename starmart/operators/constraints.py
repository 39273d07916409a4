"""Set-based constraint checks.

Checks never drop rows. They record each row's first violation in ``reject_reason``, so checks can
be chained and a single pass can separate accepted rows from rejected ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import comparison_key_for, is_string_column
from starmart.operators.joins import lookup

REJECT_REASON_COLUMN = "reject_reason"
DUPLICATE_REASON_PREFIX = "repeated:"


def first_matching_case(cases: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    case_expr = None
    for name, condition in cases.items():
        case_expr = (
            F.when(condition, name)
            if case_expr is None
            else case_expr.when(condition, name)
        )
    return F.lit(None).cast("string") if case_expr is None else case_expr


def reject_where(df: DataFrame, violations: Mapping[str, Column]) -> DataFrame:
    """Reject rows where a violation condition is true. As in SQL, a null condition passes."""
    reason = first_matching_case(violations)
    return df.withColumn(
        REJECT_REASON_COLUMN,
        (
            F.coalesce(REJECT_REASON_COLUMN, reason)
            if REJECT_REASON_COLUMN in df.columns
            else reason
        ),
    )


def accepted_rows(df: DataFrame) -> DataFrame:
    """Return the rows that passed every check."""
    return df.filter(F.isnull(REJECT_REASON_COLUMN)).drop(REJECT_REASON_COLUMN)


def rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rows that failed a check, with their reject reason."""
    return df.filter(F.isnotnull(REJECT_REASON_COLUMN))


def reject_duplicate_keys(
    df: DataFrame, key: Sequence[str], precedence: str | None = None
) -> DataFrame:
    """Reject all rows that share a key.

    If ``precedence`` names a unique column, the not-yet-rejected row with its lowest value passes for each key.
    """
    keyed, key_cols = _with_comparable_key(df, key)
    if precedence is None:
        key_counts = keyed.groupBy(*key_cols).agg(F.count("*").alias("_claims"))
        is_duplicate = F.isnotnull("_claims")
    else:
        candidates = (
            accepted_rows(keyed) if REJECT_REASON_COLUMN in keyed.columns else keyed
        )
        key_counts = candidates.groupBy(*key_cols).agg(
            F.count("*").alias("_claims"), F.min(precedence).alias("_winner")
        )
        is_duplicate = F.col(precedence) != F.col("_winner")
    duplicate_keys = key_counts.filter("_claims > 1")
    # Duplicates are rare, so check the key columns first to avoid shuffling full rows.
    if duplicate_keys.isEmpty():
        return reject_where(df, {})
    joined = lookup(keyed, duplicate_keys, key_cols)
    return reject_where(
        joined, {DUPLICATE_REASON_PREFIX + ",".join(key): is_duplicate}
    ).drop(*key_cols, "_claims", "_winner")


def reject_existing_keys(
    df: DataFrame, key: Sequence[str], existing: DataFrame
) -> DataFrame:
    """Reject rows whose key is already in ``existing``."""
    keyed, key_cols = _with_comparable_key(df, key)
    existing_keys = _with_comparable_key(existing, key)[0].select(
        *key_cols, F.lit(True).alias("_taken")
    )
    checked = reject_where(
        keyed.join(existing_keys, key_cols, "left"),
        {f"already_stored:{','.join(key)}": F.col("_taken")},
    )
    return checked.drop(*key_cols, "_taken")


def known_flag(column: str) -> str:
    """Return the name of the column that flags whether a foreign key was found in its parent table."""
    return f"known_{column}"


def resolve_reference(
    df: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Look up the foreign key ``column`` in ``parent`` and record the result in its ``known_flag`` column.

    Matched string keys are replaced with the parent's spelling, so later joins can use plain equality.
    """
    parent_keys = parent.selectExpr(f"{parent_key} AS _parent")
    joined = df.join(
        parent_keys,
        comparison_key_for(df, column) == comparison_key_for(parent_keys, "_parent"),
        "left",
    )
    canonical_cols = (
        {column: F.coalesce("_parent", column)} if is_string_column(df, column) else {}
    )
    return joined.withColumns(
        {known_flag(column): F.isnotnull("_parent"), **canonical_cols}
    ).drop("_parent")


def _with_comparable_key(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    key_exprs = {f"_key_{name}": comparison_key_for(df, name) for name in key}
    return df.withColumns(key_exprs), list(key_exprs)
