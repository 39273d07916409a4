"""Lookup joins, and anti-joins for finding rows that are not yet in a table."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import comparison_key_for

BROADCAST_ROWS = 500_000

_ID_RANGE_BITS = 16
_ID_RANGES = 4096


def lookup(
    rows: DataFrame, attributes: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``attributes``, which has one or a few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed key across tasks only if the join's shuffles aren't shared.
    A regular join shares them with any adjacent aggregation or join on the same key, which leaves the
    skewed key in one task. Null-safe keys are hashed differently, so this join shares shuffles only
    with another lookup on the same key. A side that Spark measures as small is still broadcast.
    """
    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(attributes.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a materialised, narrow DataFrame has few enough rows to broadcast."""
    return rows.count() <= BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, counting: DataFrame | None = None) -> DataFrame:
    """Mark a materialised, narrow DataFrame for broadcast if its row count is small; otherwise joins with it shuffle.

    Rows with collected arrays have no fixed width, so pass the array elements as ``counting``.
    """
    return (
        F.broadcast(rows)
        if is_broadcastable(rows if counting is None else counting)
        else rows
    )


def id_range(key: str) -> Column:
    """Return a partition number per range of consecutive ids. It wraps around to cap the partitions for sparse ids."""
    return F.pmod(F.shiftright(key, _ID_RANGE_BITS), F.lit(_ID_RANGES))


def filter_to_id_range(existing: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter ``existing`` to the min/max range of ``key`` in ``rows`` before joining the two.

    When ids increase over time, the filter lets a small batch skip most files of a large table.
    """
    min_id, max_id = rows.agg(F.min(key), F.max(key)).first()
    return existing.filter(F.col(key).between(F.lit(min_id), F.lit(max_id)))


def anti_join(
    rows: DataFrame,
    existing: DataFrame,
    on: Sequence[str],
    null_safe: Collection[str] = (),
    only: Column | None = None,
) -> DataFrame:
    """Return the rows with no match in ``existing`` on the ``on`` columns, like SQL's ``NOT EXISTS``.

    Strings are compared using the warehouse's collation. Nulls match each other only in the ``null_safe``
    columns. If ``only`` is given, rows for which it is false or null are always kept.
    """
    existing_keys = existing.select(
        [comparison_key_for(existing, name).alias(f"_stored_{name}") for name in on]
    )
    join_conditions = [] if only is None else [only]
    for name in on:
        incoming_key = comparison_key_for(rows, name)
        existing_key = F.col(f"_stored_{name}")
        join_conditions.append(
            incoming_key.eqNullSafe(existing_key)
            if name in null_safe
            else incoming_key == existing_key
        )
    return rows.join(existing_keys, join_conditions, "left_anti")


def filter_not_in(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Filter rows like SQL's ``key NOT IN (existing keys)``, assuming existing keys are never null.

    Rows with a null key are kept only if ``existing`` is empty. Spark's own ``NOT IN`` always
    broadcasts the subquery side, whereas this version can use a shuffle join.
    """
    return anti_join(
        rows if existing.isEmpty() else rows.dropna(subset=[key]), existing, [key]
    )
