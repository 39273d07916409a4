"""Aggregations that replace per-key windows to benefit from map-side partial aggregation."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName
from starmart.functions.text import comparison_key_for, is_string_column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of ``columns``. Spark's hashes skip nulls, so each value is hashed with a null indicator."""
    return F.expr(
        f"xxhash64({', '.join(f'`{name}` IS NULL, `{name}`' for name in columns)})"
    )


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], rank_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the greatest ``rank_by`` for each key. Nulls rank lowest."""
    value_cols = [name for name in df.columns if name not in keys]
    top_rows = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*rank_by)).alias("_top")
    )
    return top_rows.select(*keys, "_top.*").select(*df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows using the warehouse's collation, keeping the spelling that sorts first."""
    if not any(is_string_column(df, name) for name in df.columns):
        return df.distinct()
    grouped = df.groupBy([comparison_key_for(df, name) for name in df.columns])
    return grouped.agg(F.min(F.struct(*df.columns)).alias("_row")).select("_row.*")


def histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute exact quantiles per key from a histogram with one ``frequency`` row per (key, value).

    Each quantile is the smallest value with at least that percentage of the non-null values at or
    below it. Each key's task processes its distinct values rather than its raw rows. ``extra_aggs``
    are additional aggregates over the histogram.
    """
    key_window = Window.partitionBy(*keys)
    weight = F.when(F.isnotnull(value_col), F.col("frequency"))
    cumulative = histogram.withColumns(
        {
            "_reached": F.sum(weight).over(key_window.orderBy(value_col)),
            "_all": F.sum(weight).over(key_window),
        }
    )
    quantiles = [
        F.min(
            F.when(
                F.col("_reached") * 100 >= F.col("_all") * percentile, F.col(value_col)
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative.groupBy(*keys).agg(*extra_aggs, *quantiles)
