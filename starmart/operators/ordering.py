"""Row numbers, running totals and lag/lead over windows too large for one task.

Rows are range-partitioned into consecutive blocks. Each block is processed independently, and only
one summary row per block is needed to carry results across block boundaries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName
from starmart.operators.joins import lookup
from starmart.scratch import checkpoint

BLOCK_COL = "_block"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def _range_partition_into_blocks(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    # Break ties by input partition to spread a skewed sort key over several blocks.
    ordered = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    return ordered.select(*df.columns, F.spark_partition_id().alias(BLOCK_COL))


def assign_range_blocks(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``BLOCK_COL``, a block id that increases with ``order_by``. Blocks are roughly equal in size.

    Block boundaries come from sampling, so the result is checkpointed to keep them stable across reads.
    """
    return checkpoint(_range_partition_into_blocks(df, order_by))


def with_global_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[ColumnOrName], after: int = 0
) -> DataFrame:
    """Number all rows consecutively from ``after + 1``, exactly as a global ``row_number`` would."""
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    indexed = checkpoint(
        _range_partition_into_blocks(df, order_by).withColumn("_position", row_index)
    )
    block_sizes = dict(indexed.groupBy(BLOCK_COL).count().collect())
    block_starts = accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=after + 1,
    )
    block_start = F.expr(
        f"array({', '.join(f'{start}L' for start in block_starts)})[{BLOCK_COL}]"
    )
    return indexed.withColumn(output_col, block_start + F.col("_position")).drop(
        BLOCK_COL, "_position"
    )


def with_running_totals(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add a per-key running sum for each of ``totals``, including the current row. Values must not be null."""
    block_window = (
        Window.partitionBy(*keys, BLOCK_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_carried_{name}" for name in totals}
    block_offsets = (
        blocks.groupBy(*keys, BLOCK_COL)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(
            *keys,
            BLOCK_COL,
            *[
                F.sum(name).over(preceding_window).alias(offset_cols[name])
                for name in totals
            ],
        )
        .dropna(subset=list(offset_cols.values()))
    )
    running_totals = {
        name: F.sum(value).over(block_window) + F.coalesce(offset_cols[name], F.lit(0))
        for name, value in totals.items()
    }
    return (
        lookup(blocks, block_offsets, [*keys, BLOCK_COL])
        .withColumns(running_totals)
        .drop(*offset_cols.values())
    )


def with_lag(
    blocks: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: str,
) -> DataFrame:
    """Add the ``value`` of the key's previous row, like ``lag``. ``order_by`` must be unique per key."""
    return _with_offset_value(blocks, output_col, value, keys, order_by, step=-1)


def with_lead(
    blocks: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: str,
) -> DataFrame:
    """Add the ``value`` of the key's next row, like ``lead``. ``order_by`` must be unique per key."""
    return _with_offset_value(blocks, output_col, value, keys, order_by, step=1)


def _with_offset_value(
    blocks: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: str,
    step: int,
) -> DataFrame:
    boundary_value = (F.min_by if step > 0 else F.max_by)(value, order_by)
    adjacent_block_value = F.lead("_border", step).over(
        Window.partitionBy(*keys).orderBy(BLOCK_COL)
    )
    boundaries = (
        blocks.groupBy(*keys, BLOCK_COL)
        .agg(boundary_value.alias("_border"))
        .withColumn("_border", adjacent_block_value)
        .dropna(subset=["_border"])
    )
    in_block_row = F.lead(F.struct(value.alias("value")), step).over(
        Window.partitionBy(*keys, BLOCK_COL).orderBy(order_by)
    )
    offset_value = F.when(in_block_row.isNull(), F.col("_border")).otherwise(
        in_block_row["value"]
    )
    return (
        lookup(blocks, boundaries, [*keys, BLOCK_COL])
        .withColumn(output_col, offset_value)
        .drop("_border")
    )
