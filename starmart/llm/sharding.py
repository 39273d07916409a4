"""Assigns indivisible groups of rows to shards of nearly equal byte size using Karmarkar-Karp differencing.

A partial assignment distributes some of the groups across the shards. Each group starts as its own
partial assignment. The two with the largest spread (max load minus min load) are repeatedly merged,
pairing the largest subset with the smallest, until one assignment remains.

Differencing assigns large groups first and corrects the imbalance with small ones. The distributed
version preserves that order in three stages: unusually large groups; then all but one block of regular
groups in parallel, each offsetting its share of the remaining imbalance; then the last block, against
the actual shard totals. Only one total per shard is ever collected to the driver.
"""

import heapq
import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import find_roots
from starmart.llm.tasks import prepare_workers
from starmart.operators.joins import lookup
from starmart.operators.ordering import with_global_row_number
from starmart.scratch import write_through

# A block balances well if none of its groups exceeds this fraction of the block's bytes per shard.
_MAX_ORDINARY_FRACTION = 1 / 4

# The non-empty subsets of a partial assignment, smallest first, as (bytes, representative item).
_PartialAssignment = list[tuple[int, int]]


def assign_shards(
    df: DataFrame,
    group: str,
    size: str,
    shards: int,
    order_by: Sequence[str] = (),
    groups_per_task: int = 50_000,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its consecutive 0-based index in the shard. Groups are never split.

    ``group`` names a short key column, such as a digest of the text, and ``size`` names the column holding
    the row's size in bytes. Slots are ordered by the ``order_by`` columns and then by the key.

    Rows with a null key form one group. A null or negative size counts as 0. Duplicate rows each get their
    own slot. Ties in group size are broken by key. A group larger than the mean shard size gets a dedicated
    shard. With fewer groups than shards, some shards stay empty. Empty input produces empty output.
    """
    if not 1 <= shards <= groups_per_task * _MAX_ORDINARY_FRACTION / 2:
        raise ValueError(
            f"shards must be positive, and groups_per_task at least {2 / _MAX_ORDINARY_FRACTION:g} times as many"
        )
    prepare_workers(df.sparkSession)
    data_cols = [df[f"`{name}`"] for name in df.drop("shard", "slot").columns]
    size_col = F.greatest(F.col(size).cast("long"), F.lit(0)).alias("bytes")
    keyed_df = df.select(
        F.col(group).alias("key"), size_col, F.struct(*data_cols).alias("row")
    )
    groups_df = write_through(
        keyed_df.groupBy("key").agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("members")
        )
    )
    assigned_df = _assign_groups(groups_df, shards, groups_per_task)

    sharded_df = lookup(keyed_df, assigned_df.select("key", "shard"), "key", "inner")
    numbered_df = with_global_row_number(
        sharded_df,
        "number",
        ["shard", *(F.col("row")[name] for name in order_by), "key"],
    )
    shard_starts = accumulate(_sum_by_shard(assigned_df, "members", shards), initial=1)
    slot = F.expr(
        f"number - array({', '.join(f'{start}L' for start in shard_starts)})[shard]"
    )
    return numbered_df.select("row.*", "shard", slot.alias("slot"))


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order yields its rows in slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def difference(sizes: Sequence[int], loads: Sequence[int]) -> np.ndarray:
    """Return a shard index for each item, balancing the shard totals on top of the existing ``loads``."""
    num_items, num_shards = len(sizes), len(loads)
    # Each subset's root is its highest index. Loads are indexed after the items, so they become the final roots.
    parents = np.arange(num_items + num_shards)

    def to_heap_entry(partial: _PartialAssignment) -> tuple[int, _PartialAssignment]:
        min_load = partial[0][0] if len(partial) == num_shards else 0
        return min_load - partial[-1][0], partial

    heap = [to_heap_entry([(size, item)]) for item, size in enumerate(sizes)]
    heap.append(
        to_heap_entry(
            sorted((load, num_items + shard) for shard, load in enumerate(loads))
        )
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        left = heapq.heappop(heap)[1]
        right = heapq.heappop(heap)[1]
        # The largest subsets on each side pair with empty ones on the other, so only the smallest need merging.
        overlap = max(len(left) + len(right) - num_shards, 0)
        merged = left[overlap:] + right[overlap:]
        for (size, item), (other_size, other_item) in zip(
            left[:overlap], reversed(right[:overlap])
        ):
            parents[min(item, other_item)] = max(item, other_item)
            merged.append((size + other_size, max(item, other_item)))
        heapq.heappush(heap, to_heap_entry(sorted(merged)))
    return (find_roots(parents)[:num_items] - num_items).astype(np.int32)


def _assign_groups(
    groups_df: DataFrame, num_shards: int, groups_per_task: int
) -> DataFrame:
    num_groups, total_bytes = groups_df.agg(F.count("*"), F.sum("bytes")).first()
    num_blocks = math.ceil(num_groups / groups_per_task)
    if num_blocks <= 1:
        return _balance_blocks(
            groups_df.withColumn("block", F.lit(0)), [0] * num_shards
        )

    # At most half of the groups can be this far above the mean, so the recursion terminates.
    is_large = (
        F.col("bytes")
        > total_bytes
        / num_groups
        * groups_per_task
        / num_shards
        * _MAX_ORDINARY_FRACTION
    )
    large_df = _assign_groups(groups_df.filter(is_large), num_shards, groups_per_task)
    loads = _sum_by_shard(large_df, "bytes", num_shards)
    regular_df = groups_df.filter(~is_large).withColumn(
        "block", F.pmod(F.xxhash64("key"), F.lit(num_blocks))
    )
    assigned_df = large_df.union(
        _balance_blocks(
            regular_df.filter("block > 0"),
            loads,
            bytes_to_come=total_bytes - sum(loads),
        )
    )
    return assigned_df.union(
        _balance_blocks(
            regular_df.filter("block = 0"),
            _sum_by_shard(assigned_df, "bytes", num_shards),
        )
    )


def _balance_blocks(
    groups_df: DataFrame, loads: list[int], bytes_to_come: int = 0
) -> DataFrame:
    """Balance each block against ``loads``, scaled by the block's share of ``bytes_to_come`` if that is nonzero."""

    def assign_block(block: pa.Table) -> pa.Table:
        # Rotate the starting shard per block so that residual imbalance doesn't accumulate on one shard.
        offset = block["block"][0].as_py() % len(loads)
        block = block.drop_columns("block").sort_by("key")
        sizes = block["bytes"].to_numpy().tolist()
        fraction = sum(sizes) / bytes_to_come if bytes_to_come else 1
        rotated_shards = difference(
            sizes, [round(load * fraction) for load in loads[offset:] + loads[:offset]]
        )
        return block.append_column(
            "shard", pa.array((rotated_shards + offset) % len(loads))
        )

    schema = groups_df.drop("block").withColumn("shard", F.lit(0)).schema
    return write_through(groups_df.groupBy("block").applyInArrow(assign_block, schema))


def _sum_by_shard(assigned_df: DataFrame, column: str, num_shards: int) -> list[int]:
    totals = dict(assigned_df.groupBy("shard").sum(column).collect())
    return [totals.get(shard, 0) for shard in range(num_shards)]
