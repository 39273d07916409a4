"""Tests that shards are tightly balanced, never split a group and have contiguous row numbers."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.sharding import assign_shards, difference, write_shards
from tests.llm.support import EDGE_CASE_ROWS


def check_and_sum_shards(rows, num_shards):
    """Assert that slots are contiguous and no group is split, then return the sorted shard sizes in bytes."""
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    shard_sizes = [0] * num_shards
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[row.group].add(row.shard)
        shard_sizes[row.shard] += max(row.weight or 0, 0)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_group.values())
    return sorted(shard_sizes)


def run_assign_shards(spark, rows, num_shards, **options):
    df = spark.createDataFrame(rows, "group long, weight long").coalesce(3)
    return assign_shards(df, "group", "weight", num_shards, **options)


def test_differencing_balances_textbook_case_better_than_greedy():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(difference(sizes, [0, 0]), sizes)) == [14, 16]


def test_differencing_accounts_for_existing_shard_sizes():
    assert difference([5, 3, 2], [0, 10, 5]).tolist() in ([0, 0, 2], [0, 2, 0])


@pytest.mark.parametrize("groups_per_task", [50_000, 400])
def test_shards_are_balanced_with_skewed_groups(spark, groups_per_task):
    rng = random.Random(0)
    rows = [(group_id, int(rng.lognormvariate(6, 1))) for group_id in range(3000)] + [
        (-1, 900),
        (-2, 700),
    ] * 300
    shard_sizes = check_and_sum_shards(
        run_assign_shards(spark, rows, 7, groups_per_task=groups_per_task).collect(), 7
    )
    assert sum(shard_sizes) == sum(weight for _, weight in rows)
    assert shard_sizes[-1] - shard_sizes[0] <= 20


def test_hot_group_gets_dedicated_shard(spark):
    rows = [(group_id, 10 + group_id % 7) for group_id in range(2000)] + [
        (-1, 13)
    ] * 1000
    *other_sizes, hot_shard_size = check_and_sum_shards(
        run_assign_shards(spark, rows, 5, groups_per_task=300).collect(), 5
    )
    assert hot_shard_size == 13_000
    assert other_sizes[-1] - other_sizes[0] <= 16


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    write_shards(
        run_assign_shards(spark, [(group_id, 1) for group_id in range(10)], 2),
        str(tmp_path / "shards"),
    )
    for shard in (0, 1):
        assert [
            row.slot
            for row in spark.read.parquet(f"{tmp_path}/shards/shard={shard}").collect()
        ] == [*range(5)]


def test_handles_edge_case_rows(spark, odd_documents):
    weighted_df = odd_documents.withColumns(
        {"group": F.md5("text"), "weight": F.octet_length("text") - 1}
    )
    rows = assign_shards(weighted_df, "group", "weight", 40).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert check_and_sum_shards(rows, 40).count(0) == 34
    assert {(row.key, row.number, row["_block"]) for row in rows} == {("extra",) * 3}
    assert run_assign_shards(spark, [], 3).collect() == []
