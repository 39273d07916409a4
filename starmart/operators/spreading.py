"""Repartitioning and skew-aware joins that bound the number of rows per task.

Adaptive query execution (AQE) sizes partitions by compressed bytes, and splits a hot key only once it
reaches hundreds of megabytes. Sorts, aggregations and fan-out joins need many times that in memory.
These operators size partitions by row count instead, and leave inputs that fit one task to Spark.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import broadcast_if_small, is_broadcastable, lookup
from starmart.scratch import write_through

ROWS_PER_TASK = 500_000
SLOT_COL = "_slot"
_TASK_COL = "_task"

# A key is hot if its row count exceeds this fraction of ROWS_PER_TASK.
_HOT_KEY_FRACTION = 1 / 8
_SAMPLE_PER_TASK = 400
# Enough slots to balance the tasks. A full hash would add eight random bytes to each shuffled row.
_SLOTS_PER_TASK = 32


def fits_one_task(count: float) -> bool:
    """Return whether ``count`` rows fit in one task, so that partitioning can be left to Spark."""
    return count <= ROWS_PER_TASK


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], count: float
) -> DataFrame:
    """Hash-partition about ``count`` rows by ``keys``, replacing the shuffle of a high-cardinality aggregation."""
    return (
        rows
        if count <= ROWS_PER_TASK
        else rows.repartition(_num_partitions(rows, count), *keys)
    )


def repartition_by_range(
    rows: DataFrame, keys: Sequence[str], count: float
) -> DataFrame:
    """Range-partition about ``count`` rows that are cheap to rescan. Similar keys stay together and compress well."""
    return (
        rows
        if count <= ROWS_PER_TASK
        else rows.repartitionByRange(_num_partitions(rows, count), *keys)
    )


def repartition_by_size(
    rows: DataFrame, key: str, by: Column, key_sizes: DataFrame, count: int
) -> DataFrame:
    """Pack keys into evenly sized partitions. Unlike ``repartition_by_range``, this evaluates ``rows`` only once.

    ``key_sizes`` has the ``size`` of each of a few thousand keys, summing to ``count``. A key that overflows
    a partition continues in the following ones, with its rows distributed among them by the hash ``by``.
    """
    num_tasks = _num_shuffle_partitions(rows, count)
    groups = key_sizes.groupBy(F.xxhash64(key).alias("_group")).agg(
        F.sum("size").alias("_size")
    )
    groups = groups.withColumn(
        "_start", F.sum("_size").over(Window.orderBy("_group")) - F.col("_size")
    )
    with_offsets = rows.join(
        F.broadcast(groups), F.xxhash64(key) == F.col("_group"), "left"
    )
    task_id = F.floor((F.col("_start") + F.pmod(by, "_size")) * num_tasks / count).cast(
        "int"
    )
    return (
        with_offsets.select(*rows.columns, task_id.alias(_TASK_COL))
        .repartitionById(num_tasks, _TASK_COL)
        .drop(_TASK_COL)
    )


def size_balanced_join(
    rows: DataFrame, other: DataFrame, key: str, by: str, key_sizes: DataFrame
) -> DataFrame:
    """Run a fan-out inner join, with partitions sized by output row count.

    ``key_sizes`` must be materialised and has each key's output ``size``. The ``rows`` of a hot key are salted
    by their column ``by``, and the matching rows of ``other`` are replicated for each salt value.
    """
    count = key_sizes.agg(F.sum("size")).first()[0] or 0
    if count <= ROWS_PER_TASK:
        return rows.join(other, key)
    salt_counts = key_sizes.select(
        key, F.ceil(F.col("size") / (ROWS_PER_TASK * _HOT_KEY_FRACTION)).alias("_parts")
    )
    hot_keys = broadcast_if_small(salt_counts.filter("_parts > 1"))
    num_salts = F.coalesce("_parts", F.lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_part", F.pmod(F.xxhash64(by), num_salts)
    )
    replicated = other.join(hot_keys, key, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    left, right = (
        repartition_by_keys(side.drop("_parts"), [key, "_part"], count)
        for side in (salted, replicated)
    )
    return left.join(right.hint("merge"), [key, "_part"]).drop("_part")


def spread_lookup(
    rows: DataFrame,
    attributes: DataFrame,
    key: str,
    how: str = "inner",
    *,
    counting: DataFrame,
    by: Sequence[str],
    null_safe: bool = False,
    count: int | None = None,
) -> DataFrame:
    """Run a skew-aware inner, left or left semi join on an id. ``attributes`` has one or a few rows per id.

    Args:
        counting: A DataFrame that is cheap to scan and has roughly the key distribution of ``rows``.
            It affects only the partitioning, never the result.
        by: The columns used to salt the rows of a hot key across tasks.
        null_safe: Treat null join keys as equal.
        count: The row count of ``counting``, if known.
    """
    join = lookup if null_safe else type(rows).join
    count = counting.count() if count is None else count
    if count <= ROWS_PER_TASK:
        return join(rows, attributes, key, how)
    if is_broadcastable(attributes):
        return join(rows, F.broadcast(attributes), key, how)
    if how == "left_semi":
        attributes = write_through(
            repartition_by_keys(attributes.select(key), [key], count).distinct()
        )
        how = "inner"
    attributes = attributes if null_safe else attributes.dropna(subset=[key])
    prejoin_keys = _find_hot_keys(counting, key).union(
        attributes.select(key).filter(F.isnull(key))
    )
    return _join_by_slot(rows, attributes, key, how, prejoin_keys, by, count).drop(
        SLOT_COL
    )


def join_and_lookup(
    rows: DataFrame,
    parents: DataFrame,
    parent_key: str,
    attributes: DataFrame,
    key: str,
    *,
    count: int,
    count_parents: Callable[[], int],
) -> DataFrame:
    """Left join ``parents`` and run a left ``lookup`` of ``attributes``, shuffling ``rows`` only once.

    ``rows`` must be cheap to scan and is co-partitioned with ``parents``. If ``attributes`` is too large to
    broadcast, each partition receives those its rows reference, once per id, and both joins are shuffle hash joins.

    Args:
        count: An upper bound on the row count of ``rows``.
        count_parents: Returns the row count of ``parents``. Called only if ``rows`` and ``attributes`` are large.
    """
    lookup_attributes = partial(
        spread_lookup, attributes=attributes, key=key, null_safe=True
    )
    if fits_one_task(count) or is_broadcastable(attributes):
        return lookup_attributes(
            rows.join(parents, parent_key, "left"),
            how="left",
            counting=rows,
            by=[parent_key],
            count=count,
        )

    num_tasks = _num_shuffle_partitions(rows, count + count_parents())
    rows, parents = _assign_join_tasks(rows, parents, parent_key, key, num_tasks)
    tasks_by_key = rows.groupBy(key).agg(F.collect_set(_TASK_COL).alias("_asked_by"))
    task_attrs = lookup_attributes(
        tasks_by_key, counting=attributes, by=[key]
    ).withColumnRenamed(key, "_asked")
    task_attrs = task_attrs.withColumn(
        "_asked_by", F.explode("_asked_by")
    ).repartitionById(num_tasks, "_asked_by")
    # Sides that are co-partitioned by task id need no further shuffle when the join keys include that id.
    rows, parents = (
        side.repartitionById(num_tasks, _TASK_COL) for side in (rows, parents)
    )
    joined = rows.join(parents.hint("shuffle_hash"), [_TASK_COL, parent_key], "left")
    condition = (F.col(_TASK_COL) == F.col("_asked_by")) & F.col(key).eqNullSafe(
        F.col("_asked")
    )
    return joined.join(task_attrs.hint("shuffle_hash"), condition, "left").drop(
        _TASK_COL, "_asked_by", "_asked"
    )


def lookup_for_grouping(
    rows: DataFrame,
    attributes: DataFrame,
    key: str,
    *,
    counting: DataFrame,
    group: Sequence[str],
    fan_out: Callable[[], float] | None = None,
    count: int | None = None,
) -> DataFrame:
    """Run an inner ``spread_lookup`` whose shuffle can be reused to group by ``group``, columns of either side.

    The result may include ``SLOT_COL``, which is constant within a group. Add it to the grouping keys to avoid a
    shuffle. If the same tasks then expand the groups, ``fan_out`` returns the factor (called only for large inputs).
    """
    count = counting.count() if count is None else count
    if count <= ROWS_PER_TASK:
        return rows.join(attributes, key)
    count *= fan_out() if fan_out else 1
    attributes = write_through(attributes.dropna(subset=[key]))
    if is_broadcastable(attributes):
        return repartition_by_keys(
            rows.join(F.broadcast(attributes), key), group, count
        )
    # Partitioning by join key would split any group that spans several keys.
    group_cols = [name for name in group if name in attributes.columns]
    multi_key_groups = (
        attributes.groupBy(*group_cols)
        .agg((F.min(key) < F.max(key)).alias("_shared"))
        .filter("_shared")
    )
    prejoin_keys = _find_hot_keys(counting, key).union(
        lookup(attributes, multi_key_groups, group_cols, "left_semi").select(key)
    )
    return _join_by_slot(rows, attributes, key, "inner", prejoin_keys, group, count)


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    fraction = min(_SAMPLE_PER_TASK / ROWS_PER_TASK, 1.0)
    sample_counts = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    return sample_counts.filter(
        F.col("count") > ROWS_PER_TASK * _HOT_KEY_FRACTION * fraction
    ).select(key)


def _assign_join_tasks(
    rows: DataFrame, parents: DataFrame, key: str, by: str, num_tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Add a task id to both sides of a join. For a hot key, salt the rows by ``by`` and replicate the parent."""
    is_hot = F.col(key).isin(
        [hot_key for (hot_key,) in _find_hot_keys(rows, key).collect()]
    )
    key_task, salted_task = (
        F.pmod(F.hash(name), F.lit(num_tasks)) for name in (key, by)
    )
    row_task = F.when(is_hot | F.isnull(key), salted_task).otherwise(key_task)
    parent_tasks = F.when(is_hot, F.sequence(F.lit(0), F.lit(num_tasks - 1))).otherwise(
        F.array(key_task)
    )
    return rows.withColumn(_TASK_COL, row_task), parents.withColumn(
        _TASK_COL, F.explode(parent_tasks)
    )


def _join_by_slot(
    rows: DataFrame,
    attributes: DataFrame,
    key: str,
    how: str,
    prejoin_keys: DataFrame,
    by: Sequence[str],
    count: int,
) -> DataFrame:
    """Join rows with ``prejoin_keys`` before the shuffle, so they can go to any task. Sort-merge join the rest."""
    attributes = attributes.withColumn("_found", F.lit(True))
    value_cols = [name for name in attributes.columns if name != key]
    prejoin_attrs = write_through(
        lookup(prejoin_keys.distinct(), attributes, key).withColumn(
            "_early", F.lit(True)
        )
    )
    is_prejoined = F.isnotnull("_early")
    salted_slot = F.pmod(
        F.xxhash64(*by), F.lit(_num_partitions(rows, count) * _SLOTS_PER_TASK)
    )
    slotted = lookup(rows, broadcast_if_small(prejoin_attrs), key).withColumn(
        SLOT_COL, F.when(is_prejoined, salted_slot).otherwise(F.col(key))
    )
    shuffle_attrs = attributes.select(
        F.col(key).cast("bigint").alias("_late"),
        *[F.col(name).alias(f"_late_{name}") for name in value_cols],
    )
    joined = repartition_by_keys(slotted, [SLOT_COL], count).join(
        repartition_by_keys(shuffle_attrs, ["_late"], count).hint("merge"),
        (F.col(SLOT_COL) == F.col("_late")) & ~is_prejoined,
        "left",
    )
    enriched = joined.select(
        *rows.columns,
        *[F.coalesce(name, f"_late_{name}").alias(name) for name in value_cols],
        SLOT_COL,
    )
    return (enriched.filter("_found") if how == "inner" else enriched).drop("_found")


def _num_partitions(rows: DataFrame, count: float) -> int:
    return max(
        math.ceil(count / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def _num_shuffle_partitions(rows: DataFrame, count: float) -> int:
    return max(
        _num_partitions(rows, count),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
