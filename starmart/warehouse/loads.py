"""Table write operations: insert, insert if absent, replace and merge.

Each operation validates its rows against the table definition, quarantines invalid rows with a
reject reason, and commits atomically. Watermarks (``marks``) are stored in the same commit, so a
job's recorded progress always stays consistent with the data.
"""

import dataclasses
import json
import logging
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.constraints import (
    REJECT_REASON_COLUMN,
    DUPLICATE_REASON_PREFIX,
    accepted_rows,
    reject_existing_keys,
    reject_where,
    rejected_rows,
)
from starmart.operators.grouping import row_hash
from starmart.operators.joins import (
    broadcast_if_small,
    lookup,
    filter_not_in,
    anti_join,
    filter_to_id_range,
)
from starmart.operators.ordering import with_global_row_number
from starmart.operators.spreading import repartition_by_size
from starmart.scratch import checkpoint, write_through
from starmart.warehouse.journal import LoadRecord
from starmart.warehouse.screening import validate_rows
from starmart.warehouse.store import PendingLoad, Warehouse
from starmart.warehouse.table import LOAD_RUN, NULL_PARTITION, SOURCE_HASH, Table

log = logging.getLogger(__name__)

Watermarks = Mapping[str, Any] | None
CombineFn = Callable[..., DataFrame]
# Returns an upper bound on the row count of each partition.
PartitionSizesFn = Callable[[], Counter[str]] | None

# A task writes one file per partition it has rows for. Above this limit, a shuffle is cheaper than the extra files.
_FILES_PER_TASK = 6
# AQE sizes tasks by bytes alone, so only rely on it for as many partitions as a single task should write.
_MAX_SEQUENTIAL_FILES = 100


class LoadRefused(Exception):
    """Raised when a load in strict mode contains invalid rows. The table is left unchanged.

    Attributes:
        record: The refused load's journal entry.
        reasons: The row count per reject reason. Use ``Warehouse.rejected`` to read the rows themselves.
    """

    def __init__(self, record: LoadRecord, reasons: Mapping[str, int]):
        summary = ", ".join(
            f"{reason} ({count} rows)" for reason, count in sorted(reasons.items())
        )
        super().__init__(
            f"Load {record.run} of {record.table_name} was refused: {summary}"
        )
        self.record = record
        self.reasons = dict(reasons)


def insert(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    *,
    unique: bool = False,
    marks: Watermarks = None,
) -> LoadRecord:
    """Append rows, rejecting those whose key already exists in the table.

    Set ``unique`` to skip the duplicate check when the keys in ``rows`` are known to be unique, e.g. after grouping.
    """
    last_load = _start(warehouse, table, appending=True)
    validated_df = validate_rows(warehouse, table, rows, find_repeats=not unique)
    if table.natural_key and last_load.partitions:
        validated_df = reject_existing_keys(
            validated_df, table.key, warehouse.read(table)
        )
    return _write_and_commit(
        warehouse,
        table,
        _with_generated_keys(validated_df, table, last_load),
        last_load,
        marks,
    )


def insert_or_quarantine(
    warehouse: Warehouse, table: Table, rows: DataFrame, *, marks: Watermarks = None
) -> LoadRecord:
    """Append to a keyless table. The new rejects replace the previous ones, so ``rows`` must include those."""
    last_load = dataclasses.replace(
        _start(warehouse, table, appending=True), rejects={}
    )
    if table.key or warehouse.strict:
        raise ValueError(
            "Rows can be held only for a table without a key, in a warehouse that isn't strict"
        )
    return _write_and_commit(
        warehouse, table, validate_rows(warehouse, table, rows), last_load, marks
    )


def insert_new(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    *,
    unique: bool = False,
    precedence: str | None = None,
    among: DataFrame | None = None,
    surely_new: DataFrame | None = None,
    marks: Watermarks = None,
) -> LoadRecord:
    """Append the rows whose key isn't in the table yet. Existing rows are never updated.

    An invalid row is quarantined once, whether or not its key exists. Strict mode instead skips it if
    its key exists, and applies SQL ``NOT IN`` semantics to a single-column key, so null keys are
    skipped once the table has rows.

    Args:
        among: The subset of existing rows that ``rows`` can match, if the caller can rule out the rest.
        surely_new: Additional rows whose keys the caller guarantees are in neither the table nor ``rows``.
    """
    if not table.natural_key:
        raise ValueError(
            f"{table.name} has no key by which to tell new rows from stored ones"
        )
    last_load = _start(warehouse, table, appending=True)

    def hash_and_validate(df: DataFrame) -> DataFrame:
        return validate_rows(
            warehouse,
            table,
            _with_source_hash(df),
            find_repeats=not unique,
            precedence=precedence,
        )

    validated_df = hash_and_validate(rows)
    if last_load.partitions:
        existing_df = warehouse.read(table) if among is None else among
        if warehouse.strict and len(table.key) == 1:
            validated_df = filter_not_in(validated_df, existing_df, table.key[0])
        else:
            is_valid_or_dup = F.isnull(REJECT_REASON_COLUMN) | F.col(
                REJECT_REASON_COLUMN
            ).startswith(DUPLICATE_REASON_PREFIX)
            validated_df = anti_join(
                validated_df,
                existing_df,
                table.key,
                only=None if warehouse.strict else is_valid_or_dup,
            )
    validated_df = _drop_known_rejects(warehouse, table, validated_df)
    if surely_new is not None:
        validated_df = validated_df.unionByName(hash_and_validate(surely_new))
    return _write_and_commit(warehouse, table, validated_df, last_load, marks)


def replace(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    *,
    partitions: Collection[str] | None = None,
    unique: bool = False,
    precedence: str | None = None,
    marks: Watermarks = None,
) -> LoadRecord:
    """Overwrite the whole table or the given partitions with ``rows``, replacing their rejects too."""
    last_load = _start(warehouse, table, appending=False)
    replaced = (
        {*last_load.partitions, *last_load.rejects}
        if partitions is None
        else partitions
    )
    validated_df = validate_rows(
        warehouse, table, rows, find_repeats=not unique, precedence=precedence
    )
    base_load = dataclasses.replace(
        last_load, rejects=_exclude_partitions(last_load.rejects, replaced)
    )
    return _write_and_commit(
        warehouse,
        table,
        _with_generated_keys(validated_df, table, last_load),
        base_load,
        marks,
        replaced,
    )


def merge(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    combine: CombineFn,
    *,
    checkpointed: bool = False,
    name_partitions: bool = False,
    marks: Watermarks = None,
) -> LoadRecord:
    """Overwrite the partitions affected by ``rows`` with ``combine(existing rows, accepted rows)``.

    ``rows`` may contain duplicate keys; ``combine`` must return one row per key. Other partitions aren't read,
    but an append table is fully rewritten as a single load. A resubmitted invalid row is quarantined only once.

    Args:
        checkpointed: Skip checkpointing because ``rows`` is read directly from a checkpoint.
        name_partitions: Also pass ``partitions`` to ``combine``, with one row per affected existing partition.
    """
    last_load = _start(warehouse, table, appending=table.is_appended)
    validated_df = validate_rows(
        warehouse, table, _with_source_hash(rows), find_repeats=False
    )
    validated_df = _drop_known_rejects(warehouse, table, validated_df)
    # Checkpoint the batch, as it is read several times. Key generation, which existing rows don't need, does this too.
    if table.generated_key:
        validated_df = _with_generated_keys(validated_df, table, last_load)
    elif not checkpointed:
        validated_df = checkpoint(validated_df)
    batch_df = accepted_rows(validated_df).select(*table.columns)
    rejected_df = rejected_rows(validated_df)
    is_partitioned = table.partition_by in table.columns
    batch_counts = (
        count_rows_by_partition(batch_df, F.col(table.partition_by))
        if is_partitioned
        else Counter()
    )
    if not batch_counts and validated_df.isEmpty():
        return record_noop_run(warehouse, table, marks)
    affected_partitions = batch_counts if is_partitioned else last_load.partitions
    if name_partitions:
        overlap_counts = {
            value: size
            for value, size in batch_counts.items()
            if value in last_load.partitions
        }
        combine = partial(
            combine, partitions=_build_partition_sizes(warehouse, table, overlap_counts)
        )
    existing_df = warehouse.read(table, affected_partitions).select(*table.columns)
    merged_df = (
        combine(existing_df, batch_df)
        .select(*table.columns)
        .unionByName(rejected_df, allowMissingColumns=True)
    )

    def estimate_sizes() -> Counter[str]:
        return batch_counts + count_rows_by_partition(
            existing_df.union(rejected_df.select(*table.columns)),
            F.col(table.partition_by),
        )

    return _write_and_commit(
        warehouse,
        table,
        merged_df,
        last_load,
        marks,
        affected_partitions,
        estimate_sizes,
    )


def upsert_combiner(*key: str) -> CombineFn:
    """Return a ``merge`` combiner that upserts: batch rows replace all existing rows with the same key."""

    def combine(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return anti_join(
            existing_df, batch_df.select(*key).distinct(), key, null_safe=key
        ).unionByName(batch_df)

    return combine


def aggregate_combiner(
    key: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    range_col: str | None = None,
) -> CombineFn:
    """Return a ``merge`` combiner that aggregates the batch with only the existing rows matching its keys.

    ``range_col`` is a non-null key column that tends to increase from batch to batch. Batch keys outside
    its existing range are pruned before the join. If it is the partition column, call ``merge`` with
    ``name_partitions=True`` to avoid scanning the existing rows for that range.
    """

    def combine(
        existing_df: DataFrame, batch_df: DataFrame, partitions: DataFrame | None = None
    ) -> DataFrame:
        keys_df = batch_df.select(*key)
        if range_col:
            keys_df = write_through(
                filter_to_id_range(
                    keys_df,
                    existing_df if partitions is None else partitions,
                    range_col,
                )
            )
        keys_df = broadcast_if_small(keys_df)
        aggregated_df = aggregate(
            lookup(existing_df, keys_df, key, "left_semi").unionByName(batch_df)
        )
        return lookup(existing_df, keys_df, key, "left_anti").unionByName(
            aggregated_df.select(*existing_df.columns)
        )

    return combine


def compact(warehouse: Warehouse, table: Table) -> LoadRecord:
    """Compact an append table's many small loads, such as streaming micro-batches, into one.

    Rows and keys are unchanged, but ``load_run`` is set to the compaction's run number.
    """
    last_load = _start(warehouse, table, appending=True)
    accepted_df = reject_where(warehouse.read(table), {})
    return _write_and_commit(
        warehouse,
        table,
        accepted_df,
        last_load,
        marks=None,
        replaced=last_load.partitions,
    )


def record_noop_run(
    warehouse: Warehouse, table: Table, marks: Watermarks = None
) -> LoadRecord:
    """Record a run that had nothing to load, without triggering a Spark job."""
    last_load = warehouse.last_load(table)
    record = _build_commit_record(
        PendingLoad(last_load, 0, 0, last_load.last_key, {}, {}), (), marks
    )
    warehouse.commit(table, record)
    return record


def count_rows_by_partition(rows: DataFrame, partition_col: Column) -> Counter[str]:
    """Count the rows in each partition, keyed by the partition name used in the journal."""
    counts_df = rows.groupBy(partition_col.alias("value")).count()
    return Counter(
        dict(
            sorted(
                counts_df.selectExpr(
                    f"coalesce(string(value), '{NULL_PARTITION}')", "count"
                ).collect()
            )
        )
    )


def _build_partition_sizes(
    warehouse: Warehouse, table: Table, sizes: Mapping[str, int]
) -> DataFrame:
    """Build a DataFrame with one row per entry in ``sizes``, holding the partition value and its ``size``."""
    entries = F.explode(
        F.from_json(F.lit(json.dumps(sizes)), "map<string, bigint>")
    ).alias("name", "size")
    partition_type = next(
        field.type for field in table.fields if field.name == table.partition_by
    )
    value = F.nullif("name", F.lit(NULL_PARTITION)).cast(partition_type)
    return (
        warehouse.spark.range(0, 1, 1, 1)
        .select(entries)
        .select(value.alias(table.partition_by), "size")
    )


def _start(warehouse: Warehouse, table: Table, appending: bool) -> LoadRecord:
    if table.is_appended != appending:
        raise ValueError(
            f"{table.name} is declared to be {'appended to' if table.is_appended else 'rewritten'}"
        )
    warehouse.create(table)
    return warehouse.last_load(table)


def _with_source_hash(rows: DataFrame) -> DataFrame:
    """Add a hash of all source columns, so a changed row counts as new even if its stored columns are unchanged."""
    return rows.withColumn(SOURCE_HASH, row_hash(sorted(rows.columns)))


def _drop_known_rejects(
    warehouse: Warehouse, table: Table, validated_df: DataFrame
) -> DataFrame:
    """Drop rows that an earlier load already quarantined for the same reason."""
    if warehouse.strict or not warehouse.last_load(table).rejects:
        return validated_df
    return anti_join(
        validated_df,
        warehouse.rejected_offers(table),
        [SOURCE_HASH, REJECT_REASON_COLUMN],
    )


def _write_and_commit(
    warehouse: Warehouse,
    table: Table,
    validated_df: DataFrame,
    last_load: LoadRecord,
    marks: Watermarks,
    replaced: Collection[str] = (),
    estimate_sizes: PartitionSizesFn = None,
) -> LoadRecord:
    if len(replaced) > _FILES_PER_TASK and not table.is_appended:
        validated_df = _repartition_for_write(
            warehouse, table, validated_df, len(replaced), estimate_sizes
        )
    pending = warehouse.write(table, validated_df, last_load)
    is_refused = warehouse.strict and pending.rejected_rows > 0
    record = (
        _build_audit_record(pending)
        if is_refused
        else _build_commit_record(pending, replaced, marks)
    )
    warehouse.commit(table, record)
    if is_refused:
        reasons_df = (
            warehouse.rejected(table)
            .filter(F.col(LOAD_RUN) == record.run)
            .groupBy(REJECT_REASON_COLUMN)
            .count()
        )
        raise LoadRefused(record, dict(reasons_df.collect()))
    log.info(
        "%s, load %d: %d written, %d rejected",
        table.name,
        record.run,
        pending.accepted_rows,
        pending.rejected_rows,
    )
    return record


def _repartition_for_write(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    partitions: int,
    estimate_sizes: PartitionSizesFn,
) -> DataFrame:
    """Repartition to avoid small files. Unlike a plain repartition, each strategy splits oversized partitions."""
    if partitions <= _MAX_SEQUENTIAL_FILES:
        return rows.hint("rebalance", table.partition_by)
    if estimate_sizes and not table.sorted_by:
        counts = estimate_sizes()
        sizes_df = _build_partition_sizes(warehouse, table, counts)
        return repartition_by_size(
            rows, table.partition_by, row_hash(table.columns), sizes_df, counts.total()
        )
    # Spark evaluates the input an extra time to sample the range boundaries.
    num_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(
        num_tasks, table.partition_by, *table.sorted_by, row_hash(table.columns)
    )


def _with_generated_keys(
    validated_df: DataFrame, table: Table, last_load: LoadRecord
) -> DataFrame:
    """Assign surrogate keys to accepted rows that lack one. These rows sort first, so the keys have no gaps."""
    if not (key := table.generated_key):
        return validated_df
    input_key = (
        F.col(key) if key in validated_df.columns else F.lit(None).cast("bigint")
    )
    needs_key = F.isnull(REJECT_REASON_COLUMN) & input_key.isNull()
    audit_cols = [
        name
        for name in (REJECT_REASON_COLUMN, SOURCE_HASH)
        if name in validated_df.columns
    ]
    projected_df = validated_df.withColumns(
        {key: input_key, "_skipped": ~needs_key}
    ).select(*table.columns, *audit_cols, "_skipped")
    numbered_df = with_global_row_number(
        projected_df, "_number", ["_skipped", *table.numbered_by], last_load.last_key
    )
    return numbered_df.withColumn(
        key, F.when(F.col("_skipped"), F.col(key)).otherwise(F.col("_number"))
    )


def _build_audit_record(pending: PendingLoad) -> LoadRecord:
    """Build a journal entry that records a pending load's counts and rejects without changing the table's data."""
    last_load = pending.based_on
    rejects = {
        value: [*last_load.rejects.get(value, []), path]
        for value, path in pending.rejects.items()
    }
    return dataclasses.replace(
        last_load,
        run=last_load.run + 1,
        committed=False,
        accepted_rows=pending.accepted_rows,
        rejected_rows=pending.rejected_rows,
        rejects=last_load.rejects | rejects,
    )


def _build_commit_record(
    pending: PendingLoad, replaced: Collection[str], marks: Watermarks
) -> LoadRecord:
    """Build the journal entry that commits a pending load's rows to the table."""
    last_load = pending.based_on
    retained_partitions = _exclude_partitions(last_load.partitions, replaced)
    if conflicts := retained_partitions.keys() & pending.partitions.keys():
        raise ValueError(
            f"The rows for {last_load.table_name} reach outside the replaced partitions: {sorted(conflicts)}"
        )
    return dataclasses.replace(
        _build_audit_record(pending),
        committed=True,
        last_key=pending.last_key,
        partitions=retained_partitions | pending.partitions,
        marks={**last_load.marks, **(marks or {})},
    )


def _exclude_partitions(
    locations: Mapping[str, Any], partitions: Collection[str]
) -> dict[str, Any]:
    return {
        value: location
        for value, location in locations.items()
        if value not in partitions
    }
