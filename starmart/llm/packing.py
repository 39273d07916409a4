"""Packs tokenised documents into training sequences with little padding and no unnecessary splits.

Each partition bin-packs its own chunks using best-fit decreasing. Nearly full bins are final.
Underfilled bins are merged hierarchically in further best-fit rounds that use only each bin's id
and length, so tokens are shuffled only for the few underfilled bins.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName
from starmart.llm.arrays import sizes_to_offsets, explode_indices
from starmart.llm.tasks import prepare_workers, to_valid_utf8, slice_by_bytes
from starmart.llm.tokens import Encoder, encoder_for
from starmart.scratch import write_through

FAN_IN = 4

_PIECE_BYTES_PER_FIT = 24 * 2**20
_ROWS_PER_BATCH = 1024


def pack_documents(
    documents_df: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 4096,
    fill_threshold: float = 0.995,
    bins_per_task: int = 200_000,
    payload: Sequence[ColumnOrName] = ("ids",),
) -> DataFrame:
    """Return one row per packed chunk: ``doc_id, piece, start, length``, the payload, ``sequence_id`` and ``offset``.

    Each document is encoded as its token ids followed by ``eos_id``. Only documents longer than
    ``capacity`` are split, into full chunks and a remainder. ``start`` is the chunk's token offset in
    the document and ``offset`` is its token offset in the sequence. ``ids`` holds the chunk as
    little-endian unsigned 32-bit integers. Pass expressions over ``ids`` as ``payload`` to avoid
    materialising the ids themselves.

    Null or empty text yields one chunk containing ``eos_id``. Every row is packed, including duplicates
    and rows with a null id. Chunks of equal length are placed in input order. Empty input yields no rows.
    """
    if capacity < 1 or bins_per_task < FAN_IN:
        raise ValueError(
            f"capacity must be positive, and bins_per_task at least {FAN_IN}"
        )
    spark = documents_df.sparkSession
    prepare_workers(spark)
    tokenizer_bc = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _assign_bins(
            _tokenize_and_split(
                batches, encoder_for(tokenizer_bc.value), eos_id, capacity
            ),
            capacity,
        )

    schema = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, fill long"
    texts_df = documents_df.select(
        F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    )
    columns = [
        "doc_id",
        "piece",
        "start",
        "length",
        *payload,
        "sequence_id",
        "offset",
        "fill",
    ]
    packed_df = write_through(
        texts_df.mapInArrow(pack_partition, schema).select(*columns)
    )

    is_underfilled = F.col("fill") < math.ceil(fill_threshold * capacity)
    bins_df = packed_df.filter(is_underfilled & (F.col("offset") == 0)).select(
        "sequence_id", "fill"
    )
    repacked_df = packed_df.filter(is_underfilled).join(
        _merge_bins(bins_df, capacity, bins_per_task), "sequence_id"
    )
    repacked_df = repacked_df.withColumns(
        {"sequence_id": F.col("target"), "offset": F.col("offset") + F.col("shift")}
    )
    return (
        packed_df.filter(~is_underfilled)
        .unionByName(repacked_df.drop("target", "shift"))
        .drop("fill")
    )


def assemble_sequences(chunks_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and the ``doc_ids`` and ``lengths`` needed for an attention mask."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        chunks_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item, longest first, to the bin with the least free space that fits it.

    Returns each item's bin id (the index of the bin's first item), its offset in the bin and the bin's final fill.
    """
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = {}
    order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(free_spaces, length)
        if best_fit_idx == len(free_spaces):
            free_space, bin_id = capacity, item_idx
        else:
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx], bins_by_free_space[free_space]
        bin_ids[item_idx], offsets[item_idx] = bin_id, capacity - free_space
        if remaining := free_space - length:
            if remaining not in bins_by_free_space:
                insort(free_spaces, remaining)
            bins_by_free_space.setdefault(remaining, []).append(bin_id)
    return bin_ids, offsets, np.bincount(bin_ids, lengths).astype(np.int64)[bin_ids]


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            ids, token_counts = encoder.encode(batch["text"][row_slice])
            ids = np.insert(ids.astype("<u4"), np.cumsum(token_counts), eos_id)
            doc_idx, chunk_idx = explode_indices(token_counts // capacity + 1)
            lengths = np.minimum(
                token_counts[doc_idx] + 1 - chunk_idx * capacity, capacity
            )
            buffers = [
                None,
                pa.py_buffer((4 * sizes_to_offsets(lengths)).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )


def _assign_bins(
    batches: Iterable[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Assign chunks to bins, deriving each bin's id from the partition id and the index of its first chunk."""
    base_id = TaskContext.get().partitionId() << 32
    for chunks in _buffer_batches(batches):
        bin_ids, offsets, fill = best_fit_decreasing(
            chunks["length"].to_numpy(), capacity
        )
        for name, values in {
            "sequence_id": base_id + bin_ids,
            "offset": offsets,
            "fill": fill,
        }.items():
            chunks = chunks.append_column(name, pa.array(values))
        base_id += len(chunks)
        yield from chunks.to_batches(_ROWS_PER_BATCH)


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Buffer batches until the memory threshold is reached, since best-fit packing improves with more chunks."""
    buffer: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _PIECE_BYTES_PER_FIT:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _merge_bins(bins_df: DataFrame, capacity: int, bins_per_task: int) -> DataFrame:
    """Merge bins recursively and return each one's target bin and offset as ``(sequence_id, target, shift)``.

    Each task promotes only its least-filled bins to the next round, reducing the count by a factor of ``FAN_IN``.
    """

    def merge_group(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("sequence_id")
        ids = bins["sequence_id"].to_numpy()
        target_idx, shift, fill = best_fit_decreasing(bins["fill"].to_numpy(), capacity)
        open_bins = np.flatnonzero((shift == 0) & (fill < capacity))
        is_promoted = np.zeros(len(ids), bool)
        least_filled = np.argsort(fill[open_bins], kind="stable")[
            : math.ceil(len(ids) / FAN_IN)
        ]
        is_promoted[open_bins[least_filled]] = True
        return pa.table(
            {
                "sequence_id": ids,
                "target": ids[target_idx],
                "shift": shift,
                "fill": fill,
                "up": is_promoted,
            }
        )

    n_tasks = max(1, math.ceil(bins_df.count() / bins_per_task))
    grouped = bins_df.withColumn(
        "task", F.pmod(F.xxhash64("sequence_id"), F.lit(n_tasks))
    ).groupBy("task")
    merged_df = grouped.applyInArrow(
        merge_group, "sequence_id long, target long, shift long, fill long, up boolean"
    )
    merged_df = write_through(merged_df)
    if n_tasks == 1:
        return merged_df.select("sequence_id", "target", "shift")
    next_round_df = _merge_bins(
        merged_df.filter("up").select("sequence_id", "fill"), capacity, bins_per_task
    )
    return merged_df.join(
        next_round_df.toDF("target", "final", "further"), "target", "left"
    ).selectExpr(
        "sequence_id",
        "coalesce(final, target) AS target",
        "shift + coalesce(further, 0) AS shift",
    )
