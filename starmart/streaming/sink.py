"""Exactly-once loading of micro-batches into warehouse tables.

Spark replays the last batch after a restart. Each table's journal records the batch id in the same
commit as the rows, so a replayed batch is loaded only into tables that have not yet committed it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starmart.warehouse.store import Warehouse
from starmart.warehouse.table import Table


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch to be loaded into a warehouse."""

    warehouse: Warehouse
    rows: DataFrame
    number: int

    @property
    def marks(self) -> dict[str, int]:
        """The metadata that a load of this batch must commit along with its rows."""
        return {"batch": self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return True if this batch has not yet been committed to ``table``."""
        return self.warehouse.last_load(table).marks.get("batch", -1) < self.number


def table_sink(
    warehouse: Warehouse,
    table: Table,
    stream: DataFrame,
    load_batch: Callable[[MicroBatch], object],
) -> DataStreamWriter:
    """Return a writer that calls ``load_batch`` for each batch not yet committed to ``table``.

    If ``load_batch`` writes several tables, it must commit ``table`` last and check ``is_new_to`` for the
    others. The checkpoint is stored with the table, so resetting the warehouse also resets the stream.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(warehouse, batch_df, batch_id)
        if batch.is_new_to(table):
            load_batch(batch)
        else:
            # Stateful operators commit their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    warehouse.create(table)
    checkpoint_location = f"{warehouse.table_folder(table)}/stream"
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_location
    )
