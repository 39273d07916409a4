"""A warehouse of Parquet tables under one root directory, updated with the write-audit-publish pattern.

A load writes its rows to a new directory that is invisible to readers. A single journal entry then lists
the directories that make up the table, so the load becomes visible atomically::

    <root>/build-000001/<namespace>/<table>/journal/run-00000001.json
    <root>/build-000001/<namespace>/<table>/load-<id>/accepted=true/[part=<partition>/]
    <root>/build-000001/<namespace>/<table>/load-<id>/accepted=false/[part=<partition>/]

Files are never modified or deleted. Each table is assumed to have a single writer.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.operators.constraints import REJECT_REASON_COLUMN
from starmart.scratch import new_scratch_path
from starmart.warehouse.catalog import Catalog
from starmart.warehouse.files import Files
from starmart.warehouse.journal import Journal, LoadRecord
from starmart.warehouse.table import LOAD_RUN, SOURCE_HASH, UNPARTITIONED, Table

_WORD_PATTERN = "[a-z0-9]+"
# Snappy, Spark's default codec, only compresses repeated byte sequences, which does little for keys and amounts.
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class PendingLoad:
    """A load that has been written but not committed. See ``LoadRecord`` for the corresponding fields."""

    based_on: LoadRecord
    accepted_rows: int
    rejected_rows: int
    last_key: int
    partitions: dict[str, str]
    rejects: dict[str, str]


class Warehouse:
    """The tables and views under ``root``, registered in the catalog as ``<name>__<namespace>.<table>``.

    Args:
        name: The warehouse name. Derived from the root directory's name by default.
        strict: Fail the whole load if any row is invalid, instead of only quarantining that row.
        check_text: Enforce length limits and allowed values. Primary and foreign keys are always enforced.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str | None = None,
        *,
        strict: bool = False,
        check_text: bool = True,
    ):
        self.spark = spark
        self.strict = strict
        self.check_text = check_text
        self._files = Files(spark, root)
        self.root = self._files.absolute(root)
        self.name = name or "_".join(
            re.findall(_WORD_PATTERN, self.root.rpartition("/")[2].lower())
        )
        if not re.fullmatch(f"{_WORD_PATTERN}(_{_WORD_PATTERN})*", self.name):
            raise ValueError(
                f"A warehouse name is lower-case words joined by single underscores, not {self.name!r}"
            )
        self._build = self._last_build() or 1
        self._journals: dict[Table, Journal] = {}
        self._catalog = Catalog(spark, self.name, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession, **options: bool) -> Warehouse:
        """Create an empty, uniquely named warehouse in the cluster's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "scratch"), **options)

    @classmethod
    def at(
        cls, spark: SparkSession, location: str | None, **options: bool
    ) -> Warehouse:
        """Open the warehouse at ``location``, or create a scratch warehouse if no location is given."""
        return (
            cls(spark, location, **options)
            if location
            else cls.scratch(spark, **options)
        )

    def reset(self) -> None:
        """Drop this warehouse's tables and views and start an empty build, keeping the files of earlier builds."""
        self._catalog.clear()
        self._build = self._last_build() + 1
        self._files.make_folder(self.folder)
        self._journals.clear()

    def create(self, *tables: Table) -> None:
        """Register the tables and their namespaces in the catalog, including any existing data."""
        for table in tables:
            self._catalog.show(table, self.table_folder(table), self._journal(table))

    @property
    def folder(self) -> str:
        """The directory of the current build."""
        return f"{self.root}/build-{self._build:06d}"

    def table_folder(self, table: Table) -> str:
        """Return the table's base directory."""
        return f"{self.folder}/{table.namespace}/{table.name}"

    def journal_folder(self, table: Table) -> str:
        """Return the directory that holds the table's journal entries."""
        return f"{self.table_folder(table)}/journal"

    def qualified(self, namespace: str, name: str) -> str:
        """Return the qualified catalog name of a table or view."""
        return self._catalog.qualified(namespace, name)

    def last_load(self, table: Table) -> LoadRecord:
        """Return the table's latest journal entry."""
        return self._journal(table).latest()

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of the committed rows, optionally limited to ``partitions``. Later loads don't affect it."""
        locations = self.last_load(table).partitions
        paths = [
            path
            for value, path in locations.items()
            if partitions is None or value in partitions
        ]
        return self._read_folders(table, paths, table.schema)

    def rejected(self, table: Table) -> DataFrame:
        """Read the table's rejected rows, with their ``load_run`` and ``reject_reason``."""
        schema = (
            table.schema if table.is_appended else f"{table.schema}, {LOAD_RUN} int"
        )
        return self._read_rejects(table, f"{schema}, {REJECT_REASON_COLUMN} string")

    def rejected_offers(self, table: Table) -> DataFrame:
        """Read the source hash (``offer_hash``) and ``reject_reason`` of the table's rejected rows."""
        return self._read_rejects(
            table, f"{SOURCE_HASH} bigint, {REJECT_REASON_COLUMN} string"
        )

    def write(
        self, table: Table, validated_df: DataFrame, last_load: LoadRecord
    ) -> PendingLoad:
        """Write and count accepted and rejected rows in a single pass, without publishing them."""
        load_dir = f"load-{uuid.uuid4().hex}"
        run = last_load.run + 1
        # Partition values are also stored in the data files, so any set of directories can be read as a table.
        partition_cols = {"accepted": f"{REJECT_REASON_COLUMN} IS NULL"}
        if table.partition_by in table.columns:
            partition_cols["part"] = table.partition_by
        partition_exprs = [f"{expr} AS {name}" for name, expr in partition_cols.items()]
        observation = Observation()
        metric_exprs = [
            f"count_if({REJECT_REASON_COLUMN} IS NULL) AS accepted",
            f"count({REJECT_REASON_COLUMN}) AS rejected",
            f"max({table.generated_key or 0}) AS last_key",
        ]
        hash_exprs = (
            [
                f"if({REJECT_REASON_COLUMN} IS NULL, NULL, {SOURCE_HASH}) AS {SOURCE_HASH}"
            ]
            if SOURCE_HASH in validated_df.columns
            else []
        )
        df = validated_df.selectExpr(
            *table.columns,
            f"{run} AS {LOAD_RUN}",
            REJECT_REASON_COLUMN,
            *hash_exprs,
            *partition_exprs,
        )
        df = df.observe(observation, *map(F.expr, metric_exprs))
        if table.sorted_by:
            df = df.sortWithinPartitions(*table.sorted_by)
        writer = df.write.option("compression", _COMPRESSION).partitionBy(
            *partition_cols
        )
        writer.parquet(f"{self.table_folder(table)}/{load_dir}")
        metrics = observation.get
        accepted_count = metrics["accepted"]
        rejected_count = metrics["rejected"]
        return PendingLoad(
            based_on=last_load,
            accepted_rows=accepted_count,
            rejected_rows=rejected_count,
            last_key=max(last_load.last_key, metrics["last_key"] or 0),
            partitions=(
                self._partitions_in(table, f"{load_dir}/accepted=true", run)
                if accepted_count
                else {}
            ),
            rejects=(
                self._partitions_in(table, f"{load_dir}/accepted=false", run)
                if rejected_count
                else {}
            ),
        )

    def commit(self, table: Table, record: LoadRecord) -> None:
        """Commit a load to the journal, which is the source of truth, then sync the catalog."""
        self._journal(table).add(record)
        self.create(table)

    def stale_folders(self, tables: Iterable[Table]) -> list[str]:
        """List the directories of earlier builds and unreferenced loads of ``tables``, for a retention job to delete.

        In-progress loads are listed too, so only call this while no load is running.
        """
        build_dirs = (
            f"{self.root}/{name}" for name in self._files.names_in(self.root, "build-")
        )
        stale_dirs = [build_dir for build_dir in build_dirs if build_dir < self.folder]
        for table in tables:
            record, table_dir = self.last_load(table), self.table_folder(table)
            live_paths = [
                *record.partitions.values(),
                *(path for paths in record.rejects.values() for path in paths),
            ]
            live_loads = {path.partition("/")[0] for path in live_paths}
            stale_dirs += [
                f"{table_dir}/{load}"
                for load in self._files.names_in(table_dir, "load-")
                if load not in live_loads
            ]
        return stale_dirs

    def _last_build(self) -> int:
        return max(
            (
                int(name.removeprefix("build-"))
                for name in self._files.names_in(self.root, "build-")
            ),
            default=0,
        )

    def _journal(self, table: Table) -> Journal:
        if table not in self._journals:
            self._journals.setdefault(
                table, Journal(self._files, self.journal_folder(table), table.name)
            )
        return self._journals[table]

    def _partitions_in(self, table: Table, directory: str, run: int) -> dict[str, str]:
        if table.partition_by not in table.columns:
            return {str(run) if table.is_appended else UNPARTITIONED: directory}
        names = self._files.names_in(f"{self.table_folder(table)}/{directory}", "part=")
        return {
            unquote(name.removeprefix("part=")): f"{directory}/{name}" for name in names
        }

    def _read_rejects(self, table: Table, schema: str) -> DataFrame:
        reject_paths = [
            path for paths in self.last_load(table).rejects.values() for path in paths
        ]
        return self._read_folders(table, reject_paths, schema)

    def _read_folders(
        self, table: Table, paths: Iterable[str], schema: str
    ) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self.table_folder(table)}/{path}" for path in paths]
        )
