"""Durable commit log of a table's loads. A load is committed by appending an entry."""

import json
import threading
from dataclasses import asdict, dataclass, field
from typing import Any

from starmart.warehouse.files import Files


@dataclass(frozen=True)
class LoadRecord:
    """The outcome of one load and the resulting table state.

    Attributes:
        run: The load's sequence number, starting at 1. Run 0 represents the table before any load.
        committed: False if the load was refused and the table's data was left unchanged.
        accepted_rows: The number of rows that passed validation; for a merge, all rewritten rows.
        last_key: The highest surrogate key in the table.
        partitions: The data directory of each partition.
        rejects: The directories that hold each partition's rejected rows.
        marks: Job state persisted for the next run, such as a high-water mark.
    """

    table_name: str
    run: int = 0
    committed: bool = False
    accepted_rows: int = 0
    rejected_rows: int = 0
    last_key: int = 0
    partitions: dict[str, str] = field(default_factory=dict)
    rejects: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    @property
    def offered_rows(self) -> int:
        """The total number of rows validated, whether accepted or rejected."""
        return self.accepted_rows + self.rejected_rows


class Journal:
    """A table's commit log, stored as one small JSON file per load and numbered without gaps."""

    def __init__(self, files: Files, journal_dir: str, table_name: str):
        self._files = files
        self._folder = journal_dir
        self._lock = threading.Lock()
        entries = files.names_in(journal_dir, "run-")
        self._latest = self.entry(len(entries)) if entries else LoadRecord(table_name)

    def latest(self) -> LoadRecord:
        """Return the latest entry, picking up any that other processes have appended."""
        with self._lock:
            while self._files.exists(self._path(self._latest.run + 1)):
                self._latest = self.entry(self._latest.run + 1)
            return self._latest

    def add(self, record: LoadRecord) -> None:
        """Commit ``record``. Raises ``FileExistsError`` if another load already committed its run number."""
        with self._lock:
            self._files.create(
                self._path(record.run), json.dumps(asdict(record)).encode()
            )
            self._latest = record

    def entry(self, run: int) -> LoadRecord:
        """Read the entry for the given run number."""
        return LoadRecord(**json.loads(self._files.read_text(self._path(run))))

    def _path(self, run: int) -> str:
        return f"{self._folder}/run-{run:08d}.json"
