"""Table definitions: columns, constraints and storage layout."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

LOAD_RUN = "load_run"
# Hash of the source row, stored with a rejected row so that later loads can deduplicate rejects.
SOURCE_HASH = "offer_hash"

# Partition names: the single partition of an unpartitioned table, and Spark's default for null values.
UNPARTITIONED = "whole"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. Nulls satisfy every constraint except ``required``."""

    name: str
    type: str
    limit: int | None = None
    required: bool = False
    allowed: tuple[str, ...] = ()
    references: Table | None = None
    computed: Callable[[], Column] | None = None


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    Attributes:
        key: The primary key columns, which are non-null and unique in combination.
        numbered_by: If set, the single key column is a surrogate key: new rows are numbered in this
            order, continuing from the highest existing key.
        partition_by: ``LOAD_RUN`` for an append table, where each row is tagged with its load's run
            number; one of the table's columns for a table that is overwritten by partition;
            ``None`` for a table that is always overwritten in full.
        sorted_by: The sort order within each file, which enables data skipping for filters on these columns.
    """

    namespace: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    numbered_by: tuple[str, ...] = ()
    partition_by: str | None = None
    sorted_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        referenced_cols = {
            *self.key,
            *self.numbered_by,
            self.partition_by,
            *self.sorted_by,
        }
        if undeclared_cols := referenced_cols - {*self.columns, LOAD_RUN, None}:
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(undeclared_cols))}"
            )
        if self.numbered_by and len(self.key) != 1:
            raise ValueError(f"{self.name} needs a single key column to generate")

    @property
    def columns(self) -> list[str]:
        """The declared column names, in order."""
        return [field.name for field in self.fields]

    @property
    def generated_key(self) -> str | None:
        """The surrogate key column, if there is one."""
        return self.key[0] if self.numbered_by else None

    @property
    def natural_key(self) -> tuple[str, ...]:
        """The key columns supplied by the source data; empty if the table uses a surrogate key."""
        return () if self.numbered_by else self.key

    @property
    def supplied_fields(self) -> list[Field]:
        """The fields that the input must provide: all except generated and computed ones."""
        return [
            field
            for field in self.fields
            if not field.computed and field.name != self.generated_key
        ]

    @property
    def references(self) -> dict[str, Table]:
        """A mapping from each foreign key column to its parent table."""
        return {
            field.name: field.references for field in self.fields if field.references
        }

    @property
    def is_appended(self) -> bool:
        """Whether loads append to the table rather than overwrite it."""
        return self.partition_by == LOAD_RUN

    @property
    def schema(self) -> str:
        """The schema exposed to readers, as a DDL string."""
        ddl = ", ".join(f"{field.name} {field.type}" for field in self.fields)
        return f"{ddl}, {LOAD_RUN} int" if self.is_appended else ddl
