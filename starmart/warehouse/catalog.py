"""Syncs warehouse tables to the Spark catalog so that SQL users and views can query them.

All tables are external, so dropping one never deletes its data files.
"""

import threading
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import SparkSession

from starmart.warehouse.journal import Journal, LoadRecord
from starmart.warehouse.table import NULL_PARTITION, UNPARTITIONED, Table

# Table property that records which journal entry is published in the catalog.
_PUBLISHED_RUN_PROPERTY = "starmart.run"


class Catalog:
    """Manages the ``<name>__*`` catalog namespaces of the warehouse at ``root``."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        self._spark = spark
        self._prefix = f"{name}__"
        self._root = root
        self._claimed: set[str] = set()
        self._shown: dict[Table, LoadRecord] = {}
        self._lock = threading.Lock()

    def qualified(self, namespace: str, name: str) -> str:
        """Return the qualified catalog name of a table or view."""
        return f"{self._prefix}{namespace}.{name}"

    def show(self, table: Table, table_dir: str, journal: Journal) -> None:
        """Point the catalog table at the files of its latest load, registering the table first if needed."""
        name = self.qualified(table.namespace, table.name)
        identity_props = {
            "starmart.folder": table_dir,
            "starmart.columns": table.schema,
        }
        published = self._shown.get(table) or self._declare(
            table, identity_props, journal
        )
        latest = journal.latest()
        if published.partitions != latest.partitions:
            old, new = (
                self._locations(table, table_dir, record)
                for record in (published, latest)
            )
            properties = identity_props | {_PUBLISHED_RUN_PROPERTY: str(latest.run)}
            props_sql = ", ".join(
                f"'{key}' = {to_sql_literal(value)}"
                for key, value in properties.items()
            )
            for clause in (
                *_build_partition_alter_clauses(table, old, new),
                f"SET TBLPROPERTIES ({props_sql})",
            ):
                self._spark.sql(f"ALTER TABLE {name} {clause}")
        self._shown[table] = latest

    def clear(self) -> None:
        """Drop all tables and views. Namespaces are kept because dropping one would delete its directory."""
        for (schema,) in self._spark.sql(
            f"SHOW SCHEMAS LIKE '{self._prefix}*'"
        ).collect():
            self._claim(schema.removeprefix(self._prefix))
            for entry in self._spark.sql(f"SHOW TABLES IN {schema}").collect():
                if not entry.isTemporary:
                    self._drop(f"{schema}.{entry.tableName}")
        self._shown.clear()

    def _claim(self, namespace: str) -> None:
        """Create the namespace if needed. Raise if it exists at another location, which implies another owner."""
        schema = self._prefix + namespace
        location = self._empty_folder(namespace)
        with self._lock:
            if namespace not in self._claimed:
                self._spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {to_sql_literal(location)}"
                )
                db_uri = self._spark.catalog.getDatabase(schema).locationUri
                if location not in (db_uri, unquote(db_uri)):
                    raise ValueError(
                        f"The namespace {schema} belongs to {db_uri}; give this warehouse another name"
                    )
                self._claimed.add(namespace)

    def _declare(
        self, table: Table, identity_props: Mapping[str, str], journal: Journal
    ) -> LoadRecord:
        """Ensure the table is registered in the catalog and return its currently published load.

        An existing entry is reused if it is still compatible, so the table stays available to SQL readers.
        """
        self._claim(table.namespace)
        name = self.qualified(table.namespace, table.name)
        if self._spark.catalog.tableExists(name):
            props = dict(self._spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
            if (
                identity_props.items() <= props.items()
                and int(props[_PUBLISHED_RUN_PROPERTY]) <= journal.latest().run
            ):
                return journal.entry(int(props[_PUBLISHED_RUN_PROPERTY]))
            self._drop(name)
        partition_clause = (
            f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
        )
        location = to_sql_literal(self._empty_folder(table.namespace))
        self._spark.sql(
            f"CREATE TABLE {name} ({table.schema}) USING parquet {partition_clause} LOCATION {location}"
        )
        return LoadRecord(table.name)

    def _drop(self, name: str) -> None:
        table_type = self._spark.catalog.getTable(name).tableType
        if table_type == "MANAGED":
            raise ValueError(
                f"The warehouse didn't make the managed table {name}; dropping it would delete its data"
            )
        self._spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")

    def _locations(
        self, table: Table, table_dir: str, record: LoadRecord
    ) -> dict[str, str]:
        locations = {
            value: f"{table_dir}/{path}" for value, path in record.partitions.items()
        }
        return (
            locations
            if locations or table.partition_by
            else {UNPARTITIONED: self._empty_folder(table.namespace)}
        )

    def _empty_folder(self, namespace: str) -> str:
        """Return the namespace directory. It holds no data, so empty tables can use it as their location."""
        return f"{self._root}/namespaces/{namespace}"


def _build_partition_alter_clauses(
    table: Table, old: Mapping[str, str], new: Mapping[str, str]
) -> list[str]:
    """Build idempotent ``ALTER TABLE`` clauses that change the partition locations from ``old`` to ``new``."""

    def format_spec(value: str) -> str:
        literal = "NULL" if value == NULL_PARTITION else to_sql_literal(value)
        return (
            f"PARTITION ({table.partition_by} = {literal})"
            if table.partition_by
            else ""
        )

    changed = [value for value in new.keys() & old.keys() if new[value] != old[value]]
    clauses = [
        f"{format_spec(value)} SET LOCATION {to_sql_literal(new[value])}"
        for value in changed
    ]
    if added := [
        f"{format_spec(value)} LOCATION {to_sql_literal(new[value])}"
        for value in new.keys() - old.keys()
    ]:
        clauses.append(f"ADD IF NOT EXISTS {' '.join(added)}")
    if dropped := [format_spec(value) for value in old.keys() - new.keys()]:
        clauses.append(f"DROP IF EXISTS {', '.join(dropped)}")
    return clauses


def to_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
