"""Denormalized views over a fact table and its dimensions."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from starmart.functions.text import COLLATION
from starmart.warehouse.store import Warehouse
from starmart.warehouse.table import Table


@dataclass(frozen=True)
class StarView:
    """A fact table left-joined to the dimensions it references, so that every fact row appears once.

    ``columns`` maps each view column to its source, written ``fact.column`` or
    ``<dimension>.column``. Dimensions that supply no column aren't joined.
    """

    name: str
    fact: Table
    columns: Mapping[str, str]
    is_collated: bool = False

    @property
    def ignoring_case(self) -> "StarView":
        """The case-insensitive variant ``<name>_nocase``, whose string columns use the warehouse collation.

        It returns the same rows. Spark can't hash collated strings, so joins and aggregations on them are slower.
        A query on this view joins only the dimensions whose columns it uses.
        """
        return replace(self, name=f"{self.name}_nocase", is_collated=True)

    @property
    def text_columns(self) -> list[str]:
        """The names of the view's string columns."""
        tables = {"fact": self.fact} | {
            dimension.name: dimension for dimension in self.dimensions.values()
        }
        string_sources = {
            f"{name}.{field.name}"
            for name in tables
            for field in tables[name].fields
            if field.type == "string"
        }
        return [
            column
            for column, source in self.columns.items()
            if source in string_sources
        ]

    @property
    def dimensions(self) -> dict[str, Table]:
        """The joined dimensions, keyed by the fact table's foreign key column."""
        source_tables = {source.partition(".")[0] for source in self.columns.values()}
        return {
            foreign_key: dimension
            for foreign_key, dimension in self.fact.references.items()
            if dimension.name in source_tables
        }


def publish_view(warehouse: Warehouse, view: StarView) -> None:
    """Create or replace the view in the catalog. It reflects later loads of the underlying tables.

    A dimension that is too large to broadcast uses a shuffle hash join. Fact rows are streamed without
    sorting, so task memory doesn't grow with the number of rows for one product or customer. Large dimensions
    are joined first, so the string columns of broadcast dimensions are never shuffled.
    """
    spark, fact = warehouse.spark, view.fact
    warehouse.create(fact, *view.dimensions.values())
    collated_columns = {
        name: f"{view.columns[name]} COLLATE {COLLATION}"
        for name in view.text_columns
        if view.is_collated
    }
    from_clause = f"FROM {warehouse.qualified(fact.namespace, fact.name)} AS fact"
    hints = []
    joins = []
    for foreign_key, dimension in view.dimensions.items():
        table_name = warehouse.qualified(dimension.namespace, dimension.name)
        on_clause = f"ON fact.{foreign_key} = {dimension.name}.{dimension.key[0]}"
        used_columns = ", ".join(
            source
            for source in view.columns.values()
            if source.startswith(f"{dimension.name}.")
        )
        # Collect size statistics so that Spark broadcasts small dimensions and shuffles large ones.
        spark.sql(f"ANALYZE TABLE {table_name} COMPUTE STATISTICS NOSCAN")
        (plan,) = spark.sql(
            f"EXPLAIN SELECT {used_columns} {from_clause} LEFT JOIN {table_name} {on_clause}"
        ).first()
        is_large = "BroadcastHashJoin" not in plan
        if is_large:
            hints.append(f"/*+ SHUFFLE_HASH({dimension.name}) */")
        relation = (
            _group_dimension_by_key(table_name, dimension, is_large)
            if view.is_collated
            else table_name
        )
        joins.insert(
            len(hints) - 1 if is_large else len(joins),
            f"LEFT JOIN {relation} {on_clause}",
        )
    select_list = ", ".join(
        f"{source} AS {name}"
        for name, source in (dict(view.columns) | collated_columns).items()
    )
    ddl_prefix = f"CREATE OR REPLACE VIEW {warehouse.qualified(fact.namespace, view.name)} AS SELECT"
    spark.sql("\n".join([ddl_prefix, *hints, select_list, from_clause, *joins]))


def read_view(warehouse: Warehouse, view: StarView) -> DataFrame:
    """Read a published view as a DataFrame."""
    return warehouse.spark.table(warehouse.qualified(view.fact.namespace, view.name))


def _group_dimension_by_key(table_name: str, dimension: Table, is_large: bool) -> str:
    """Build a subquery that groups the dimension by its key. The rows are unchanged, but Spark can prune an unused join.

    Rebalancing a large dimension gives its join a separate shuffle, in which a skewed key can be split.
    """
    key = dimension.key[0]
    select_exprs = [
        column if column == key else f"any_value({column}) AS {column}"
        for column in dimension.columns
    ]
    query = f"SELECT {', '.join(select_exprs)} FROM {table_name} GROUP BY {key}"
    if is_large:
        query = f"SELECT /*+ REBALANCE */ * FROM ({query})"
    return f"({query}) AS {dimension.name}"
