"""Detection of spelling variants in the text columns of the published star schema views."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.grouping import union_all
from starmart.plans.builds import VIEWS, build_staged
from starmart.sources.erp import Erp
from starmart.warehouse.store import Warehouse
from starmart.warehouse.views import StarView, publish_view, read_view


def get_spelling_variants(warehouse: Warehouse, view: StarView) -> DataFrame:
    """Count rows and spelling variants for each text column value in a published case-insensitive view.

    The view is read once per dimension, so fact rows are shuffled with a single join key and no text from other
    dimensions. Exact spellings are grouped as binary to avoid a sort, then cast back to the view's string type
    and regrouped under its collation.
    """
    qualified_name = warehouse.qualified(view.fact.namespace, view.name)
    text_type = dict(read_view(warehouse, view).dtypes)[view.text_columns[0]]
    columns_by_table = defaultdict(list)
    for column in view.text_columns:
        columns_by_table[view.columns[column].partition(".")[0]].append(column)
    count_queries = [f"""
        SELECT column_name, CAST(binary(text) AS {text_type}) AS text, count(*) AS row_count
        FROM {qualified_name} UNPIVOT INCLUDE NULLS (text FOR column_name IN ({", ".join(columns)}))
        GROUP BY column_name, binary(text)
        """ for columns in columns_by_table.values()]
    return warehouse.spark.sql(f"""
        WITH spellings AS ({"UNION ALL".join(count_queries)})
        SELECT '{view.fact.namespace}' AS view_name, column_name, lower(rtrim(text COLLATE UTF8_BINARY)) AS text_key,
               sum(row_count) AS row_count, count(text) AS spelling_count
        FROM spellings
        GROUP BY column_name, text
    """)


def warehouse_views_sql(spark: SparkSession, source: str) -> DataFrame:
    """Build both star schemas, publish their case-insensitive views, and count spelling variants in plain SQL."""
    warehouse = Warehouse.scratch(spark)
    views = [view.ignoring_case for view in VIEWS.values()]
    build_staged(warehouse, Erp.at(spark, source))
    for view in views:
        publish_view(warehouse, view)
    return union_all(get_spelling_variants(warehouse, view) for view in views)
