"""Register a directory of ERP tables in the Spark catalog, for SQL users and jobs that read by table name."""

from pyspark.sql import SparkSession

from starmart.scratch import new_scratch_path
from starmart.sources.erp import CATALOG_PREFIX, SCHEMAS
from starmart.warehouse.catalog import to_sql_literal
from starmart.warehouse.files import Files


def register_external_tables(
    spark: SparkSession, source_dir: str, namespace: str
) -> str:
    """Register the tables in ``source_dir`` under a new namespace and return its source string for ``Erp.at``.

    The tables are external and the namespace has its own location, so no data is copied and
    dropping either leaves the source files intact.
    """
    fs = Files(spark, source_dir)
    spark.sql(
        f"CREATE SCHEMA {namespace} LOCATION {to_sql_literal(new_scratch_path(spark, 'namespace'))}"
    )
    for name, schema in SCHEMAS.items():
        if fs.exists(path := fs.absolute(f"{source_dir}/{name}.parquet")):
            spark.sql(
                f"CREATE TABLE {namespace}.{name} ({schema}) USING parquet LOCATION {to_sql_literal(path)}"
            )
    return CATALOG_PREFIX + namespace
