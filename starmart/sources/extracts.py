"""ERP tables that arrive as delimited text extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from starmart.sources.erp import SCHEMAS

TEXT_FORMAT = {
    "header": "true",
    "sep": "|",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def read_text_extract(
    spark: SparkSession, path: str, table: str, **options: str
) -> DataFrame:
    """Read delimited files with a header line as the named ERP table.

    Empty fields are read as null. An unparseable value, a line with the wrong number of fields,
    or a header that doesn't match the schema fails the job instead of producing nulls.
    """
    strict_options = {"mode": "FAILFAST", "enforceSchema": "false"}
    schema = StructType.fromDDL(SCHEMAS[table])
    # Read decimals as strings: Spark strips commas even in FAILFAST mode and would parse 12,50 as 1250.
    decimal_fields = [f for f in schema if isinstance(f.dataType, DecimalType)]
    read_schema = StructType(
        [
            StructField(f.name, StringType()) if f in decimal_fields else f
            for f in schema
        ]
    )
    df = (
        spark.read.schema(read_schema)
        .options(**{**TEXT_FORMAT, **options, **strict_options})
        .csv(path)
    )
    return df.withColumns({f.name: _cast_or_raise(f) for f in decimal_fields})


def _cast_or_raise(field: StructField) -> Column:
    raw_value = F.col(field.name)
    data_type = field.dataType
    message = F.concat(
        F.lit(
            f"Malformed amount: {field.name} must be a {data_type.simpleString()}, not "
        ),
        raw_value,
    )
    return F.when(
        raw_value.isNotNull(),
        F.coalesce(raw_value.try_cast(data_type), F.raise_error(message)),
    )
