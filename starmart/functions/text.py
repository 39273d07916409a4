"""String comparison and length semantics for the warehouse.

Case and trailing spaces are ignored; accents, leading spaces and other whitespace are significant.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.functions import ColumnOrName

# The equivalent Spark collation.
COLLATION = "UTF8_LCASE_RTRIM"


def text_key(text: ColumnOrName) -> Column:
    """Normalize text for comparison by lowercasing it and trimming trailing spaces.

    The result is a plain string rather than a collated one, so Spark can use hash joins and hash aggregation.
    """
    return F.lower(F.rtrim(text))


def text_length(text: ColumnOrName) -> Column:
    """Return the length in Unicode characters, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def is_one_of(text: ColumnOrName, values: Iterable[str]) -> Column:
    """Return whether ``text`` matches any of ``values`` after normalization, or null if ``text`` is null."""
    return text_key(text).isin([value.rstrip(" ").lower() for value in values])


def is_string_column(df: DataFrame, col_name: str) -> bool:
    """Return whether the column has a string type."""
    return isinstance(df.schema[col_name].dataType, StringType)


def comparison_key_for(df: DataFrame, col_name: str) -> Column:
    """Return the column's comparison key: normalized for strings, unchanged for other types."""
    return text_key(col_name) if is_string_column(df, col_name) else F.col(col_name)
