"""Exact monetary arithmetic. Amounts are fixed-point decimals and are never cast to double."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName, as_column

MONEY = "decimal(19,4)"
EXACT_AMOUNT = "decimal(38,6)"


def to_money(amount: ColumnOrName) -> Column:
    """Cast to ``MONEY`` (four decimal places), rounding half away from zero."""
    return as_column(amount).cast(MONEY)


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate: return the exact sum cast to ``MONEY``, or null if all values are null."""
    return to_money(F.sum(amount))


def divide_money(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``total / count`` truncated toward zero to four decimal places, or null if ``count`` is zero.

    Subtracting the remainder first makes the division exact, which avoids rounding.
    """
    total, count = as_column(total), as_column(count)
    remainder = total % (count * F.expr("0.0001"))
    return F.when(count == 1, to_money(total)).when(
        count > 1, to_money((total - remainder) / count)
    )


def avg_money(amount: ColumnOrName) -> Column:
    """Aggregate: return the unweighted mean as ``MONEY``, truncated rather than rounded (1, 2, 2 gives 1.6666)."""
    return divide_money(F.sum(amount), F.count(amount))


def amount_or_zero(amount: ColumnOrName) -> Column:
    """Return the amount at full precision, replacing null with 0."""
    return F.coalesce(as_column(amount).cast(EXACT_AMOUNT), F.lit(0).cast(EXACT_AMOUNT))


def total_amount(amount: ColumnOrName) -> Column:
    """Aggregate: return the exact, unrounded sum, treating nulls as 0."""
    return amount_or_zero(F.sum(amount))


def total_quantity(quantity: ColumnOrName) -> Column:
    """Aggregate: return the sum of integer quantities, treating nulls as 0."""
    return F.coalesce(F.sum(quantity), F.lit(0))
