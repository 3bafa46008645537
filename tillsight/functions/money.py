"""Column expressions for monetary amounts and ratios.

Sales are summed as whole cents in decimal columns, so totals are exact and safe from integer
overflow. Ratios are doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.columns import ColumnOrName, column

CENTS_TYPE = "decimal(38,0)"

# Splits an 18-digit amount into two 9-digit parts.
_SPLIT_BASE = 10**9


def to_cents(dollars: ColumnOrName) -> Column:
    """Convert a dollar amount with two decimal places to whole cents."""
    return (column(dollars) * 100).cast(CENTS_TYPE)


def split_cents(cents: ColumnOrName) -> dict[str, Column]:
    """Split a line's cents into high and low 9-digit bigints for summing over a receipt.

    Spark sums bigints several times faster than wide decimals, and nine billion lines of the
    maximum amount fit without overflow. Use ``combine_cents`` to recombine the two sums.
    """
    amount = column(cents).cast("bigint")
    return {
        "high_cents": F.call_function("div", amount, F.lit(_SPLIT_BASE)),
        "low_cents": amount % _SPLIT_BASE,
    }


def combine_cents(high: Column, low: Column) -> Column:
    """Recombine the summed high and low parts from ``split_cents`` into total cents."""
    return F.when(high == 0, low.cast(CENTS_TYPE)).otherwise(
        high.cast(CENTS_TYPE) * _SPLIT_BASE + low
    )


def to_dollars(cents: ColumnOrName) -> Column:
    """Convert whole cents to exact decimal dollars."""
    return (column(cents) * Decimal("0.01")).cast("decimal(28,2)")


def sum_or_zero(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``amount`` with an optional filter, returning 0 if there are no non-null values."""
    return F.coalesce(
        F.sum(amount if where is None else F.when(where, column(amount))), F.lit(0)
    )


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide as doubles, since wide decimals keep only six places. Null if the divisor is 0."""
    return F.try_divide(column(dividend).cast("double"), column(divisor).cast("double"))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return safe_divide(part, total) * 100


def safe_int_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Perform integer division, returning null if the divisor is 0."""
    return F.call_function("div", dividend, F.nullif(divisor, F.lit(0)))


def growth_rate(current: ColumnOrName, prior: ColumnOrName) -> Column:
    """Return the relative change from ``prior`` to ``current``. Any change from 0 counts as 1."""
    return _growth_from_quotient(current, prior, safe_divide(current, prior))


def int_growth_rate(current: ColumnOrName, prior: ColumnOrName) -> Column:
    """Return a count's integer growth rate: -1 for any decline, 0 for less than doubling."""
    return _growth_from_quotient(current, prior, safe_int_divide(current, prior))


def _growth_from_quotient(
    current: ColumnOrName, prior: ColumnOrName, quotient: Column
) -> Column:
    return F.when(column(prior) == 0, (column(current) != 0).cast("int")).otherwise(
        quotient - 1
    )
