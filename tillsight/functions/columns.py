"""Helpers for building multiple column expressions at once."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column(value).alias(name) for name, value in columns.items()]


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def explode_records(records: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """Explode each input row into one row per record, where a record maps names to columns."""
    return F.inline(F.array(*(F.struct(*alias_columns(record)) for record in records)))


def first_match(conditions: Mapping[object, Column]) -> Column:
    """Return the key of the first true condition, or null. Chain ``otherwise`` to set a default."""
    (value, condition), *remaining = conditions.items()
    case_expr = F.when(condition, value)
    for value, condition in remaining:
        case_expr = case_expr.when(condition, value)
    return case_expr
