"""Parse manually exported CSV lines and cast their fields with native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers written by databases, spreadsheets and DataFrame libraries.
NULL_MARKERS = (
    "",
    "NULL",
    "null",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long or malformed lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_RECORD_PATTERN = rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"
_PLAIN_NUMBER_PATTERN = r"\A-?+[0-9]{1,300}+(?:\.[0-9]*+)?+\z"
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_DATE_PATTERN = r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *+\z"


def split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if a quoted field is malformed.

    Spark's CSV reader isn't used: it silently repairs unclosed quotes and text after closing ones.
    """
    terminated = F.concat(line, F.lit(","))
    cells = F.transform(
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),"), 1), _unquote
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(_RECORD_PATTERN), cells
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def is_missing(cell: Column) -> Column:
    """Return whether the trimmed cell is empty or a null marker."""
    return F.trim(cell).isin(*NULL_MARKERS)


def as_text(cell: Column) -> Column:
    """Return the cell unchanged, or null if it is blank or a null marker."""
    return F.when(~is_missing(cell), cell)


def as_number(cell: Column) -> Column:
    """Cast the cell to double, or return null if it is not a finite decimal number.

    Plain numbers cannot overflow, so only the rarer formats need a second cast to check finiteness.
    """
    value = cell.try_cast("double")
    is_finite = cell.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf"))
    return F.when(cell.rlike(_PLAIN_NUMBER_PATTERN) | is_finite, value)


def as_date(cell: Column) -> Column:
    """Cast the cell to date, or return null if it is not a valid yyyy-MM-dd date."""
    return F.when(cell.rlike(_DATE_PATTERN), cell.try_cast("date"))
