"""Map source warehouse columns to the names and types of the declared schemas."""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

# Character translation that lowercases ASCII letters and removes spaces and underscores.
NAME_NORMALIZATION = (string.ascii_uppercase, string.ascii_lowercase, " _")


def normalize_column_name(name: str) -> str:
    """Normalize a column name for comparison, so that 'Store ID' matches store_id."""
    return name.translate(str.maketrans(*NAME_NORMALIZATION))


@dataclass(frozen=True)
class ColumnBinding:
    """A mapping from each declared column of a table to its candidate source columns."""

    table: str
    declared: StructType
    candidates: Mapping[str, list[StructField]]

    @classmethod
    def of(
        cls,
        table: str,
        declared_schema: StructType,
        source_schema: StructType,
        overrides: Mapping[str, str],
    ) -> ColumnBinding:
        """Match by ``overrides`` ('table.column' to source column), or else by normalized name."""

        def matches(column: str, field: StructField) -> bool:
            override = overrides.get(f"{table}.{column}")
            return (
                field.name == override
                if override
                else normalize_column_name(field.name) == normalize_column_name(column)
            )

        candidates = {
            name: [field for field in source_schema if matches(name, field)]
            for name in declared_schema.names
        }
        return cls(table, declared_schema, candidates)

    def problem(self, column: str) -> str | None:
        """Return an error message if a declared column is missing or ambiguous, otherwise None."""
        match [field.name for field in self.candidates[column]]:
            case []:
                return f"{self.table}.{column} is missing"
            case [_]:
                return None
            case ambiguous_names:
                return f"{self.table}.{column} could be any of {ambiguous_names}"

    def apply(self, rows: DataFrame) -> DataFrame:
        """Rename and cast the source columns to the declared schema.

        A missing or ambiguous column, or an invalid or lossy cast, fails jobs that use the column.
        """
        if rows.schema == self.declared:
            return rows
        return rows.select(
            *(self._value(field).alias(field.name) for field in self.declared)
        )

    def _value(self, field: StructField) -> Column:
        if binding_error := self.problem(field.name):
            return F.raise_error(binding_error).cast(field.dataType)
        [source_field] = self.candidates[field.name]
        value = F.col("`{}`".format(source_field.name.replace("`", "``")))
        if source_field.dataType == field.dataType or isinstance(
            field.dataType, StringType
        ):
            return value.cast(field.dataType)
        converted = value.try_cast(field.dataType)
        comparison_type = source_field.dataType
        if isinstance(comparison_type, StringType):
            comparison_type = (
                "decimal(38,18)"
                if isinstance(field.dataType, NumericType)
                else "timestamp_ntz"
            )
        is_lossless = value.isNull() | (
            converted.try_cast(comparison_type) == value.try_cast(comparison_type)
        )
        target_type = field.dataType.simpleString()
        cast_error = f"{self.table}.{field.name} has a value that is no {target_type}"
        return F.when(is_lossless, converted).otherwise(F.raise_error(cast_error))
