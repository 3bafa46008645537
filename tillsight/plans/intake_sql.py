"""DuckDB SQL equivalent of the source table profile, assuming the declared column names."""

from tillsight.sources.schemas import KPI_COLUMNS


def _build_column_profile_sql(table: str, column: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{column}' AS source_column,
       count(*) AS row_count, count(*) - count(cell) AS null_rows,
       count(*) FILTER (cell <> rtrim(cell, ' ')) AS trimmed_rows,
       count(*) FILTER (rtrim(cell, ' ') = '') AS empty_rows,
       count(DISTINCT rtrim(cell, ' ')) AS distinct_values
FROM (SELECT {column}::VARCHAR AS cell FROM {table})
"""


SOURCE_TABLE_INTAKE = "UNION ALL".join(
    _build_column_profile_sql(table, column)
    for table, columns in KPI_COLUMNS.items()
    for column in columns
)
