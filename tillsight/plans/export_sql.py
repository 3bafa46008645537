"""DuckDB SQL equivalents of the KPI export jobs."""

from tillsight.functions.cells import NULL_MARKERS
from tillsight.plans.kpis_sql import build_growth_sql
from tillsight.sources.schemas import DATE_FIELDS, NUMBER_FIELDS, SUMMARY_FIELDS

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_SPLIT_CELLS_SQL = f"""
SELECT line_id, [if(cell LIKE '"%', replace(cell[2:-3], '""', '"'), cell[1:-2])
                 FOR cell IN regexp_extract_all(line_text || ',', '(?:{_FIELD_PATTERN}),')] AS cells
FROM kpi_export
WHERE NOT starts_with(line_text, 'clt_id,')
  AND regexp_full_match(line_text || ',', '(?:(?:{_FIELD_PATTERN}),){{32}}')
"""


def _build_trimmed_cell_sql(field: str) -> str:
    return f"trim(cells[{SUMMARY_FIELDS.index(field) + 1}], ' ')"


def _value(field: str) -> str:
    cell_sql = _build_trimmed_cell_sql(field)
    if field in NUMBER_FIELDS:
        number_sql = f"TRY_CAST({cell_sql} AS DOUBLE)"
        return f"if(regexp_full_match({cell_sql}, '{_NUMBER_PATTERN}') AND isfinite({number_sql}), {number_sql}, NULL)"
    if field in DATE_FIELDS:
        date_sql = f"TRY_CAST({cell_sql} AS DATE)"
        return f"if(length({cell_sql}) = 10 AND {date_sql}::VARCHAR = {cell_sql}, {date_sql}, NULL)"
    return f"if({cell_sql} IN {NULL_MARKERS}, NULL, cells[{SUMMARY_FIELDS.index(field) + 1}])"


def _build_field_audit_sql(field: str) -> str:
    number_sql = _value(field) if field in NUMBER_FIELDS else "NULL::DOUBLE"
    is_missing = f"{_build_trimmed_cell_sql(field)} IN {NULL_MARKERS}"
    return f"""
SELECT '{field}' AS field, count(*) FILTER ({is_missing}) AS missing_cells,
       count(*) FILTER (NOT {is_missing} AND {_value(field)} IS NULL) AS unreadable_cells,
       count({_value(field)}) AS good_cells, min({number_sql}) AS min_value, max({number_sql}) AS max_value
FROM split
"""


KPI_EXPORT_LOAD = f"""
WITH split AS MATERIALIZED ({_SPLIT_CELLS_SQL})
SELECT line_id, {", ".join(f"{_value(field)} AS {field}" for field in SUMMARY_FIELDS)} FROM split
"""

KPI_EXPORT_FIELD_AUDIT = f"""
WITH split AS MATERIALIZED ({_SPLIT_CELLS_SQL})
{"UNION ALL".join(map(_build_field_audit_sql, SUMMARY_FIELDS))}
"""

KPI_EXPORT_RULE_VIOLATIONS = f"""
SELECT line_id, rule.name AS rule_name, clt_id
FROM (
    SELECT line_id, clt_id, unnest([
        {{name: 'half_year_sum',
          gap: last6_months_spend - (last3_months_spend + prior3_months_spend)}},
        {{name: 'tenure', gap: customer_tenure_days - (last_visit - first_visit)}},
        {{name: 'spend_per_visit',
          gap: if(ttl_visit > 0, avg_spend_per_visit - ttl_spend / nullif(ttl_visit, 0), NULL)}},
        {{name: 'growth_3m',
          gap: last3_months_growth_ratio - {build_growth_sql("last3_months_spend", "prior3_months_spend")}}},
        {{name: 'growth_6m',
          gap: last6_months_growth_ratio - {build_growth_sql("last6_months_spend", "prior6_months_spend")}}},
        {{name: 'repeated_id', gap: greatest(namesakes - 1, 0)}}
    ]) AS rule
    FROM (SELECT *, count(clt_id) OVER (PARTITION BY clt_id) AS namesakes FROM ({KPI_EXPORT_LOAD}))
)
WHERE abs(rule.gap) > 0.005
"""
