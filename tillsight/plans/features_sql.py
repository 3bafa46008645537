"""DuckDB SQL equivalents of the feature reports, using the default settings."""

from tillsight.plans.export_sql import KPI_EXPORT_LOAD
from tillsight.plans.kpis_sql import IDENTIFIED_CUSTOMER_KPIS
from tillsight.sources.schemas import FEATURES

FEATURES_NOT_NULL = " AND ".join(f"{feature} IS NOT NULL" for feature in FEATURES)
USABLE_RECORDS = f"SELECT * FROM ({KPI_EXPORT_LOAD}) WHERE clt_id IS NOT NULL AND {FEATURES_NOT_NULL}"


def build_feature_unpivot_sql(source_sql: str) -> str:
    """Build a query that unpivots the features into ``feature`` (name) and ``x`` (value)."""
    values_sql = ", ".join(f"{feature}::DOUBLE" for feature in FEATURES)
    return f"SELECT *, unnest({list(FEATURES)}) AS feature, unnest([{values_sql}]) AS x FROM ({source_sql})"


FEATURE_NAMES = f"SELECT unnest({list(FEATURES)}) AS feature"

CLUSTERING_INPUT = (
    f"SELECT line_id, clt_id, {', '.join(FEATURES)} FROM ({USABLE_RECORDS})"
)

CLUSTERING_FUNNEL = f"""
SELECT count(*) AS loaded_rows, count(clt_id) AS rows_with_id,
       count(clt_id) FILTER ({FEATURES_NOT_NULL}) AS usable_rows,
       rows_with_id - usable_rows AS removed_for_features
FROM ({KPI_EXPORT_LOAD})
"""

FEATURE_SCALER_PARAMS = f"""
SELECT feature, count(x) AS row_count, if(min(x) = max(x), min(x), avg(x)) AS mean,
       if(min(x) = max(x), 0, stddev_pop(x)) AS std, if(std = 0, 1, std) AS scale
FROM ({FEATURE_NAMES}) LEFT JOIN ({build_feature_unpivot_sql(CLUSTERING_INPUT)}) USING (feature)
GROUP BY feature
"""


def build_z_scores_sql(source_sql: str) -> str:
    """Extend ``build_feature_unpivot_sql`` with z-score ``z``, using the export-fitted scaler."""
    return f"""
SELECT v.*, (x - mean) / scale AS z
FROM ({build_feature_unpivot_sql(source_sql)}) v JOIN ({FEATURE_SCALER_PARAMS}) USING (feature)
"""


EXPORT_Z_SCORES = build_z_scores_sql(CLUSTERING_INPUT)

STANDARDIZED_FEATURES = f"""
SELECT line_id, clt_id, {", ".join(f"max(z) FILTER (feature = '{f}') AS z_{f}" for f in FEATURES)}
FROM ({EXPORT_Z_SCORES})
GROUP BY line_id, clt_id
"""

FEATURE_VARIANCE = f"""
SELECT feature, var_pop(z) AS variance
FROM ({FEATURE_NAMES}) LEFT JOIN ({EXPORT_Z_SCORES}) USING (feature)
GROUP BY feature
"""

FEATURE_OUTLIERS = f"""
SELECT line_id, feature, clt_id, x AS feature_value, z AS z_score
FROM ({EXPORT_Z_SCORES})
WHERE abs(z) > 3
"""

FEATURE_CORRELATION = f"""
WITH scaled AS MATERIALIZED ({EXPORT_Z_SCORES}),
found AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           if(max(a.z) > 0 AND max(b.z) > 0, avg(a.z * b.z), NULL) AS correlation
    FROM scaled a JOIN scaled b USING (line_id)
    GROUP BY a.feature, b.feature
)
SELECT *
FROM (SELECT feature AS feature_a, unnest({list(FEATURES)}) AS feature_b FROM ({FEATURE_NAMES}))
LEFT JOIN found USING (feature_a, feature_b)
"""

FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT feature, x, x AS exported, NULL AS sold FROM ({build_feature_unpivot_sql(CLUSTERING_INPUT)})
    UNION ALL
    SELECT feature, x, NULL, x FROM ({build_feature_unpivot_sql(IDENTIFIED_CUSTOMER_KPIS)}) WHERE {FEATURES_NOT_NULL}
),
gaps AS (
    SELECT *, count(exported) OVER so_far / nullif(count(exported) OVER whole, 0)
              - count(sold) OVER so_far / nullif(count(sold) OVER whole, 0) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, avg(exported) AS export_mean, avg(sold) AS sales_mean,
       (sales_mean - export_mean) / nullif(stddev_pop(exported), 0) AS mean_shift,
       max(abs(gap)) AS max_gap
FROM ({FEATURE_NAMES}) LEFT JOIN gaps USING (feature)
GROUP BY feature
"""
