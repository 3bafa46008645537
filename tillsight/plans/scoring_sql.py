"""DuckDB SQL equivalents of the reports on existing centroids, using the default settings."""

from tillsight.functions.kpis import SPEND_BUCKETS
from tillsight.plans.features_sql import (
    FEATURES_NOT_NULL,
    FEATURE_NAMES,
    USABLE_RECORDS,
    build_feature_unpivot_sql,
    build_z_scores_sql,
)
from tillsight.sources.schemas import FEATURES


def build_cluster_assignment_sql(source_sql: str, key_cols: str) -> str:
    """Build SQL that adds ``cluster_id``, ``squared_distance`` and the standardised ``point`` vector."""
    return f"""
WITH customers AS MATERIALIZED ({source_sql}),
distances AS (
    SELECT {key_cols}, cluster_id, list(z ORDER BY feature) AS point,
           list_sum(list((z - centre) ** 2 ORDER BY feature)) AS squared_distance
    FROM ({build_z_scores_sql(f"SELECT * FROM customers WHERE {FEATURES_NOT_NULL}")})
    JOIN (SELECT cluster_id, feature, x AS centre FROM ({build_feature_unpivot_sql("FROM start_centres")}))
    USING (feature)
    GROUP BY {key_cols}, cluster_id
),
nearest AS (
    SELECT * FROM distances
    WHERE isfinite(squared_distance)
    QUALIFY row_number() OVER (PARTITION BY {key_cols} ORDER BY squared_distance, cluster_id) = 1
)
SELECT * FROM customers LEFT JOIN nearest USING ({key_cols})
"""


_LABELLED_RECORDS = build_cluster_assignment_sql(USABLE_RECORDS, "line_id")

ASSIGN_TO_CENTROIDS = (
    f"SELECT line_id, clt_id, cluster_id, squared_distance FROM ({_LABELLED_RECORDS})"
)

LLOYD_STEP_PROFILE = f"""
SELECT cluster_id, count(line_id) AS customers, coalesce(sum(squared_distance), 0) AS inertia,
       {", ".join(f"avg({feature}) AS mean_{feature}" for feature in FEATURES)},
       coalesce(sum(ttl_spend), 0) AS sum_ttl_spend
FROM (SELECT cluster_id FROM start_centres) LEFT JOIN ({_LABELLED_RECORDS}) USING (cluster_id)
GROUP BY cluster_id
"""

SEGMENT_STORE_MIX = f"""
SELECT *, 100 * customers / sum(customers) OVER (PARTITION BY main_store) AS store_share_pct,
       store_share_pct / 100 * sum(customers) OVER ()
           / sum(customers) OVER (PARTITION BY cluster_id) AS lift
FROM (
    SELECT main_store, cluster_id, count(*) AS customers, sum(ttl_spend) AS ttl_spend
    FROM ({_LABELLED_RECORDS})
    GROUP BY main_store, cluster_id
)
"""

_BUCKET_SHARES = ", ".join(
    f"100 * coalesce(sum({bucket}_spend), 0)"
    " / if(abs(sum(ttl_spend)) > 0.005, sum(ttl_spend), NULL)"
    f" AS {bucket}_spend_pct"
    for bucket in SPEND_BUCKETS
)

SEGMENT_PRICE_MIX = f"""
SELECT cluster_id, clt_type, count(*) AS customers, sum(ttl_spend) AS ttl_spend, {_BUCKET_SHARES}
FROM ({_LABELLED_RECORDS})
GROUP BY cluster_id, clt_type
"""

SEGMENT_EXEMPLARS = f"""
SELECT cluster_id,
       row_number() OVER (PARTITION BY cluster_id ORDER BY squared_distance, line_id)::INT
           AS exemplar_rank,
       line_id, clt_id, squared_distance, {", ".join(FEATURES)}
FROM ({_LABELLED_RECORDS})
QUALIFY exemplar_rank <= 10
"""

# Computes the silhouette directly from all pairwise distances, so only suitable for small tables.
SEGMENT_SILHOUETTE = f"""
WITH points AS MATERIALIZED (SELECT line_id, cluster_id, point FROM ({_LABELLED_RECORDS})),
mean_distances AS (
    SELECT p.line_id, p.cluster_id = q.cluster_id AS own,
           avg(list_distance(p.point, q.point) ** 2) AS distance
    FROM points p JOIN points q ON p.line_id <> q.line_id
    GROUP BY p.line_id, p.cluster_id, q.cluster_id
),
scores AS (
    SELECT line_id, min(distance) FILTER (own) AS a, min(distance) FILTER (NOT own) AS b,
           (b - a) / nullif(greatest(a, b), 0) AS silhouette
    FROM mean_distances
    GROUP BY line_id
)
SELECT cluster_id, count(*) AS customers, avg(coalesce(silhouette, 0)) AS mean_silhouette,
       count(*) FILTER (silhouette < 0) AS misfit_rows
FROM points LEFT JOIN scores USING (line_id)
GROUP BY cluster_id
"""

FEATURE_SEPARATION = f"""
SELECT feature, max(centre) - min(centre) AS range_in_std,
       sum(size * centre * centre) / sum(size) AS explained_share
FROM ({FEATURE_NAMES})
LEFT JOIN (
    SELECT feature, count(*) AS size, avg(z) AS centre
    FROM ({build_z_scores_sql(_LABELLED_RECORDS)})
    GROUP BY feature, cluster_id
) USING (feature)
GROUP BY feature
"""
