"""DuckDB SQL equivalent of the scoring stream's final result with default settings."""

from tillsight.plans.scoring_sql import ASSIGN_TO_CENTROIDS

STREAM_SEGMENT_SCORING = f"""
SELECT clt_id, line_id, cluster_id, squared_distance
FROM ({ASSIGN_TO_CENTROIDS})
QUALIFY line_id = max(line_id) OVER (PARTITION BY clt_id)
"""
