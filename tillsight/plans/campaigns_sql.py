"""DuckDB SQL equivalent of the customer item offers, using the default settings."""

from tillsight.plans.kpis_sql import NET_SALES_LINES
from tillsight.plans.sales_scoring_sql import SCORE_SALES_CUSTOMERS

CUSTOMER_ITEM_OFFERS = f"""
WITH members AS MATERIALIZED (
    SELECT clt_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS customers
    FROM ({SCORE_SALES_CUSTOMERS})
    WHERE cluster_id IS NOT NULL
),
bought AS MATERIALIZED (
    SELECT DISTINCT clt_id, cluster_id, item_detail_id
    FROM ({NET_SALES_LINES}) JOIN members USING (clt_id)
    WHERE ttl_dollars > 0
)
SELECT clt_id,
       row_number() OVER (PARTITION BY clt_id ORDER BY segment_buyers DESC, item_detail_id)::INT
           AS offer_rank,
       cluster_id, item_detail_id, segment_buyers, 100 * segment_buyers / customers AS buyer_pct
FROM members
JOIN (SELECT cluster_id, item_detail_id, count(*) AS segment_buyers FROM bought GROUP BY ALL)
    USING (cluster_id)
ANTI JOIN bought USING (clt_id, item_detail_id)
QUALIFY offer_rank <= 5
"""
