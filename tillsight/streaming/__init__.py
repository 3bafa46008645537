"""Structured Streaming jobs.

Each call processes the files that have arrived since the last call with the same ``output_dir``
and then stops, so data freshness depends on the job schedule.

Sales are joined inside ``foreachBatch`` and state is persisted in Parquet tables, not in a
stream-stream join's state store. A batch join can prune the other side to the batch's dates, split
an oversized receipt and spill to disk, and late-arriving rows are never dropped.
"""

from tillsight.streaming.kpis import (
    stream_customer_main_store,
    stream_customer_store_rollup,
    stream_store_daily_sales,
)
from tillsight.streaming.matching import stream_net_sales_lines, stream_unmatched_lines
from tillsight.streaming.segments import stream_centre_update, stream_segment_scoring

__all__ = [
    "stream_centre_update",
    "stream_customer_main_store",
    "stream_customer_store_rollup",
    "stream_net_sales_lines",
    "stream_segment_scoring",
    "stream_store_daily_sales",
    "stream_unmatched_lines",
]
