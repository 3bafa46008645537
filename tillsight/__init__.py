"""Customer KPIs and k-means segmentation for retail sales, on Spark."""

from tillsight.settings import KpiSettings, SegmentSettings
from tillsight.sources.tables import Sources

__all__ = ["KpiSettings", "SegmentSettings", "Sources"]
