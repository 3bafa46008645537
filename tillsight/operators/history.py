"""Customer segment history, stored as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.periods import month_end, month_index
from tillsight.sources.commits import KeyedTable
from tillsight.sources.folders import materialize
from tillsight.sources.outputs import Outputs


class SegmentHistory:
    """An SCD2 table with one row per customer and continuous interval in a segment.

    Each monthly merge upserts only the intervals it opens or closes. Unchanged customers need no
    writes.
    """

    def __init__(self, outputs: Outputs, name: str = "segment_history"):
        self._table = KeyedTable(outputs, name, ["clt_id", "valid_from"])

    @property
    def months(self) -> list[date]:
        """The month ends merged so far, oldest first."""
        return [date.fromisoformat(label) for label in self._table.labels]

    def pending(self, months: Sequence[date]) -> list[date]:
        """Return the month ends not yet merged. They must extend the history without gaps."""
        pending_months = sorted(set(months) - set(self.months))
        for earlier, later in pairwise([*self.months[-1:], *pending_months]):
            if later != month_end(earlier, 1):
                raise ValueError(f"the month end {later} does not follow {earlier}")
        return pending_months

    def merge(self, assignments: DataFrame, months: Sequence[date]) -> None:
        """Merge rows of ``run_date``, ``clt_id`` and ``cluster_id``, with one commit per month.

        Changes for all pending months are computed together in a single shuffle by customer.
        """
        pending_months = self.pending(months)
        if not pending_months:
            return
        new_assignments = assignments.filter(
            F.col("run_date").isin(pending_months) & F.isnotnull("cluster_id")
        )
        intervals = materialize(self._stays(new_assignments))
        for month in pending_months:
            is_start = F.col("valid_from") == month
            is_end = F.col("valid_to") == month
            changes = intervals.filter(is_start | is_end).withColumn(
                "valid_to", F.when(is_end, month)
            )
            self._table.upsert(month.isoformat(), changes)

    def read(self) -> DataFrame:
        """Read the intervals. ``valid_to`` is an exclusive month end, or null if still open."""
        intervals = self._table.read()
        end_date = F.coalesce("valid_to", F.lit(month_end(self.months[-1], 1)))
        return intervals.withColumn(
            "month_ends", month_index(end_date) - month_index("valid_from")
        )

    def _stays(self, assignments: DataFrame) -> DataFrame:
        """Merge each customer's open interval and new assignments into continuous intervals."""
        intervals = assignments.select("clt_id", "cluster_id", "run_date")
        intervals = intervals.withColumn("valid_from", F.col("run_date"))
        if self.months:
            open_intervals = (
                self._table.read().filter(F.isnull("valid_to")).drop("valid_to")
            )
            intervals = intervals.unionByName(
                open_intervals.withColumn("run_date", F.lit(self.months[-1]))
            )
        # Gaps and islands: a customer has at most one row per month, so the month index minus the
        # row number is constant within an interval.
        segment_window = Window.partitionBy("clt_id", "cluster_id").orderBy("run_date")
        return (
            intervals.withColumn(
                "stay", month_index("run_date") - F.row_number().over(segment_window)
            )
            .groupBy("clt_id", "cluster_id", "stay")
            .agg(
                F.min("valid_from").alias("valid_from"),
                F.last_day(F.add_months(F.max("run_date"), 1)).alias("valid_to"),
            )
            .select("clt_id", "valid_from", "valid_to", "cluster_id")
        )
