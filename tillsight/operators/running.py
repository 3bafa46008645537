"""Persisted totals with exact distinct counts, updated incrementally per load or batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.rollup import COUNTS, GROUP, add_up, merge_partial_rollups
from tillsight.relational import cached, lacking, measured, union_all
from tillsight.sources.commits import KeyedTable, PartitionedTable, customer_bucket
from tillsight.sources.outputs import Outputs


class RunningTotals:
    """Maintains one row of sums and distinct counts per key in the ``totals`` table.

    A load may have any number of rows per key, with amounts and, in each of ``count_columns``, an
    array of members such as visits or items. A journal stores the amounts, and records each member
    only in the load where it first appears. ``merge_fn`` aggregates partial totals. Both tables are
    partitioned by ``partition_expr``, and a load reads only the affected partitions.
    """

    def __init__(
        self,
        outputs: Outputs,
        name: str,
        keys: Sequence[str],
        partition_expr: Column,
        count_columns: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self.totals = KeyedTable(outputs, name, keys, partition_expr)
        self._journal = PartitionedTable(outputs, f"{name}_journal", partition_expr)
        self._keys = list(keys)
        self._counters = count_columns
        self._fold = merge_fn

    def add(self, label: str, batch_df: DataFrame) -> DataFrame:
        """Apply a load exactly once and return the affected keys.

        The journal is written first and the totals are derived from it, so if a run fails between
        the two writes, the next run completes the update.
        """
        if label not in self._journal.labels:
            self._record(label, batch_df)
        journal_df = self._journal.written_by(label)
        self.totals.merge(label, self._totals(journal_df), self._fold)
        return journal_df.select(*self._keys)

    def _record(self, label: str, batch_df: DataFrame) -> None:
        """Append one row of amounts per key and one row per new member to the journal."""
        with cached(batch_df), measured(self._members(batch_df).distinct()) as members:
            if self._journal.labels:
                existing_df = self._journal.read(self._journal.parts_of(members))
                members = lacking(members, self._members(existing_df))
            singleton_arrays = {
                name: F.when(F.col("counter") == index, F.array("member"))
                for index, name in enumerate(self._counters)
            }
            amounts = self._fold(
                batch_df.withColumns(dict.fromkeys(self._counters, F.lit(0)))
            )
            new_members = members.withColumns(singleton_arrays).drop(
                "counter", "member"
            )
            self._journal.add(
                label, union_all([amounts.drop(*self._counters), new_members])
            )

    def _members(self, df: DataFrame) -> DataFrame:
        """Explode to one row per member, so that a skewed key is distributed across tasks."""
        arrays = F.posexplode(F.array(*self._counters)).alias("counter", "members")
        return df.select(*self._keys, arrays).select(
            *self._keys, "counter", F.explode("members").alias("member")
        )

    def _totals(self, journal_df: DataFrame) -> DataFrame:
        counts = {
            name: F.coalesce(F.array_size(name), F.lit(0)) for name in self._counters
        }
        return self._fold(journal_df.withColumns(counts))


class RunningRollup(RunningTotals):
    """Incremental customer-store rollup in cents, updated from ``build_partial_rollups`` output.

    The initial load is by far the largest, so it is journaled as is, without exploding its members.
    """

    def __init__(self, outputs: Outputs, name: str, buckets: int):
        super().__init__(outputs, name, GROUP, customer_bucket(buckets), COUNTS, add_up)

    def _record(self, label: str, batch_df: DataFrame) -> None:
        if self._journal.labels:
            super()._record(label, batch_df)
        else:
            self._journal.add(label, batch_df)

    def _totals(self, journal_df: DataFrame) -> DataFrame:
        return (
            super()._totals(journal_df)
            if self.totals.labels
            else merge_partial_rollups(journal_df)
        )
