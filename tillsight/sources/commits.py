"""Parquet tables with exactly-once writes for incremental loads and micro-batches.

Each write goes to its own ``commit=<n>`` folder and is committed by creating a marker file with its
label. Interrupted writes are therefore invisible to readers, and already committed labels are
skipped. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.relational import join_null_safe, measured, get_top_n_per_group
from tillsight.sources.folders import list_names, mark
from tillsight.sources.outputs import Outputs

CUSTOMER_BUCKETS = 8


def customer_bucket(buckets: int) -> Column:
    """Return the hash bucket of ``clt_id``."""
    return F.pmod(F.xxhash64("clt_id"), F.lit(buckets))


def _rebalance_by_partition(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", F.col("part"))


class AppendTable:
    """An append-only table. Pass ``schema`` if partitioned writes may all be empty."""

    def __init__(self, outputs: Outputs, name: str, schema: str | None = None):
        self._outputs = outputs
        self._name = name
        self._schema = schema
        self.path = outputs.path(name)
        markers = list_names(outputs.spark, f"{self.path}/_commits")
        # Commit labels, oldest first.
        self.labels = [unquote(marker.partition("-")[2]) for marker in markers]

    def append(
        self, label: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``rows``, unless ``label`` is already committed."""
        if label not in self.labels:
            commit_id = len(self.labels) + 1
            self._write(f"{self._name}/commit={commit_id}", rows, partition_by)
            mark(
                self._outputs.spark,
                f"{self.path}/_commits/{commit_id:09d}-{quote(label, safe='')}",
            )
            self.labels.append(label)
            self._schema = rows.schema

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.written_by(*self.labels)

    def written_by(self, *labels: str) -> DataFrame:
        """Read the rows committed under the given labels."""
        return self._scan([self._folder(label) for label in labels]).drop("commit")

    def _write(self, name: str, rows: DataFrame, partition_by: Sequence[str]) -> None:
        self._outputs.write(name, rows, partition_by)

    def _folder(self, label: str) -> str:
        return f"{self.path}/commit={self.labels.index(label) + 1}"

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"nothing has been written to {self.path} yet")
        reader = self._outputs.spark.read.option("basePath", self.path)
        return reader.load(folders, "parquet", self._schema)


class PartitionedTable(AppendTable):
    """A table partitioned by the integer expression ``partition``, to allow partition pruning.

    A commit appends a fragment to each partition it has rows for. For partitions in ``whole``, the
    new fragment supersedes the earlier ones. Full table scans do not require ``partition``.
    """

    def __init__(self, outputs: Outputs, name: str, partition: Column | None = None):
        super().__init__(outputs, name)
        self._partition = (F.lit(0) if partition is None else partition).cast("int")
        self._pieces: dict[int, list[str]] = {}
        for label in self.labels:
            self._list_pieces(label)

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition IDs of ``rows``."""
        return [
            partition_id
            for (partition_id,) in rows.select(self._partition).distinct().collect()
        ]

    def add(
        self,
        label: str,
        rows: DataFrame,
        whole: Collection[int] = (),
        spread: Callable[[DataFrame], DataFrame] = _rebalance_by_partition,
    ) -> None:
        """Write ``rows``, unless ``label`` is already committed.

        ``spread`` receives the rows with their ``part`` column and repartitions them for the write.
        """
        if label not in self.labels:
            repartitioned = spread(rows.withColumn("part", self._partition))
            flagged = repartitioned.withColumn("whole", F.col("part").isin(*whole))
            self.append(label, flagged, ["whole", "part"])
            self._list_pieces(label)

    def read(self, partition_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        return self._scan(
            [
                fragment
                for fragments in self._live(partition_ids)
                for fragment in fragments
            ]
        ).drop("commit")

    def _write(self, name: str, rows: DataFrame, partition_by: Sequence[str]) -> None:
        super()._write(name, rows, partition_by)
        if not self._subfolders(self._outputs.path(name)):
            # An empty partitioned write creates no data files; add one for schema inference.
            super()._write(
                f"{name}/whole=false/part=0", rows.drop(*partition_by).limit(0), ()
            )

    def _subfolders(self, folder: str) -> list[str]:
        return [name for name in list_names(self._outputs.spark, folder) if "=" in name]

    def _list_pieces(self, label: str) -> None:
        folder = self._folder(label)
        for mode_folder in self._subfolders(folder):
            for partition_folder in self._subfolders(f"{folder}/{mode_folder}"):
                partition_id = int(partition_folder.removeprefix("part="))
                prior_fragments = (
                    []
                    if mode_folder == "whole=true"
                    else self._pieces.get(partition_id, [])
                )
                self._pieces[partition_id] = [
                    *prior_fragments,
                    f"{folder}/{mode_folder}/{partition_folder}",
                ]

    def _live(self, partition_ids: Collection[int] | None) -> list[list[str]]:
        return [
            fragments
            for partition_id, fragments in self._pieces.items()
            if partition_ids is None or partition_id in partition_ids
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders and self._pieces:
            return self._scan(self._live(None)[0][:1]).limit(0)
        return super()._scan(folders).drop("whole", "part")


class KeyedTable(PartitionedTable):
    """A merge-on-read table with one current row per key. Key comparison is null-safe.

    An upsert writes only its own rows, and reads return the latest row per key. Once a partition
    has ``max_pieces`` fragments, the next write compacts it, which caps the number of versions per
    key. ``partition`` must be derived from the key columns.
    """

    def __init__(
        self,
        outputs: Outputs,
        name: str,
        keys: Sequence[str],
        partition: Column | None = None,
        max_pieces: int = 16,
    ):
        super().__init__(outputs, name, partition)
        self._keys = list(keys)
        self._max_pieces = max_pieces

    def read(self, partition_ids: Collection[int] | None = None) -> DataFrame:
        """Read the latest row per key. Large base fragments aren't shuffled if deltas are small."""
        active_fragments = self._live(partition_ids)
        rows = self._scan([fragments[0] for fragments in active_fragments])
        if delta_fragments := [
            fragment for fragments in active_fragments for fragment in fragments[1:]
        ]:
            changes = self._scan(delta_fragments)
            rows = join_null_safe(
                rows, changes.select(*self._keys), self._keys, "left_anti"
            )
            if max(map(len, active_fragments)) > 2:
                changes = get_top_n_per_group(
                    changes, self._keys, [F.desc("commit")], 1, "age"
                )
            rows = rows.unionByName(changes.select(*rows.columns))
        return rows.drop("commit")

    def matching(self, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return current rows matching ``lookup``. Join keys ``on`` must determine the partition."""
        return join_null_safe(
            self.read(self.parts_of(lookup)), lookup.select(*on), on, "left_semi"
        )

    def upsert(self, label: str, rows: DataFrame) -> None:
        """Insert or replace ``rows`` (one per key), unless ``label`` is already committed."""
        partitions_to_compact = [
            partition_id
            for partition_id, fragments in self._pieces.items()
            if len(fragments) >= self._max_pieces
        ]
        if partitions_to_compact:
            unchanged = join_null_safe(
                self.read(partitions_to_compact), rows, self._keys, "left_anti"
            )
            rows = rows.unionByName(unchanged)
        self.add(label, rows, whole=partitions_to_compact)

    def merge(
        self, label: str, changes: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge ``changes`` (one row per key) with existing rows using ``combine``, then upsert."""
        if not self.labels:
            self.upsert(label, changes)
        elif label not in self.labels:
            with measured(changes):
                existing = self.matching(changes, self._keys)
                self.upsert(label, combine(changes.unionByName(existing)))
