"""A Parquet snapshot table partitioned by run date, with a completion marker per partition."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillsight.sources.folders import is_finished, list_names, mark_finished
from tillsight.sources.outputs import Outputs


class SnapshotTable:
    """Snapshots partitioned by ``run_date``. Each is valid only once it has a completion marker."""

    def __init__(self, outputs: Outputs, name: str, schema: str):
        self._spark = outputs.spark
        self._path = outputs.path(name)
        self._schema = schema

    def has(self, run_date: date) -> bool:
        """Return whether a completed snapshot exists for ``run_date``."""
        return is_finished(self._spark, self._partition(run_date))

    def replace(self, run_dates: Sequence[date], rows: DataFrame) -> None:
        """Overwrite the partitions for ``run_dates`` in one job, leaving the others unchanged."""
        files_by_partition = {
            path: list_names(self._spark, path)
            for path in map(self._partition, run_dates)
        }
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._path, "overwrite", "run_date")
        for partition, old_files in files_by_partition.items():
            # Dynamic partition overwrite skips dates with no rows, so clear them explicitly.
            if list_names(self._spark, partition) == old_files:
                rows.drop("run_date").limit(0).write.parquet(partition, "overwrite")
            mark_finished(self._spark, partition)

    def read(self, run_dates: Sequence[date]) -> DataFrame:
        """Read the snapshots for the given completed dates, with ``run_date`` as the first column."""
        reader = self._spark.read.schema(f"{self._schema}, run_date date")
        rows = reader.option("basePath", self._path).parquet(
            *map(self._partition, run_dates)
        )
        return rows.select("run_date", *rows.columns[:-1])

    def _partition(self, run_date: date) -> str:
        return f"{self._path}/run_date={run_date}"
