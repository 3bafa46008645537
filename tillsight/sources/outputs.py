"""Read and write tables in a job's output folder."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import chain, count

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.folders import exists, list_names, mark, generate_scratch_path

log = logging.getLogger(__name__)

CONCURRENT_WRITES = 4


def digest(*settings: object) -> str:
    """Return a short hash of the given settings."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:16]


class Outputs:
    """Named Parquet tables under ``root``, which defaults to a new path in the shared folder.

    Jobs write only their own named tables. Other contents of ``root`` are not modified.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or generate_scratch_path(spark, "run")).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.root}/{name}"

    def new_run(self, name: str, run_time: datetime) -> Outputs:
        """Return outputs under ``<name>_<yyyyMMdd_HHmmss>``, with a numeric suffix if it exists."""
        base_path = self.path(f"{name}_{run_time:%Y%m%d_%H%M%S}")
        paths = chain([base_path], (f"{base_path}_{suffix}" for suffix in count(2)))
        return Outputs(
            self.spark, next(path for path in paths if not exists(self.spark, path))
        )

    def pinned_to(self, name: str, *settings: object) -> Outputs:
        """These outputs, unless the growing table ``name`` was begun here under other settings."""
        folder = self.path(f"_settings/{name}")
        settings_hash = digest(*settings)
        stored_hashes = list_names(self.spark, folder)
        if not stored_hashes:
            mark(self.spark, f"{folder}/{settings_hash}")
        elif stored_hashes != [settings_hash]:
            raise ValueError(
                f"{self.path(name)} was begun with other settings; use a new folder"
            )
        return self

    def read(self, name: str) -> DataFrame:
        """Read a previously written table."""
        return self.spark.read.parquet(self.path(name))

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a table, overwriting any existing or partially written data."""
        writer = rows.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.path(name), "overwrite", list(partition_by) or None)
        log.info("wrote %s", self.path(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write independent tables concurrently, so that small ones don't leave cores idle."""
        with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(self.write), name, rows
                )
                for name, rows in tables.items()
            ]
            for future in futures:
                future.result()

    def store(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back."""
        self.write(name, rows, partition_by)
        return self.spark.read.schema(rows.schema).parquet(self.path(name))
