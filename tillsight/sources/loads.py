"""Incremental load windows over the ``loaded_at`` ingestion timestamp of the sales tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.periods import timestamp_ntz_literal


@dataclass(frozen=True)
class LoadWindow:
    """A half-open ``[start, end)`` interval of ``loaded_at``. None leaves that side unbounded."""

    number: int
    start: datetime | None
    end: datetime | None

    @property
    def label(self) -> str:
        """The commit label that identifies this load."""
        return "..".join(
            bound.isoformat() if bound else "open" for bound in (self.start, self.end)
        )

    def rows(self, table: DataFrame) -> DataFrame:
        """Return the rows loaded within this window."""
        if self.start:
            table = table.filter(
                F.col("loaded_at") >= timestamp_ntz_literal(self.start)
            )
        return (
            table.filter(F.col("loaded_at") < timestamp_ntz_literal(self.end))
            if self.end
            else table
        )

    def earlier_rows(self, table: DataFrame) -> DataFrame:
        """Return the rows loaded before this window."""
        return table.filter(
            F.col("loaded_at") < timestamp_ntz_literal(self.start)
            if self.start
            else "false"
        )


def build_load_windows(
    *cutoffs: datetime, with_rest: bool = True
) -> tuple[LoadWindow, ...]:
    """Build windows, numbered from 1, ending at each cutoff, plus an optional open-ended window.

    A committed load is never reprocessed. While the sales tables are still growing, pass
    ``with_rest=False`` and add one cutoff per run.
    """
    if any(later <= earlier for earlier, later in pairwise(cutoffs)):
        raise ValueError("the cuts between loads must rise")
    bounds = [None, *cutoffs, None] if with_rest else [None, *cutoffs]
    return tuple(
        LoadWindow(number, *interval)
        for number, interval in enumerate(pairwise(bounds), start=1)
    )


def get_pending_loads(
    loads: Sequence[LoadWindow], finished: Sequence[str]
) -> Sequence[LoadWindow]:
    """Return the loads after ``finished``, rejecting changed windows to prevent double counting."""
    starts = [load.start for load in loads]
    ends = [load.end for load in loads]
    if starts != [None, *ends[:-1]] or None in ends[:-1]:
        raise ValueError("the loads must follow each other from the very beginning")
    if any(load.label != label for load, label in zip(loads, finished)):
        raise ValueError(f"the table was built from other loads: {', '.join(finished)}")
    return loads[len(finished) :]
