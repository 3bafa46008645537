"""Fault injection helpers that simulate mid-write application crashes and corrupt files."""

from collections.abc import Callable, Iterable
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from tillsight.sources import commits, snapshots
from tillsight.sources.outputs import Outputs


@contextmanager
def _crash_after(owner, step: str, is_fatal: Callable[[str], bool]):
    original = getattr(owner, step)

    def call_then_crash(first_arg, target, *args):
        original(first_arg, target, *args)
        if is_fatal(target):
            raise RuntimeError("stopped on purpose")

    with patch.object(owner, step, call_then_crash):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def crash_after_write(table_name: str):
    """Inject and expect a crash after the table's files are written but before they are committed."""
    return _crash_after(
        Outputs, "write", lambda written_table: written_table == table_name
    )


def crash_after_commit(table_name: str, label: str):
    """Inject and expect a crash after the table commits a batch but before Spark checkpoints it."""
    return _crash_after(
        commits,
        "mark",
        lambda marker: f"/{table_name}/" in marker and marker.endswith(label),
    )


@contextmanager
def stopped_before_finishing(partition: str):
    """Inject and expect a crash after a snapshot is written but before it is marked complete."""
    original = snapshots.mark_finished

    def crash_or_mark_finished(spark, path):
        if path.endswith(partition):
            raise RuntimeError("stopped on purpose")
        original(spark, path)

    with patch.object(snapshots, "mark_finished", crash_or_mark_finished):
        with pytest.raises(RuntimeError, match="stopped on purpose"):
            yield


@contextmanager
def unreadable(files: Iterable[Path]):
    """Temporarily corrupt Parquet row data so that scans fail. Footers are left intact."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        footer_size = 8 + int.from_bytes(content[-8:-4], "little")
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
        file.write_bytes(
            content[:4]
            + b"\xff" * (len(content) - footer_size - 4)
            + content[-footer_size:]
        )
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)
