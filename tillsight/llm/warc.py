"""Writing pages to deduplicated ``.warc.gz`` archives, and reading captures back.

Tasks stream their files through pyarrow's file systems, so a folder is a path that all executors
share, or a ``file``, ``hdfs``, ``s3`` or ``gs`` address.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime
from itertools import chain

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.llm.blocks import text_blocks
from tillsight.llm.frames import settle
from tillsight.llm.hot_keys import skew_join
from tillsight.llm.warc_format import decode_record, encode_record, gzip_members

UNKNOWN_TIME = datetime(1970, 1, 1)

_CAPTURES_SCHEMA = (
    "page_id long, url string, captured_at timestamp_ntz, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, offset long, length long"
)
_BUFFER_BYTES = 2**22


def write_archives(
    pages: DataFrame,
    folder: str,
    least_revisit_bytes: int = 100,
    archive_bytes: int = 10**9,
    compression_level: int = 3,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url``, ``html`` and, if there, ``captured_at``.

    Of pages with equal payloads of at least ``least_revisit_bytes``, that with the least id is the
    response and the others revisit it. Only digests are grouped to find them. A task starts a new
    archive after ``archive_bytes``.

    Returns the manifest, with ``archive``, ``n_records`` and ``n_bytes``, which is also stored in
    ``folder/manifest``. Every attempt of a task writes under names of its own, and only the files
    in the manifest count. A folder that already has a manifest is refused.

    A null html is empty, a null url is ``about:blank``, and a missing time (UTC) is
    ``UNKNOWN_TIME``. A row with a null id is always a response, and so is each repeat of a
    response's row. Other columns are ignored, and no rows give no archives.
    """
    time = F.col("captured_at") if "captured_at" in pages.columns else F.lit(None)
    unknown = F.lit(UNKNOWN_TIME.isoformat()).cast("timestamp_ntz")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce(time.cast("timestamp_ntz"), unknown).alias("captured_at"),
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        F.sha2(payload, 256).alias("digest"),
    )
    revisits = _find_revisits(
        captures.where(F.col("payload_bytes") >= least_revisit_bytes)
    )
    folder = folder.rstrip("/")

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[block] for batch in batches for block in text_blocks(batch["payload"])
        )
        rows = chain.from_iterable(block.to_pylist() for block in blocks)
        records = (encode_record(page, compression_level) for page in rows)
        for first in records:
            archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            yield _write_archive(archive, chain([first], records), archive_bytes)

    schema = "archive string, n_records long, n_bytes long"
    written = captures.join(revisits, ["page_id", "digest"], "left").mapInArrow(
        write_records, schema
    )
    written.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(schema).parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """A row for each response and revisit in the files that the column ``archive`` names.

    ``payload_bytes`` and ``payload_digest`` describe the full payload even for a revisit, whose
    ``payload`` is null and whose ``refers_to`` is the response's page. ``offset`` and ``length``
    locate the compressed record. Each file is read once, by one task; null names none. A damaged
    archive fails the job.
    """
    struct = StructType.fromDDL(_CAPTURES_SCHEMA + ", payload binary" * with_payload)
    schema = to_arrow_schema(struct)

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            for capture in _read_archive(archive):
                rows.append(capture)
                held += capture["length"] + len(capture["payload"] or b"")
                if held >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    archives = manifest.select("archive").dropna().distinct()
    return archives.repartition(max(archives.count(), 1)).mapInArrow(
        read_records, struct
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """``page_id``, ``digest`` and the ``original`` capture of each page that repeats another."""
    identified = settle(
        captures.drop("payload", "payload_bytes").dropna(subset="page_id")
    )
    first = F.min(F.struct("page_id", "captured_at", "url")).alias("original")
    groups = identified.groupBy("digest").agg(first, F.max("page_id").alias("last"))
    repeated = settle(groups.where(F.col("last") > F.col("original.page_id")))
    copies = skew_join(identified, repeated, ["digest"], "page_id")
    later = copies.where(F.col("page_id") > F.col("original.page_id"))
    return settle(later.select("page_id", "digest", "original").distinct())


def _write_archive(
    archive: str, records: Iterator[bytes], archive_bytes: int
) -> pa.RecordBatch:
    """Write records until there are none or the archive is full, and return its manifest row."""
    files, path = pyarrow.fs.FileSystem.from_uri(archive)
    files.create_dir(path.rpartition("/")[0])
    n_records = n_bytes = 0
    with files.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for record in records:
            n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
            if n_bytes >= archive_bytes:
                break
    return pa.record_batch(
        {"archive": [archive], "n_records": [n_records], "n_bytes": [n_bytes]}
    )


def _read_archive(archive: str) -> Iterator[dict]:
    files, path = pyarrow.fs.FileSystem.from_uri(archive)
    with files.open_input_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for offset, length, record in gzip_members(stream):
            if capture := decode_record(record):
                yield capture | {"archive": archive, "offset": offset, "length": length}
