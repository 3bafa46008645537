"""CSV I/O for job outputs: the KPI summary and the labelled customers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.outputs import Outputs
from tillsight.sources.schemas import SUMMARY_SCHEMA, TEXT_FIELDS

log = logging.getLogger(__name__)

# RFC 4180 quoting. Spark's defaults would escape with backslashes and strip spaces from IDs.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each), so limit their size.
MAX_FILE_ROWS = 500_000


def overwrite_csv(outputs: Outputs, name: str, rows: DataFrame) -> str:
    """Overwrite a CSV folder and return its path. The file names sort in row order."""
    path = outputs.path(name)
    rows.write.options(**CSV_OPTIONS, maxRecordsPerFile=MAX_FILE_ROWS).csv(
        path, "overwrite"
    )
    log.info("wrote %s", path)
    return path


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a KPI summary written by this library, failing on an invalid header or cell.

    String columns in the summary are never null, so empty cells are read as empty strings there and
    as null in numeric columns. There is no null sentinel, so an ID such as 'NULL' is preserved.
    """
    reader = spark.read.schema(SUMMARY_SCHEMA).options(**CSV_OPTIONS)
    rows = reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
    return rows.fillna("", list(TEXT_FIELDS))
