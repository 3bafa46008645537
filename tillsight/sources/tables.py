"""Read input tables from Parquet directories or a catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.sources.binding import ColumnBinding
from tillsight.sources.folders import is_file
from tillsight.sources.schemas import (
    KPI_COLUMNS,
    MASTER_TABLES,
    SEGMENTATION_TABLES,
    TABLES,
)


@dataclass(frozen=True)
class Sources:
    """Input table locations. Jobs also accept a single directory containing all the tables.

    Each location is a directory containing ``<table>.parquet`` or, with ``in_catalog``, a database
    such as ``warehouse.sales``. The master and segmentation locations default to the sales
    location. ``tables`` overrides the path or fully qualified name of individual tables.

    Column matching ignores case, spaces and underscores. Use ``column_names`` to map other names,
    for example ``{"fiscal_calendar.calendar_date": "Date"}``.

    To replace the kpi_export table, point ``export_files`` at raw CSV files or ``export_records``
    at a typed table written by a load or intake job. Streams process their backlog in micro-batches
    of at most ``max_batch_bytes``.
    """

    sales: str
    master: str | None = None
    segmentation: str | None = None
    export_files: str | None = None
    in_catalog: bool = False
    max_batch_bytes: int = 64 * 2**30
    export_records: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, sources: SourcesOrFolder) -> Sources:
        """Convert a directory path to ``Sources``, or return an existing instance unchanged."""
        return sources if isinstance(sources, cls) else cls(str(sources))

    def locate(self, table: str) -> str:
        """Return the table's path or fully qualified catalog name."""
        if table in self.tables:
            return self.tables[table]
        base = self.sales
        if table in MASTER_TABLES:
            base = self.master or base
        elif table in SEGMENTATION_TABLES:
            base = self.segmentation or base
        return (
            f"{base}.{table}"
            if self.in_catalog
            else f"{base.rstrip('/')}/{table}.parquet"
        )


SourcesOrFolder = Sources | str


def _open_table(
    spark: SparkSession, sources: Sources, table: str
) -> tuple[DataFrame, ColumnBinding]:
    """Return the raw table and the binding from its columns to the declared schema."""
    location = sources.locate(table)
    declared_schema = StructType.fromDDL(TABLES[table])
    try:
        df = (
            spark.table(location)
            if sources.in_catalog
            else spark.read.parquet(location)
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        df = spark.read.schema(declared_schema).parquet(location)
    return df, ColumnBinding.of(table, declared_schema, df.schema, sources.column_names)


def open_kpi_tables(
    spark: SparkSession, sources: SourcesOrFolder
) -> dict[str, tuple[DataFrame, ColumnBinding]]:
    """Open the seven KPI tables with bindings. Raise if any of ``KPI_COLUMNS`` is unresolved."""
    with ThreadPoolExecutor(len(KPI_COLUMNS)) as pool:
        results = pool.map(
            lambda table: _open_table(spark, Sources.of(sources), table), KPI_COLUMNS
        )
        tables = dict(zip(KPI_COLUMNS, results))
    column_checks = (
        tables[table][1].problem(name)
        for table in tables
        for name in KPI_COLUMNS[table]
    )
    if errors := list(filter(None, column_checks)):
        raise ValueError("; ".join(errors))
    return tables


def read_table(spark: SparkSession, sources: SourcesOrFolder, table: str) -> DataFrame:
    """Read an input table and conform it to its declared schema."""
    df, binding = _open_table(spark, Sources.of(sources), table)
    return binding.apply(df)


def stream_table(
    spark: SparkSession, sources: SourcesOrFolder, table: str
) -> DataFrame:
    """Read an input table as a file stream, in file arrival order."""
    sources = Sources.of(sources)
    location, (df, binding) = sources.locate(table), _open_table(spark, sources, table)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    options = {"maxFileAge": "36500d", "maxBytesPerTrigger": sources.max_batch_bytes}
    reader = spark.readStream.options(**options)
    if sources.in_catalog:
        return binding.apply(reader.table(location))
    if is_file(spark, location):
        # The file source only accepts a single file if its path is a glob pattern.
        location = f"{location[:-1]}{{{location[-1]}}}"
    return binding.apply(reader.schema(df.schema).parquet(location))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python workers."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table(list(map(pa.array, columns)), struct.names), struct
    )


@dataclass(frozen=True)
class SalesTables:
    """The two sales tables and the five master tables."""

    detail: DataFrame
    header: DataFrame
    calendar: DataFrame
    store: DataFrame
    item: DataFrame
    subdepartment: DataFrame
    department: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, sources: SourcesOrFolder) -> SalesTables:
        """Read all seven tables, renaming the calendar ID to match the sales tables' join key."""
        raw_tables = open_kpi_tables(spark, sources)
        tables = {
            table: binding.apply(df) for table, (df, binding) in raw_tables.items()
        }
        return cls(
            detail=tables["sales_detail"],
            header=tables["sales_header"],
            calendar=tables["fiscal_calendar"].withColumnRenamed(
                "fiscal_calendar_id", "trx_date_id"
            ),
            store=tables["store_master"],
            item=tables["item_detail"],
            subdepartment=tables["subdepartment"],
            department=tables["department"],
        )
