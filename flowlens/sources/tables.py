"""Batch and streaming readers for the input tables in a data directory."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlens.arguments import TimeWindow, parse_date
from flowlens.functions.times import to_epoch_day
from flowlens.operators.filters import filter_time_range
from flowlens.sources import files
from flowlens.sources.day_table import DayTable, is_day_table
from flowlens.sources.schemas import TABLE_SCHEMAS

# Split a large backlog into micro-batches, so that little work is lost if the stream stops.
_FILES_PER_BATCH = 10_000

# Treat files copied in with an old modification time as late data; Spark would otherwise skip them.
_MAX_FILE_AGE = "36500d"


# Some sources lack these columns, and reports do not need them. Querying a missing one fails.
_OPTIONAL_COLUMNS = {"flow_agg": {"loaded_ts"}, "regions": {"region_name", "geo"}}


class MissingColumnError(ValueError):
    """Raised when an input is missing a declared column."""


@dataclass(frozen=True)
class Tables:
    """Reads ``<folder>/<table>.parquet``, which may be a single file or a directory.

    ``flow_table`` overrides the flow table path and can point to the output of any loading job.
    A table missing a required column is rejected, since Spark would fill the column with nulls.
    """

    spark: SparkSession
    folder: str
    flow_table: str | None = None

    def path(self, name: str) -> str:
        """Return the path of a table."""
        if name == "flow_agg" and self.flow_table:
            return self.flow_table
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a full table with its declared columns."""
        return (
            self.flows()
            if name == "flow_agg"
            else _select_declared_columns(self._scan(name), name)
        )

    def read_with_row_address(self, name: str) -> DataFrame:
        """Read a table with ``row_address`` (file name and row index) to distinguish duplicates."""
        row_address = F.struct("_metadata.file_name", "_metadata.row_index").alias(
            "row_address"
        )
        return _select_declared_columns(self._scan(name), name, row_address)

    def flows(self, window: TimeWindow | None = None) -> DataFrame:
        """Read the flows, optionally for one time window. Day partitions outside it are pruned."""
        path = self.path("flow_agg")
        if is_day_table(self.spark, path):
            table = DayTable(
                self.spark, path, TABLE_SCHEMAS["flow_agg"].toDDL(), "bucket_ts"
            )
            rows = table.read(
                day for day in table.slots if not window or window.touches_day(day)
            )
        else:
            rows = self._scan("flow_agg", window)
        if "table" in rows.columns:
            # Ingested exports store quarantined rows alongside the flows.
            rows = rows.filter(F.col("table") == "flows")
        return _select_declared_columns(
            filter_time_range(rows, window) if window else rows, "flow_agg"
        )

    def customers(self) -> DataFrame:
        """Read the lookup table that maps customer ids to account names."""
        return self.read("customers")

    def drop_reasons(self) -> DataFrame:
        """Read the lookup table that maps drop reason codes to categories."""
        return self.read("drop_reasons")

    def regions(self) -> DataFrame:
        """Read the lookup table of gateway sites."""
        return self.read("regions")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        path = self.path(name)
        reader = self.spark.readStream.schema(self._schema(name)).options(
            maxFilesPerTrigger=files_per_batch or _FILES_PER_BATCH,
            maxFileAge=_MAX_FILE_AGE,
        )
        if files.is_file(self.spark, path):
            # File streams require a directory or glob; braces turn a single file name into a glob.
            folder, _, file_name = path.rpartition("/")
            path = f"{folder}/{{{file_name}}}"
        return _select_declared_columns(reader.parquet(path), name)

    def _scan(self, name: str, window: TimeWindow | None = None) -> DataFrame:
        return self.spark.read.schema(self._schema(name, window)).parquet(
            self.path(name)
        )

    def _schema(self, name: str, window: TimeWindow | None = None) -> StructType:
        """Return the declared fields present in the table, or all of them if no file is found."""

        def should_scan(entry: str) -> bool:
            _, date_prefix, day = entry.partition("flow_date=")
            return not (window and date_prefix) or window.touches_day(
                to_epoch_day(parse_date(day))
            )

        file_columns = files.parquet_columns(self.spark, self.path(name), should_scan)
        return (
            TABLE_SCHEMAS[name]
            if file_columns is None
            else declared_schema(file_columns, name)
        )


def save_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows as Parquet, overwriting any previous output, and read them back."""
    files.safe_overwrite_writer(rows, folder).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def append_new_rows(rows: DataFrame, folder: str) -> None:
    """Append only rows not already in the Parquet directory, so reruns are idempotent."""
    spark = rows.sparkSession
    if files.exists(spark, folder):
        rows = rows.subtract(spark.read.schema(rows.schema).parquet(folder))
    rows.write.mode("append").parquet(folder)


def declared_schema(columns: Iterable[str], table: str) -> StructType:
    """Return the declared schema limited to ``columns``. Raises if a required column is missing."""
    present_columns = {name.lower() for name in columns}
    missing_optional = _OPTIONAL_COLUMNS.get(table, set()) - present_columns
    require_columns(present_columns | missing_optional, table)
    return StructType(
        [field for field in TABLE_SCHEMAS[table] if field.name in present_columns]
    )


def require_columns(columns: Collection[str], table: str) -> None:
    """Raise ``MissingColumnError`` if any of the table's declared columns is not in ``columns``."""
    missing = [name for name in TABLE_SCHEMAS[table].names if name not in columns]
    if missing:
        raise MissingColumnError(f"{table} lacks the columns {', '.join(missing)}")


def _select_declared_columns(
    rows: DataFrame, table: str, *extra_columns: Column
) -> DataFrame:
    """Select the declared and extra columns, dropping those added by partition discovery."""
    declared_columns = [
        name for name in TABLE_SCHEMAS[table].names if name in rows.columns
    ]
    return rows.select(*declared_columns, *extra_columns)
