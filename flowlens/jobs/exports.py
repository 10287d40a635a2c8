"""Parse database exports into typed flow rows and quarantine invalid lines for inspection.

A single write populates both tables as the partitions ``table=flows`` and ``table=quarantine``.
Each line is therefore parsed once and lands in exactly one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import resolve_output_dir
from flowlens.sources import files
from flowlens.sources.schemas import FLOW_ROW
from flowlens.sources.tables import Tables
from flowlens.sources.tsv import EXPORTS, OK, parse_lines, read_lines

FLOWS, QUARANTINE = "flows", "quarantine"


def parse_exports(lines: DataFrame) -> DataFrame:
    """Parse batch or streaming export lines, adding ``status`` and the flow columns."""
    return parse_lines(lines, FLOW_ROW, ("bucket_ts", "customer_id", "flows"), EXPORTS)


def route_exports(lines: DataFrame) -> DataFrame:
    """Parse lines and assign each a target ``table``. Only invalid lines keep their raw text."""
    is_valid = F.col("status") == OK
    return parse_exports(lines).select(
        "line_id",
        "file_name",
        "status",
        F.when(~is_valid, F.col("line")).alias("line"),
        *FLOW_ROW.names,
        F.when(is_valid, FLOWS).otherwise(QUARANTINE).alias("table"),
    )


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """Read all ingested lines from both the flows and quarantine tables."""
    metadata_ddl = (
        "line_id BIGINT, file_name STRING, status STRING, line STRING, table STRING"
    )
    return spark.read.schema(f"{FLOW_ROW.toDDL()}, {metadata_ddl}").parquet(path)


def read_ingested_flows(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed flow rows parsed from valid lines."""
    valid_rows = read_ingested(spark, path).filter(F.col("table") == FLOWS)
    return valid_rows.select("line_id", "file_name", *FLOW_ROW.names)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantined lines with their file name, raw text and status."""
    invalid_rows = read_ingested(spark, path).filter(F.col("table") == QUARANTINE)
    return invalid_rows.select("line_id", "file_name", "line", "status")


def flow_export_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    text_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest TSV database exports as typed flow rows and quarantine invalid lines.

    Reads the files in ``text_dir`` if given, otherwise the ``flow_exports`` table. Overwrites
    ``ingested/`` and returns each line's status and parsed values.
    """
    path = f"{resolve_output_dir(spark, output_dir, 'exports')}/ingested"
    lines = (
        read_lines(spark, text_dir)
        if text_dir
        else Tables(spark, data_dir).read("flow_exports")
    )
    files.safe_overwrite_writer(route_exports(lines), path, "table").parquet(path)
    return read_ingested(spark, path).select("line_id", "status", *FLOW_ROW.names)
