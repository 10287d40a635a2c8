"""Streaming ingestion of export lines.

Spark's file sink commits a batch's valid rows and quarantined lines in a single metadata log entry,
so after any interruption each line is in exactly one of the two tables. Read them with
``read_ingested_flows`` and ``read_quarantine`` from ``flowlens.jobs.exports``, which use that log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.flows import flow_sum_aggs
from flowlens.jobs.exports import read_ingested, route_exports
from flowlens.session import resolve_output_dir
from flowlens.sources.tables import Tables
from flowlens.sources.tsv import BAD_SHAPE, BAD_VALUE, OK
from flowlens.streaming.runner import run_stream


def summarize_ingested_files(ingested: DataFrame) -> DataFrame:
    """Return line counts by status, flow totals and the time range for each export file."""
    status_counts = [
        F.count_if(F.col("status") == status).alias(f"{status}_lines")
        for status in (OK, BAD_SHAPE, BAD_VALUE)
    ]
    return (
        ingested.groupBy("file_name")
        .agg(
            *status_counts,
            *flow_sum_aggs(),
            F.min("bucket_ts").alias("first_bucket_ts"),
            F.max("bucket_ts").alias("last_bucket_ts"),
        )
        .fillna(0, ["total_flows"])
    )


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream export lines into a typed table exactly once and return a per-file summary."""
    folder = f"{resolve_output_dir(spark, output_dir, 'stream')}/export_ingest"
    lines = Tables(spark, data_dir).stream("flow_exports", files_per_batch)
    writer = route_exports(lines).writeStream.format("parquet").partitionBy("table")
    run_stream(
        writer.option("path", f"{folder}/ingested"), f"{folder}/progress", interval
    )
    return summarize_ingested_files(read_ingested(spark, f"{folder}/ingested"))
