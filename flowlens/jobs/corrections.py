"""Upserts re-exported buckets into a stored copy of the flow table.

The merge key is customer and bucket: the latest export containing a key replaces all of its rows.
Stored rows record their ``source_file``, so an older export never overwrites a newer one, and the
merge is idempotent and independent of file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.flows import flow_sum_aggs
from flowlens.functions.times import DAY, is_in_slots, time_slot
from flowlens.jobs.exports import parse_exports
from flowlens.operators.checksums import (
    changed_keys,
    compute_checksums,
    row_count_from_checksum,
)
from flowlens.operators.partitions import partitions_for_rows
from flowlens.session import checkpoint, resolve_output_dir
from flowlens.sources.day_table import DayTable
from flowlens.sources.schemas import FLOW_ROW, TABLE_SCHEMAS
from flowlens.sources.tables import Tables, append_new_rows
from flowlens.sources.tsv import OK

_BUCKET_KEY = ["customer_id", "bucket_ts"]


def open_corrected_flows(spark: SparkSession, path: str) -> DayTable:
    """Open the corrected table. Corrected rows have ``source_file``; others have ``loaded_ts``."""
    schema = f"{TABLE_SCHEMAS['flow_agg'].toDDL()}, source_file STRING"
    return DayTable(spark, path, schema, "bucket_ts")


def apply_corrections(
    flows: DataFrame, corrections: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Union both inputs and keep each bucket's rows from its latest ``source_file``, if it has one.

    Reprocessing a file replaces the rows previously stored from it.

    A single range repartition by time both colocates each bucket's rows and prepares the result
    for writing by day. The partition count is based on ``row_count``, or on counting ``flows`` if
    it is omitted.
    """
    combined = flows.withColumn("offered", F.lit(False)).unionByName(
        corrections.withColumn("offered", F.lit(True)), allowMissingColumns=True
    )
    total_rows = (
        flows.count() if row_count is None else row_count
    ) + corrections.count()
    num_partitions = partitions_for_rows(flows.sparkSession, total_rows)
    version = F.when(
        F.col("source_file").isNotNull(), F.struct("source_file", "offered")
    )
    return (
        combined.repartitionByRange(num_partitions, "bucket_ts", "customer_id")
        .withColumn("latest", F.max(version).over(Window.partitionBy(*_BUCKET_KEY)))
        .filter(version.eqNullSafe(F.col("latest")))
        .drop("offered", "latest")
    )


def merge_exports(
    target: DayTable, flows: DataFrame, lines: DataFrame, quarantine_path: str
) -> None:
    """Merge export lines into the target table in one commit and quarantine invalid lines.

    The same commit reloads each day of ``flows`` whose checksum changed since it was last copied,
    so ``flows`` must contain complete days. Only changed and corrected days are rewritten.
    """
    parsed = checkpoint(parse_exports(lines))
    invalid_lines = parsed.filter(F.col("status") != OK).select(
        "line_id", "file_name", "line", "status"
    )
    append_new_rows(invalid_lines, quarantine_path)
    corrections = parsed.filter(F.col("status") == OK).select(
        *FLOW_ROW.names, F.col("file_name").alias("source_file")
    )

    stored_checksums = target.progress or {}
    source_checksums = compute_checksums(flows, time_slot("bucket_ts", DAY))
    stale_days = set(map(int, changed_keys(source_checksums, stored_checksums)))
    affected_days = stale_days.union(target.slots_of(corrections))
    retained = target.read(affected_days - stale_days).union(
        target.read(stale_days).filter("source_file IS NOT NULL")
    )
    reloaded = flows.filter(is_in_slots("bucket_ts", stale_days, DAY))
    base_flows = retained.unionByName(reloaded, allowMissingColumns=True)
    row_count = retained.count() + sum(
        row_count_from_checksum(source_checksums[str(day)]) for day in stale_days
    )
    merged = apply_corrections(base_flows, corrections, row_count)
    target.replace(
        merged,
        affected_days,
        progress=stored_checksums | source_checksums,
        rebalance=False,
    )


def correct_flows(tables: Tables, output_dir: str) -> str:
    """Update the corrected table in ``output_dir`` and return its path for use as a flow table."""
    path = f"{output_dir}/corrected_flows"
    target = open_corrected_flows(tables.spark, path)
    lines = tables.read("flow_exports")
    merge_exports(target, tables.flows(), lines, f"{output_dir}/rejected_corrections")
    return path


def flow_correction_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert re-exported buckets into the flow table, replacing old counts with corrected ones.

    Writes ``corrected_flows/`` and ``rejected_corrections/``. Returns the merged table's totals per
    customer and bucket, with their source file.
    """
    tables = Tables(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir, "corrections")
    corrected_table = open_corrected_flows(spark, correct_flows(tables, base_dir))
    return (
        corrected_table.read()
        .groupBy(*_BUCKET_KEY, "source_file")
        .agg(F.count("*").alias("row_count"), *flow_sum_aggs())
        .select(*_BUCKET_KEY, "row_count", "total_flows", "failed_flows", "source_file")
    )
