"""Output steps: write the report and outbox files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.arguments import TimeWindow
from flowlens.functions.comments import is_postable
from flowlens.functions.times import MICROS_PER_SECOND
from flowlens.jobs.reports import save_report
from flowlens.session import resolve_output_dir
from flowlens.sources.outbox import Outbox
from flowlens.sources.tables import Tables


def saved_overall_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save a report covering the full time range of the flows and return the saved output."""
    tables = Tables(spark, data_dir)
    folder = f"{resolve_output_dir(spark, output_dir, 'report')}/overall_report"
    epoch_seconds = F.unix_micros("bucket_ts") / MICROS_PER_SECOND
    time_bounds = (
        tables.flows()
        .agg(F.floor(F.min(epoch_seconds)), F.ceil(F.max(epoch_seconds)))
        .first()
    )
    return save_report(
        tables, folder, TimeWindow(*(epoch or 0 for epoch in time_bounds))
    )


def outbox_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue all postable drafts in a dry-run outbox and return its tickets and payloads."""
    outbox = Outbox(
        spark, resolve_output_dir(spark, None, "trial-outbox"), origin="draft"
    )
    drafts = Tables(spark, data_dir).read("comment_drafts")
    outbox.append(drafts.filter(is_postable()), "content", origin_id="draft_id")
    return outbox.read().select("ticket", "payload")
