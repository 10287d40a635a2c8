"""Rebuild requested reports after corrections and queue a new comment for each changed report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.flows import sum_columns
from flowlens.jobs.corrections import correct_flows
from flowlens.jobs.request_batches import filter_valid_report_requests
from flowlens.operators.time_windows import (
    SEGMENT,
    WINDOW_KEY,
    bounding_window,
    sum_all_keys_per_window,
)
from flowlens.plans.report.document import (
    ReportInputs,
    build_reports,
    compute_segment_stats,
)
from flowlens.session import checkpoint, resolve_output_dir
from flowlens.sources.outbox import Outbox
from flowlens.sources.tables import Tables
from flowlens.sources.text_files import read_request_reports, write_request_reports

_DELTA_COLUMNS = ["flows_change", "failed_change"]


def reissue_reports(
    original: Tables, corrected: Tables, requests: DataFrame, base_dir: str
) -> DataFrame:
    """Write each valid request's report from the corrected flows and queue those that changed.

    Report text already sent for a request is not queued again. If further corrections change the
    text, the new version is queued.
    """
    accepted = checkpoint(filter_valid_report_requests(requests, base_dir))
    window = bounding_window(accepted)
    old = ReportInputs.read(original, window)
    new = ReportInputs.read(corrected, window)
    old_stats = compute_segment_stats(old, accepted)
    new_stats = compute_segment_stats(new, accepted)
    old_reports = build_reports(old, accepted, figures=old_stats)
    new_reports = build_reports(new, accepted, figures=new_stats)
    write_request_reports(new_reports, f"{base_dir}/corrected_reports")
    result = checkpoint(
        old_reports.withColumnRenamed("report", "earlier_report")
        .join(
            read_request_reports(original.spark, f"{base_dir}/corrected_reports"),
            "request_id",
        )
        .withColumn("changed", F.col("report") != F.col("earlier_report"))
        .join(
            _compute_window_deltas(old_stats, new_stats, accepted), WINDOW_KEY, "left"
        )
        .fillna(0, _DELTA_COLUMNS)
        .select("request_id", "ticket", "report", "changed", *_DELTA_COLUMNS)
    )
    outbox = Outbox(original.spark, f"{base_dir}/outbox", origin="corrected_report")
    outbox.append_unsent(
        result.filter("changed"), content="report", origin_id="request_id"
    )
    return result


def _compute_window_deltas(
    original: DataFrame, corrected: DataFrame, windows: DataFrame
) -> DataFrame:
    """Compute per-window deltas from the ``compute_segment_stats`` output of both flow tables."""

    def signed_totals(stats: DataFrame, sign: int) -> DataFrame:
        totals = sign * F.col("total_flows"), sign * F.col("failed_flows")
        return stats.select(SEGMENT, *totals).toDF(SEGMENT, *_DELTA_COLUMNS)

    combined = signed_totals(corrected, 1).union(signed_totals(original, -1))
    segment_deltas = checkpoint(
        combined.groupBy(SEGMENT).agg(*sum_columns(*_DELTA_COLUMNS))
    )
    return sum_all_keys_per_window(segment_deltas, windows, [], _DELTA_COLUMNS)


def corrected_report_reissue(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge re-exported flows, rebuild every requested report, and queue those that changed.

    Writes the outputs of ``flow_correction_merge`` plus ``corrected_reports/``, ``outbox/`` and
    ``rejected_report_requests/``. Returns each report with the flow count deltas for its window.
    """
    tables = Tables(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir, "reissue")
    corrected = Tables(spark, data_dir, flow_table=correct_flows(tables, base_dir))
    return reissue_reports(tables, corrected, tables.read("report_requests"), base_dir)
