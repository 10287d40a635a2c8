"""Batch jobs that process a table of requests and quarantine the invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.time_windows import bounding_window
from flowlens.plans.report.document import ReportInputs, build_reports
from flowlens.plans.report.requests import (
    OK,
    accepted_report_requests,
    compute_requested_breakdowns,
    validate_breakdown_requests,
    validate_report_requests,
)
from flowlens.session import checkpoint, resolve_output_dir
from flowlens.sources.outbox import Outbox
from flowlens.sources.tables import Tables, append_new_rows
from flowlens.sources.text_files import read_request_reports, write_request_reports


def backfill_reports(tables: Tables, requests: DataFrame, base_dir: str) -> DataFrame:
    """Save a report and queue a comment for each valid request that has no comment yet.

    The outbox tracks completed requests. It is written last, from the saved report files, so a run
    interrupted at any point is safe to retry.
    """
    accepted = filter_valid_report_requests(requests, base_dir)
    outbox = Outbox(tables.spark, f"{base_dir}/outbox", origin="report_request")
    pending = checkpoint(outbox.not_yet_queued(accepted, "request_id"))

    inputs = ReportInputs.read(tables, bounding_window(pending))
    write_request_reports(build_reports(inputs, pending), f"{base_dir}/reports")
    reports = read_request_reports(tables.spark, f"{base_dir}/reports")
    outbox.append(
        pending.join(reports, "request_id"), content="report", origin_id="request_id"
    )
    return accepted.join(reports, "request_id").select("request_id", "ticket", "report")


def filter_valid_report_requests(requests: DataFrame, base_dir: str) -> DataFrame:
    """Return the valid requests and quarantine the rest in ``rejected_report_requests/``."""
    validated = validate_report_requests(requests)
    _quarantine_invalid_requests(validated, f"{base_dir}/rejected_report_requests")
    return accepted_report_requests(validated)


def _quarantine_invalid_requests(validated: DataFrame, path: str) -> None:
    append_new_rows(validated.filter(F.col("status") != OK), path)


def drop_report_batch(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill the on-call report for every requested window, zone and ticket.

    Writes ``reports/``, ``outbox/`` and ``rejected_report_requests/`` (with rejection reasons).
    """
    tables = Tables(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir, "backfill")
    return backfill_reports(tables, tables.read("report_requests"), base_dir)


def failure_breakdown_requests(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute a failure breakdown for each support request's time window and customers.

    Invalid requests are written to ``rejected_breakdown_requests/`` with the rejection reason.
    """
    tables = Tables(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir, "breakdowns")
    validated = checkpoint(
        validate_breakdown_requests(tables.read("breakdown_requests"))
    )
    _quarantine_invalid_requests(
        validated.drop("listed_ids"), f"{base_dir}/rejected_breakdown_requests"
    )
    accepted = validated.filter(F.col("status") == OK)
    flows = tables.flows(bounding_window(accepted))
    return compute_requested_breakdowns(
        accepted, flows, tables.drop_reasons(), tables.regions()
    )
