"""Daily on-call job: generates one report and one ticket comment for each day that has flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.arguments import parse_ticket
from flowlens.functions.flows import flow_sum_aggs
from flowlens.functions.times import DAY, flow_date
from flowlens.jobs.rollup import ROLLED_UP_FLOWS, flow_record_rollup
from flowlens.operators.time_windows import bounding_window
from flowlens.plans.report.document import ReportInputs, build_reports
from flowlens.session import checkpoint, resolve_output_dir
from flowlens.sources.outbox import Outbox
from flowlens.sources.tables import Tables
from flowlens.sources.text_files import (
    BY_DAY,
    read_request_reports,
    write_request_reports,
)


def generate_daily_reports(tables: Tables, ticket: str, output_dir: str) -> DataFrame:
    """Save each UTC day's report in ``daily_reports/`` and queue it for the ticket in ``outbox/``.

    Accepts a flow table from any loader. A day is requeued only if late-arriving rows changed its
    report text. Returns each day's totals with the ``body`` of its comment.
    """
    epoch_day = F.unix_date("flow_date").cast("long")
    daily_totals = (
        tables.flows()
        .groupBy(flow_date())
        .agg(F.count("*").alias("flow_rows"), *flow_sum_aggs())
    )
    requests = checkpoint(
        daily_totals.withColumns(
            {
                "origin_id": epoch_day,
                "start_epoch": epoch_day * DAY,
                "end_epoch": (epoch_day + 1) * DAY - 1,
                "ticket": F.lit(parse_ticket(ticket)),
                "time_zone": F.lit("UTC"),
            }
        )
    )
    reports = build_reports(
        ReportInputs.read(tables, bounding_window(requests)), requests
    )
    write_request_reports(reports, f"{output_dir}/daily_reports", BY_DAY)
    saved_reports = read_request_reports(
        tables.spark, f"{output_dir}/daily_reports", BY_DAY
    )
    outbox = Outbox(tables.spark, f"{output_dir}/outbox", origin="daily_report")
    comments = outbox.append_unsent(
        requests.join(saved_reports, "flow_date"), "report", "origin_id"
    )
    return requests.join(comments, ["origin_id", "ticket"]).select(
        "flow_date", "ticket", "flow_rows", "total_flows", "failed_flows", "body"
    )


def raw_records_to_tickets(
    spark: SparkSession,
    data_dir: str,
    *,
    ticket: str = "ZQN-300",
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate raw connection records, then generate daily reports and queue ticket comments.

    Writes the outputs of ``flow_record_rollup`` and ``generate_daily_reports``. The default ticket
    is a placeholder.
    """
    ticket = parse_ticket(ticket)
    base_dir = resolve_output_dir(spark, output_dir, "duty")
    flow_record_rollup(spark, data_dir, output_dir=base_dir)
    return generate_daily_reports(
        Tables(spark, data_dir, f"{base_dir}/{ROLLED_UP_FLOWS}"), ticket, base_dir
    )
