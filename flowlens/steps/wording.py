"""Formatting steps: render metrics as report text and saved drafts as ticket comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.arguments import DEFAULT_END, DEFAULT_START, Epoch, TimeWindow, parse_zone
from flowlens.functions import text
from flowlens.functions.comments import comment_json, comment_text
from flowlens.functions.times import format_local_time
from flowlens.plans.report.document import (
    ReportInputs,
    build_report,
    compute_customer_stats,
    format_customer_section,
)
from flowlens.plans.report.ranking import (
    customer_stats,
    keep_top_customers,
    top_customers,
)
from flowlens.sources.tables import Tables
from flowlens.steps.shares import overall_breakdown
from flowlens.steps.totals import CUSTOMER_COLUMNS, compute_overall_totals


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the report display name to each row of the customer lookup table."""
    display_name = text.display_name("account", "config_id")
    return (
        Tables(spark, data_dir).customers().withColumn("customer_id_name", display_name)
    )


def rounded_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's failure rate before and after rounding."""
    rounded_rate = text.round_percent("percentage").alias("rounded_percentage")
    return compute_overall_totals(Tables(spark, data_dir)).select(
        *CUSTOMER_COLUMNS, "percentage", rounded_rate
    )


def rate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each customer's failure rate as it appears in reports."""
    rate = text.format_percent("percentage").alias("percentage_text")
    return compute_overall_totals(Tables(spark, data_dir)).select(
        *CUSTOMER_COLUMNS, rate
    )


def ratio_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each customer's ratio of failed to total connections as it appears in reports."""
    ratio = text.format_ratio("failed_flows", "total_flows").alias(
        "failure_total_conns"
    )
    return compute_overall_totals(Tables(spark, data_dir)).select(
        *CUSTOMER_COLUMNS, ratio
    )


def summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's summary line."""
    return compute_overall_totals(Tables(spark, data_dir)).select(
        *CUSTOMER_COLUMNS, customer_stats()
    )


def metric_value_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each customer's metric values as they appear in reports."""
    breakdowns = overall_breakdown(Tables(spark, data_dir), "customer_id")
    return breakdowns.select("customer_id", "metric", "value")


def local_bucket_times(
    spark: SparkSession, data_dir: str, *, zone: str | None = "Asia/Kolkata"
) -> DataFrame:
    """Format each flow row's timestamp in the given time zone, using the report header format."""
    local_time = format_local_time(F.unix_seconds("bucket_ts"), F.lit(parse_zone(zone)))
    flows = Tables(spark, data_dir).flows()
    return flows.select("customer_id", "bucket_ts", local_time.alias("local_time"))


def summary_paragraph(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Epoch = DEFAULT_START,
    end: Epoch = DEFAULT_END,
) -> DataFrame:
    """Build the report's opening paragraph from the top customers' summary lines in rank order."""
    ranked_customers = top_customers(spark, data_dir, start=start, end=end)
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("customer_rank", "customer_stats"))
    )
    return ranked_customers.agg(
        text.format_summary(sorted_lines["customer_stats"]).alias("summary")
    )


def busiest_customer_sections(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Epoch = DEFAULT_START,
    end: Epoch = DEFAULT_END,
) -> DataFrame:
    """Build the report section for each of the top customers by flow volume."""
    inputs = ReportInputs.read(Tables(spark, data_dir), TimeWindow.parse(start, end))
    return keep_top_customers(compute_customer_stats(inputs)).select(
        "customer_rank", format_customer_section()
    )


def report_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Epoch = DEFAULT_START,
    end: Epoch = DEFAULT_END,
    zone: str | None = None,
) -> DataFrame:
    """Build the full report without saving it."""
    window = TimeWindow.parse(start, end)
    zone = parse_zone(zone)
    return build_report(
        ReportInputs.read(Tables(spark, data_dir), window), window, zone
    )


def comment_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comment body for each saved draft."""
    drafts = Tables(spark, data_dir).read("comment_drafts")
    return drafts.select("draft_id", comment_text("content").alias("body"))


def comment_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON payload to post for each saved draft that has content."""
    bodies = comment_bodies(spark, data_dir).filter(F.col("body").isNotNull())
    return bodies.select("draft_id", comment_json("body").alias("payload"))
