"""Build the report text: a header, the top customers, then each customer's top failure causes.

Ranking totals and metrics are aggregated together, so a report, or a whole batch of reports,
scans the flows only once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.arguments import (
    DEFAULT_END,
    DEFAULT_START,
    Epoch,
    TimeWindow,
    parse_zone,
    require_positive,
)
from flowlens.functions.flows import flows_if, is_failed, sum_columns
from flowlens.functions.text import (
    format_header,
    format_metric_value,
    format_section,
    format_summary,
)
from flowlens.operators.lookups import add_customer_names
from flowlens.operators.metrics import (
    metric_columns,
    ranked_metrics,
    unpivot_metrics,
    add_metric_contributions,
)
from flowlens.operators.ranking import top_rows_per_group
from flowlens.operators.time_windows import (
    WINDOW_KEY,
    sum_all_keys_per_window,
    sum_per_segment,
)
from flowlens.plans.report.ranking import (
    TOP_CUSTOMERS,
    customer_rank_order,
    customer_stats,
    keep_top_customers,
)
from flowlens.sources.tables import Tables

TOP_CAUSES = 3

_STAT_COLUMNS = ["total_flows", "failed_flows", *metric_columns()]


@dataclass(frozen=True)
class ReportInputs:
    """The flow rows to report on, and the three lookup tables."""

    flows: DataFrame
    customers: DataFrame
    drop_reasons: DataFrame
    regions: DataFrame

    @classmethod
    def read(cls, tables: Tables, window: TimeWindow) -> ReportInputs:
        """Read the report inputs for a time window."""
        return cls(
            tables.flows(window),
            tables.customers(),
            tables.drop_reasons(),
            tables.regions(),
        )


def compute_customer_stats(inputs: ReportInputs) -> DataFrame:
    """Aggregate flow totals and all metrics per customer id and name."""
    totals_df = (
        _compute_row_stats(inputs)
        .groupBy("customer_id")
        .agg(*sum_columns(*_STAT_COLUMNS))
    )
    return add_customer_names(totals_df, inputs.customers)


def format_customer_section(causes: int = TOP_CAUSES) -> Column:
    """Format a ``compute_customer_stats`` row as a section. Zero-count causes are included."""
    require_positive(causes=causes)
    return format_section(
        "customer_id_name", F.slice(ranked_metrics(), 1, causes)
    ).alias("section")


def find_top_causes(
    inputs: ReportInputs, limit: int = TOP_CUSTOMERS, causes: int = TOP_CAUSES
) -> DataFrame:
    """Return the report content as typed rows, one per top customer and top failure cause."""
    require_positive(causes=causes)
    top_customers_df = keep_top_customers(compute_customer_stats(inputs), limit)
    metrics = unpivot_metrics(
        top_customers_df, "customer_rank", "customer_id", "customer_id_name"
    )
    return metrics.filter(F.col("metric_rank") <= causes).select(
        "customer_rank",
        "metric_rank",
        "customer_id",
        "customer_id_name",
        "metric",
        "flows_count",
        format_metric_value("flows_count", "percentage").alias("value"),
    )


def build_report(
    inputs: ReportInputs,
    window: TimeWindow,
    time_zone: str | None = None,
    limit: int = TOP_CUSTOMERS,
    causes: int = TOP_CAUSES,
) -> DataFrame:
    """Return a single ``report`` row from inputs already filtered to the window.

    The time zone affects only the header. With no flows, the report contains only the header.
    """
    header = format_header(
        F.lit(window.start), F.lit(window.end), F.lit(parse_zone(time_zone))
    )
    entries = keep_top_customers(compute_customer_stats(inputs), limit).agg(
        _collect_entries(causes)
    )
    return entries.select(_format_report(header))


def compute_segment_stats(inputs: ReportInputs, requests: DataFrame) -> DataFrame:
    """Aggregate each customer's stats per time segment between request window boundaries.

    ``total_flows`` and ``failed_flows`` do not include any lookup join fan-out at this stage.
    """
    return sum_per_segment(
        _compute_row_stats(inputs), requests, ["customer_id"], _STAT_COLUMNS
    )


def build_reports(
    inputs: ReportInputs,
    requests: DataFrame,
    limit: int = TOP_CUSTOMERS,
    causes: int = TOP_CAUSES,
    *,
    figures: DataFrame | None = None,
) -> DataFrame:
    """Add a ``report`` column to requests with ``start_epoch``, ``end_epoch`` and ``time_zone``.

    The report body is computed once per distinct window. To avoid rescanning the flows, pass the
    ``compute_segment_stats`` result for the same inputs and requests as ``figures``.
    """
    figures = compute_segment_stats(inputs, requests) if figures is None else figures
    totals_df = sum_all_keys_per_window(
        figures, requests, ["customer_id"], _STAT_COLUMNS
    )
    top_customers_df = top_rows_per_group(
        add_customer_names(totals_df, inputs.customers),
        WINDOW_KEY,
        customer_rank_order(),
        limit,
        "customer_rank",
    )
    entries = top_customers_df.groupBy(*WINDOW_KEY).agg(_collect_entries(causes))
    header = format_header("start_epoch", "end_epoch", "time_zone")
    return requests.join(entries, WINDOW_KEY, "left").select(
        *requests.columns, _format_report(header)
    )


def _compute_row_stats(inputs: ReportInputs) -> DataFrame:
    contributions_df = add_metric_contributions(
        inputs.flows, inputs.drop_reasons, inputs.regions
    )
    return contributions_df.withColumns(
        {"total_flows": F.col("flows"), "failed_flows": flows_if(is_failed())}
    )


def _collect_entries(causes: int) -> Column:
    """Return an aggregate that collects the text for a report's few customers in rank order."""
    entry = F.struct("customer_rank", customer_stats(), format_customer_section(causes))
    return F.sort_array(F.collect_list(entry)).alias("entries")


def _format_report(header: Column) -> Column:
    summary = format_summary(F.col("entries.customer_stats"))
    return F.concat_ws("", header, summary, F.col("entries.section")).alias("report")


def top_customer_causes(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Epoch = DEFAULT_START,
    end: Epoch = DEFAULT_END,
    limit: int = TOP_CUSTOMERS,
    causes: int = TOP_CAUSES,
) -> DataFrame:
    """List the top failure causes for each of the highest-traffic customers in a time window."""
    inputs = ReportInputs.read(Tables(spark, data_dir), TimeWindow.parse(start, end))
    return find_top_causes(inputs, limit, causes)
