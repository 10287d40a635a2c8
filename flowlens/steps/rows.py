"""Row-level steps: read, filter, join and flag rows before aggregation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.arguments import DEFAULT_END, DEFAULT_START, Epoch, TimeWindow
from flowlens.functions.flows import (
    contains_ignoring_case,
    flows_if,
    is_failed,
    is_unknown_reason,
)
from flowlens.functions.parsing import to_epoch, to_integer
from flowlens.operators.filters import filter_customers, project_columns
from flowlens.operators.lookups import join_customers, join_drop_reasons, join_regions
from flowlens.operators.metrics import ORIGIN, POTENTIAL_MITM
from flowlens.sources.tables import Tables

_ROW_COLUMNS = ["bucket_ts", "customer_id", "flows"]
_COLUMN_ALIASES = {
    "flows": "connections",
    "error": "failed",
    "modules": "modules",
    "drop_reason": "reason",
    "region_code": "region",
}


def all_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flow rows as read from the source table."""
    return Tables(spark, data_dir).flows()


def lookup_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the three lookup tables as key-label pairs."""
    lookup_columns = {
        "customers": ("config_id", "account"),
        "drop_reasons": ("drop_reason", "category"),
        "regions": ("region_id", "region_name"),
    }
    tables = Tables(spark, data_dir)
    lookups = (
        tables.read(name).select(F.lit(name), F.col(key).cast("string"), label)
        for name, (key, label) in lookup_columns.items()
    )
    return reduce(DataFrame.union, lookups).toDF("lookup_name", "key_value", "label")


def breakdown_columns(
    spark: SparkSession, data_dir: str, *, label: str = "flow_agg"
) -> DataFrame:
    """Select and alias a pooled breakdown's input columns for downstream use, and add a label."""
    return project_columns(
        Tables(spark, data_dir).flows(), _COLUMN_ALIASES, {"label": label}
    )


def window_flows(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Epoch = DEFAULT_START,
    end: Epoch = DEFAULT_END,
) -> DataFrame:
    """Filter flow rows to a time window with inclusive bounds."""
    return Tables(spark, data_dir).flows(TimeWindow.parse(start, end))


def listed_customer_flows(
    spark: SparkSession, data_dir: str, *, customers: str | None = "4217,-1"
) -> DataFrame:
    """Filter flow rows by comma-separated customer IDs; -1 on its own selects all customers."""
    return filter_customers(Tables(spark, data_dir).flows(), customers)


def failure_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the flow rows that count as failed."""
    return (
        Tables(spark, data_dir)
        .flows()
        .select(*_ROW_COLUMNS, "error", is_failed().alias("failed"))
    )


def unknown_reason_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the flow rows whose drop reason counts as unknown."""
    is_unknown = is_unknown_reason().alias("unknown_reason")
    return (
        Tables(spark, data_dir).flows().select(*_ROW_COLUMNS, "drop_reason", is_unknown)
    )


def phrase_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    category_text: str = ORIGIN.category_text,
    modules_text: str = POTENTIAL_MITM.modules_text,
) -> DataFrame:
    """Flag case-insensitive substring matches on category and modules, for testing a new rule."""
    tables = Tables(spark, data_dir)
    return join_drop_reasons(tables.flows(), tables.drop_reasons()).select(
        *_ROW_COLUMNS,
        "category",
        contains_ignoring_case("category", category_text).alias("category_matches"),
        "modules",
        contains_ignoring_case("modules", modules_text).alias("modules_match"),
    )


def failed_flows_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of failed connections that each flow row contributes."""
    return (
        Tables(spark, data_dir)
        .flows()
        .select(*_ROW_COLUMNS, flows_if(is_failed()).alias("failed_flows"))
    )


def converted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert timestamps to epoch seconds, customer IDs to strings and region codes to integers."""
    return (
        Tables(spark, data_dir)
        .flows()
        .select(
            F.unix_seconds("bucket_ts").alias("bucket_epoch"),
            F.col("customer_id").cast("string").alias("customer_text"),
            "region_code",
            to_integer("region_code").alias("region_number"),
        )
    )


def request_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each report request's start and end epochs to timestamps, or null if malformed."""
    return (
        Tables(spark, data_dir)
        .read("report_requests")
        .select(
            "request_id",
            F.timestamp_seconds(to_epoch("start_epoch")).alias("start_ts"),
            F.timestamp_seconds(to_epoch("end_epoch")).alias("end_ts"),
        )
    )


def flows_with_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flows to accounts on customer ID, producing one row per match."""
    tables = Tables(spark, data_dir)
    return join_customers(tables.flows(), tables.customers()).select(
        *_ROW_COLUMNS, "account"
    )


def flows_with_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flows to categories on drop reason, producing one row per match."""
    tables = Tables(spark, data_dir)
    joined = join_drop_reasons(tables.flows(), tables.drop_reasons())
    return joined.select(*_ROW_COLUMNS, "drop_reason", "category")


def flows_with_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flows to regions on region code, producing one row per match."""
    tables = Tables(spark, data_dir)
    joined = join_regions(tables.flows(), tables.regions())
    return joined.select(
        *_ROW_COLUMNS, "region_code", "region_id", "region_name", "geo"
    )
