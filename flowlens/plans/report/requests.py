"""Validate tables of user-entered requests and process the valid ones.

Request text is only used as column values and is never interpolated into a query. A malformed
request gets an error status instead of raising, so it cannot fail the rest of the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.arguments import ALL_CUSTOMERS
from flowlens.functions.parsing import to_epoch, to_integer
from flowlens.functions.text import is_non_empty
from flowlens.functions.times import is_zone_name, format_local_time
from flowlens.operators.metrics import (
    metric_columns,
    unpivot_metrics,
    add_metric_contributions,
)
from flowlens.operators.time_windows import (
    WINDOW_KEY,
    sum_between_key_boundaries,
    sum_own_key_per_window,
)
from flowlens.sources.tables import Tables

OK = "ok"


def validate_report_requests(requests: DataFrame) -> DataFrame:
    """Add ``status``: the first failed check (missing_argument, bad_epoch, bad_zone), or ok."""
    has_all_args = (
        is_non_empty("start_epoch") & is_non_empty("end_epoch") & is_non_empty("ticket")
    )
    status = (
        F.when(~has_all_args, "missing_argument")
        .when(
            to_epoch("start_epoch").isNull() | to_epoch("end_epoch").isNull(),
            "bad_epoch",
        )
        .when(~is_zone_name(_request_zone()), "bad_zone")
        .otherwise(OK)
    )
    return requests.withColumn("status", status)


def accepted_report_requests(validated_requests: DataFrame) -> DataFrame:
    """Return the valid requests, with epochs parsed and a null time zone defaulted to UTC."""
    return validated_requests.filter(F.col("status") == OK).select(
        "request_id",
        *(to_epoch(name).alias(name) for name in WINDOW_KEY),
        "ticket",
        _request_zone().alias("time_zone"),
    )


def describe_report_requests(requests: DataFrame) -> DataFrame:
    """Return each request's status and, if valid, its window in the request's local time."""

    def local_time_if_valid(column: str) -> Column:
        return F.when(
            F.col("status") == OK, format_local_time(to_epoch(column), _request_zone())
        )

    return validate_report_requests(requests).select(
        "request_id",
        "status",
        local_time_if_valid("start_epoch").alias("start_local"),
        local_time_if_valid("end_epoch").alias("end_local"),
    )


def validate_breakdown_requests(requests: DataFrame) -> DataFrame:
    """Add deduplicated ``listed_ids`` and a ``status``: missing_epoch, bad_customer_list or ok."""
    raw_ids = F.split("customer_ids", ",")
    parsed_ids = F.array_distinct(
        F.transform(raw_ids, lambda raw_id: to_integer(F.trim(raw_id)))
    )
    status = (
        F.when(
            F.col("start_epoch").isNull() | F.col("end_epoch").isNull(), "missing_epoch"
        )
        .when(
            F.exists("listed_ids", lambda parsed_id: parsed_id.isNull()),
            "bad_customer_list",
        )
        .otherwise(OK)
    )
    return requests.withColumn("listed_ids", parsed_ids).withColumn("status", status)


def compute_requested_breakdowns(
    valid_requests: DataFrame,
    flows: DataFrame,
    drop_reasons: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Aggregate the standard metrics over each valid request's time window and customers.

    All-customer requests use a separate time series built from the per-customer totals, so they
    cost the same as single-customer requests. A customer's time series has one row per day and
    request window boundary, rather than one per bucket.
    """
    is_all_customers = F.coalesce(F.col("customer_ids") == ALL_CUSTOMERS, F.lit(True))
    request_keys_df = valid_requests.select(
        "request_id",
        *WINDOW_KEY,
        is_all_customers.alias("everyone"),
        F.explode(
            F.when(is_all_customers, F.lit([0])).otherwise(F.col("listed_ids"))
        ).alias("member"),
    )
    # All-customer totals have a null customer_id. Rows with a null `member` match no request.
    customer_key = F.lit(False), F.col("customer_id")
    all_customers_key = F.lit(True), F.when(F.col("customer_id").isNull(), 0).cast(
        "long"
    )
    series_keys = F.stack(F.lit(2), *customer_key, *all_customers_key).alias(
        "everyone", "member"
    )
    customer_windows = request_keys_df.filter(~F.col("everyone")).withColumnRenamed(
        "member", "customer_id"
    )
    series_df = sum_between_key_boundaries(
        add_metric_contributions(flows, drop_reasons, regions),
        customer_windows,
        "customer_id",
        metric_columns(),
    ).select(series_keys, "bucket_ts", *metric_columns())
    totals_df = sum_own_key_per_window(
        series_df,
        request_keys_df,
        ["everyone", "member"],
        metric_columns(),
        by="request_id",
    )
    return unpivot_metrics(totals_df, "request_id").select(
        "request_id", "metric_order", "flows_count", "percentage"
    )


def _request_zone() -> Column:
    return F.coalesce("time_zone", F.lit("UTC"))


def report_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every report request and show the windows of valid requests in local time."""
    return describe_report_requests(Tables(spark, data_dir).read("report_requests"))
