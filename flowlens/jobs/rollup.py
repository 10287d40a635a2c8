"""Roll up raw connection records into the 15-minute aggregates used by reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.times import QUARTER_HOUR, floor_time
from flowlens.session import resolve_output_dir
from flowlens.sources.schemas import FLOW_ROW, TABLE_SCHEMAS
from flowlens.sources.tables import Tables, save_table

ROLLED_UP_FLOWS = "rolled_up_flows"

# Deduplication key for connections. IDs are reused, so the ID alone cannot identify a redelivery.
CONNECTION_COLUMNS = [
    name for name in TABLE_SCHEMAS["flow_records"].names if name != "received_ts"
]


def has_required_fields() -> Column:
    """Return a predicate for records with a non-null connection start time and customer ID."""
    return F.col("client_ts").isNotNull() & F.col("customer_id").isNotNull()


def deduplicate_connections(records: DataFrame) -> DataFrame:
    """Drop records missing required fields and deduplicate redelivered connections."""
    return records.filter(has_required_fields()).select(*CONNECTION_COLUMNS).distinct()


def connection_bucket() -> Column:
    """Return the connection start time truncated to its 15-minute bucket."""
    return floor_time("client_ts", QUARTER_HOUR).alias("bucket_ts")


def roll_up_connections(records: DataFrame) -> DataFrame:
    """Count distinct connections by 15-minute bucket, customer, route and outcome."""
    return (
        deduplicate_connections(records)
        .groupBy(
            connection_bucket(),
            "customer_id",
            "error",
            "drop_reason",
            "modules",
            "region_code",
        )
        .agg(F.count("*").alias("flows"))
        .select(*FLOW_ROW.names)
    )


def flow_record_rollup(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Roll up raw connection records into 15-minute flow counts.

    Overwrites ``rolled_up_flows/``. Records missing a start time or customer ID are written to
    ``rejected_records/``.
    """
    records = Tables(spark, data_dir).read("flow_records")
    base_dir = resolve_output_dir(spark, output_dir, "rollup")
    save_table(records.filter(~has_required_fields()), f"{base_dir}/rejected_records")
    return save_table(roll_up_connections(records), f"{base_dir}/{ROLLED_UP_FLOWS}")
