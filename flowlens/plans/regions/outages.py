"""Detection of regional outages and gaps in regional data feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.flows import flow_sum_aggs, is_mostly_failing, sum_columns
from flowlens.functions.times import HOUR, QUARTER_HOUR, slot_start, time_slot
from flowlens.operators.joins import broadcast_if_small
from flowlens.operators.lookups import known_regions
from flowlens.operators.runs import label_runs
from flowlens.session import checkpoint
from flowlens.sources.tables import Tables

MIN_HIT_CUSTOMERS = 3
MIN_GAP_BUCKETS = 4


def find_outages(flows: DataFrame, min_customers: int = MIN_HIT_CUSTOMERS) -> DataFrame:
    """Return one row per outage and affected customer, with its flow totals during the outage.

    A customer is affected in an hour if most of its flows in the region fail. A region is down if
    at least half of its active customers, and at least ``min_customers``, are affected. Counting
    customers prevents a single high-volume customer from being mistaken for a regional outage.
    """
    region_hour_keys = ["region_code", "hour"]
    regional_flows = flows.filter(F.col("region_code").isNotNull()).withColumn(
        "hour", time_slot("bucket_ts", HOUR)
    )
    down_hours = (
        regional_flows.groupBy(*region_hour_keys, "customer_id")
        .agg(*flow_sum_aggs())
        .groupBy(*region_hour_keys)
        .agg(
            F.count_if(F.col("total_flows") > 0).alias("active"),
            F.count_if(is_mostly_failing()).alias("hit"),
        )
        .filter((F.col("hit") >= min_customers) & (F.col("hit") * 2 >= F.col("active")))
        .select(*region_hour_keys)
    )
    outage_hours = broadcast_if_small(
        checkpoint(label_runs(down_hours, ["region_code"], "hour"))
    )

    # Outage hours are rare, so rereading their rows is cheaper than persisting all hourly totals.
    outage_keys = ["region_code", "run_start", "run_end"]
    affected_customers = checkpoint(
        regional_flows.join(outage_hours, region_hour_keys)
        .groupBy(*outage_keys, "hour", "customer_id")
        .agg(*flow_sum_aggs())
        .groupBy(*outage_keys, "customer_id")
        .agg(
            *sum_columns("total_flows", "failed_flows"),
            F.bool_or(is_mostly_failing()).alias("hit"),
        )
        .filter("hit")
    )
    customer_counts = affected_customers.groupBy(*outage_keys).agg(
        F.count("*").alias("hit_customers")
    )
    return affected_customers.join(customer_counts, outage_keys).select(
        "region_code",
        slot_start("run_start", HOUR).alias("start_ts"),
        "customer_id",
        slot_start("run_end", HOUR).alias("end_ts"),
        "total_flows",
        "failed_flows",
        "hit_customers",
    )


def find_feed_gaps(
    flows: DataFrame, regions: DataFrame, min_buckets: int = MIN_GAP_BUCKETS
) -> DataFrame:
    """Find gaps of at least ``min_buckets`` 15-minute buckets between a known region's rows."""
    previous_bucket = F.lag("quarter").over(
        Window.partitionBy("region_id").orderBy("quarter")
    )
    return (
        flows.select(
            "region_code", time_slot("bucket_ts", QUARTER_HOUR).alias("quarter")
        )
        .distinct()
        .join(known_regions(regions), "region_code")
        .withColumn("first_silent", previous_bucket + 1)
        .select(
            "region_id",
            slot_start("first_silent", QUARTER_HOUR).alias("start_ts"),
            slot_start("quarter", QUARTER_HOUR).alias("end_ts"),
            (F.col("quarter") - F.col("first_silent")).alias("missing_buckets"),
        )
        .filter(F.col("missing_buckets") >= min_buckets)
    )


def regional_outages(
    spark: SparkSession, data_dir: str, *, min_customers: int = MIN_HIT_CUSTOMERS
) -> DataFrame:
    """Detect regional outages from concurrent customer failures and list the affected customers."""
    return find_outages(Tables(spark, data_dir).flows(), min_customers)


def region_feed_gaps(
    spark: SparkSession, data_dir: str, *, min_buckets: int = MIN_GAP_BUCKETS
) -> DataFrame:
    """Find periods when a known region reported no data, leaving any failures undetected."""
    tables = Tables(spark, data_dir)
    return find_feed_gaps(tables.flows(), tables.regions(), min_buckets)
