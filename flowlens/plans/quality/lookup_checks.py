"""Data quality checks for lookup tables, with the traffic volume affected by each issue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.subjects import aggregate_by_subject
from flowlens.sources.tables import Tables

# Maps each lookup table to its foreign key column in the flow table.
_FLOW_KEYS = {
    "customers": "customer_id",
    "drop_reasons": "drop_reason",
    "regions": "region_code",
}


def audit_lookup_keys(
    flows: DataFrame, customers: DataFrame, drop_reasons: DataFrame, regions: DataFrame
) -> DataFrame:
    """Find missing or duplicate lookup keys in use and count the extra flows from join fan-out."""
    lookup_keys = {
        "customers": customers.select("config_id"),
        "drop_reasons": drop_reasons.select("drop_reason"),
        "regions": regions.select("region_id"),
    }
    normalized_keys = (
        keys.select(F.lit(kind).alias("kind"), keys[0].cast("string").alias("subject"))
        for kind, keys in lookup_keys.items()
    )
    key_counts = (
        reduce(DataFrame.unionByName, normalized_keys)
        .groupBy("kind", "subject")
        .agg(F.count("*").alias("lookup_rows"))
    )
    usage_aggs = [F.count("*").alias("flow_rows"), F.sum("flows").alias("total_flows")]
    duplicate_count = F.greatest(F.col("lookup_rows") - 1, F.lit(0))
    return (
        aggregate_by_subject(flows, _FLOW_KEYS, usage_aggs)
        .filter(F.col("subject").isNotNull())
        .join(key_counts, ["kind", "subject"], "left")
        .fillna(0, ["lookup_rows"])
        .filter(F.col("lookup_rows") != 1)
        .select(
            F.col("kind").alias("lookup_name"),
            F.col("subject").alias("key_value"),
            "lookup_rows",
            "flow_rows",
            "total_flows",
            (F.col("total_flows") * duplicate_count).alias("extra_flows"),
        )
    )


def lookup_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing and duplicate lookup keys that cause unmatched flows or join fan-out."""
    tables = Tables(spark, data_dir)
    return audit_lookup_keys(
        tables.flows(), tables.customers(), tables.drop_reasons(), tables.regions()
    )
