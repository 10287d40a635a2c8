"""Approximate distinct customer counts for any time window, using stored per-bucket sketches.

Distinct counts are not additive over time, but HyperLogLog sketches can be merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.flows import has_traffic, is_failed
from flowlens.functions.parsing import to_epoch
from flowlens.operators.time_windows import WINDOW_KEY, join_windows
from flowlens.session import resolve_output_dir
from flowlens.sources.tables import Tables, save_table

# 2**14 registers: at most 16 KiB per sketch, with a standard error of about 0.8%.
_SKETCH_LG_CONFIG_K = 14


def build_customer_sketches(flows: DataFrame) -> DataFrame:
    """Build HLL sketches of ``active`` and ``affected`` customers for each ``bucket_ts``."""
    affected_customer_id = F.when(is_failed(), F.col("customer_id"))
    return (
        flows.filter(has_traffic())
        .groupBy("bucket_ts")
        .agg(
            F.hll_sketch_agg("customer_id", _SKETCH_LG_CONFIG_K).alias("active"),
            F.hll_sketch_agg(affected_customer_id, _SKETCH_LG_CONFIG_K).alias(
                "affected"
            ),
        )
    )


def estimate_window_customers(sketches: DataFrame, windows: DataFrame) -> DataFrame:
    """Add ``active_customers`` and ``affected_customers`` to each window by merging sketches."""
    sketch_columns = {"active_customers": "active", "affected_customers": "affected"}
    aggs = [
        F.hll_sketch_estimate(F.hll_union_agg(column)).alias(name)
        for name, column in sketch_columns.items()
    ]
    estimates = (
        join_windows(sketches, windows.select(*WINDOW_KEY).distinct(), "bucket_ts")
        .groupBy(*WINDOW_KEY)
        .agg(*aggs)
    )
    return windows.join(estimates, WINDOW_KEY, "left").fillna(0, list(sketch_columns))


def approx_window_customers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate active and affected customer counts for each requested report window.

    Overwrites ``customer_sketches/`` and computes all estimates from the sketches saved there.
    """
    tables = Tables(spark, data_dir)
    sketches_path = (
        f"{resolve_output_dir(spark, output_dir, 'sketches')}/customer_sketches"
    )
    sketches = save_table(build_customer_sketches(tables.flows()), sketches_path)
    windows = (
        tables.read("report_requests")
        .select("request_id", *(to_epoch(name).alias(name) for name in WINDOW_KEY))
        .dropna()
    )
    return estimate_window_customers(sketches, windows).drop(*WINDOW_KEY)
