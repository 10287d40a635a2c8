"""Jumps in the overall failure rate: consecutive hours far above the previous week's median.

The non-anomalous hours just before a jump form its baseline. Scaling the baseline to the jump's
traffic volume gives the expected failure count. The excess is observed minus expected failures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from flowlens.functions.flows import failure_percentage, flow_sum_aggs, has_traffic
from flowlens.functions.times import HOUR, slot_start, time_slot
from flowlens.operators.ranking import rank_rows
from flowlens.operators.trailing import with_trailing_columns
from flowlens.session import checkpoint
from flowlens.sources.tables import Tables

# An hour is flagged if its rate exceeds the trailing median by more than three interquartile ranges
# and five percentage points. The lookback covers up to a week and requires 24 hours of data.
_HISTORY_HOURS = 168
_MIN_HISTORY_HOURS = 24
_THRESHOLD_DEVIATIONS = 3.0
_MIN_RISE_POINTS = 5.0

# Baseline hours come from the 24 hours before a jump. A run less than one percentage point above
# its baseline is treated as a plateau and dropped.
_BASELINE_HOURS = 24
_MIN_STEP_POINTS = 1.0


def find_jump_hours(flows: DataFrame) -> DataFrame:
    """Return hourly totals for each jump and its baseline, distinguished by ``in_jump``.

    The ``jump`` column identifies each jump by the time slot of its first hour.
    """
    hourly = checkpoint(_flag_jump_hours(flows))
    in_jump = F.col("in_jump")
    hour_range = F.sequence(F.col("jump") - _BASELINE_HOURS, F.col("last_hour"))
    return (
        rank_rows(hourly.filter(in_jump).select("hour"), ["hour"], "place")
        .groupBy(F.col("hour") - F.col("place"))
        .agg(F.min("hour").alias("jump"), F.max("hour").alias("last_hour"))
        .select("jump", F.explode(hour_range).alias("hour"))
        .join(hourly, "hour")
        .filter(in_jump == (F.col("hour") >= F.col("jump")))
    )


def summarize_jumps(jump_hours: DataFrame) -> DataFrame:
    """Return one row per jump with its time range, failure rates and ``excess`` failed flows.

    ``scale`` is the ratio of jump to baseline traffic. It converts baseline flow counts into
    expected counts for the jump.
    """

    def sum_period(name: str, in_jump: bool) -> Column:
        return F.sum(F.when(F.col("in_jump") == in_jump, F.col(name)).otherwise(0))

    jump_failed = sum_period("failed_flows", True)
    jump_total = sum_period("total_flows", True)
    baseline_failed = sum_period("failed_flows", False)
    baseline_total = sum_period("total_flows", False)
    scale = F.coalesce(F.try_divide(jump_total, baseline_total), F.lit(0.0))
    return (
        jump_hours.groupBy("jump")
        .agg(
            slot_start("jump", HOUR).alias("start_ts"),
            slot_start(F.max("hour") + 1, HOUR).alias("end_ts"),
            failure_percentage(jump_failed, jump_total).alias("percentage"),
            failure_percentage(baseline_failed, baseline_total).alias(
                "baseline_percentage"
            ),
            scale.alias("scale"),
            (jump_failed - baseline_failed * scale).alias("excess"),
        )
        .filter(F.col("percentage") - F.col("baseline_percentage") >= _MIN_STEP_POINTS)
    )


def _flag_jump_hours(flows: DataFrame) -> DataFrame:
    def build_history_stats(window: WindowSpec) -> dict[str, Column]:
        prior_week = window.rangeBetween(-_HISTORY_HOURS, -1)
        return {
            "history_hours": F.count("*").over(prior_week),
            "quartiles": F.percentile(failure_percentage(), [0.25, 0.5, 0.75]).over(
                prior_week
            ),
        }

    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    threshold = median + F.greatest(
        _THRESHOLD_DEVIATIONS * (q3 - q1), F.lit(_MIN_RISE_POINTS)
    )
    in_jump = (F.col("history_hours") >= _MIN_HISTORY_HOURS) & (
        failure_percentage() > threshold
    )
    hour = time_slot("bucket_ts", HOUR).alias("hour")
    hourly = flows.filter(has_traffic()).groupBy(hour).agg(*flow_sum_aggs())
    return with_trailing_columns(
        hourly, [], F.col("hour"), _HISTORY_HOURS, build_history_stats
    ).select("hour", "total_flows", "failed_flows", in_jump.alias("in_jump"))


def failure_rate_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List jumps in the overall failure rate with the number of excess failed flows in each."""
    jumps = summarize_jumps(find_jump_hours(Tables(spark, data_dir).flows()))
    return jumps.drop("jump", "scale").withColumnRenamed(
        "excess", "excess_failed_flows"
    )
