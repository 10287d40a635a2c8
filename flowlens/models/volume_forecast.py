"""Hourly traffic forecasts per region, used as a baseline for detecting traffic loss.

A forecast is a seasonal mean of the region's history, with optional exponential decay. The
seasonality and half-life are selected by backtesting on the last week before the cutoff.
"""

from __future__ import annotations

import math
from itertools import product, starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.arguments import (
    DEFAULT_CUTOFF,
    ArgumentError,
    Epoch,
    parse_epoch,
    require_positive,
)
from flowlens.functions.times import HOUR, slot_start, time_slot
from flowlens.operators.lookups import known_regions
from flowlens.session import checkpoint
from flowlens.sources.tables import Tables

WEEK_HOURS = 168
HORIZON_HOURS = WEEK_HOURS

SEASONALITIES = ("hour of day", "hour of week", "hour of day times weekday")
HALF_LIFE_WEEKS = (1.0, 2.0, 4.0, math.inf)


class ForecastMethod(NamedTuple):
    """A seasonality from ``SEASONALITIES`` and the half-life of observation weights, in weeks."""

    form: str
    half_life_weeks: float

    def forecast(self, first_hour: int) -> Column:
        """Return the forecast for each row of an hourly time series."""
        age_in_half_lives = (first_hour - F.col("hour")) / (
            self.half_life_weeks * WEEK_HOURS
        )
        weight = F.when(F.col("is_history"), F.pow(0.5, age_in_half_lives))

        def weighted_mean(*season_cols: str) -> Column:
            season_window = Window.partitionBy("region_id", *season_cols)
            weighted_sum = F.sum(weight * F.col("actual_flows")).over(season_window)
            return F.try_divide(weighted_sum, F.sum(weight).over(season_window))

        expected = F.coalesce(weighted_mean("hour_of_day"), weighted_mean())
        if self.form == "hour of week":
            expected = F.coalesce(weighted_mean("hour_of_day", "weekday"), expected)
        elif self.form == "hour of day times weekday":
            expected *= F.coalesce(
                F.try_divide(weighted_mean("weekday"), weighted_mean()), F.lit(1.0)
            )
        return F.greatest(expected, F.lit(0.0))


def hourly_volumes(flows: DataFrame, regions: DataFrame) -> DataFrame:
    """Return ``actual_flows`` per known region and hour, omitting hours with no rows."""
    return checkpoint(
        flows.groupBy("region_code", time_slot("bucket_ts", HOUR).alias("hour"))
        .agg(F.sum("flows").alias("actual_flows"))
        .join(known_regions(regions), "region_code")
        .select("region_id", "hour", "actual_flows")
    )


def select_best_method(volumes: DataFrame, first_hour: int) -> ForecastMethod:
    """Return the method with the lowest squared error in the week before ``first_hour``.

    Ties go to the first candidate.
    """
    methods = list(starmap(ForecastMethod, product(SEASONALITIES, HALF_LIFE_WEEKS)))
    backtest_start = first_hour - WEEK_HOURS
    squared_errors = [
        (method.forecast(backtest_start) - F.col("actual_flows")) ** 2
        for method in methods
    ]
    backtest = _build_hourly_series(volumes, backtest_start, first_hour - 1).withColumn(
        "misses", F.array(*squared_errors)
    )
    sum_exprs = [
        F.sum(F.col("misses")[index]).cast("float") for index in range(len(methods))
    ]
    total_errors = (
        backtest.filter(F.col("hour") >= backtest_start).agg(*sum_exprs).first()
    )
    return methods[min(range(len(methods)), key=lambda index: total_errors[index] or 0)]


def forecast_volume(
    flows: DataFrame, regions: DataFrame, cutoff: int, hours: int = HORIZON_HOURS
) -> DataFrame:
    """Return hourly forecast and actual flows from the cutoff for known regions with history."""
    require_positive(hours=hours)
    first_hour, seconds_past_hour = divmod(cutoff, HOUR)
    if seconds_past_hour:
        raise ArgumentError(f"a forecast must start on the hour, got {cutoff}")
    volumes = hourly_volumes(flows, regions)
    return (
        _build_hourly_series(volumes, first_hour, first_hour + hours - 1)
        .withColumn(
            "forecast_flows",
            select_best_method(volumes, first_hour).forecast(first_hour),
        )
        .filter(F.col("hour") >= first_hour)
        .withColumn("hour_ts", slot_start("hour", HOUR))
        .select("region_id", "hour_ts", "actual_flows", "forecast_flows")
    )


def _build_hourly_series(
    volumes: DataFrame, first_hour: int, last_hour: int
) -> DataFrame:
    """Build a zero-filled hourly series per region, from its first row through ``last_hour``.

    Only hours marked ``is_history`` are used for training: those before the forecast, on days when
    any region reported. A day with no rows is treated as missing data rather than zero traffic.
    """
    is_before_forecast = F.col("hour") < first_hour
    history = volumes.filter(is_before_forecast)
    reported_days = history.groupBy(_day().alias("day")).agg(
        F.lit(True).alias("reported")
    )
    return (
        history.groupBy("region_id")
        .agg(F.sequence(F.min("hour"), F.lit(last_hour)).alias("hours"))
        .select("region_id", F.explode("hours").alias("hour"))
        .join(volumes, ["region_id", "hour"], "left")
        .fillna(0, ["actual_flows"])
        .join(reported_days, _day() == F.col("day"), "left")
        .withColumn("is_history", is_before_forecast & F.col("reported"))
        .withColumns({"hour_of_day": F.pmod("hour", 24), "weekday": F.pmod(_day(), 7)})
    )


def _day() -> Column:
    return F.floor(F.col("hour") / 24)


def region_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: Epoch = DEFAULT_CUTOFF,
    hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Forecast each region's hourly flows for the coming week, to help detect traffic loss."""
    cutoff = parse_epoch(cutoff)
    tables = Tables(spark, data_dir)
    return forecast_volume(tables.flows(), tables.regions(), cutoff, hours)
