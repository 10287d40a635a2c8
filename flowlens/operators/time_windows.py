"""Aggregations over many overlapping time windows, using only equi-joins.

A window is a row with inclusive ``start_epoch`` and ``end_epoch`` bounds in whole seconds. Flow
rows are pre-aggregated before being joined to windows, so overlaps do not cause row explosion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.arguments import TimeWindow
from flowlens.functions.flows import sum_columns
from flowlens.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    QUARTER_HOUR,
    floor_time,
    time_slot,
)
from flowlens.operators.joins import broadcast_if_small, fits_broadcast
from flowlens.operators.partitions import partitions_for_rows
from flowlens.session import checkpoint

WINDOW_KEY = ["start_epoch", "end_epoch"]

# Output column of ``sum_per_segment`` that holds each time segment's start timestamp.
SEGMENT = "_piece"

# About 290,000 years, just below the timestamp overflow limit.
_MAX_EPOCH = 9_200_000_000_000

# Sort order of events within one second. A window includes rows exactly on its end second, but
# excludes those a fraction of a second later.
_WINDOW_OPENS, _ON_THE_SECOND, _WINDOW_CLOSES, _PAST_THE_SECOND = range(4)


def bounding_window(windows: DataFrame) -> TimeWindow:
    """Return the smallest window covering all windows, clamped to the valid timestamp range."""
    start, end = windows.agg(F.min("start_epoch"), F.max("end_epoch")).first()
    if start is None:
        return TimeWindow(0, -1)
    return TimeWindow(
        *(max(-_MAX_EPOCH, min(epoch, _MAX_EPOCH)) for epoch in (start, end))
    )


def join_windows(aggregates: DataFrame, windows: DataFrame, time_col: str) -> DataFrame:
    """Join aggregated rows to every window containing their timestamp, with the day as join key.

    ``aggregates`` should be materialized because it is read twice. The first pass finds its date
    range and clips the windows to it, so even a centuries-long window only costs as much as the
    data it covers.
    """
    return _join_by_day(
        aggregates, _explode_window_days(aggregates, windows, time_col), time_col
    )


def _explode_window_days(
    aggregates: DataFrame, windows: DataFrame, time_col: str
) -> DataFrame:
    day = time_slot(time_col, DAY)
    min_day, max_day = aggregates.agg(F.min(day), F.max(day)).first()
    start_day = F.greatest(F.floor(F.col("start_epoch") / DAY), F.lit(min_day or 0))
    end_day = F.least(F.floor(F.col("end_epoch") / DAY), F.lit(max_day or 0))
    days = F.when(start_day <= end_day, F.sequence(start_day, end_day))
    return broadcast_if_small(windows.withColumn("_day", F.explode(days)))


def _join_by_day(
    aggregates: DataFrame, window_days: DataFrame, time_col: str
) -> DataFrame:
    day = time_slot(time_col, DAY)
    in_window = F.col(time_col).between(*map(F.timestamp_seconds, WINDOW_KEY))
    return (
        aggregates.withColumn("_day", day)
        .join(window_days, "_day")
        .filter(in_window)
        .drop("_day")
    )


def sum_per_segment(
    rows: DataFrame, windows: DataFrame, keys: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Sum ``amounts`` per key and time ``SEGMENT``, and checkpoint the result.

    Time is split at midnight and at every window boundary, so each segment lies entirely inside
    or outside any given window.
    """
    windows = windows.select(*WINDOW_KEY).distinct()
    bucket_ts = F.col("bucket_ts")
    in_segment = (
        (time_slot(bucket_ts, QUARTER_HOUR) == F.col("_quarter"))
        & (bucket_ts >= F.col("_from"))
        & (bucket_ts < F.col("_until"))
    )
    return checkpoint(
        rows.join(
            broadcast_if_small(checkpoint(_segments_from_boundaries(windows))),
            in_segment,
            "left",
        )
        .groupBy(F.coalesce("_from", floor_time(bucket_ts, DAY)).alias(SEGMENT), *keys)
        .agg(*sum_columns(*amounts))
    )


def sum_all_keys_per_window(
    rows: DataFrame, windows: DataFrame, keys: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Sum ``amounts`` for each distinct window and each key that has rows in it.

    Only per-segment sums are joined to the windows. Input with a ``SEGMENT`` column is assumed to
    be those sums, already materialized for the same windows, so one table scan can serve several
    results. The sums are repartitioned by key first to avoid a shuffle after the join fans out.
    """
    segment_sums = (
        rows
        if SEGMENT in rows.columns
        else sum_per_segment(rows, windows, keys, amounts)
    )
    window_days = _explode_window_days(
        segment_sums, windows.select(*WINDOW_KEY).distinct(), SEGMENT
    )
    if keys:
        joined_count = _join_by_day(segment_sums, window_days, SEGMENT).count()
        segment_sums = segment_sums.repartition(
            partitions_for_rows(rows.sparkSession, joined_count), *keys
        )
    return (
        _join_by_day(segment_sums, window_days, SEGMENT)
        .groupBy(*WINDOW_KEY, *keys)
        .agg(*sum_columns(*amounts))
    )


def _segments_from_boundaries(windows: DataFrame) -> DataFrame:
    """Build segments from each boundary to the next or to midnight, exploded by quarter hour."""
    start_ts = F.timestamp_seconds("start_epoch")
    exclusive_end_ts = F.timestamp_micros(F.col("end_epoch") * MICROS_PER_SECOND + 1)
    day = time_slot("_from", DAY)
    next_boundary = F.lead("_from").over(Window.partitionBy(day).orderBy("_from"))
    quarters = F.sequence(
        time_slot("_from", QUARTER_HOUR), time_slot("_until", QUARTER_HOUR)
    )
    return (
        windows.select(F.explode(F.array(start_ts, exclusive_end_ts)).alias("_from"))
        .distinct()
        .withColumn(
            "_until", F.coalesce(next_boundary, F.timestamp_seconds((day + 1) * DAY))
        )
        .withColumn("_quarter", F.explode(quarters))
    )


def sum_between_key_boundaries(
    rows: DataFrame, windows: DataFrame, key: str, amounts: Sequence[str]
) -> DataFrame:
    """Pre-aggregate rows between each key's window boundaries, plus global totals per timestamp.

    Each key's timeline is split at midnight and at its own window boundaries. Each segment becomes
    one row with its start as ``bucket_ts``, so it falls in the same windows as its source rows.
    The global totals have a null key and are valid for any window.
    """
    # Window bounds are whole seconds, so sub-second times can be merged to cap daily cardinality.
    normalized_ts = F.least("bucket_ts", _next_microsecond(F.unix_seconds("bucket_ts")))
    sums = (
        _nullify_out_of_range_keys(rows, windows, [key])
        .groupBy(key, normalized_ts.alias("_moment"))
        .agg(*sum_columns(*amounts))
    )

    start, end = map(_clamp_epoch, WINDOW_KEY)
    boundary_ts = F.explode(F.array(F.timestamp_seconds(start), _next_microsecond(end)))
    boundaries = (
        windows.select(key, boundary_ts.alias("_cut"))
        .distinct()
        .withColumn("_moment", F.col("_cut"))
    )

    last_boundary = F.max("_cut").over(
        Window.partitionBy(key, "_midnight").orderBy("_moment")
    )
    segment_start = F.when(
        F.col(key).isNotNull(), F.coalesce(last_boundary, "_midnight")
    )
    per_key_cols = (F.col(key), F.col(SEGMENT))
    global_cols = (F.lit(None), F.col("_moment"))
    return (
        sums.unionByName(boundaries, allowMissingColumns=True)
        .withColumn("_midnight", floor_time("_moment", DAY))
        .withColumn(SEGMENT, segment_start)
        .filter(F.col("_cut").isNull())
        .select(
            F.stack(F.lit(2), *per_key_cols, *global_cols).alias(key, "bucket_ts"),
            *amounts,
        )
        .filter(F.col("bucket_ts").isNotNull())
        .groupBy(key, "bucket_ts")
        .agg(*sum_columns(*amounts))
    )


def _clamp_epoch(epoch: str) -> Column:
    return F.greatest(F.lit(-_MAX_EPOCH), F.least(epoch, F.lit(_MAX_EPOCH)))


def _next_microsecond(epoch: Column) -> Column:
    return F.timestamp_micros(epoch * MICROS_PER_SECOND + 1)


def sum_own_key_per_window(
    rows: DataFrame,
    windows: DataFrame,
    keys: Sequence[str],
    amounts: Sequence[str],
    by: str,
) -> DataFrame:
    """Sum ``amounts`` for the rows matching each window's key and time range, grouped by ``by``.

    Uses prefix sums: a window's sum is the key's running total at its end minus that at its start.
    This takes two lookups per window, regardless of its length or how many windows share the key.
    Running totals are computed within each day, over one row per second and phase, then offset by
    the key's total for all prior days.
    """
    event_key = [*keys, "_second", "_phase"]
    valid_flag = (F.col("start_epoch") <= F.col("end_epoch")).cast("int")
    start_cols = (F.col("start_epoch"), F.lit(_WINDOW_OPENS), -valid_flag)
    end_cols = (F.col("end_epoch"), F.lit(_WINDOW_CLOSES), valid_flag)
    boundaries = windows.select(
        by,
        *keys,
        F.stack(F.lit(2), *start_cols, *end_cols).alias("_second", "_phase", "_sign"),
    )

    is_whole_second = F.unix_micros("bucket_ts") % MICROS_PER_SECOND == 0
    events = rows.dropna(subset=list(keys)).select(
        *keys,
        F.unix_seconds("bucket_ts").alias("_second"),
        F.when(is_whole_second, _ON_THE_SECOND)
        .otherwise(_PAST_THE_SECOND)
        .alias("_phase"),
        *amounts,
    )
    boundary_events = boundaries.select(
        *event_key, *(F.lit(0).alias(name) for name in amounts)
    )
    timeline = (
        events.unionByName(boundary_events)
        .groupBy(*event_key)
        .agg(*sum_columns(*amounts))
    )
    # Force a sort-merge join: both sides grow with the window count more than Spark estimates.
    return (
        boundaries.hint("merge")
        .join(_totals_at_boundaries(timeline, keys, amounts), event_key)
        .groupBy(by)
        .agg(*(F.sum(F.col("_sign") * F.col(name)).alias(name) for name in amounts))
    )


def _totals_at_boundaries(
    timeline: DataFrame, keys: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Return each key's running totals at its window boundaries."""
    daily_key = [*keys, "_day"]
    day_window = Window.partitionBy(*daily_key).orderBy("_second", "_phase")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_boundary = F.col("_phase").isin(_WINDOW_OPENS, _WINDOW_CLOSES)
    daily = checkpoint(
        timeline.withColumn("_day", F.expr(f"_second div {DAY}"))
        .withColumns(
            {name: F.sum(name).over(running_window) for name in amounts}
            | {"_ends_day": F.lead("_phase").over(day_window).isNull()}
        )
        .filter(is_boundary | F.col("_ends_day"))
    )

    def sum_prior_days(name: str) -> Column:
        prior_days = (
            Window.partitionBy(*keys)
            .orderBy("_day")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(name).over(prior_days), F.lit(0)).alias(
            f"_earlier_{name}"
        )

    offsets = daily.filter("_ends_day").select(
        *daily_key, *map(sum_prior_days, amounts)
    )
    totals = [(F.col(f"_earlier_{name}") + F.col(name)).alias(name) for name in amounts]
    return (
        daily.filter(is_boundary)
        .join(offsets, daily_key)
        .select(*keys, "_second", "_phase", *totals)
    )


def _nullify_out_of_range_keys(
    rows: DataFrame, windows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Nullify keys before their first window or after their last, unless that needs a shuffle."""
    key_ranges = windows.groupBy(*keys).agg(
        F.min("start_epoch").alias("_first"), F.max("end_epoch").alias("_last")
    )
    if not fits_broadcast(key_ranges):
        return rows
    in_range = F.unix_seconds("bucket_ts").between(F.col("_first"), F.col("_last"))
    return (
        rows.join(F.broadcast(key_ranges), list(keys), "left")
        .withColumns({key: F.when(in_range, F.col(key)) for key in keys})
        .drop("_first", "_last")
    )
