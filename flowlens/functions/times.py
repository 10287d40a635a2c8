"""Time arithmetic on epoch seconds, so results are independent of the session time zone.

A *slot* is the index of a fixed-length interval since the epoch. Consecutive quarter hours or
hours have consecutive slots, so gaps and islands can be found by subtraction.
"""

from __future__ import annotations

import zoneinfo
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions import ColumnOrName, as_column

QUARTER_HOUR = 900
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_EPOCH_DATE = date(1970, 1, 1)


def time_slot(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the slot of the given length that contains the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def slot_start(slot: ColumnOrName, seconds: int) -> Column:
    """Return the start timestamp of a slot of the given length."""
    return F.timestamp_seconds(as_column(slot) * seconds)


def floor_time(timestamp: ColumnOrName, seconds: int) -> Column:
    """Truncate a timestamp to the start of its UTC interval of the given length."""
    return slot_start(time_slot(timestamp, seconds), seconds)


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp. Negative values move it earlier."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def epoch_to_timestamp(epoch: int) -> Column:
    """Convert literal epoch seconds to a timestamp column."""
    return F.timestamp_seconds(F.lit(epoch))


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for midnight UTC on the given date."""
    return F.lit(datetime(day.year, day.month, day.day, tzinfo=UTC))


def day_start(day: ColumnOrName) -> Column:
    """Convert a date column to a timestamp at midnight UTC."""
    return slot_start(F.unix_date(day).cast("long"), DAY)


def to_epoch_day(day: date) -> int:
    """Convert a date to its day slot (days since the epoch)."""
    return (day - _EPOCH_DATE).days


def day_date(number: int) -> date:
    """Convert a day slot (days since the epoch) to a date."""
    return _EPOCH_DATE + timedelta(days=number)


def is_in_slots(timestamp: ColumnOrName, slots: Iterable[int], seconds: int) -> Column:
    """Check whether a timestamp is in any given slot. Range bounds enable predicate pushdown."""
    slots = sorted(slots)
    if not slots:
        return F.lit(False)
    timestamp = as_column(timestamp)
    start = slots[0] * seconds
    end = (slots[-1] + 1) * seconds
    return (
        (timestamp >= epoch_to_timestamp(start))
        & (timestamp < epoch_to_timestamp(end))
        & time_slot(timestamp, seconds).isin(slots)
    )


def flow_date() -> Column:
    """Return a flow row's UTC event date from ``bucket_ts``, regardless of its load time."""
    return utc_date("bucket_ts").alias("flow_date")


def is_bucket_misaligned() -> Column:
    """Check whether ``bucket_ts`` is off the expected 15-minute boundary."""
    return F.unix_micros("bucket_ts") % (QUARTER_HOUR * MICROS_PER_SECOND) != 0


def is_loaded_within(seconds: int) -> Column:
    """Check whether a flow row was loaded at most ``seconds`` after the end of its UTC day."""
    return F.col("loaded_ts") <= add_seconds(
        floor_time("bucket_ts", DAY), DAY + seconds
    )


@cache
def zone_names() -> frozenset[str]:
    """Return the IANA time zone names, excluding operating system placeholders."""
    return frozenset(
        zoneinfo.available_timezones() - {"localtime", "Factory"} | {"UTC"}
    )


def is_zone_name(zone: ColumnOrName) -> Column:
    """Check whether a string exactly matches an IANA time zone name supported by the JVM.

    Spark alone would also accept offsets and ambiguous abbreviations such as ``IST``.
    """
    valid_names = F.split(F.lit(",".join(sorted(zone_names()))), ",")
    probe_ts = F.try_make_timestamp_ltz(
        *map(F.lit, (2000, 1, 1, 12, 0, 0)), _to_java_zone(zone)
    )
    return F.when(
        F.array_contains(valid_names, as_column(zone)), probe_ts.isNotNull()
    ).otherwise(False)


def format_local_time(epoch: ColumnOrName, zone: ColumnOrName) -> Column:
    """Format epoch seconds as ``YYYY-MM-DD HH:MM:SS`` in the given time zone."""
    utc_ntz = F.timestamp_add(
        "SECOND", epoch, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.convert_timezone(F.lit("UTC"), _to_java_zone(zone), utc_ntz).cast("string")


def format_utc_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS`` in UTC, with fractional seconds if present."""
    unix_epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), unix_epoch).cast(
        "string"
    )


def _to_java_zone(zone: ColumnOrName) -> Column:
    """Map the IANA alias ``ROC``, which Java does not support, to its canonical zone."""
    return F.when(as_column(zone) == "ROC", "Asia/Taipei").otherwise(as_column(zone))
