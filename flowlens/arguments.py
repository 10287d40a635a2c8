"""Job argument validation, done in Python so that invalid input fails before any data is read."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from flowlens.functions.parsing import EPOCH_PATTERN, INTEGER_PATTERN
from flowlens.functions.times import DAY, zone_names

Epoch = int | str

# Query defaults: the reporting period from 2 to 28 January 2024, and 24 January 2024 as the
# start of "the last week". All are midnight UTC, in epoch seconds.
DEFAULT_START = 1704153600
DEFAULT_END = 1706400000
DEFAULT_CUTOFF = 1706054400

# Sentinel value that selects all customers.
ALL_CUSTOMERS = "-1"


class ArgumentError(ValueError):
    """An argument is missing or malformed."""


@dataclass(frozen=True)
class TimeWindow:
    """An inclusive range of epoch seconds. The range is empty if start is after end."""

    start: int
    end: int

    @classmethod
    def parse(cls, start: Epoch, end: Epoch) -> TimeWindow:
        """Build a window from epoch seconds given as integers or raw strings."""
        return cls(parse_epoch(start), parse_epoch(end))

    def touches_day(self, epoch_day: int) -> bool:
        """Check whether a UTC epoch day is between the window's start and end days, inclusive."""
        return self.start // DAY <= epoch_day <= self.end // DAY


def parse_epoch(value: Epoch) -> int:
    """Parse integer epoch seconds, rejecting dates, fractional seconds and milliseconds."""
    if not re.fullmatch(EPOCH_PATTERN, str(value)):
        raise ArgumentError(f"expected epoch seconds of 1 to 10 digits, got {value!r}")
    return int(value)


def parse_date(text: str) -> date:
    """Parse a date in ``YYYY-MM-DD`` format."""
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise ArgumentError(f"expected a date as YYYY-MM-DD, got {text!r}") from None


def parse_customer_ids(customers: str | Iterable[int] | None) -> list[int] | None:
    """Parse a comma-separated string or integers into distinct ids, or None for all customers.

    Only None or the exact string ``-1`` selects all customers. Within a list, -1 is the id of
    unattributed traffic.
    """
    if customers is None or customers == ALL_CUSTOMERS:
        return None
    entries = (
        customers.split(",") if isinstance(customers, str) else map(str, customers)
    )
    ids = set()
    for entry in entries:
        if (
            not re.fullmatch(INTEGER_PATTERN, entry.strip(" "))
            or not -(2**63) <= int(entry) < 2**63
        ):
            raise ArgumentError(f"expected a 64-bit customer id, got {entry!r}")
        ids.add(int(entry))
    return sorted(ids)


def parse_ticket(ticket: str | None) -> str:
    """Validate that the ticket is non-empty and return it."""
    if not ticket:
        raise ArgumentError("a ticket is required")
    return ticket


def parse_zone(zone: str | None) -> str:
    """Validate an IANA time zone name by exact match. None defaults to UTC."""
    if zone is None:
        return "UTC"
    if zone not in zone_names():
        raise ArgumentError(
            f"expected an IANA time zone such as 'Europe/Madrid', got {zone!r}"
        )
    return zone


def require_positive(**values: float) -> None:
    """Raise ``ArgumentError`` naming the first argument that is zero or negative."""
    for name, value in values.items():
        if value <= 0:
            raise ArgumentError(f"{name} must be positive, got {value!r}")
