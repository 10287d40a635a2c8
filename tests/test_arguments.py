"""Test that invalid arguments are rejected before any data is read."""

import inspect

import pytest

from flowlens.arguments import (
    ArgumentError,
    TimeWindow,
    parse_customer_ids,
    parse_date,
    parse_zone,
)
from flowlens.catalog import find_queries

EPOCH_OPTIONS = [
    (query, option)
    for query in find_queries().values()
    for option in ("start", "end", "cutoff")
    if option in inspect.signature(query).parameters
]


@pytest.mark.parametrize(
    "value",
    [
        "soon",
        "",
        None,
        1.5,
        "1e9",
        -1,
        True,
        " 5",
        "5\n",
        "٥",
        1704153600000,
        "5 OR 1=1",
    ],
)
def test_rejects_invalid_epoch_seconds(value):
    with pytest.raises(ArgumentError):
        TimeWindow.parse(0, value)


def test_allows_window_with_start_after_end():
    assert TimeWindow.parse("007", 5) == TimeWindow(7, 5)


@pytest.mark.parametrize(("query", "option"), EPOCH_OPTIONS)
def test_queries_validate_epochs_before_using_spark(query, option):
    with pytest.raises(ArgumentError):
        query(None, "no such folder", **{option: "yesterday"})


@pytest.mark.parametrize(
    ("customers", "ids"),
    [
        (None, None),
        ("-1", None),
        ("-1,3", [-1, 3]),
        ([-1], [-1]),
        (" 3, 1 ,3", [1, 3]),
        ([], []),
    ],
)
def test_parses_customer_ids(customers, ids):
    assert parse_customer_ids(customers) == ids


@pytest.mark.parametrize(
    "customers", ["", "1,", "1;2", "1) OR (1=1", str(2**63), [1.5]]
)
def test_rejects_malformed_customer_ids(customers):
    with pytest.raises(ArgumentError):
        parse_customer_ids(customers)


@pytest.mark.parametrize("zone", ["", "utc", "IST", "+01:00", "Nowhere/Else"])
def test_rejects_unknown_time_zones(zone):
    with pytest.raises(ArgumentError):
        parse_zone(zone)


def test_rejects_invalid_dates():
    with pytest.raises(ArgumentError):
        parse_date("2024-02-30")
