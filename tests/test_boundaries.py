"""Boundary tests for analysis thresholds, with hand-computed expected results."""

from datetime import date

import pytest

from flowlens.catalog import find_queries
from tests.support import Flow, at, collect_rows, write_tables

QUERIES = find_queries()


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *flows, options=None, **tables):
        data_dir = write_tables(tmp_path, {"flow_agg": flows, **tables})
        return sorted(collect_rows(QUERIES[name](spark, data_dir, **(options or {}))))

    return run_query


def make_flow_pair(bucket_ts, customer, failed, succeeded, reason=""):
    return [
        Flow(bucket_ts, customer, failed, True, reason),
        Flow(bucket_ts, customer, succeeded, False),
    ]


def test_spike_requires_24_baseline_hours_within_a_week(run):
    def make_customer_flows(customer, baseline_hours, failed):
        baseline_flows = [
            Flow(at(hours=hour), customer, 100) for hour in baseline_hours
        ]
        return baseline_flows + make_flow_pair(
            at(hours=168), customer, failed, 100 - failed
        )

    flows = [
        *make_customer_flows(1, range(24), failed=4),
        *make_customer_flows(2, range(23), failed=50),
        *make_customer_flows(3, range(-1, 23), failed=50),
        *make_customer_flows(4, range(24), failed=2),
    ]
    assert run("failure_spikes", *flows) == [(1, at(hours=168), 100, 4, 4.0, 24, 3.0)]


def test_episode_requires_three_consecutive_buckets_with_half_of_flows_failed(run):
    cases = [(1, (0, 15, 30), 5), (2, (0, 15, 30), 6), (3, (0, 15, 45), 0)]
    flows = []
    for customer, minutes, succeeded in cases:
        for minute, reason in zip(minutes, ("b", "a", None), strict=True):
            flows += make_flow_pair(at(minutes=minute), customer, 5, succeeded, reason)
    assert run("failure_episodes", *flows) == [(1, at(), at(minutes=45), 30, 15, "a")]


def test_outage_must_affect_at_least_three_and_half_of_active_customers(run):
    def make_hourly_flows(hour, affected, unaffected):
        bucket_ts = at(hours=hour)
        affected_flows = [
            row
            for customer in range(affected)
            for row in make_flow_pair(bucket_ts, customer, 1, 1)
        ]
        idle_flow = Flow(bucket_ts, 99, flows=0)
        return [
            *affected_flows,
            idle_flow,
            *(Flow(bucket_ts, 10 + customer) for customer in range(unaffected)),
        ]

    flows = (
        make_hourly_flows(0, affected=3, unaffected=3)
        + make_hourly_flows(1, affected=3, unaffected=4)
        + make_hourly_flows(2, affected=2, unaffected=0)
    )
    expected = [("1", at(), customer, at(hours=1), 2, 1, 3) for customer in range(3)]
    assert run("regional_outages", *flows) == expected


def test_report_includes_row_loaded_exactly_at_1am_cutoff(run):
    on_time = Flow(customer_id=1, flows=5, loaded_ts=at(hours=25))
    late = Flow(
        customer_id=2, flows=9, error=True, loaded_ts=at(hours=25, microseconds=1)
    )
    restated = run("late_row_restatement", on_time, late)
    assert restated == [(date(2024, 1, 1), 2, 0, 0, 9, 9, None, 1)]
    totals_by_delay = [row[1:4] for row in run("load_completeness", on_time, late)]
    assert totals_by_delay == [
        (0, 0, 0),
        (1, 5, 0),
        (6, 14, 9),
        (24, 14, 9),
        (72, 14, 9),
    ]


def test_error_budget_allows_exactly_one_percent_and_resets_monthly(run):
    flows = (
        make_flow_pair(at(), 1, 1, 99)
        + make_flow_pair(at(days=30), 1, 1, 98)
        + make_flow_pair(at(days=31), 1, 0, 7)
    )
    assert run("error_budget_burn", *flows) == [
        (1, date(2024, 1, 1), 1, 1, 100, False),
        (1, date(2024, 1, 31), 1, 2, 199, True),
        (1, date(2024, 2, 1), 0, 0, 7, False),
    ]


def test_duplicate_posts_exclude_repeated_log_entries_and_failed_attempts(run):
    drafts = [
        (1, "T-1", at(), "note"),
        (2, "T-1", at(), "note\n"),
        (3, "T-2", at(), "note"),
    ]
    attempts = [(1, 1, at(), 200), (2, 2, at(hours=1), 399), (4, 3, at(), 400)]
    attempts += [(3, 3, at(), 200)] * 2
    result = run(
        "duplicate_comment_posts", comment_drafts=drafts, post_attempts=attempts
    )
    assert result == [("T-1", 1, 2, 2, at(), at(hours=1))]


def test_rolling_window_bounds_are_inclusive_at_microsecond_precision(run):
    timestamps = [at(), at(days=1), at(days=1, microseconds=1)]
    flows = [
        Flow(bucket_ts, flows=10**index) for index, bucket_ts in enumerate(timestamps)
    ]
    assert [row[2] for row in run("rolling_failure_rate", *flows)] == [1, 11, 110]


@pytest.mark.parametrize(
    ("customers", "expected"),
    [("-1", [-1, 7, 8]), (None, [-1, 7, 8]), ("7", [7]), ("8,-1", [-1, 8]), ("9", [])],
)
def test_minus_one_selects_all_customers_only_when_passed_alone(
    run, customers, expected
):
    flows = [Flow(customer_id=customer) for customer in (-1, 7, 8)]
    result = run("listed_customer_flows", *flows, options={"customers": customers})
    assert [row[1] for row in result] == expected


def test_projected_columns_are_renamed_and_labelled(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"flow_agg": [Flow(flows=3, drop_reason="X")]})
    assert QUERIES["breakdown_columns"](
        spark, data_dir, label="east"
    ).first().asDict() == {
        "label": "east",
        "connections": 3,
        "failed": False,
        "modules": "proxy",
        "reason": "X",
        "region": "1",
    }
