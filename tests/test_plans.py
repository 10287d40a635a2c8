"""Tests for the physical plan properties that determine how queries scale."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout
from unittest import mock

import pytest
from pyspark.sql import functions as F

from flowlens import Tables
from flowlens.catalog import find_queries
from flowlens.operators import joins
from flowlens.operators.time_windows import sum_all_keys_per_window
from flowlens.plans.causes.custom_rules import break_down_by_rules
from flowlens.plans.report import requests
from flowlens.streaming.sliding_alerts import find_failing_windows
from tests.support import (
    Flow,
    assert_matches_sql,
    at,
    list_data_files,
    append_table_file,
    epoch_seconds_at,
    create_df,
    collect_rows,
    settings,
    write_tables,
)

QUERIES = find_queries()
MAIN_QUERIES = [
    name for name, query in QUERIES.items() if ".steps." not in query.__module__
]

# These queries make a second, narrower scan of the flow table, which is cheaper than caching the
# first. Queries in neither set below scan it at most once.
TWO_PASS_QUERIES = {
    "approx_heavy_failures",
    "daily_summary_upsert",
    "failure_episodes",
    "failure_probability_model",
    "flow_correction_merge",
    "flow_history_compaction",
    "incident_clusters",
    "regional_outages",
    "sampled_flow_totals",
    "spike_root_cause_search",
    "unknown_cause_classifier",
}
# These chain two two-pass jobs: a load and a reload, or a merge and a comparison.
FOUR_PASS_QUERIES = {"corrected_report_reissue", "flow_store_by_day"}


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def find_flow_scans(plans):
    return re.findall(r"FileScan parquet .*/flow_agg\.parquet.*", plans)


@pytest.fixture
def plans_of(spark, awkward_dir, monkeypatch):
    """Return a function that concatenates the plans of a query's actions, writes and result."""
    df_class, plans = type(spark.range(0)), []

    def with_plan_capture(method):
        return lambda df: plans.append(get_query_plan(df)) or method(df)

    for action in ("checkpoint", "collect", "count"):
        monkeypatch.setattr(
            df_class, action, with_plan_capture(getattr(df_class, action))
        )
    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )

    def capture_plans(name, **options):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            plans.append(get_query_plan(QUERIES[name](spark, awkward_dir, **options)))
        return "\n".join(plans)

    return capture_plans


@pytest.mark.parametrize("name", MAIN_QUERIES)
def test_plans_avoid_unscalable_operators_and_extra_scans(plans_of, name):
    plans = plans_of(name)
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plans)
    assert not re.search(
        r"Window \[.*\n(.*Sort \[.*\n)?.*Exchange SinglePartition", plans
    )
    assert not re.search("EvalPython|InPandas|InArrow", plans)
    assert len(find_flow_scans(plans)) <= (
        4 if name in FOUR_PASS_QUERIES else 2 if name in TWO_PASS_QUERIES else 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_customers",
        "failure_breakdown",
        "drop_report_batch",
        "failure_breakdown_requests",
    ],
)
def test_reports_scan_flows_once_with_time_filter_pushdown(plans_of, name):
    (scan,) = find_flow_scans(plans_of(name))
    assert (
        "GreaterThanOrEqual(bucket_ts" in scan and "LessThanOrEqual(bucket_ts" in scan
    )
    assert "loaded_ts" not in scan


def test_reissue_scans_each_flow_table_once_after_merge(plans_of):
    plans = plans_of("corrected_report_reissue")
    assert (
        len([scan for scan in find_flow_scans(plans) if "loaded_ts" not in scan]) == 1
    )
    assert len(re.findall(r"FileScan parquet .*/corrected_flows/", plans)) == 1


def test_ranking_prunes_columns_and_avoids_global_sort(plans_of):
    plans = plans_of("top_customers")
    assert (
        "struct<bucket_ts:timestamp,customer_id:bigint,flows:bigint,error:boolean>"
        in plans
    )
    assert "TakeOrderedAndProject" in plans and "rangepartitioning" not in plans


def test_requests_aggregate_before_stack_and_partition_running_totals_by_day(plans_of):
    plans = plans_of("failure_breakdown_requests")
    assert re.search(r"Generate stack\(2, false, customer_id.*\n.*HashAggregate", plans)
    window_specs = re.findall(r"windowspecdefinition\(([^)]*_second)", plans)
    assert window_specs and all("_day" in columns for columns in window_specs)


def test_timelines_have_one_row_per_customer_day_segment_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    sum_spy = mock.Mock(wraps=requests.sum_own_key_per_window)
    monkeypatch.setattr(requests, "sum_own_key_per_window", sum_spy)
    customers, hours = range(20), range(24)
    shift_requests = [
        (i, epoch_seconds_at(hours=8), epoch_seconds_at(hours=16), str(i))
        for i in customers
    ]
    tables = {
        "flow_agg": [
            Flow(at(hours=hour), customer) for customer in customers for hour in hours
        ],
        "breakdown_requests": [
            *shift_requests,
            (99, epoch_seconds_at(), epoch_seconds_at(days=1), None),
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    result_df = QUERIES["failure_breakdown_requests"](spark, data_dir)
    assert_matches_sql(result_df, data_dir, "failure_breakdown_requests")
    timelines_df = sum_spy.call_args.args[0].where("member IS NOT NULL")
    assert timelines_df.count() == 3 * len(customers) + len(hours)


def test_plan_is_independent_of_rule_count(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)

    def get_plan_operators(num_rules):
        rules = [(i, "set", "m", f"text {i}", None, None) for i in range(num_rules)]
        inputs = tables.flows(), tables.drop_reasons(), tables.regions()
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            plan = get_query_plan(
                break_down_by_rules(create_df(spark, "metric_rules", rules), *inputs)
            )
        return re.findall(r"[+:]- (\w+)", plan)

    assert get_plan_operators(16) == get_plan_operators(5_000)


def test_customer_filter_is_pushed_down(plans_of):
    (scan,) = find_flow_scans(plans_of("failure_breakdown", customers="3,7"))
    assert "In(customer_id, [3,7])" in scan


@pytest.mark.parametrize(
    "name",
    [
        "daily_top_customers",
        "drop_report_batch",
        "failure_breakdown_requests",
        "flow_correction_merge",
        "regional_outages",
        "stream_failure_sessions",
    ],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_dir, plans_of, name, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in plans_of(name)
        assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, name)


def test_merge_shuffles_flows_once_with_broadcast_disabled(
    spark, plans_of, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = plans_of("flow_correction_merge").split("== Physical Plan ==")
    (merge_plan,) = (
        plan for plan in plans if find_flow_scans(plan) and "source_file" in plan
    )
    assert merge_plan.count("Exchange") == 1


def test_multi_partition_merge_keeps_buckets_intact_and_limits_file_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("flowlens.operators.partitions.ROWS_PER_TASK", 10)
    flows = [
        Flow(at(days=day), customer) for customer in range(30) for day in range(3)
    ] * 2
    export_lines = [
        (i, f"{i % 3}.tsv", f"2024-01-02 00:00:00\t{i % 7}\t{i}\ttrue\t\t\t")
        for i in range(20)
    ]
    data_dir = write_tables(
        tmp_path / "data", {"flow_agg": flows, "flow_exports": export_lines}
    )
    result_df = QUERIES["flow_correction_merge"](
        spark, data_dir, output_dir=str(tmp_path)
    )
    assert_matches_sql(result_df, data_dir, "flow_correction_merge")
    num_partitions = max(20, spark.sparkContext.defaultParallelism)
    assert (
        15 <= len(list_data_files(tmp_path / "corrected_flows")) <= num_partitions + 2
    )


def test_sliding_windows_per_task_stay_bounded_as_customer_count_grows(
    spark, monkeypatch
):
    monkeypatch.setattr("flowlens.operators.partitions.ROWS_PER_TASK", 400)
    schema = "customer_id BIGINT, quarter_ts TIMESTAMP, total_flows BIGINT, failed_flows BIGINT"
    for num_customers in (500, 3_000):
        totals_df = create_df(
            spark, schema, [(i, at(), 100, 100) for i in range(num_customers)]
        )
        windows_per_task = count_rows_per_partition(find_failing_windows(totals_df))
        assert sum(windows_per_task) == 4 * num_customers
        assert max(windows_per_task) <= 600


def test_sliding_alerts_do_not_reread_or_reaggregate_totals_for_new_hours(plans_of):
    plans = plans_of("stream_sliding_failure_alerts")
    assert not re.search(r"FileScan parquet .*/sliding_alerts/totals/", plans)
    assert not re.search(
        r"keys=\[customer_id#\w+, quarter_ts#\w+\].*sum\(total_flows", plans
    )


def count_rows_per_partition(df):
    return Counter(collect_rows(df.select(F.spark_partition_id()))).values()


def test_reloaded_rows_query_repartitions_before_aggregating(plans_of):
    _, before_shuffle = plans_of("reloaded_flow_rows").split("Exchange")
    assert find_flow_scans(before_shuffle) and "Aggregate" not in before_shuffle


def test_reloaded_rows_partition_count_scales_with_table_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("flowlens.operators.partitions.STORED_BYTES_PER_TASK", 500)
    for num_customers in (1_000, 2_000, 3_000):
        flows = [
            Flow(customer_id=i) for i in range(num_customers - 1_000, num_customers)
        ]
        append_table_file(tmp_path, "flow_agg", flows * 2)
        groups_per_task = count_rows_per_partition(
            QUERIES["reloaded_flow_rows"](spark, str(tmp_path))
        )
        assert sum(groups_per_task) == num_customers
        assert max(groups_per_task) <= 150


def test_customer_sums_are_not_shuffled_after_window_join(spark):
    flows_df = create_df(
        spark, "flow_agg", [Flow(at(hours=hour), hour % 2) for hour in range(4)]
    )
    intervals = [
        (epoch_seconds_at(), epoch_seconds_at(hours=hours)) for hours in (1, 3)
    ]
    windows_df = create_df(spark, "start_epoch BIGINT, end_epoch BIGINT", intervals)
    sums_df = sum_all_keys_per_window(flows_df, windows_df, ["customer_id"], ["flows"])
    after_join, join, _ = get_query_plan(sums_df).partition("BroadcastHashJoin")
    assert join and "Exchange" not in after_join
    assert sorted(collect_rows(sums_df)) == [
        (*interval, customer, total)
        for total, interval in enumerate(intervals, 1)
        for customer in (0, 1)
    ]
