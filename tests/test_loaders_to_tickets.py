"""End-to-end tests from loaders to reports: reruns must not lose rows or duplicate comments."""

import json
import uuid
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from flowlens import Tables
from flowlens.catalog import build_expected_sql, find_queries
from flowlens.jobs.flow_store import FlowStore
from flowlens.sources.tables import MissingColumnError
from tests.support import (
    Flow,
    assert_matches_sql,
    at,
    list_data_files,
    epoch_seconds_at,
    read_outbox_entries,
    collect_rows,
    run_sql,
    stopping_at,
    write_tables,
)

QUERIES = find_queries()

CORRECTED_FLOWS_SQL = f"""
    WITH winners AS (
        SELECT * FROM ({build_expected_sql("flow_export_ingest")}) JOIN flow_exports USING (line_id)
        WHERE status = 'ok'
        QUALIFY file_name = max(file_name) OVER (PARTITION BY customer_id, bucket_ts))
    SELECT bucket_ts, customer_id, flows, error, drop_reason, modules, region_code FROM (
        FROM winners UNION ALL BY NAME
        FROM flow_agg ANTI JOIN winners USING (customer_id, bucket_ts))
"""


def fetch_sql_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def format_expected_comment(report):
    return "    " + report.rstrip("\n")


def read_comment_bodies(outbox_dir):
    return [
        json.loads(entry["payload"])["body"]
        for entry in read_outbox_entries(outbox_dir)
    ]


def make_export_line(customer_id, flow_count):
    return f"2024-01-01 00:00:00\t{customer_id}\t{flow_count}\ttrue\t\t\t"


def drop_column(data_dir, table, column):
    path = f"{data_dir}/{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)


@pytest.mark.parametrize(
    "name",
    [
        "flow_correction_merge",
        "flow_store_by_day",
        "daily_summary_upsert",
        "flow_history_compaction",
    ],
)
def test_incremental_run_matches_full_refresh(spark, tmp_path, name):
    latest_load_ts = at(days=2, hours=6)
    batches = {
        "first rows": [
            Flow(),
            Flow(customer_id=2),
            Flow(at(days=1), loaded_ts=latest_load_ts),
        ],
        "an equal load time": [Flow(at(days=1), flows=10, loaded_ts=latest_load_ts)],
        "an earlier load time": [Flow(flows=100, loaded_ts=at(hours=3))],
        "a new day": [Flow(at(days=40), flows=1_000, loaded_ts=at(days=1))],
        "more of the newest load": [
            Flow(customer_id=2, flows=0, loaded_ts=at(days=2, hours=7))
        ],
    }
    flows = []
    exports = [(0, "a.tsv", make_export_line(2, 5))]
    for batch_name, rows in batches.items():
        flows += rows
        data_dir = write_tables(
            tmp_path / batch_name, {"flow_agg": flows, "flow_exports": exports}
        )
        result = QUERIES[name](spark, data_dir, output_dir=str(tmp_path / "out"))
        assert_matches_sql(result, data_dir, name)


@pytest.mark.parametrize(
    ("name", "table", "column"),
    [
        ("drop_report_batch", "customers", "account"),
        ("raw_records_to_tickets", "flow_records", "error"),
        ("raw_records_to_tickets", "drop_reasons", "category"),
        ("corrected_report_reissue", "regions", "region_id"),
        ("stream_top_customers", "flow_agg", "error"),
    ],
)
def test_missing_column_raises_before_outbox_write(
    spark, tmp_path, name, table, column
):
    data_dir = write_tables(tmp_path / "data", {"flow_agg": [Flow()]})
    drop_column(data_dir, table, column)
    with pytest.raises(MissingColumnError, match=column):
        QUERIES[name](spark, data_dir, output_dir=str(tmp_path))
    assert not (tmp_path / "outbox").exists()


def test_loaded_ts_is_required_only_by_queries_that_use_it(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"flow_agg": [Flow()]})
    drop_column(data_dir, "flow_agg", "loaded_ts")
    assert (
        QUERIES["top_customers"](spark, data_dir, start=epoch_seconds_at()).count() == 1
    )
    with pytest.raises(Exception, match="loaded_ts"):
        QUERIES["load_completeness"](spark, data_dir)


def test_reissued_reports_reflect_corrected_flows(
    spark, awkward_dir, awkward_rows, tmp_path
):
    corrected_flows = [
        Flow(*row) for row in fetch_sql_rows(awkward_dir, CORRECTED_FLOWS_SQL)
    ]
    corrected_dir = write_tables(
        tmp_path / "corrected", awkward_rows | {"flow_agg": corrected_flows}
    )
    original_reports = {
        row[0]: row[2]
        for row in fetch_sql_rows(awkward_dir, build_expected_sql("drop_report_batch"))
    }
    windows = {row[0]: row[1:3] for row in awkward_rows["report_requests"]}

    def compute_delta(request_id, failed_only):
        start, end = (
            datetime.fromtimestamp(int(epoch), UTC) for epoch in windows[request_id]
        )
        return sum(
            sign * row.flows
            for sign, rows in ((1, corrected_flows), (-1, awkward_rows["flow_agg"]))
            for row in rows
            if start <= row.bucket_ts <= end and (row.error or not failed_only)
        )

    expected = [
        (
            key,
            ticket,
            report,
            report != original_reports[key],
            compute_delta(key, False),
            compute_delta(key, True),
        )
        for key, ticket, report in fetch_sql_rows(
            corrected_dir, build_expected_sql("drop_report_batch")
        )
    ]
    result = QUERIES["corrected_report_reissue"](
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    assert sorted(collect_rows(result)) == sorted(expected)
    expected_comments = [format_expected_comment(row[2]) for row in expected if row[3]]
    assert 0 < len(expected_comments) < len(expected)
    assert sorted(read_comment_bodies(tmp_path / "outbox")) == sorted(expected_comments)


def test_window_deltas_handle_nulls_and_ignore_duplicate_lookup_keys(spark, tmp_path):
    failure = Flow(flows=10, error=True)
    flows_with_nulls = [
        Flow(customer_id=None, flows=100),
        Flow(at(hours=2), flows=None, error=True),
    ]
    window_hours = {1: (0, 2), 2: (0, 2), 3: (2, 2), 4: (5, 6), 5: (2, 0)}
    rows = {
        "flow_agg": [failure, failure, Flow(flows=3, error=None), *flows_with_nulls],
        "flow_exports": [
            (0, "a.tsv", make_export_line(1, 5)),
            (1, "a.tsv", make_export_line(2, 1)),
        ],
        "report_requests": [
            (
                key,
                str(epoch_seconds_at(hours=start)),
                str(epoch_seconds_at(hours=end)),
                "T-1",
                None,
            )
            for key, (start, end) in window_hours.items()
        ],
        "customers": [(1, "a"), (1, "a"), (1, "b"), (None, "c")],
        "drop_reasons": [("", "Origin Issues")] * 2,
        "regions": [(1, None, None)] * 3,
    }
    result = QUERIES["corrected_report_reissue"](spark, write_tables(tmp_path, rows))
    assert sorted(collect_rows(result.drop("ticket", "report"))) == [
        (1, True, -17, -14),
        (2, True, -17, -14),
        *((key, False, 0, 0) for key in (3, 4, 5)),
    ]


def test_report_is_reissued_once_per_correction_that_changes_it(spark, tmp_path):
    request = (1, str(epoch_seconds_at()), str(epoch_seconds_at(hours=1)), "T-1", None)

    def reissue(*flow_counts):
        exports = [
            (count, f"{count}.tsv", make_export_line(1, count)) for count in flow_counts
        ]
        rows = {
            "flow_agg": [Flow()],
            "report_requests": [request],
            "flow_exports": exports,
        }
        data_dir = write_tables(tmp_path / uuid.uuid4().hex, rows)
        QUERIES["corrected_report_reissue"](spark, data_dir, output_dir=str(tmp_path))
        return len(read_outbox_entries(tmp_path / "outbox"))

    assert [reissue(5), reissue(5), reissue(5, 6)] == [1, 1, 2]
    (report_path,) = list_data_files(tmp_path / "corrected_reports")
    assert "1 : 6/6 : 100%" in report_path.read_text()


@pytest.mark.parametrize("name", ["corrected_report_reissue", "raw_records_to_tickets"])
def test_empty_tables_produce_no_comments(spark, empty_dir, tmp_path, name):
    assert QUERIES[name](spark, empty_dir, output_dir=str(tmp_path)).isEmpty()
    assert not read_outbox_entries(tmp_path / "outbox")


def test_compaction_replaces_old_partitions_and_preserves_recent_ones(
    spark, awkward_dir, tmp_path
):
    store = FlowStore(spark, str(tmp_path))
    store.load(Tables(spark, awkward_dir).flows())
    original_files = list_data_files(tmp_path)
    for day in (15, 24, 24):
        store.compact(date(2024, 1, day))
    assert_matches_sql(
        store.read().drop("flow_date"), awkward_dir, "flow_history_compaction"
    )
    recent_files = {
        path for path in original_files if path.parent.name >= "flow_date=2024-01-24"
    }
    assert recent_files and original_files & list_data_files(tmp_path) == recent_files
    assert all(
        path.parent.name.startswith("flow_date=") for path in list_data_files(tmp_path)
    )


@pytest.mark.parametrize("swap", ["not begun", "half done", "done"])
def test_interrupted_compaction_recovers_on_next_run(spark, tmp_path, swap):
    flows = [Flow(at(days=day, hours=hour)) for day in (0, 1, 30) for hour in (1, 2)]
    data_dir = write_tables(tmp_path / "data", {"flow_agg": flows})
    store_dir = tmp_path / "store"
    FlowStore(spark, str(store_dir)).load(Tables(spark, data_dir).flows())
    with stopping_at(FlowStore, "_overwrite_days", after=swap == "done"):
        FlowStore(spark, str(store_dir)).compact(date(2024, 1, 24))
    if swap == "half done":
        for path in list_data_files(store_dir / "flow_date=2024-01-01"):
            path.unlink()
    store = FlowStore(spark, str(store_dir))
    store.compact(date(2024, 1, 24))
    assert_matches_sql(
        store.read().drop("flow_date"), data_dir, "flow_history_compaction"
    )
