"""Tests for batch job outputs, idempotency and recovery from interrupted runs."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowlens import Tables, TimeWindow
from flowlens.jobs import corrections, daily_summary, exports, flow_store
from flowlens.jobs.comments import comment_outbox, comment_outbox_resume
from flowlens.jobs.request_batches import (
    drop_report_batch,
    failure_breakdown_requests,
)
from flowlens.jobs.rollup import flow_record_rollup
from flowlens.operators import joins
from flowlens.plans.report.ranking import top_customers
from flowlens.sources import files
from flowlens.sources.tables import MissingColumnError
from tests.support import (
    Flow,
    assert_matches_sql,
    assert_same_rows,
    at,
    list_data_files,
    epoch_seconds_at,
    create_df,
    read_outbox_entries,
    collect_rows,
    stopping_at,
    write_tables,
)


def stored(folder):
    return pq.read_table(folder).to_pylist()


def test_invalid_breakdown_requests_are_quarantined(
    spark, awkward_dir, awkward_rows, tmp_path
):
    result = failure_breakdown_requests(spark, awkward_dir, output_dir=str(tmp_path))
    rejected = stored(tmp_path / "rejected_breakdown_requests")
    assert {row["status"] for row in rejected} == {"missing_epoch", "bad_customer_list"}
    assert len(rejected) + result.count() / 7 == len(awkward_rows["breakdown_requests"])


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, -1])
def test_breakdowns_handle_nulls_and_duplicates_at_window_boundaries(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    bounds = [-epoch_seconds_at() - 1, 0, 450, 86_399, 86_400, 3 * 86_400]
    timestamps = [
        at(seconds=bound, microseconds=offset)
        for bound in bounds
        for offset in (-1, 0, 1, 500_000)
    ]
    flows = 2 * [
        Flow(ts, customer, count, True)
        for index, ts in enumerate(timestamps)
        for customer in (0, 1, 2, 3, None)
        for count in (2**index, None)
    ]
    epochs = [
        -(2**63),
        *(epoch_seconds_at(seconds=bound) for bound in bounds),
        2**63 - 1,
    ]
    parsed_ids = {None: {0, 1, 2, 3, None}, "0": {0}, "0, 1,1,9": {0, 1}, "2": {2}}
    request_params = [
        (start, end, ids)
        for start in epochs
        for end in epochs
        for ids in list(parsed_ids)[:3]
    ]
    request_params.append(
        (epoch_seconds_at(seconds=450), epoch_seconds_at(days=1), "2")
    )
    requests = [
        (request_id, *params) for request_id, params in enumerate(request_params)
    ]

    def build_expected_row(request_id, start, end, ids):
        customer_flows = (row for row in flows if row.customer_id in parsed_ids[ids])
        count = sum(
            row.flows or 0
            for row in customer_flows
            if start <= row.bucket_ts.timestamp() <= end
        )
        return request_id, 3, count, 100.0 if count else 0.0

    data_dir = write_tables(
        tmp_path, {"flow_agg": flows, "breakdown_requests": requests}
    )
    result = failure_breakdown_requests(spark, data_dir).filter("metric_order = 3")
    assert sorted(collect_rows(result)) == [
        build_expected_row(*request) for request in requests
    ]


def test_outbox_preserves_existing_comments_and_ingests_text_files(spark, tmp_path):
    drafts = [
        (1, "T-1", at(), "first\n"),
        (2, "", at(), "no ticket"),
        (3, "T-1", at(), None),
    ]
    data_dir = write_tables(tmp_path / "data", {"comment_drafts": drafts})
    comment_outbox(spark, data_dir, output_dir=str(tmp_path))
    assert sorted(row["draft_id"] for row in stored(tmp_path / "rejected_drafts")) == [
        2,
        3,
    ]

    notes_dir = tmp_path / "notes"
    notes_dir.mkdir()
    (notes_dir / "T-2.txt").write_bytes('"é"\r\n\nlast\n\n'.encode())
    (notes_dir / "T-2.empty.txt").touch()
    for _ in range(2):
        outbox = comment_outbox(
            spark, data_dir, text_dir=str(notes_dir), output_dir=str(tmp_path)
        )
    assert sorted(collect_rows(outbox.select("ticket", "body"))) == [
        ("T-1", "    first"),
        ("T-2", "    "),
        ("T-2", '    "é"\r\n\nlast'),
    ]


def test_outbox_resume_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        pending_df = comment_outbox_resume(spark, awkward_dir, output_dir=str(tmp_path))
    resent_ids = [
        entry["origin_id"] for entry in read_outbox_entries(tmp_path / "resend_outbox")
    ]
    assert resent_ids and sorted(resent_ids) == sorted(
        row.draft_id for row in pending_df.collect()
    )


def test_export_ingest_loads_valid_lines_and_quarantines_malformed_lines(
    spark, empty_dir, tmp_path
):
    (tmp_path / "text").mkdir()
    # The second and third lines are intentionally malformed.
    lines = [
        "2024-01-01 00:00:00\t7\t3\ttrue\t\t\\N\t007\r",
        "cut short",
        "then\t7\t3\ttrue\t\t\t",
    ]
    (tmp_path / "text" / "export.tsv").write_bytes("\n".join(lines).encode())
    exports.flow_export_ingest(
        spark, empty_dir, text_dir=str(tmp_path / "text"), output_dir=str(tmp_path)
    )

    ingested_dir = str(tmp_path / "ingested")
    assert collect_rows(
        exports.read_ingested_flows(spark, ingested_dir).drop("line_id")
    ) == [("export.tsv", at(), 7, 3, True, "", None, "007")]
    assert sorted(
        collect_rows(exports.read_quarantine(spark, ingested_dir).drop("line_id"))
    ) == [
        ("export.tsv", lines[1], "bad_shape"),
        ("export.tsv", lines[2], "bad_value"),
    ]


def test_correction_merge_is_order_independent_idempotent_and_atomic(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)

    def merge(*file_names):
        store = corrections.open_corrected_flows(
            spark, str(tmp_path / "corrected_flows")
        )
        lines_df = tables.read("flow_exports").filter(
            F.col("file_name").isin(*file_names)
        )
        corrections.merge_exports(
            store, tables.flows(), lines_df, str(tmp_path / "rejected")
        )
        return store.read().toArrow()

    before_failure = merge("～.tsv")
    with stopping_at(files, "create_small_text"):
        merge("\U0001f600.tsv")
    assert_same_rows(merge("only bad.tsv"), before_failure)
    merge("\U0001f600.tsv", "B.tsv")
    incremental_result = merge("a.tsv", "b.tsv", "～.tsv")

    corrections.flow_correction_merge(
        spark, awkward_dir, output_dir=str(tmp_path / "at once")
    )
    full_load_store = corrections.open_corrected_flows(
        spark, str(tmp_path / "at once" / "corrected_flows")
    )
    assert_same_rows(incremental_result, full_load_store.read().toArrow())
    quarantine_dirs = (
        tmp_path / "rejected",
        tmp_path / "at once" / "rejected_corrections",
    )
    assert_same_rows(*map(pq.read_table, quarantine_dirs))


def test_late_arriving_flows_are_merged_unless_their_bucket_is_corrected(
    spark, tmp_path
):
    def merge(flows, lines):
        store = corrections.open_corrected_flows(spark, str(tmp_path / "store"))
        input_dfs = create_df(spark, "flow_agg", flows), create_df(
            spark, "flow_exports", lines
        )
        corrections.merge_exports(store, *input_dfs, str(tmp_path / "rejected"))
        return sorted(collect_rows(store.read().select("customer_id", "flows")))

    flows = [Flow(customer_id=1), Flow(customer_id=2)]
    assert merge(flows, [(0, "a.tsv", "2024-01-01 00:00:00\t1\t5\ttrue\t\t\t")]) == [
        (1, 5),
        (2, 1),
    ]
    flows += [row._replace(flows=7, loaded_ts=at(days=1)) for row in flows]
    for _ in range(2):
        assert merge(flows, []) == [(1, 5), (2, 1), (2, 7)]


def test_store_matches_source_after_reload(spark, awkward_dir, tmp_path):
    flow_store.flow_store_by_day(spark, awkward_dir, output_dir=str(tmp_path))
    stored_df = (
        flow_store.FlowStore(spark, str(tmp_path / "flows_by_day"))
        .read()
        .drop("flow_date")
    )
    assert_same_rows(stored_df.toArrow(), Tables(spark, awkward_dir).flows().toArrow())


@pytest.fixture
def three_days(spark, tmp_path):
    """Create a store with three single-row daily partitions as the flow table in `tmp_path`."""
    store_dir = tmp_path / "flow_agg.parquet"
    flows = [Flow(at(days=day), customer_id=day) for day in range(3)]
    flow_store.FlowStore(spark, str(store_dir)).load(
        create_df(spark, "flow_agg", flows)
    )
    return store_dir


def test_reload_overwrites_only_target_partition(spark, three_days):
    other_files = list_data_files(three_days) - list_data_files(
        three_days / "flow_date=2024-01-02"
    )
    source_df = create_df(
        spark, "flow_agg", [Flow(at(days=day), customer_id=9) for day in range(3)]
    )
    for flows_df, expected_customers in [
        (source_df, [0, 2, 9]),
        (source_df.limit(0), [0, 2]),
        (source_df, [0, 2, 9]),
    ]:
        store = flow_store.FlowStore(spark, str(three_days))
        store.reload_day(flows_df, date(2024, 1, 2))
        rows = store.read().collect()
        assert sorted(row.customer_id for row in rows) == expected_customers
        assert other_files < list_data_files(three_days)


def test_load_overwrites_only_changed_partitions_present_in_source(spark, three_days):
    other_files = list_data_files(three_days) - list_data_files(
        three_days / "flow_date=2024-01-03"
    )
    source_df = create_df(
        spark, "flow_agg", [Flow(at(days=1), 1), Flow(at(days=2), 2, modules=None)]
    )
    assert flow_store.FlowStore(spark, str(three_days)).load(source_df) == [
        date(2024, 1, 3)
    ]
    assert flow_store.FlowStore(spark, str(three_days)).load(source_df) == []
    assert other_files < list_data_files(three_days)


def test_reload_only_skips_full_load(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"flow_agg": [Flow(), Flow(at(days=1))]})
    result = flow_store.flow_store_by_day(
        spark, data_dir, reload="2024-01-02", reload_only=True
    )
    assert [row.flow_date for row in result.collect()] == [date(2024, 1, 2)]


def test_time_window_prunes_partitions(spark, three_days, tmp_path):
    for path in list_data_files(three_days) - list_data_files(
        three_days / "flow_date=2024-01-02"
    ):
        path.write_bytes(b"damaged on purpose, so that opening it fails")
    create_df(spark, "customers", []).write.parquet(str(tmp_path / "customers.parquet"))
    start = epoch_seconds_at(days=1)
    end = epoch_seconds_at(days=2) - 1
    assert (
        flow_store.FlowStore(spark, str(three_days))
        .read(TimeWindow(start, end))
        .count()
        == 1
    )
    assert (
        top_customers(spark, str(tmp_path), start=start, end=end).first().customer_id
        == 1
    )


def test_input_with_missing_column_is_not_written(spark, tmp_path):
    create_df(spark, "flow_agg", [Flow()]).drop("error").write.parquet(
        str(tmp_path / "flow_agg.parquet")
    )
    with pytest.raises(MissingColumnError, match="error"):
        flow_store.flow_store_by_day(spark, str(tmp_path), output_dir=str(tmp_path))
    assert not (tmp_path / "flows_by_day").exists()


def test_rollup_overwrites_output_and_quarantines_invalid_records(
    spark, awkward_dir, awkward_rows, tmp_path
):
    for _ in range(2):
        result = flow_record_rollup(spark, awkward_dir, output_dir=str(tmp_path))
    assert_matches_sql(result, awkward_dir, "flow_record_rollup")
    null_key_rows = [row for row in awkward_rows["flow_records"] if None in row[1:3]]
    assert len(stored(tmp_path / "rejected_records")) == len(null_key_rows) > 0


@pytest.mark.parametrize("after_commit", [False, True])
def test_summary_upsert_resumes_without_reapplying_loads(
    spark, awkward_dir, awkward_rows, tmp_path, after_commit
):
    def run_upsert(**options):
        return daily_summary.daily_summary_upsert(
            spark, awkward_dir, output_dir=str(tmp_path), **options
        )

    def open_summary():
        return daily_summary.open_summary(spark, str(tmp_path / "daily_summary"))

    load_dates = sorted({row.loaded_ts.date() for row in awkward_rows["flow_agg"]})
    with stopping_at(files, "create_small_text", call=3, after=after_commit):
        run_upsert(loads_per_commit=1)
    assert (
        daily_summary.get_applied_loads(open_summary())
        == load_dates[: 2 + after_commit]
    )
    run_upsert(before="2024-01-16")
    assert daily_summary.get_applied_loads(open_summary())[-1] == date(2024, 1, 15)

    assert_matches_sql(run_upsert(), awkward_dir, "daily_summary_upsert")
    assert daily_summary.get_applied_loads(open_summary()) == load_dates
    assert (
        daily_summary.apply_loads(open_summary(), Tables(spark, awkward_dir).flows())
        == []
    )


def test_missed_load_is_backfilled(spark, tmp_path):
    flows = [Flow(flows=10**day, loaded_ts=at(days=day)) for day in range(3)]
    summary = daily_summary.open_summary(spark, str(tmp_path))
    daily_summary.apply_loads(summary, create_df(spark, "flow_agg", flows[::2]))
    assert daily_summary.apply_loads(summary, create_df(spark, "flow_agg", flows)) == [
        date(2024, 1, 2)
    ]
    assert collect_rows(summary.read()) == [
        (1, date(2024, 1, 1), 111, 0, 3, at(days=2))
    ]


def test_changed_load_is_rejected_without_other_loads_for_same_flow_date(
    spark, tmp_path
):
    flows = [Flow(loaded_ts=at(days=day)) for day in (0, 1, 1)]
    summary = daily_summary.open_summary(spark, str(tmp_path))
    daily_summary.apply_loads(summary, create_df(spark, "flow_agg", flows[:2]))
    assert (
        daily_summary.apply_loads(summary, create_df(spark, "flow_agg", flows[1:2]))
        == []
    )
    with pytest.raises(ValueError, match="has changed"):
        daily_summary.apply_loads(summary, create_df(spark, "flow_agg", flows[1:]))
