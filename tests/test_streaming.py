"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import threading
import time
from datetime import UTC, datetime
from random import Random

import pyarrow.parquet as pq
import pytest

from flowlens.catalog import find_queries
from flowlens.jobs.exports import read_ingested_flows, read_quarantine
from flowlens.sources import files
from flowlens.streaming.comment_delivery import DeliveryTracker, build_delivery_events
from flowlens.streaming.failure_sessions import (
    FailureSessions,
    select_failed_connections,
)
from flowlens.streaming.hourly_breakdown import HourlyBreakdown
from flowlens.streaming.region_alerts import RegionAlerts, sum_by_region_quarter_hour
from flowlens.streaming.sliding_alerts import SlidingAlerts
from tests.support import (
    Flow,
    assert_matches_sql,
    at,
    list_data_files,
    append_table_file,
    create_df,
    collect_rows,
    settings,
    stopping_at,
    write_tables,
)

QUERIES = find_queries()
LOOKUP_TABLES = ["customers", "drop_reasons", "regions"]

# Job name -> (streaming source tables, commits per micro-batch).
JOBS = {
    "stream_top_customers": (["flow_agg"], 2),
    "stream_hourly_breakdown": (["flow_agg"], 1),
    "stream_sliding_failure_alerts": (["flow_agg"], 2),
    "stream_region_alert_states": (["flow_agg"], 2),
    "stream_flow_record_rollup": (["flow_records"], 2),
    "stream_failure_sessions": (["flow_records"], 2),
    "stream_comment_delivery": (["comment_drafts", "post_attempts"], 2),
}


def split_into_out_of_order_batches(rows, num_batches):
    """Split rows into sequential batches, assigning about a third of the rows at random."""
    rng = Random(5)
    batches = [[] for _ in range(num_batches)]
    for position, row in enumerate(rows):
        in_order_index = position * num_batches // len(rows)
        batches[
            rng.choice([in_order_index, in_order_index, rng.randrange(num_batches)])
        ].append(row)
    return batches


@pytest.fixture
def feed(tmp_path, awkward_rows):
    """Return an input directory that initially contains only the lookup tables."""
    for name in LOOKUP_TABLES:
        append_table_file(tmp_path / "feed", name, awkward_rows[name])
    return tmp_path / "feed"


@pytest.mark.parametrize("name", JOBS)
def test_processes_rows_exactly_once_despite_crashes_around_commits(
    spark, name, feed, awkward_rows, awkward_dir, tmp_path
):
    tables, commits_per_batch = JOBS[name]
    batches = {
        table: split_into_out_of_order_batches(awkward_rows[table], 4)
        for table in tables
    }

    def append_next_batch():
        for table in tables:
            append_table_file(feed, table, batches[table].pop(0))

    def run_job():
        return QUERIES[name](
            spark, str(feed), output_dir=str(tmp_path), files_per_batch=1
        )

    append_next_batch()
    with stopping_at(files, "create_small_text", call=commits_per_batch, after=True):
        run_job()
    run_job()
    append_next_batch()
    with stopping_at(files, "create_small_text"):
        run_job()
    with stopping_at(files, "create_small_text", after=True):
        run_job()
    append_next_batch()
    for table in tables:
        append_table_file(feed, table, [])
    append_next_batch()
    assert_matches_sql(run_job(), awkward_dir, name)

    if name == "stream_flow_record_rollup":
        rejected_records = pq.read_table(
            tmp_path / "record_rollup" / "rejected_records"
        )
        assert rejected_records.num_rows == sum(
            None in row[1:3] for row in awkward_rows["flow_records"]
        )


def make_tables_at_times(timestamps):
    """Build a failure, a draft, its successful post attempt and an orphan attempt per timestamp."""
    id_ts_pairs = [(int(ts.timestamp()), ts) for ts in timestamps]
    id_text_pairs = [
        (row_id, ts.replace(tzinfo=None).isoformat(" ")) for row_id, ts in id_ts_pairs
    ]
    return {
        "flow_agg": [Flow(ts, flows=100, error=True) for ts in timestamps],
        "flow_records": [
            (row_id, ts, 1, True, "", "", "1", at()) for row_id, ts in id_ts_pairs
        ],
        "flow_exports": [
            (row_id, "a.tsv", f"{text}\t1\t5\ttrue\t\t\t")
            for row_id, text in id_text_pairs
        ],
        "comment_drafts": [(row_id, "T-1", ts, "note") for row_id, ts in id_ts_pairs],
        "post_attempts": [
            (row_id + offset, row_id + offset, ts, 200)
            for row_id, ts in id_ts_pairs
            for offset in (0, 1)
        ],
    }


@pytest.mark.parametrize("name", [*JOBS, "stream_export_ingest"])
def test_handles_min_and_max_timestamps(spark, tmp_path, name):
    timestamps = [
        datetime(1, 1, 1, tzinfo=UTC),
        at(),
        datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
    ]
    data_dir = write_tables(tmp_path, make_tables_at_times(timestamps))
    result_df = QUERIES[name](spark, data_dir)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, data_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "stream_flow_record_rollup",
        "stream_sliding_failure_alerts",
        "stream_failure_sessions",
    ],
)
def test_late_row_does_not_rewrite_entire_day(spark, feed, tmp_path, name):
    ((table,), _), output_dir, all_timestamps = JOBS[name], tmp_path / "out", []

    def run_and_count_written_rows(timestamps):
        all_timestamps.extend(timestamps)
        append_table_file(feed, table, make_tables_at_times(timestamps)[table])
        existing_files = list_data_files(output_dir)
        result_df = QUERIES[name](spark, str(feed), output_dir=str(output_dir))
        assert_matches_sql(
            result_df,
            write_tables(tmp_path / "all", make_tables_at_times(all_timestamps)),
            name,
        )
        return sum(
            pq.read_metadata(path).num_rows
            for path in list_data_files(output_dir) - existing_files
        )

    assert run_and_count_written_rows([at(hours=hour) for hour in range(24)]) >= 48
    for hour in (20, 11, 3):
        # A late row rewrites at most its hour's totals and the alerts for that and the prior hour.
        assert run_and_count_written_rows([at(hours=hour, minutes=2)]) <= 1 + 8


def test_export_lines_are_ingested_exactly_once_after_failed_batch(
    spark, feed, awkward_rows, awkward_dir, tmp_path
):
    def run_job():
        return QUERIES["stream_export_ingest"](
            spark, str(feed), output_dir=str(tmp_path), files_per_batch=2
        )

    for lines in split_into_out_of_order_batches(awkward_rows["flow_exports"], 4):
        append_table_file(feed, "flow_exports", lines)
    last_file = max((feed / "flow_exports.parquet").iterdir())
    original_bytes = last_file.read_bytes()
    last_file.write_bytes(
        b"damaged on purpose, so that its batch fails".ljust(len(original_bytes))
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_job()
    last_file.write_bytes(original_bytes)
    assert_matches_sql(run_job(), awkward_dir, "stream_export_ingest")

    ingest_dir = str(tmp_path / "export_ingest" / "ingested")
    valid_rows = collect_rows(read_ingested_flows(spark, ingest_dir))
    quarantined_rows = collect_rows(read_quarantine(spark, ingest_dir))
    assert sorted(row[0] for row in valid_rows + quarantined_rows) == sorted(
        row[0] for row in awkward_rows["flow_exports"]
    )
    assert {row[:3] for row in quarantined_rows} < set(awkward_rows["flow_exports"])


def test_job_with_trigger_interval_processes_new_files_until_stopped(
    spark, feed, tmp_path
):
    def read_stored_totals():
        state = HourlyBreakdown(spark, str(tmp_path / "hourly_breakdown"))
        return {row.total_flows for row in state.metrics.read().collect()}

    def wait_for_total(total_flows):
        deadline = time.monotonic() + 120
        while read_stored_totals() != {total_flows}:
            assert time.monotonic() < deadline
            time.sleep(0.3)

    options = {"output_dir": str(tmp_path), "interval": "1 second"}
    job_thread = threading.Thread(
        target=QUERIES["stream_hourly_breakdown"],
        args=(spark, str(feed)),
        kwargs=options,
    )
    append_table_file(feed, "flow_agg", [Flow(flows=3, drop_reason=None)])
    job_thread.start()
    try:
        wait_for_total(3)
        append_table_file(feed, "flow_agg", [Flow(flows=4, drop_reason=None)])
        wait_for_total(7)
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()


def test_small_state_does_not_use_all_shuffle_partitions(spark, awkward_dir, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        QUERIES["stream_hourly_breakdown"](spark, awkward_dir, output_dir=str(tmp_path))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    assert len(list(tmp_path.glob("hourly_breakdown/progress/state/0/[0-9]*"))) == 8


def test_late_successes_retract_alerts_including_previous_day(spark, tmp_path):
    state = SlidingAlerts(spark, str(tmp_path))
    state.apply(
        create_df(spark, "flow_agg", [Flow(at(minutes=-15), flows=100, error=True)]), 0
    )
    assert state.alerts.read().count() == 4
    state.apply(create_df(spark, "flow_agg", [Flow(at(), flows=101)]), 1)
    assert collect_rows(state.alerts.read()) == [
        (1, at(hours=-1), at(), 100, 100, 100.0)
    ]


def test_sliding_alerts_batch_replay_is_idempotent_with_nulls(spark, tmp_path):
    state = SlidingAlerts(spark, str(tmp_path))
    failure = Flow(flows=50, error=True)
    rows_with_nulls = [
        Flow(at(hours=5), None, 500, True),
        Flow(at(hours=9), 2, None, True),
    ]
    batches = [
        ([failure] * 2 + rows_with_nulls, 100),
        ([Flow(flows=25, error=None), *rows_with_nulls], 125),
        ([], 125),
    ]
    for batch_id, (flows, total) in enumerate(batches):
        for _ in range(2):
            state.apply(create_df(spark, "flow_agg", flows), batch_id)
            assert sorted(collect_rows(state.alerts.read())) == [
                (
                    1,
                    at(minutes=start),
                    at(minutes=start + 60),
                    total,
                    100,
                    10_000 / total,
                )
                for start in (-45, -30, -15, 0)
            ]
    assert collect_rows(state.totals.read().orderBy("quarter_ts")) == [
        (1, at(), 125, 100),
        (None, at(hours=5), 1_000, 1_000),
        (2, at(hours=9), None, None),
    ]


def test_rejects_batch_id_reset_after_checkpoint_loss(spark, tmp_path):
    state = SlidingAlerts(spark, str(tmp_path))
    flows_df = create_df(spark, "flow_agg", [Flow()])
    state.apply(flows_df, 5)
    with pytest.raises(RuntimeError, match="progress folder"):
        state.apply(flows_df, 0)


def test_region_alert_spans_days_until_split_by_late_data(spark, tmp_path):
    def apply_batch(batch_id, rates_by_day):
        flows = [
            Flow(at(days=day), flows=flow_count, error=error)
            for day, rate in rates_by_day.items()
            for flow_count, error in ((rate, True), (100 - rate, False))
        ]
        state = RegionAlerts(spark, str(tmp_path))
        state.apply(
            sum_by_region_quarter_hour(create_df(spark, "flow_agg", flows)), batch_id
        )
        return sorted(collect_rows(state.alerts.read().drop("region_code")))

    assert apply_batch(0, {0: 49, 1: 50}) == [(at(days=1), None, 50.0)]
    assert apply_batch(1, {3: 21, 5: 90}) == [(at(days=1), None, 90.0)]
    assert apply_batch(2, {6: 20}) == [(at(days=1), at(days=6), 90.0)]
    assert apply_batch(3, {4: 0}) == [
        (at(days=1), at(days=4), 50.0),
        (at(days=5), at(days=6), 90.0),
    ]


def test_late_failure_merges_sessions_across_midnight(spark, tmp_path):
    def apply_batch(batch_id, conn_ids_by_minute):
        records = [
            (conn_id, at(minutes=minute), 1, True, None, None, None, at())
            for minute, conn_id in conn_ids_by_minute.items()
        ]
        state = FailureSessions(spark, str(tmp_path))
        state.apply(
            select_failed_connections(create_df(spark, "flow_records", records)),
            batch_id,
        )
        return sorted(
            collect_rows(state.sessions.read().drop("customer_id", "drop_reason"))
        )

    assert len(apply_batch(0, {-10: 1, -5: 2, 5: 1})) == 2
    assert apply_batch(1, {0: 3}) == [(at(minutes=-10), at(minutes=5), 3)]


@pytest.mark.parametrize("draft_first", [True, False])
def test_draft_and_attempt_join_in_either_order_across_midnight(
    spark, tmp_path, draft_first
):
    batches = [
        ([(1, "T-1", at(minutes=-30), "note")], []),
        ([], [(9, 1, at(minutes=30), 201)]),
    ]
    for batch_id, (drafts, attempts) in enumerate(
        batches if draft_first else batches[::-1]
    ):
        events_df = build_delivery_events(
            create_df(spark, "comment_drafts", drafts),
            create_df(spark, "post_attempts", attempts),
        )
        state = DeliveryTracker(spark, str(tmp_path))
        state.apply(events_df, batch_id)
    assert collect_rows(state.status.read()) == [
        (1, "T-1", at(minutes=-30), at(minutes=30), False)
    ]
