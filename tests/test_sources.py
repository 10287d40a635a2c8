"""Tests that readers and writers preserve data exactly."""

import uuid
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from flowlens import TimeWindow, session
from flowlens.arguments import DEFAULT_END, DEFAULT_START
from flowlens.functions.flows import sum_columns
from flowlens.functions.times import HOUR, to_epoch_day, day_start
from flowlens.sources import day_table, files
from flowlens.sources.day_table import DayTable
from flowlens.sources.schemas import FLOW_ROW
from flowlens.sources.tables import save_table
from flowlens.sources.tsv import read_lines, read_tsv, write_tsv
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    collect_rows,
    settings,
    stopping_at,
)

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
ON_MONDAY = [to_epoch_day(MONDAY)]
ON_TUESDAY = [to_epoch_day(TUESDAY)]
WINDOW = TimeWindow(DEFAULT_START, DEFAULT_END)


def test_tsv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "NA",
        "007",
        "\\N",
        '"',
        "a\tb\nc\r",
        "\\t\\\\n\\",
        " \U0001f600",
    ]
    error_by_ts = {
        at(seconds=1): True,
        at(seconds=1.5): None,
        at(days=-30_000, microseconds=1): False,
    }
    rows = [
        (ts, -1, 0, error_by_ts[ts], text, text, text)
        for text in texts
        for ts in error_by_ts
    ]
    expected_df = create_df(spark, FLOW_ROW.toDDL(), rows)
    write_tsv(expected_df.limit(1), str(tmp_path))
    write_tsv(expected_df, str(tmp_path))
    actual_df = read_tsv(spark, str(tmp_path), FLOW_ROW)
    assert_same_rows(actual_df.select(FLOW_ROW.names).toArrow(), expected_df.toArrow())


def test_write_tsv_rejects_unsupported_types(spark, tmp_path):
    with pytest.raises(TypeError, match="sizes"):
        write_tsv(create_df(spark, "sizes ARRAY<INT>", []), str(tmp_path))


def test_read_lines_preserves_carriage_returns_and_file_name(spark, tmp_path):
    (tmp_path / "a b+c%.tsv").write_bytes(b"one\rtwo\r\n\nlast")
    lines_df = read_lines(spark, str(tmp_path)).orderBy("line_id").drop("line_id")
    assert collect_rows(lines_df) == [
        ("a b+c%.tsv", line) for line in ("one\rtwo\r", "", "last")
    ]


@pytest.fixture
def counts(spark, tmp_path):
    """Seed a DayTable with one row on each of two days and return table and DataFrame factories."""
    schema = "on DATE, name STRING, amount BIGINT"

    def open_table():
        return DayTable(spark, str(tmp_path), schema, day_start("on"))

    def make_df(*rows):
        return create_df(spark, schema, rows)

    open_table().append(make_df((MONDAY, "a", 1), (TUESDAY, "a", 2)), progress="filled")
    return open_table, make_df


def test_day_table_accumulates_and_upserts_by_key(counts):
    open_table, make_df = counts
    key_columns = ["on", "name"]
    open_table().append(make_df((MONDAY, "b", 5)))
    increments_df = make_df((MONDAY, "a", 10), (MONDAY, "c", 3))
    open_table().accumulate(
        increments_df, ON_MONDAY, key_columns, sum_columns("amount")
    )
    open_table().upsert(make_df((MONDAY, "b", 7)), ON_MONDAY, key_columns)
    assert sorted(collect_rows(open_table().read(ON_MONDAY))) == [
        (MONDAY, "a", 11),
        (MONDAY, "b", 7),
        (MONDAY, "c", 3),
    ]
    assert collect_rows(open_table().read(ON_TUESDAY)) == [(TUESDAY, "a", 2)]


def test_day_table_compacts_partition_with_too_many_parts(counts, monkeypatch):
    open_table, make_df = counts
    monkeypatch.setattr(day_table, "_MAX_PARTS", 3)
    for name in "bcd":
        open_table().append(make_df((MONDAY, name, 1)))
    monday_df = open_table().read(ON_MONDAY)
    assert sorted(row.name for row in monday_df.collect()) == ["a", "b", "c", "d"]
    assert len(monday_df.inputFiles()) == 1


def test_day_table_empty_replace_drops_partition_and_lists_unused_folders(counts):
    open_table, make_df = counts
    snapshot_df = open_table().read()
    open_table().replace(make_df(), ON_MONDAY)
    assert open_table().slots == ON_TUESDAY
    assert [Path(folder).name for folder in open_table().unused_folders()] == [
        "day=19723"
    ]
    assert snapshot_df.count() == 2


def test_day_table_hides_uncommitted_writes(counts):
    open_table, make_df = counts
    with stopping_at(files, "create_small_text"):
        open_table().replace(make_df((MONDAY, "a", 9)), ON_MONDAY, progress="changed")
    assert open_table().progress == "filled"
    assert sorted(collect_rows(open_table().read())) == [
        (MONDAY, "a", 1),
        (TUESDAY, "a", 2),
    ]


def test_day_table_rejects_overwrite_of_undeclared_partition(counts):
    open_table, make_df = counts
    with pytest.raises(ValueError, match="19724"):
        open_table().upsert(make_df((TUESDAY, "b", 1)), ON_MONDAY, ["on", "name"])
    assert open_table().read().count() == 2


def test_hourly_replace_affects_only_target_partitions(spark, tmp_path):
    schema = "time TIMESTAMP, amount BIGINT"
    table = DayTable(spark, str(tmp_path), schema, "time", HOUR)
    table.append(create_df(spark, schema, [(at(hours=hour), 1) for hour in range(3)]))
    table.replace(create_df(spark, schema, [(at(hours=1), 5)]), table.slots[1:])
    assert sorted(collect_rows(table.read())) == [(at(), 1), (at(hours=1), 5)]


def test_day_table_rejects_concurrent_writer(counts):
    open_table, make_df = counts
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(make_df((MONDAY, "b", 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(make_df((MONDAY, "c", 1)))


def test_default_output_dirs_are_unique_and_under_shared_dir(spark, tmp_path):
    with settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ), settings(spark, {session.CHECKPOINT_SETTING: str(tmp_path)}):
        first_dir, second_dir = (
            session.resolve_output_dir(spark, None, "job") for _ in range(2)
        )
    assert first_dir.startswith(str(tmp_path)) and first_dir != second_dir


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_dir(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_dir(mock_spark)


@pytest.mark.parametrize("write", [save_table, write_tsv])
def test_writers_overwrite_previous_output_but_not_unrelated_files(
    spark, tmp_path, write
):
    report_df = create_df(spark, "report STRING", [("text",)]).coalesce(1)
    notes_path = tmp_path / "notes.txt"
    write(report_df, str(tmp_path))
    write(report_df, str(tmp_path))
    assert len(list(tmp_path.glob("part-*"))) == 1
    notes_path.write_text("mine")
    for unsafe_path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(report_df, str(unsafe_path))
    assert notes_path.read_text() == "mine" and len(list(tmp_path.glob("part-*"))) == 1


@pytest.mark.parametrize(
    "stray", ["notes.txt", "kind=b/notes.txt", "other=b/notes.txt"]
)
def test_partitioned_write_overwrites_previous_output_but_not_unrelated_files(
    spark, tmp_path, stray
):
    def write_partitioned(kind):
        df = create_df(spark, "kind STRING, flows LONG", [(kind, 1)])
        files.safe_overwrite_writer(df, str(tmp_path), "kind").parquet(str(tmp_path))

    write_partitioned("a")
    write_partitioned("b")
    assert [folder.name for folder in tmp_path.glob("kind=*")] == ["kind=b"]
    (tmp_path / stray).parent.mkdir(exist_ok=True)
    (tmp_path / stray).write_text("mine")
    with pytest.raises(FileExistsError):
        write_partitioned("c")
    assert (tmp_path / stray).read_text() == "mine"
