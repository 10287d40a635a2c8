"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from flowlens import cli
from flowlens.catalog import find_queries
from tests.small_gateway import ONE_HOUR_WINDOW, EXPECTED_REPORT, TABLES
from tests.support import write_tables

START = str(ONE_HOUR_WINDOW["start"])
END = str(ONE_HOUR_WINDOW["end"])


@pytest.fixture
def gateway(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return write_tables(tmp_path / "data", TABLES)


def test_report_prints_text_and_writes_to_outbox(gateway, tmp_path, capsys):
    cli.main(
        [
            "report",
            START,
            END,
            "T-1",
            "--data-dir",
            gateway,
            "--output-dir",
            str(tmp_path),
        ]
    )
    assert capsys.readouterr().out == EXPECTED_REPORT
    assert any(
        '"T-1"' in path.read_text() for path in (tmp_path / "outbox").glob("part-*")
    )


def test_run_forwards_options_and_saves_result(gateway, tmp_path):
    options = [
        "--start",
        START,
        "--end",
        END,
        "--limit",
        "2",
        "--save-to",
        str(tmp_path / "top"),
    ]
    cli.main(["run", "top_customers", "--data-dir", gateway, *options])
    assert pq.read_table(tmp_path / "top")["customer_id"].to_pylist() == [1, 2]


@pytest.mark.parametrize(
    "arguments",
    [
        [START, END],
        [START, "soon", "T-1"],
        [START, END, ""],
        [START, END, "T-1", "--zone", "IST"],
    ],
)
def test_invalid_arguments_exit_with_code_2_and_write_no_output(
    gateway, tmp_path, arguments
):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            [
                "report",
                *arguments,
                "--data-dir",
                gateway,
                "--output-dir",
                str(tmp_path / "out"),
            ]
        )
    assert exc_info.value.code == 2
    assert not (tmp_path / "out").exists()


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert {words[0] for words in lines if len(words) > 3} == find_queries().keys()
