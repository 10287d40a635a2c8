"""Helpers for building test tables and comparing actual and expected results."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from typing import Any, NamedTuple
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowlens.catalog import build_expected_sql
from flowlens.session import create_literal_df
from flowlens.sources.schemas import TABLE_SCHEMAS

BASE_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return ``BASE_TIME`` plus the given offset, e.g. ``at(days=1, minutes=15)``."""
    return BASE_TIME + timedelta(**offset)


def epoch_seconds_at(**offset: float) -> int:
    """Return ``BASE_TIME`` plus the given offset, in epoch seconds."""
    return int(at(**offset).timestamp())


class Flow(NamedTuple):
    """A ``flow_agg`` row with defaults, so tests only need to set the relevant fields."""

    bucket_ts: datetime = BASE_TIME
    customer_id: int = 1
    flows: int = 1
    error: bool | None = False
    drop_reason: str | None = ""
    modules: str | None = "proxy"
    region_code: str | None = "1"
    loaded_ts: datetime = BASE_TIME


def create_arrow_table(schema: StructType, rows: Iterable[Sequence[Any]]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame, where ``schema`` is an input table name or a DDL string."""
    return create_literal_df(
        spark,
        TABLE_SCHEMAS[schema].toDDL() if schema in TABLE_SCHEMAS else schema,
        rows,
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence[Any]]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def append_table_file(data_dir: Path, name: str, rows: Iterable[Sequence[Any]]) -> None:
    """Atomically add a Parquet file to a table's directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        create_arrow_table(TABLE_SCHEMAS[name], rows), table_dir / "_arriving"
    )
    (table_dir / "_arriving").rename(table_dir / f"{file_index:04d}.parquet")


def collect_rows(df: DataFrame) -> list[tuple[Any, ...]]:
    """Collect a DataFrame as tuples with UTC timestamps, preserving row order."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def read_outbox_entries(outbox_dir: Path) -> list[dict[str, Any]]:
    """Read outbox entries without using Spark."""
    lines = (
        line
        for path in outbox_dir.glob("part-*")
        for line in path.read_bytes().splitlines()
    )
    return [json.loads(line) for line in lines]


def list_data_files(directory: Path) -> set[Path]:
    """Recursively list the Spark part files under a directory."""
    return set(directory.rglob("part-*"))


def get_sample_data_dir() -> Path:
    """Return the sample data directory set by ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and any extra Arrow tables."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, name: str) -> None:
    """Assert that a DataFrame matches the output of the named reference SQL file."""
    assert_same_rows(df.toArrow(), run_sql(data_dir, build_expected_sql(name)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and using a tolerance for floats."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs:\n     got {actual_row}\nexpected {expected_row}"
            )


def read_flows(data_dir: str) -> list[Flow]:
    """Read the ``flow_agg`` rows for computing expected results in plain Python."""
    return [
        Flow(**row) for row in pq.read_table(f"{data_dir}/flow_agg.parquet").to_pylist()
    ]


def find_connected_components(
    nodes: Iterable[Any], edges: Iterable[tuple[Any, Any]]
) -> list[set[Any]]:
    """Return the connected components of an undirected graph."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node[src], component_by_node[dst]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(
    owner: Any, name: str, call: int = 1, *, after: bool = False
) -> Iterator[None]:
    """Inject a crash before or after the nth call to a function and assert the block raises."""
    original = getattr(owner, name)
    call_counter = count(1)

    def crashing_wrapper(*args: Any, **kwargs: Any) -> Any:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    with mock.patch.object(owner, name, crashing_wrapper), pytest.raises(
        Exception, match="by the test"
    ):
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _normalize_table(table: pa.Table) -> pa.Table:
    """Normalize JSON payload formatting and sort the rows for comparison."""
    if "payload" in table.column_names:
        payloads = [
            json.dumps(json.loads(text)) for text in table["payload"].to_pylist()
        ]
        payload_index = table.column_names.index("payload")
        table = table.set_column(
            payload_index, "payload", pa.array(payloads, pa.string())
        )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
