"""Helpers for building rows and comparing results."""

import io
import itertools
import json
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from importlib import import_module
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest

from wiredesk.sources.inputs import SCHEMAS, table_path

NOON = datetime(2025, 3, 10, 12)


def at(minutes: float = 0, **timedelta_kwargs) -> datetime:
    return NOON + timedelta(minutes=minutes, **timedelta_kwargs)


def uuid(number: int) -> str:
    return f"{number:08x}-abcd-4000-8000-00000000beef"


def body(number: int = 1, without: tuple[str, ...] = (), **overrides) -> str:
    """Build a valid JSON request body, optionally overriding or omitting fields."""
    event = {
        "id": uuid(number),
        "headline": "ACME gains",
        "source": "Wire",
        "timestamp": "2025-03-10T12:00:00Z",
        **overrides,
    }
    return json.dumps(
        {name: value for name, value in event.items() if name not in without}
    )


def make_topic_record(
    offset: int, payload: str | bytes | None, minutes: float = 0, partition: int = 0
):
    """Build a row matching ``schemas.TOPIC_RECORD``."""
    encoded = payload.encode() if isinstance(payload, str) else payload
    return (partition, offset, "news_events", at(minutes), None, encoded)


def collect_rows(df, *columns) -> list[tuple]:
    """Collect the DataFrame's rows as a sorted list of tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _same(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{table_path(str(data_dir), name)}'"
        )
    return connection


def get_reference_sql(plan) -> str | None:
    """Return the plan's reference SQL, or None if it has none."""
    try:
        sql_module = import_module(f"{plan.__module__}_sql")
    except ModuleNotFoundError:
        return None
    return getattr(sql_module, plan.__name__.upper(), None)


def assert_matches_sql(df, sql: str, data_dir) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df.collect(), expected.fetchall())


def get_physical_plan(df) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crashing(owner, method: str, call: int = 1):
    """Inject a crash just before the n-th call to a function or method, and expect the block to raise."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash("made-up crash")
        return original(*args, **kwargs)

    with patch.object(owner, method, crash_on_nth_call), pytest.raises(
        Exception, match="made-up crash"
    ):
        yield


def list_data_files(directory) -> set[Path]:
    """Return the relative paths of the data files under ``directory`` that are visible to Spark."""
    paths = (path.relative_to(directory) for path in Path(directory).rglob("part-*"))
    return {
        path for path in paths if not any(part.startswith("_") for part in path.parts)
    }
