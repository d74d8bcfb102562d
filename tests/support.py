"""Test helpers for reading tables without Spark, comparing rows and injecting job failures."""

import math
from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ripplekit.session import MIN_ROWS_PER_TASK
from ripplekit.sources.schemas import SCHEMAS

# Exercise large-table code paths on small tables by disabling automatic broadcast joins and salting hot keys.
LARGE_SCALE_SETTINGS = {
    MIN_ROWS_PER_TASK: 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


class Tables:
    """A directory of input tables. Indexing by table name returns cached row dicts, which must not be mutated."""

    def __init__(self, directory):
        self.path = str(directory)

    @classmethod
    def write(cls, directory, **tables):
        for name, rows in tables.items():
            write_rows(Path(directory) / f"{name}.parquet", name, rows)
        return cls(directory)

    def __getitem__(self, name):
        return _read(f"{self.path}/{name}.parquet")

    def sql(self, query):
        """Run a DuckDB query against the tables and return its column names and rows."""
        with duckdb.connect() as connection:
            for file in Path(self.path).glob("*.parquet"):
                connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
            result = connection.execute(query)
            return [column[0] for column in result.description], result.fetchall()


@cache
def _read(file):
    return pq.read_table(file).to_pylist()


def write_rows(file, table_name, rows):
    """Write tuples or dicts to a single Parquet file using the table's declared schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    Path(file).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), file)


def collect_dicts(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_same_rows(actual, expected, rel=1e-9, absolute=0.0):
    """Assert that rows match in any order, with a float tolerance. Non-float values must uniquely identify each row."""
    actual, expected = (
        sorted(map(tuple, _collect_rows(rows)), key=_exact_part)
        for rows in (actual, expected)
    )
    assert [_exact_part(row) for row in actual] == [
        _exact_part(row) for row in expected
    ]
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not all(
            _is_close(a, b, rel, absolute)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
    ]
    assert not mismatches[:3]


def _collect_rows(rows):
    return rows.collect() if isinstance(rows, DataFrame) else rows


def _exact_part(row):
    return ["float" if isinstance(value, float) else str(value) for value in row]


def _is_close(a, b, rel, absolute):
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=absolute) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


@dataclass(eq=False)
class JobCase:
    """A job to run on the ``sample``, ``odd`` or ``empty`` dataset. The ``case`` fixture populates tables and results."""

    job: Callable
    data: str
    options: dict = field(default_factory=dict)
    tables: Tables | None = None
    columns: list | None = None
    rows: list | None = field(default=None, repr=False)


def with_cases(cases):
    """Parametrize a test's ``case`` fixture with the given job cases."""
    return pytest.mark.parametrize(
        "case",
        cases,
        indirect=True,
        ids=lambda case: f"{case.job.__name__}-{case.data}",
    )


def with_job_result(job, on=("sample", "odd")):
    """Parametrize a test with the job's result for each dataset in ``on``, using default options."""
    return with_cases([JobCase(job, dataset) for dataset in on])


class Stopped(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stopped_at(owner, method, call=1, error=Stopped):
    """Inject a crash just before the given call of a method executes, and assert that the block raises ``error``."""
    original, calls = getattr(owner, method), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(None)
        if len(calls) == call:
            raise Stopped(method)
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, fail_on_nth_call), pytest.raises(
        error, match=method
    ):
        yield


def spy_on(owner, method):
    """Return a context manager that records calls to a method and delegates to the original implementation."""
    return mock.patch.object(
        owner, method, autospec=True, side_effect=getattr(owner, method)
    )
