"""Helpers for comparing query results regardless of row order."""

import math
from datetime import UTC, datetime

import duckdb

from alertloom.sources.tables import SCHEMAS
from alertloom.statements import get_job_statement


def collect_rows(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return [
        {name: _to_utc(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_values(df, *columns):
    """Collect the given columns as sorted tuples, or as sorted values for a single column."""
    rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(df, expected):
    """Assert that every column of `df` matches `expected`, a list of dicts, ignoring row order."""
    columns = df.columns
    actual_rows, expected_rows = (
        sorted(
            (tuple(_to_utc(row[name]) for name in columns) for row in rows),
            key=_sort_key,
        )
        for rows in (collect_rows(df), expected)
    )
    for got, want in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, got, want)
        ), f"{columns}\n   found {got}\nexpected {want}"
    assert len(actual_rows) == len(expected_rows)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_statement(df, job, data_dir):
    expected = run_sql(data_dir, get_job_statement(job))
    assert df.columns == expected.column_names
    assert_same_rows(df, expected.to_pylist())
    return expected.num_rows


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row):
    def normalize(value):
        if isinstance(value, list):
            return repr(value)
        return float(f"{value:.7g}") if isinstance(value, float) else value

    return [(value is not None, normalize(value)) for value in row]


def _values_equal(got, want):
    if isinstance(got, float) and want is not None:
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
