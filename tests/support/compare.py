"""Helpers for comparing DataFrames regardless of row order."""

import contextlib
import io
import math

import pytest


def collect_dicts(df):
    """Collect the rows of a DataFrame as dictionaries."""
    return df.toArrow().to_pylist()


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_same_rows(df, expected, tolerance=1e-9):
    """Assert that the rows match in any order, including duplicates. ``expected`` holds tuples in column order."""
    actual = sorted((tuple(row.values()) for row in collect_dicts(df)), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _with_tolerance(value, tolerance) for value in expected_row
            )


def assert_columns(df, expected_schema):
    """Assert that column names and types exactly match a DDL string such as ``path string, fold int``."""
    assert ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes) == " ".join(
        expected_schema.split()
    )


def _with_tolerance(value, tolerance):
    if isinstance(value, float):
        return pytest.approx(value, rel=tolerance, abs=tolerance, nan_ok=True)
    return value


def _sort_key(row):
    """Sort by non-float values first so that rounding errors cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
