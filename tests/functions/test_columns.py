"""Tests for the path, numeric and CSV column expressions."""

import csv
import itertools
import math
from datetime import UTC, date, datetime

from pyspark.sql.functions import col

from lensgraft.functions import numeric, paths
from lensgraft.functions.csv_cells import split_cells
from lensgraft.session import create_small_df
from tests.support import plain


def evaluate(spark, expression, values, data_type):
    df = create_small_df(
        spark, ({"value": value} for value in values), f"value {data_type}"
    )
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def test_is_class_file_matches_reference_on_all_short_paths(spark):
    names = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("é/._", repeat=length)
    ]
    assert evaluate(spark, paths.is_class_file, names, "string") == list(
        map(plain.is_class_file, names)
    )


def test_is_class_folder_rejects_empty_hidden_and_nested_names(spark):
    names = ["cat", " ", "a.b_", "", ".cat", "_cat", "cat/", "cat/inner"]
    assert (
        evaluate(spark, paths.is_class_folder, names, "string")
        == [True] * 3 + [False] * 5
    )


def test_is_valid_vector_requires_expected_length_and_finite_values(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    actual = evaluate(
        spark,
        lambda value: numeric.is_valid_vector(value, 2),
        [[0.0, -1e38], *invalid],
        "array<float>",
    )
    assert actual[0] and not any(actual[1:])


def test_seeded_uniform_is_deterministic(spark):
    assert evaluate(
        spark, lambda key: numeric.seeded_uniform(key, 1234), [7], "bigint"
    ) == [1772634599 / 2**32]


def test_utc_day_ignores_session_time_zone(spark):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    timestamps = [
        datetime(2025, 1, 1, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 0, tzinfo=UTC),
    ]
    assert evaluate(non_utc_session, numeric.utc_day, timestamps, "timestamp") == [
        date(2025, 1, 1),
        date(1969, 12, 31),
    ]


def test_split_cells_matches_csv_module(spark):
    cells = ["", "a", " é ", '"a, b"', '""', '","', 'a"b']
    lines = [",".join(row) for row in itertools.product(cells, repeat=3)]
    assert evaluate(spark, split_cells, lines, "string") == list(csv.reader(lines))


def test_split_cells_handles_unclosed_quotes_and_long_cells(spark):
    long_cell = "1, " * 100_000
    assert evaluate(spark, split_cells, ['a,"b,c,d', f'"{long_cell}",x'], "string") == [
        ["a", ""],
        [long_cell, "x"],
    ]
