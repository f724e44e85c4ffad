"""Numeric column expressions that handle invalid values safely, with or without ANSI mode."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    coalesce,
    concat,
    conv,
    date_from_unix_date,
    explode,
    floor,
    from_json,
    lit,
    md5,
    nullif,
    size,
    substring,
    transform,
    try_divide,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def is_finite(value: Column) -> Column:
    """Check that the value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_valid_vector(vector: Column, width: int | Column) -> Column:
    """Check that the array has exactly ``width`` elements, all finite."""
    # array_contains returns null rather than false for arrays with a null element, so those are rejected too.
    no_null_or_neg_inf = ~array_contains(vector, lit(-math.inf).cast("float"))
    return (size(vector) == width) & no_null_or_neg_inf & (array_max(vector) < math.inf)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def array_sum(values: Column) -> Column:
    """Sum an array in double precision."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def position_weighted_sum(values: Column) -> Column:
    """Compute an order-sensitive checksum: the sum of each value times its 1-based position."""
    return array_sum(
        transform(values, lambda value, index: value.cast("double") * (index + 1))
    )


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def array_index_of(values: Column, value: Column) -> Column:
    """Return the 0-based index of a value in an array, or null if it is not found."""
    return nullif(array_position(values, value) - 1, lit(-1)).cast("int")


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap the value in a generator so the optimizer cannot inline its expression into downstream filters."""
    return explode(array(value))


def seeded_uniform(key: Column, seed: int | str) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by the key and seed.

    Unlike ``rand``, the result is stable across task retries and repartitioning, and any system with MD5 can
    reproduce it.
    """
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)


def utc_day(moment: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )
