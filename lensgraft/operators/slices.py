"""Range-partition skewed groups so that each partition can be sorted by a single task.

Keys are sampled to detect groups that would exceed a shuffle partition. Those groups are split into *slices*, ranges
of the sort key; all other groups are left unsplit. Sampling affects only the partitioning, never the results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from lensgraft.functions.numeric import with_optimizer_barrier
from lensgraft.session import get_shuffle_partitions, create_small_df

SLICE_COLUMN = "_part"

# One in this many distinct keys is sampled as a candidate slice boundary.
KEYS_PER_BOUNDARY = 4096
# A group is large if it has at least this many boundaries and fills this many average-sized shuffle partitions.
MIN_BOUNDARIES = 4
MIN_PARTITIONS = 1
# The total boundary count scales with the number of shuffle partitions, up to MAX_BOUNDARIES. This caps the slice
# metadata that is collected or broadcast, regardless of data size.
BOUNDARIES_PER_PARTITION = 64
MAX_BOUNDARIES = 1 << 16

_MIN_HASH = -(2**63)


def find_large_groups(df: DataFrame, by: Sequence[str], key: str) -> dict[tuple, list]:
    """Map each large group to a uniform sample of its distinct keys, at most ``MAX_BOUNDARIES`` keys in total."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    sample = _sample_keys(
        df, by, key, slots=min(n_partitions * BOUNDARIES_PER_PARTITION, MAX_BOUNDARIES)
    )
    min_keys = max(
        MIN_BOUNDARIES, MIN_PARTITIONS * sum(map(len, sample.values())) / n_partitions
    )
    return {group: keys for group, keys in sample.items() if len(keys) >= min_keys}


def with_slice_id(df: DataFrame, by: Sequence[str], key: str) -> DataFrame:
    """Add ``SLICE_COLUMN`` if any group is large; otherwise return the DataFrame unchanged.

    Slice IDs start at 0, are unique across groups, and increase with the key within a group. Equal keys
    share a slice. An unsplit group gets a negative ID, which may collide with that of another group.
    """
    large_groups = find_large_groups(df, by, key)
    if not large_groups:
        return df

    records, n_slices = [], 0
    for group, keys in large_groups.items():
        records.append(
            {"_group": dict(zip(by, group)), "_first": n_slices, "_cuts": keys}
        )
        n_slices += len(keys) + 1
    schema = df.select(
        struct(*by).alias("_group"), lit(0).alias("_first"), array(key).alias("_cuts")
    ).schema
    boundaries = create_small_df(df.sparkSession, records, schema).withColumn(
        "_cuts", sort_array("_cuts")
    )

    join_condition = [col(name).eqNullSafe(col("_group")[name]) for name in by]
    joined = df.join(broadcast(boundaries), join_condition, "left")
    ranked = with_rank_in_array(
        joined, key, "_cuts", max(map(len, large_groups.values())), "_rank"
    )
    unsplit_id = xxhash64(*by).bitwiseOR(_MIN_HASH)
    return ranked.select(
        *df.columns,
        coalesce(col("_first") + col("_rank"), unsplit_id).alias(SLICE_COLUMN),
    )


def with_rank_in_array(
    df: DataFrame, key: str, array_col: str, max_length: int, output_col: str
) -> DataFrame:
    """Add the count of values <= ``key`` in ``array_col``, which must be sorted ascending; null for a null array.

    The binary search is unrolled so that it stays in generated code, where a joined array is not copied per row.
    """
    n_bits = max_length.bit_length()
    step_exprs = [f"if(`{array_col}` is null, null, 0) as _rank{n_bits}"]
    for bit in reversed(range(n_bits)):
        prev_rank = f"_rank{bit + 1}"
        probe = f"get(`{array_col}`, {prev_rank} + {2**bit - 1})"
        step_exprs.append(
            f"if({probe} <= `{key}`, {prev_rank} + {2**bit}, {prev_rank}) as _rank{bit}"
        )
    return df.selectExpr("*", *step_exprs).select(
        *df.columns, with_optimizer_barrier(col("_rank0")).alias(output_col)
    )


def _sample_keys(
    df: DataFrame, by: Sequence[str], key: str, slots: int
) -> dict[tuple, list]:
    """Uniformly sample at most ``slots`` distinct keys in total and return them by group.

    Keys are hashed into ``slots`` buckets and each bucket keeps the key with the lowest hash. This needs no row
    count and avoids sending all candidates to a single task.
    """
    key_hash = xxhash64(*by, key)
    sampled_df = (
        df.filter(key_hash <= _MIN_HASH + (2**64 - 1) // KEYS_PER_BOUNDARY)
        .groupBy(pmod(key_hash, lit(slots)))
        .agg(F.min(struct(key_hash.alias("_draw"), *by, key)))
    )
    sample = defaultdict(list)
    for _, (_, *group, value) in sampled_df.collect():
        sample[tuple(group)].append(value)
    return sample
