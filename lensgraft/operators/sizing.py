"""Choose partition counts and join strategies based on table size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from lensgraft.operators.slices import find_large_groups
from lensgraft.session import materialize, create_small_df

# Spark's defaults for the minimum shuffle partition size and the minimum file split size.
SMALLEST_PARTITION_BYTES = 1 << 20
MIN_SPLIT_BYTES = 4 << 20
# Spark's default for the maximum number of file bytes read by one task.
MAX_SPLIT_BYTES = 128 << 20

# Enough tasks per core that little time is lost waiting for stragglers.
TASKS_PER_CORE = 16
# A task is long-running if it has this many times the minimum work that justifies launching one.
LONG_TASK_FACTOR = 128

MAX_BROADCAST_BYTES = 64 << 20
# Per-row memory overhead in a broadcast hash table.
ROW_OVERHEAD_BYTES = 48


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on input file sizes and does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_tiny(rows: DataFrame) -> bool:
    """Return whether the DataFrame is too small to justify a job to measure or sample it."""
    return estimated_bytes(rows) <= SMALLEST_PARTITION_BYTES


def spread(rows: DataFrame, bytes_per_task: float, *unique_key: str) -> DataFrame:
    """Repartition a table with too few partitions to increase parallelism before expensive per-row work.

    A table with a file split per core is returned unchanged, so at most a few megabytes per core are shuffled.
    Hash partitioning by ``unique_key`` avoids the sort Spark otherwise needs to make the shuffle deterministic.
    """
    if rows.isStreaming:
        return rows
    size_bytes = estimated_bytes(rows)
    n_tasks = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        size_bytes // math.ceil(bytes_per_task),
    )
    return (
        rows.repartition(n_tasks, *unique_key)
        if n_tasks >= 2 * (size_bytes // MIN_SPLIT_BYTES + 1)
        else rows
    )


def balance(rows: DataFrame, bytes_per_task: float) -> DataFrame:
    """Like :func:`spread`, but use several equal partitions per core if even the smallest split is a long task.

    Splits depend on the file layout, so with only one or two per core, most cores sit idle waiting for stragglers.
    That costs far more than a shuffle. A table with ``TASKS_PER_CORE`` full splits per core is returned unchanged.
    """
    long_task_bytes = math.ceil(LONG_TASK_FACTOR * bytes_per_task)
    if not rows.isStreaming and long_task_bytes <= MIN_SPLIT_BYTES:
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        bytes_per_core = estimated_bytes(rows) // n_cores
        if long_task_bytes <= bytes_per_core < TASKS_PER_CORE * MAX_SPLIT_BYTES:
            return rows.repartition(
                n_cores * min(bytes_per_core // long_task_bytes, TASKS_PER_CORE)
            )
    return spread(rows, bytes_per_task)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: str | None = None,
) -> DataFrame:
    """Join ``rows`` with a ``lookup`` table that has one row per join key and is usually small, but unbounded.

    Unless it is estimated to be tiny, the lookup is materialized and measured. Up to ``MAX_BROADCAST_BYTES`` it is
    broadcast to avoid shuffling ``rows``; larger lookups use a sort-merge join. If ``rows`` may be skewed, set
    ``salt_by`` to a column that varies within a join key. Each hot key is then salted into a number of buckets
    proportional to its size.
    """
    can_broadcast = is_tiny(lookup)
    if not can_broadcast:
        lookup = materialize(lookup)
        can_broadcast = _estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES
    if can_broadcast:
        return rows.join(broadcast(lookup), list(on), how)

    hot_keys = find_large_groups(rows, on, salt_by) if salt_by else {}
    if not hot_keys:
        return rows.join(lookup.hint("merge"), list(on), how)

    # Salt the rows of each hot key and replicate its lookup row once per salt bucket.
    records = (
        {**dict(zip(on, key)), "_shares": len(sample)}
        for key, sample in hot_keys.items()
    )
    hot_df = broadcast(
        create_small_df(
            rows.sparkSession, records, rows.select(*on, lit(1).alias("_shares")).schema
        )
    )
    n_salts = coalesce("_shares", lit(1))
    salted = rows.join(hot_df, list(on), "left").withColumn(
        "_salt", pmod(F.hash(salt_by), n_salts)
    )
    replicated = lookup.join(hot_df, list(on), "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(
        replicated.drop("_shares").hint("merge"), [*on, "_salt"], how
    ).drop("_shares", "_salt")


def _estimate_size_bytes(rows: DataFrame) -> int:
    row_bytes = octet_length(to_json(struct("*"))) + ROW_OVERHEAD_BYTES
    return rows.agg(F.sum(row_bytes)).first()[0] or 0
