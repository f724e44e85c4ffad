"""Searching a table of vectors for a table of queries, neither of which has to fit anywhere.

The vectors are dealt into shards and the queries into blocks, both of a bounded size. One call searches one shard for
one block and keeps the best ``k`` of each query. A ranking window then merges those lists.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lensgraft.functions.numeric import is_finite

# The components in one shard of vectors or one block of queries.
BLOCK_VALUES = 1 << 20


@dataclass(frozen=True)
class VectorBlock:
    """Vectors in a task, by rising id. Short ones are filled up with zeros."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> VectorBlock:
        """Read the columns ``id`` and ``vector``."""
        ordered = rows.sort_by("id")
        lists = ordered["vector"].combine_chunks()
        components = lists.flatten().to_numpy()
        values = np.zeros((len(lists), width), components.dtype)
        values[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
            components
        )
        return cls(ordered["id"].to_numpy(), values)


# Given a shard and a block, yields for each query in turn some rows of the shard, in rising order, and their scores.
Scorer = Callable[[VectorBlock, VectorBlock], Iterator[tuple[np.ndarray, np.ndarray]]]


def select_finite_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` in double precision, of the rows that have both and only finite components.

    Of such rows that share an id, the one with the greatest vector counts.
    """
    named = rows.select(
        col(id_col).cast("long"), col(vector_col).cast("array<double>")
    ).toDF("id", "vector")
    finite = named.where(col("id").isNotNull() & forall("vector", is_finite))
    has_repeats = named.agg(F.count("id") > count_distinct("id")).first()[0]
    return (
        finite.groupBy("id").agg(F.max("vector").alias("vector"))
        if has_repeats
        else finite
    )


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """The number of vectors, and the length of the longest but at least 1."""
    count, width = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    return count, max(width or 0, 1)


def blockwise_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    score: Scorer,
    k: int,
    score_type: str,
    highest: bool,
    min_width: int = 1,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the best ``k`` with another id that ``score`` offers.

    Ties go to the smaller id.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (n_vectors, vector_width), (n_queries, query_width) = get_count_and_dimension(
        vectors
    ), get_count_and_dimension(queries)
    width = max(vector_width, query_width, min_width)
    n_shards, n_blocks = (
        max(1, math.ceil(count * width / BLOCK_VALUES))
        for count in (n_vectors, n_queries)
    )
    fields = StructType.fromDDL(f"query_id long, vec_id long, score {score_type}")
    schema = to_arrow_schema(fields)
    # The smallest long is its own negative, whereas the complement reverses the order of all longs.
    reverse = np.invert if score_type == "long" else np.negative

    def search(shard_rows, block_rows):
        if not len(shard_rows) or not len(block_rows):
            return schema.empty_table()
        shard = VectorBlock.of(shard_rows, width)
        block = VectorBlock.of(block_rows, width)
        found = []
        for query_id, (rows, scores) in zip(block.ids, score(shard, block)):
            best = _smallest_k_indices(reverse(scores) if highest else scores, k + 1)
            best = best[shard.ids[rows[best]] != query_id][:k]
            found.append(
                (np.full(len(best), query_id), shard.ids[rows[best]], scores[best])
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*found)], schema=schema
        )

    shards = vectors.select(
        _hash_partition_id(n_shards), _explode_partition_ids(n_blocks), "*"
    ).toDF("shard", "block", "id", "vector")
    blocks = queries.select(
        _explode_partition_ids(n_shards), _hash_partition_id(n_blocks), "*"
    ).toDF("shard", "block", "id", "vector")
    paired = shards.groupBy("shard", "block").cogroup(blocks.groupBy("shard", "block"))
    lists = paired.applyInArrow(search, fields)
    by_score = Window.partitionBy("query_id").orderBy(
        desc("score") if highest else asc("score"), "vec_id"
    )
    ranked = lists.select(
        "query_id", row_number().over(by_score).alias("rank"), "vec_id", "score"
    )
    return ranked.where(col("rank") <= k)


def _hash_partition_id(n_parts: int) -> Column:
    return pmod(F.hash("id"), lit(n_parts))


def _explode_partition_ids(n_parts: int) -> Column:
    return explode(sequence(lit(0), lit(n_parts - 1)))


def _smallest_k_indices(costs: np.ndarray, k: int) -> np.ndarray:
    """The positions of the ``k`` lowest costs in order, the earlier of equal ones first. Only those few are sorted."""
    if len(costs) <= k:
        return np.argsort(costs, kind="stable")
    limit = np.partition(costs, k - 1)[k - 1]
    chosen = np.concatenate(
        [np.flatnonzero(costs < limit), np.flatnonzero(costs == limit)]
    )[:k]
    return chosen[np.argsort(costs[chosen], kind="stable")]
