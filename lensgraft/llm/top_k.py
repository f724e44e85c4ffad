"""Exact top-k search by integer inner product, using exhaustive term-at-a-time scoring.

Each vector dimension is a term, and each shard builds a *posting list* per term: the rows with a non-zero weight.
For every non-zero query term, the weighted postings are accumulated into a dense array of the shard's scores.
The top k are selected by partial sort, and the per-shard results are merged. Zero weights are skipped on both sides.

Null vectors and vectors with a null or non-finite component are excluded. All others are scored, whatever their length;
a score that overflows int64 raises an error. Missing components are zeros, so an empty vector scores 0. Ties are broken
by ascending id. Rows with a null id are dropped, and the rest are deduplicated by id. Empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, transform, when

from lensgraft.llm.vector_blocks import (
    VectorBlock,
    blockwise_top_k,
    select_finite_vectors,
)

# By the Cauchy-Schwarz inequality, no score or partial sum exceeds the product of the two vectors' norms.
_MAX_SAFE_PRODUCT = 9.2e18
# Every double of at least this magnitude is an integer.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 1.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` vectors, excluding its own id.

    Each component x is quantized to the weight ``floor(scale * x)``.
    """
    quantized_dfs = (
        _quantize_vectors(select_finite_vectors(df, id_col, vector_col), scale)
        for df in (vectors, queries)
    )
    return blockwise_top_k(*quantized_dfs, _accumulate_scores, k, "long", highest=True)


def _quantize_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """Quantize to integer-valued doubles, since a weight beyond int64 is harmless if only multiplied by zeros."""

    def quantize(value):
        scaled = value * scale
        return when(
            F.abs(scaled) < _INTEGRAL_DOUBLE_THRESHOLD, floor(scaled).cast("double")
        ).otherwise(scaled)

    return vectors.withColumn("vector", transform("vector", quantize))


def _accumulate_scores(
    shard: VectorBlock, queries: VectorBlock
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    (shard_weights, shard_norms), (query_weights, query_norms) = _as_longs(
        shard
    ), _as_longs(queries)
    postings = [
        (rows := np.flatnonzero(term_weights), term_weights[rows])
        for term_weights in shard_weights.T
    ]
    all_rows = np.arange(len(shard.ids))
    for query_idx, query in enumerate(query_weights):
        scores = np.zeros(len(all_rows), np.int64)
        for term in np.flatnonzero(query):
            rows, weights = postings[term]
            np.add.at(scores, rows, query[term] * weights)
        for row_idx in np.flatnonzero(
            shard_norms * query_norms[query_idx] >= _MAX_SAFE_PRODUCT
        ):
            if shard.ids[row_idx] != queries.ids[query_idx]:
                scores[row_idx] = _exact_score(queries, query_idx, shard, row_idx)
        yield all_rows, scores


def _as_longs(vectors: VectorBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return int64 weights and L2 norms. A clipped vector triggers the overflow check against any non-zero vector."""
    max_weight = np.nextafter(2.0**63, 0)
    clipped = vectors.values.clip(-max_weight, max_weight)
    return clipped.astype(np.int64), np.linalg.norm(clipped, axis=1)


def _exact_score(
    queries: VectorBlock, query_idx: int, shard: VectorBlock, row_idx: int
) -> int:
    """Score a pair that might overflow int64, using arbitrary-precision integers."""
    weight_pairs = np.stack([queries.values[query_idx], shard.values[row_idx]], axis=1)
    nonzero_pairs = weight_pairs[weight_pairs.all(axis=1)]
    if np.isfinite(nonzero_pairs).all():
        score = sum(int(x) * int(y) for x, y in nonzero_pairs.tolist())
        if -(2**63) <= score < 2**63:
            return score
    raise OverflowError(
        f"The score of query {queries.ids[query_idx]} and vector {shard.ids[row_idx]} does not fit 64 bits"
    )
