"""Approximate nearest neighbours by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each vector is encoded as the signs of its centred components under a learned rotation (iterative quantization; Gong and
Lazebnik, 2011). Codes are split into substrings, and each shard builds one hash table per substring. Two codes within a
Hamming radius must nearly match in at least one substring, so probing the buckets near the query's substrings retrieves
every code within the radius. These candidates are ranked by exact Euclidean distance. The radius is calibrated to a
target recall.

Null vectors, zero vectors and vectors with a null or non-finite component are excluded. Short vectors are zero-padded.
Ties go to the smaller id. Rows with a null id are dropped, and duplicate ids count once. Empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, exists, lit, xxhash64

from lensgraft.llm.arrays import lengths_to_offsets, concat_ranges
from lensgraft.llm.vector_blocks import (
    VectorBlock,
    blockwise_top_k,
    select_finite_vectors,
    get_count_and_dimension,
)
from lensgraft.session import materialize

_ROTATION_ITERATIONS = 20


@dataclass(frozen=True)
class CodeSettings:
    """Dimensions of the binary codes and the sample sizes used to fit them.

    A substring should have about as many possible values as a shard has rows. The rotation is learned on ``n_samples``
    vectors. The radius is calibrated to reach the target ``recall`` for ``n_probes`` sampled queries, measured against
    their exact neighbours in the full dataset.
    """

    n_substrings: int = 10
    substring_bits: int = 13
    n_samples: int = 4096
    n_probes: int = 128
    recall: float = 0.98
    seed: int = 0


@dataclass(frozen=True)
class BinaryCodes:
    """A fitted binary encoder and the Hamming radius used for neighbour search."""

    centre: np.ndarray
    rotation: np.ndarray
    substring_bits: int
    radius: int

    @property
    def n_bits(self) -> int:
        """The code length in bits."""
        return self.rotation.shape[1]

    def encode(self, values: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of substrings, each packed into an integer."""
        bits = (values[:, : len(self.centre)] - self.centre) @ self.rotation > 0
        substrings = bits.reshape(
            len(values), self.n_bits // self.substring_bits, self.substring_bits
        )
        return (substrings @ (1 << np.arange(self.substring_bits))).astype(np.uint32)


class SubstringTables:
    """Hash tables that index a shard's rows by value, with one table per substring."""

    def __init__(self, codes: np.ndarray, substring_bits: int):
        self.codes = codes
        n_buckets = 1 << substring_bits
        self.tables = [
            (
                np.argsort(keys),
                lengths_to_offsets(np.bincount(keys, minlength=n_buckets)),
            )
            for keys in codes.T
        ]
        n_flipped = np.bitwise_count(np.arange(n_buckets))
        self.flips_within = [
            np.flatnonzero(n_flipped <= radius) for radius in range(substring_bits + 1)
        ]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return the indices of all rows within Hamming distance ``radius`` of ``code``.

        By the pigeonhole principle, with radius = m * r + a for m substrings, either one of the first a + 1 substrings
        differs in at most r bits, or one of the others differs in fewer than r.
        """
        substring_radius, remainder = divmod(radius, len(self.tables))
        candidate_mask = np.zeros(len(self.codes), bool)
        for table_index, (rows, offsets) in enumerate(
            self.tables[: None if substring_radius else remainder + 1]
        ):
            probes = (
                code[table_index]
                ^ self.flips_within[substring_radius - (table_index > remainder)]
            )
            candidate_mask[
                rows[
                    concat_ranges(
                        offsets[probes], offsets[probes + 1] - offsets[probes]
                    )
                ]
            ] = True
        candidates = np.flatnonzero(candidate_mask)
        return candidates[_hamming_distances(self.codes[candidates], code) <= radius]


def fit_codes(
    vectors: DataFrame,
    k: int,
    settings: CodeSettings = CodeSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> BinaryCodes:
    """Fit the rotation and calibrate the Hamming radius to the target recall of the ``k`` nearest neighbours."""
    valid_vectors = _filter_valid_vectors(vectors, id_col, vector_col)
    dimension = get_count_and_dimension(valid_vectors)[1]
    hash_ordered = valid_vectors.orderBy(xxhash64("id", lit(settings.seed)), "id")
    codes = _fit_rotation(
        VectorBlock.of(
            hash_ordered.limit(settings.n_samples).toArrow(), dimension
        ).values,
        settings,
    )

    probes = materialize(hash_ordered.limit(settings.n_probes))
    ground_truth = blockwise_top_k(
        valid_vectors, probes, _brute_force_distances, k, "double", highest=False
    ).select("query_id", "vec_id")
    # At most n_probes * k pairs, so they are small enough to broadcast and collect.
    pairs = ground_truth.join(broadcast(probes.toDF("query_id", "query")), "query_id")
    vector_pairs = valid_vectors.join(
        broadcast(pairs), col("id") == col("vec_id")
    ).toArrow()
    indexed_pairs = vector_pairs.drop_columns("id").append_column(
        "id", [np.arange(len(vector_pairs))]
    )
    sides = (
        indexed_pairs.select(["id", name]).rename_columns(["id", "vector"])
        for name in ("vector", "query")
    )
    distances = _hamming_distances(
        *(codes.encode(VectorBlock.of(side, dimension).values) for side in sides)
    )
    return (
        replace(
            codes, radius=int(np.quantile(distances, settings.recall, method="higher"))
        )
        if len(vector_pairs)
        else codes
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    codes: BinaryCodes,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and distance (``score``) of the approximate ``k`` nearest neighbours.

    A query's own id is excluded. Queries with fewer than ``k`` results are retried with a larger radius, up to one that
    covers all codes.
    """
    valid_vectors = _filter_valid_vectors(vectors, id_col, vector_col)
    pending = _filter_valid_vectors(queries, id_col, vector_col)
    results, radius = [], codes.radius
    while True:
        score_fn = partial(
            _distances_within_radius,
            codes=replace(codes, radius=min(radius, codes.n_bits)),
        )
        neighbours = blockwise_top_k(
            valid_vectors,
            pending,
            score_fn,
            k,
            "double",
            highest=False,
            min_width=len(codes.centre),
        )
        neighbours = materialize(neighbours)
        completed_ids = neighbours.filter(col("rank") == k).select("query_id")
        pending = materialize(pending.join(completed_ids.toDF("id"), "id", "left_anti"))
        if radius >= codes.n_bits or pending.isEmpty():
            return reduce(DataFrame.union, results, neighbours)
        results.append(neighbours.join(completed_ids, "query_id", "left_semi"))
        radius += max(radius // 2, codes.n_bits // 8, 1)


def measure_recall(
    neighbours: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Return the recall@k of the output of :func:`find_nearest_neighbours` against a brute-force search."""
    valid_dfs = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (vectors, queries)
    )
    ground_truth = blockwise_top_k(
        *valid_dfs, _brute_force_distances, k, "double", highest=False
    ).select("query_id", "vec_id")
    n_found, n_true = (
        ground_truth.join(neighbours, ground_truth.columns, "left")
        .agg(count("rank"), count("*"))
        .first()
    )
    return n_found / n_true if n_true else 1.0


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return select_finite_vectors(df, id_col, vector_col).filter(
        exists("vector", lambda value: value != 0)
    )


def _fit_rotation(sample: np.ndarray, settings: CodeSettings) -> BinaryCodes:
    """Alternate between binarizing the sample and solving for the rotation that minimizes quantization error."""
    n_bits = settings.n_substrings * settings.substring_bits
    centre = np.median(sample, axis=0) if len(sample) else np.zeros(sample.shape[1])
    norms = np.linalg.norm(sample - centre, axis=1, keepdims=True)
    unit_vectors = (sample - centre) / np.where(norms > 0, norms, 1)
    rotation = _nearest_rotation(
        np.random.default_rng(settings.seed).normal(size=(len(centre), n_bits))
    )
    for _ in range(_ROTATION_ITERATIONS):
        # Add the previous rotation to preserve the directions that the sample does not span.
        rotation = _nearest_rotation(
            unit_vectors.T @ np.sign(unit_vectors @ rotation) + rotation
        )
    return BinaryCodes(centre, rotation, settings.substring_bits, radius=n_bits)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _hamming_distances(codes: np.ndarray, other_codes: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ other_codes).sum(axis=-1)


def _euclidean_distances(values: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(values - query).sum(axis=1))


def _brute_force_distances(
    shard: VectorBlock, queries: VectorBlock
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    rows = np.arange(len(shard.ids))
    return (
        (rows, _euclidean_distances(shard.values, query)) for query in queries.values
    )


def _distances_within_radius(
    shard: VectorBlock, queries: VectorBlock, codes: BinaryCodes
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    tables = SubstringTables(codes.encode(shard.values), codes.substring_bits)
    for query, code in zip(queries.values, codes.encode(queries.values)):
        rows = tables.within(code, codes.radius)
        yield rows, _euclidean_distances(shard.values[rows], query)
