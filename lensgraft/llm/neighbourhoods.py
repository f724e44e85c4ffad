"""Blocking for the metric-space join: group documents that share one of their rarest shingles.

Unrelated texts have a Jaccard distance of nearly 1 from each other and from any pivot, so the triangle inequality
cannot prune them. Prefix filtering (Chaudhuri et al., 2006) prunes them first, with no false negatives: if at most
``slack`` of a set's shingles can be missing from any matching set, then under a global shingle order two matching sets
share one of their first ``slack + 1`` shingles.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, sort_array

from lensgraft.llm import parcels
from lensgraft.llm.arrays import (
    hash_bucket,
    expand_runs,
    find_run_starts,
    split_batches,
)
from lensgraft.llm.documents import Documents
from lensgraft.llm.shingles import ShingleSets
from lensgraft.llm.staging import Stage

# Shingles are ordered by document frequency, which is capped at this value.
COMMON = 255

_BATCH_BYTES = 2 << 20
_BYTES_PER_WORD = 6
# Number of buckets whose counts are pre-aggregated before the shuffle by document id.
_BUCKETS_PER_GROUP = 8


def compute_shingle_stats(documents: Documents, n_words: int) -> DataFrame:
    """Return ``id``, ``n_shingles`` and ``n_unshared`` for each document with at least one word.

    ``n_unshared`` is a lower bound on the number of shingles unique to the document.
    """
    n_shingles = documents.n_bytes // _BYTES_PER_WORD
    n_buckets = parcels.get_bucket_count(n_shingles)

    def aggregate_bucket(records):
        return _sum_by_id(
            np.column_stack(
                [
                    records[:, 1],
                    np.ones(len(records), int),
                    _count_token_frequencies(records) == 1,
                ]
            )
        )

    def aggregate_group(group):
        buckets = (
            group.filter(pc.equal(group["address"], bucket_id))
            for bucket_id in pc.unique(group["address"])
        )
        totals = _sum_by_id(
            np.concatenate(
                [aggregate_bucket(parcels.unpack(bucket)) for bucket in buckets]
            )
        )
        return parcels.pack(totals, hash_bucket(totals[:, 0], n_buckets))

    def merge_totals(_, totals):
        return pa.table(list(_sum_by_id(totals).T), ["id", "n_shingles", "n_unshared"])

    by_shingle = _partition_by_shingle(
        documents.texts,
        partial(ShingleSets.of_texts, n_words=n_words),
        n_shingles,
        enough=2,
    )
    bucket_groups = by_shingle.withColumn(
        "bundle", floor(col("address") / _BUCKETS_PER_GROUP)
    ).groupBy("bundle")
    by_document = bucket_groups.applyInArrow(aggregate_group, parcels.SCHEMA)
    return parcels.shuffle_and_apply(
        by_document, merge_totals, "id long, n_shingles long, n_unshared long"
    )


def compute_blocking_keys(
    shingle_sets: DataFrame, n_shingles: int, threshold: Fraction, stage: Stage
) -> DataFrame:
    """Map sets (``id``, ``shingles``) to ``id`` and sorted blocking keys (``leaders``). Matching sets share a key.

    A shingle's blocking key is the smallest id whose prefix contains it. Near-duplicates share most of their prefixes,
    so they are compared under a few keys rather than once per shingle.
    """
    n_buckets = parcels.get_bucket_count(n_shingles)
    max_frequency = COMMON

    def count_frequencies(_, records):
        records[:, 2] = np.minimum(_count_token_frequencies(records), max_frequency)
        return parcels.pack(records, hash_bucket(records[:, 1], n_buckets))

    def select_shared_prefix_tokens(_, records):
        tokens, ids, frequencies = records[
            np.lexsort((records[:, 0], records[:, 2], records[:, 1]))
        ].T
        starts = find_run_starts(ids)
        sizes = np.diff(starts, append=len(ids))
        prefix_ends = (
            starts
            + sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        mask = (np.arange(len(ids)) <= expand_runs(prefix_ends, starts, len(ids))) & (
            frequencies > 1
        )
        return pa.table({"id": ids[mask], "token": tokens[mask]})

    by_shingle = _partition_by_shingle(
        shingle_sets.select("id", "shingles"),
        ShingleSets.from_column,
        n_shingles,
        enough=max_frequency,
    )
    prefixes = stage(
        parcels.shuffle_and_apply(
            parcels.shuffle_and_apply(by_shingle, count_frequencies),
            select_shared_prefix_tokens,
            "id long, token long",
        )
    )
    id_ranges = prefixes.groupBy("token").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    token_keys = id_ranges.filter("leader < last")
    blocking_keys = (
        prefixes.join(stage(token_keys), "token").select("id", "leader").distinct()
    )
    return blocking_keys.groupBy("id").agg(
        sort_array(collect_list("leader")).alias("leaders")
    )


def _partition_by_shingle(
    rows: DataFrame,
    to_shingle_sets: Callable[[pa.Array], ShingleSets],
    n_shingles: int,
    enough: int,
) -> DataFrame:
    """Return packed (token, id, weight) records. A token's weights sum to its frequency, or to at least ``enough``.

    A token that occurs ``enough`` times in one batch needs no exact count. One of its records carries that weight to
    the token's bucket and the rest are bucketed by document id, which avoids skew from the most common shingles.
    """
    column = rows.columns[1]
    n_buckets = parcels.get_bucket_count(n_shingles)
    # A token is the low bits of a hash. Collisions are rare and only overestimate a shingle's frequency.
    token_mask = (1 << min(n_shingles.bit_length() + 8, 63)) - 1

    def pack_batches(batches):
        for batch in split_batches(batches, column, _BATCH_BYTES):
            shingle_sets = to_shingle_sets(batch[column])
            tokens = (shingle_sets.values & token_mask).view(np.int64)
            ids = batch["id"].to_numpy()[shingle_sets.owners]
            _, first_indices, inverse, counts = np.unique(tokens, True, True, True)
            is_frequent = counts[inverse] >= enough
            records = np.column_stack([tokens, ids, np.where(is_frequent, enough, 1)])
            is_frequent[first_indices] = False
            yield from parcels.pack(
                records, hash_bucket(np.where(is_frequent, ids, tokens), n_buckets)
            ).to_batches()

    # Batch contents depend on row order, so sort to keep task retries deterministic.
    return rows.sortWithinPartitions("id").mapInArrow(pack_batches, parcels.SCHEMA)


def _count_token_frequencies(records: np.ndarray) -> np.ndarray:
    inverse = np.unique(records[:, 0], return_inverse=True)[1]
    return np.bincount(inverse, records[:, 2]).astype(np.int64)[inverse]


def _sum_by_id(records: np.ndarray) -> np.ndarray:
    sorted_records = records.take(np.argsort(records[:, 0], kind="stable"), axis=0)
    starts = find_run_starts(sorted_records[:, 0])
    return np.column_stack(
        [sorted_records[starts, 0], np.add.reduceat(sorted_records[:, 1:], starts)]
    )
