"""Distributed suffix array construction with DC3 (Kärkkäinen, Sanders and Burkhardt, 2006).

The text is split into *blocks* of bounded size. At level k a symbol represents 3**k bytes, and the symbol following
position p is at p + 3**k. The level's *sample* consists of the positions whose ternary digit k is not 0 (a difference
cover modulo 3). Each level

1. sorts the symbol triples at its sampled positions and assigns them order-preserving (lexicographic) *names*,
2. recurses on those names to rank the sampled suffixes, and
3. merges in the remaining suffixes, since any two suffixes both reach sampled positions within two steps.

Names are stored at the positions of their triples, so the reduced text never has to be rebuilt. Each sort is one Spark
shuffle over all blocks, range-partitioned on sampled bounds, and its output is routed back to the blocks through a
staging table. Suffixes are ordered by their first ``depth`` bytes only, so the recursion stops once a few symbols cover
that many bytes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from lensgraft.llm import parcels
from lensgraft.llm.arrays import (
    hash_bucket,
    lengths_to_offsets,
    expand_runs,
    radix_argsort,
    concat_ranges,
    find_run_starts,
    utf8_bytes,
)
from lensgraft.llm.staging import Stage
from lensgraft.llm.windows import hash_windows, merge_spans

BLOCK_BYTES = 1 << 18
# These limits keep the sample collected to the driver below 120 MB per sort, and its range bounds below 8 MB.
MAX_RANGES = 1 << 17
SAMPLES_PER_RANGE = 16
# Sample one in this many blocks, or a larger fraction if needed to cover several dozen blocks.
_BLOCKS_PER_SAMPLED_BLOCK = 8
_FEWEST_SAMPLED_BLOCKS = 32

# Base case of the recursion: suffixes of at most this many symbols are sorted directly.
_BASE_SYMBOLS = 4
# Field indices of a merge record. NEAR and FAR are the ranks one and two symbols ahead, or the suffix's own rank if
# that position is not sampled. NEAR_KEY compares suffixes with digits 0 and 1, and FAR_KEY those with digits 0 and 2.
_SYMBOL, _NEXT_SYMBOL, _NEAR, _FAR, _DIGIT = range(5)
_NEAR_KEY = [_SYMBOL, _NEAR]
_FAR_KEY = [_SYMBOL, _NEXT_SYMBOL, _FAR]
# Bucket reserved for runs that touch a range boundary. All other results go to higher-numbered buckets.
_BOUNDARY_BUCKET = 0

Block = Mapping[str, np.ndarray]


def find_duplicate_windows(
    candidates_df: DataFrame, depth: int, stage: Stage
) -> DataFrame:
    """Find the candidate windows of ``depth`` bytes that duplicate an earlier candidate.

    ``candidates_df`` has ``id``, ``text`` and ``spans``, a list of disjoint (start, count) pairs, each describing
    ``count`` windows at consecutive byte offsets. Earlier means a smaller id, or the same id and a smaller start. The
    result has one row of ``id``, ``start`` and ``count`` per span of duplicate windows. Adjacent suffix array entries
    are compared by a 64-bit hash of their first ``depth`` bytes, so the false positive probability is 2**-64 per
    window, regardless of corpus size.
    """
    build_blocks = partial(_build_blocks, depth=depth, block_bytes=BLOCK_BYTES)
    blocks_df = stage(
        candidates_df.select("id", "text", "spans").mapInArrow(
            build_blocks, f"{parcels.SCHEMA}, part string"
        )
    )
    record_counts = dict(blocks_df.groupBy("part").sum("n_records").collect())
    text_df, spans_df = (
        blocks_df.filter(col("part") == part).drop("part") for part in ("text", "spans")
    )
    sorter = _SuffixSorter(
        text_df,
        spans_df,
        record_counts.get("text", 0),
        record_counts.get("spans", 0),
        depth,
        stage,
    )

    n_owners = parcels.get_bucket_count(sorter.n_wanted(0))
    results_df = sorter.merge(
        0, None, partial(_find_adjacent_duplicates, n_owners=n_owners)
    )
    boundary_duplicates_df = parcels.shuffle_and_apply(
        results_df.filter(col("address") == _BOUNDARY_BUCKET),
        partial(_find_boundary_duplicates, n_owners=n_owners),
    )
    duplicates_df = results_df.filter(col("address") != _BOUNDARY_BUCKET).union(
        boundary_duplicates_df
    )
    return parcels.shuffle_and_apply(
        duplicates_df, _to_span_table, "id long, start long, count long"
    )


@dataclass(frozen=True)
class _SuffixSorter:
    """Runs the DC3 recursion as Spark jobs. Names and ranks are stored as packed (position, value) records by block."""

    text: DataFrame
    spans: DataFrame
    n_bytes: int
    n_spans: int
    depth: int
    stage: Stage

    def n_wanted(self, level: int) -> float:
        """Estimate the number of suffixes that need a rank at ``level``."""
        return (self.n_bytes - self.n_spans * max(self.depth - 3**level, 0)) * (
            2 / 3
        ) ** level

    def merge(
        self, level: int, names: DataFrame | None, process_range: Callable
    ) -> DataFrame:
        """Rank a level's sampled suffixes, merge in the rest, and apply ``process_range`` to each sorted range."""
        sample_ranks_df = self._ranks(
            level + 1, self._name_sampled_triples(level, names)
        )
        parts = {**self._symbols(names), "spans": self.spans, "ranks": sample_ranks_df}
        build_records = partial(_build_merge_records, level=level, depth=self.depth)
        return self._sort(
            parts,
            self.n_wanted(level),
            build_records,
            _SuffixPartitioner,
            process_range,
        )

    def _ranks(self, level: int, names: DataFrame | None) -> DataFrame:
        if _BASE_SYMBOLS * 3**level < self.depth:
            return self.merge(level, names, _emit_ranks)
        build_records = partial(_build_full_suffixes, level=level, depth=self.depth)
        parts = {**self._symbols(names), "spans": self.spans}
        return self._sort(
            parts,
            self.n_wanted(level),
            build_records,
            _TuplePartitioner,
            _emit_tuple_names,
        )

    def _name_sampled_triples(
        self, level: int, names: DataFrame | None
    ) -> DataFrame | None:
        """Compute the next level's symbols. Level 0 needs no table, as byte triples already sort as integers."""
        if level == 0:
            return None
        n_triples = self.n_bytes * (2 / 3) ** (level + 1)
        build_records = partial(_build_sampled_triples, level=level)
        return self._sort(
            self._symbols(names),
            n_triples,
            build_records,
            _TuplePartitioner,
            _emit_tuple_names,
        )

    def _symbols(self, names: DataFrame | None) -> dict[str, DataFrame]:
        return {"text": self.text} if names is None else {"names": names}

    def _sort(
        self,
        parts: Mapping[str, DataFrame],
        n_records: float,
        build_records: Callable,
        partitioner_cls: type,
        process_range: Callable,
    ) -> DataFrame:
        """Sort all blocks' records and stage the result of ``process_range(partitioner, number, records)`` by range."""
        n_ranges = min(parcels.get_bucket_count(n_records), MAX_RANGES)
        sample_modulus = min(
            max(self.n_bytes // (BLOCK_BYTES * _FEWEST_SAMPLED_BLOCKS), 1),
            _BLOCKS_PER_SAMPLED_BLOCK,
        )
        sampled_parts = {
            name: df.filter(xxhash64("address") % sample_modulus == 0)
            for name, df in parts.items()
        }
        sample_rate = sample_modulus * SAMPLES_PER_RANGE * n_ranges / max(n_records, 1)

        def sample_block(number, block):
            records = build_records(number, block)
            return parcels.pack(
                records[
                    np.random.default_rng(number).random(len(records)) < sample_rate
                ],
                0,
            )

        sample = (
            _map_blocks(sampled_parts, sample_block).toArrow() if n_ranges > 1 else []
        )
        partitioner = partitioner_cls(
            parcels.unpack(sample) if len(sample) else None, n_ranges
        )

        def partition_block(number, block):
            records = build_records(number, block)
            return parcels.pack(records, partitioner.range_of(records))

        def sort_range(number, records):
            return process_range(partitioner, number, partitioner.sort(records))

        return self.stage(
            parcels.shuffle_and_apply(_map_blocks(parts, partition_block), sort_range)
        )


def _map_blocks(
    parts: Mapping[str, DataFrame], func: Callable[[int, Block], pa.Table]
) -> DataFrame:
    """Cogroup ``parts`` by block and call ``func`` with the block number and the records of each part."""
    part_names = list(parts)

    def process_block(key, table):
        part_tables = {
            name: table.filter(pc.field("part") == name) for name in part_names
        }
        block = {
            name: parcels.unpack(rows) if len(rows) else np.zeros((0, 2), int)
            for name, rows in part_tables.items()
        }
        return func(key[0].as_py(), block)

    tagged_df = reduce(
        DataFrame.union,
        (df.withColumn("part", lit(name)) for name, df in parts.items()),
    )
    return tagged_df.groupBy("address").applyInArrow(process_block, parcels.SCHEMA)


class _TuplePartitioner:
    """Range-partitions and sorts (symbols..., block, position) records by their symbols."""

    def __init__(self, sample: np.ndarray | None, n_ranges: int):
        self.bounds = (
            _NO_BOUNDS
            if sample is None
            else _quantiles(np.sort(_encode_sort_keys(sample[:, :-2])), n_ranges)
        )

    def range_of(self, records: np.ndarray) -> np.ndarray:
        return _assign_ranges(self.bounds, records[:, :-2])

    def sort(self, records: np.ndarray) -> np.ndarray:
        return _sort_by_keys(records, records[:, :-2])


class _SuffixPartitioner:
    """Range-partitions and sorts merge records. Bounds are unsampled suffixes, which are comparable with any suffix."""

    def __init__(self, sample: np.ndarray | None, n_ranges: int):
        unsampled = (
            np.zeros((0, _DIGIT), int)
            if sample is None
            else sample[sample[:, _DIGIT] == 0]
        )
        bounds = _quantiles(_sort_by_keys(unsampled, unsampled[:, _NEAR_KEY]), n_ranges)
        self.near_bounds, self.far_bounds = (
            np.sort(_encode_sort_keys(bounds[:, key])) for key in (_NEAR_KEY, _FAR_KEY)
        )

    def range_of(self, records: np.ndarray) -> np.ndarray:
        range_ids = np.empty(len(records), int)
        uses_far_key = records[:, _DIGIT] == 2
        range_ids[~uses_far_key] = _assign_ranges(
            self.near_bounds, records[:, _NEAR_KEY][~uses_far_key]
        )
        range_ids[uses_far_key] = _assign_ranges(
            self.far_bounds, records[:, _FAR_KEY][uses_far_key]
        )
        return range_ids

    def sort(self, records: np.ndarray) -> np.ndarray:
        unsampled, sampled = (
            records[records[:, _DIGIT] == 0],
            records[records[:, _DIGIT] != 0],
        )
        unsampled = _sort_by_keys(unsampled, unsampled[:, _NEAR_KEY])
        sampled = _sort_by_keys(
            sampled,
            np.where(
                sampled[:, [_DIGIT]] == 1, sampled[:, [_FAR]], sampled[:, [_NEAR]]
            ),
        )
        insert_positions = sum(
            np.searchsorted(
                _encode_sort_keys(sampled[:, key][sampled[:, _DIGIT] == digit]),
                _encode_sort_keys(unsampled[:, key]),
            )
            for digit, key in ((1, _NEAR_KEY), (2, _FAR_KEY))
        )
        return np.insert(sampled, insert_positions, unsampled, axis=0)


_NO_BOUNDS = np.zeros(0, "S1")


def _encode_sort_keys(keys: np.ndarray) -> np.ndarray:
    """Encode each row of non-negative integers as an order-preserving byte string."""
    return np.ascontiguousarray(keys, ">i8").view(f"S{8 * keys.shape[1]}").ravel()


def _sort_by_keys(records: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return records.take(radix_argsort(keys), axis=0)


def _quantiles(sorted_values: np.ndarray, n_ranges: int) -> np.ndarray:
    return (
        sorted_values[np.arange(1, n_ranges) * len(sorted_values) // n_ranges]
        if len(sorted_values)
        else sorted_values
    )


def _assign_ranges(bounds: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's range id: the number of bounds less than or equal to the key.

    A hot key that equals several bounds is spread across their ranges to avoid skew.
    """
    if not len(bounds):
        return np.zeros(len(keys), int)
    encoded_keys = _encode_sort_keys(keys)
    range_ids = np.searchsorted(bounds, encoded_keys, "right")
    ties = np.flatnonzero(bounds[range_ids - 1] == encoded_keys)
    range_ids[ties] -= hash_bucket(
        ties, range_ids[ties] - np.searchsorted(bounds, encoded_keys[ties], "left")
    )
    return range_ids


def _build_blocks(
    batches: Iterator[pa.RecordBatch], depth: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack spans into numbered blocks, each with one row for its bytes and one for its (id, start, count) spans."""
    block_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        data, offsets = utf8_bytes(batch["text"])
        starts, counts = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        n_splits = -(-counts // block_bytes)
        doc_indices = np.repeat(
            pc.list_parent_indices(batch["spans"]).to_numpy(), n_splits
        )
        split_offsets = concat_ranges(np.zeros_like(n_splits), n_splits) * block_bytes
        starts = np.repeat(starts, n_splits) + split_offsets
        counts = np.minimum(np.repeat(counts, n_splits) - split_offsets, block_bytes)
        spans = np.column_stack([batch["id"].to_numpy()[doc_indices], starts, counts])

        lengths = counts + depth - 1
        for span_indices in np.split(
            np.arange(len(spans)),
            find_run_starts(lengths_to_offsets(lengths)[:-1] // block_bytes),
        )[1:]:
            text = data[
                concat_ranges(
                    offsets[doc_indices[span_indices]] + starts[span_indices],
                    lengths[span_indices],
                )
            ]
            for part, records in (
                ("text", text[:, None]),
                ("spans", spans[span_indices]),
            ):
                yield from parcels.pack(records, block_id).append_column(
                    "part", [[part]]
                ).to_batches()
            block_id += 1


def _get_level_mask(level: int, size: int) -> np.ndarray:
    """Return a mask of the positions below ``size`` with a symbol at ``level``: those sampled at all lower levels."""
    pattern = np.ones(1, bool)
    for _ in range(level):
        pattern = np.concatenate([np.zeros_like(pattern), pattern, pattern])
    return np.tile(pattern, size // len(pattern) + 1)[:size]


def _get_required_positions(block: Block, level: int, depth: int) -> np.ndarray:
    """Return the positions at ``level`` whose ranks the windows depend on. Each lower level looks two symbols ahead."""
    counts = block["spans"][:, 2]
    offsets = lengths_to_offsets(counts + depth - 1)
    positions = concat_ranges(offsets[:-1], counts + min(3**level, depth) - 1)
    return positions[_get_level_mask(level, offsets[-1])[positions]]


def _symbols(block: Block, level: int) -> np.ndarray:
    """Return a level's symbols indexed by position, with a trailing 0 sentinel for out-of-range lookups."""
    if level > 1:
        return _index_by_position(block["names"])
    text = np.append(block["text"], [0, 0, 0])
    return text[:-2] if level == 0 else text[:-2] << 16 | text[1:-1] << 8 | text[2:]


def _index_by_position(records: np.ndarray) -> np.ndarray:
    values = np.zeros(records[:, 0].max(initial=0) + 2, np.int64)
    values[records[:, 0]] = records[:, 1]
    return values


def _get_lookahead_values(
    values: np.ndarray, positions: np.ndarray, level: int, count: int
) -> list[np.ndarray]:
    """Return the values at ``positions`` and at each of the next ``count - 1`` symbols."""
    return [
        values.take(positions + step * 3**level, mode="clip") for step in range(count)
    ]


def _build_sampled_triples(number: int, block: Block, level: int) -> np.ndarray:
    symbols = _symbols(block, level)
    positions = np.flatnonzero(_get_level_mask(level + 1, len(symbols) - 1))
    return np.column_stack(
        [
            *_get_lookahead_values(symbols, positions, level, 3),
            np.full_like(positions, number),
            positions,
        ]
    )


def _build_full_suffixes(
    number: int, block: Block, level: int, depth: int
) -> np.ndarray:
    positions = _get_required_positions(block, level, depth)
    symbols = _get_lookahead_values(
        _symbols(block, level), positions, level, math.ceil(depth / 3**level)
    )
    return np.column_stack([*symbols, np.full_like(positions, number), positions])


def _build_merge_records(
    number: int, block: Block, level: int, depth: int
) -> np.ndarray:
    """Build suffix records: the merge fields followed by (block, position), or (fingerprint, id, start) at level 0."""
    positions = _get_required_positions(block, level, depth)
    digits = positions // 3**level % 3
    own_ranks, near_ranks, far_ranks = _get_lookahead_values(
        _index_by_position(block["ranks"]), positions, level, 3
    )
    ranks = [
        np.where(digits == 2, own_ranks, near_ranks),
        np.where(digits == 1, own_ranks, far_ranks),
    ]
    if level:
        payload = [np.full_like(positions, number), positions]
    else:
        ids, starts, counts = block["spans"].T
        fingerprints = hash_windows(block["text"].ravel().astype(np.uint8), depth)[
            positions
        ].view(np.int64)
        payload = [fingerprints, np.repeat(ids, counts), concat_ranges(starts, counts)]
    return np.column_stack(
        [
            *_get_lookahead_values(_symbols(block, level), positions, level, 2),
            *ranks,
            digits,
            *payload,
        ]
    )


def _emit_tuple_names(
    order: _TuplePartitioner, number: int, records: np.ndarray
) -> pa.Table:
    """Assign order-preserving names to a range's tuples. Equal tuples get the same name, even across ranges."""
    keys = _encode_sort_keys(records[:, :-2])
    lower_bound = order.bounds[number - 1] if number else b""
    is_new_key = np.append(keys[0] != lower_bound, keys[1:] != keys[:-1])
    names = (np.searchsorted(order.bounds, lower_bound, "right") << 32) + np.cumsum(
        is_new_key
    )
    return parcels.pack(np.column_stack([records[:, -1], names]), records[:, -2])


def _emit_ranks(_: _SuffixPartitioner, number: int, records: np.ndarray) -> pa.Table:
    ranks = (number << 32) + np.arange(len(records))
    return parcels.pack(np.column_stack([records[:, -1], ranks]), records[:, -2])


def _find_adjacent_duplicates(
    _: _SuffixPartitioner, number: int, records: np.ndarray, n_owners: int
) -> pa.Table:
    """Emit all but the first occurrence in each run of equal windows.

    The first and last runs may continue into adjacent ranges, so their first occurrences go to the boundary bucket.
    """
    windows = records[:, -3:]
    is_first = _is_first_occurrence(windows)
    first_occurrences = windows[is_first]
    boundary_windows = first_occurrences[np.unique([0, len(first_occurrences) - 1])]
    boundary_table = parcels.pack(
        np.column_stack(
            [2 * number + np.arange(len(boundary_windows)), boundary_windows]
        ),
        _BOUNDARY_BUCKET,
    )
    return pa.concat_tables(
        [boundary_table, _partition_by_document(windows[~is_first], n_owners)]
    )


def _find_boundary_duplicates(_: int, records: np.ndarray, n_owners: int) -> pa.Table:
    windows = records[np.argsort(records[:, 0]), 1:]
    return _partition_by_document(windows[~_is_first_occurrence(windows)], n_owners)


def _is_first_occurrence(windows: np.ndarray) -> np.ndarray:
    fingerprints, ids, starts = windows.T
    run_starts = find_run_starts(fingerprints)
    in_first_document = ids == expand_runs(
        np.minimum.reduceat(ids, run_starts), run_starts, len(windows)
    )
    starts = np.where(in_first_document, starts, np.iinfo(np.int64).max)
    return starts == expand_runs(
        np.minimum.reduceat(starts, run_starts), run_starts, len(windows)
    )


def _partition_by_document(windows: np.ndarray, n_owners: int) -> pa.Table:
    return parcels.pack(
        windows[:, 1:], _BOUNDARY_BUCKET + 1 + hash_bucket(windows[:, 1], n_owners)
    )


def _to_span_table(_: int, windows: np.ndarray) -> pa.Table:
    spans = merge_spans(np.column_stack([windows, np.ones(len(windows), np.int64)]))
    return pa.table(list(spans.T), ["id", "start", "count"])
