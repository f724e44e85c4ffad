"""An exact similarity self-join in the Jaccard metric space (after Jacox and Samet, 2008; Das Sarma et al., 2014).

Pivots partition a region into Voronoi cells, and a document's *home cell* is that of its nearest pivot. By the triangle
inequality, it can match a document from another cell only if that cell's pivot is at most twice the radius further
away. A *replica* of it is added to each lower-numbered cell within that window. Each cell is then self-joined, skipping
pairs of two replicas, so every pair is evaluated exactly once.

Cells are split recursively: by Spark jobs while they are too large for one task, and then within the task. Pivots
cannot split a dense cluster of near-duplicates. However, the documents in its *core*, those within half the radius of
its centre, all match by the triangle inequality and need no comparison. The rest are compared with the core and each
other in tiles that each fit in one task. Tasks emit one row per document rather than one per pair.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    getbit,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from lensgraft.llm.arrays import find_run_starts
from lensgraft.llm.shingles import ShingleSets
from lensgraft.llm.staging import Stage
from lensgraft.operators.sizing import join_lookup

# Target load per task, in shingles. Each document adds DOCUMENT_OVERHEAD, which also bounds the number of pairs.
TASK_LOAD = 1 << 21
DOCUMENT_OVERHEAD = 1 << 11
N_PIVOTS = 32
# Groups of up to this many documents are compared by brute force.
LEAF_SIZE = 8
# A split is accepted only if it leaves at most this fraction of the region's pairs to compare.
MAX_SPLIT_COST_RATIO = 0.8

# The ``away`` bitmask has one bit per split round, set if the row is a replica; the last two bits mark the tile side.
_MAX_SPLIT_ROUNDS = 60
# The last cell has no pivot. It uses this constant distance, so it collects the documents far from every pivot.
_OUTER_DISTANCE = 0.5
# Floating-point tolerance that keeps distance bounds conservative.
_EPSILON = 1e-9
_MEMBER_SCHEMA = "region string, id long, n_copies long, shingles binary, earlier array<long>, away long"
_MEMBER_COLUMNS = [field.split()[0] for field in _MEMBER_SCHEMA.split(", ")]


def similarity_join(sets: DataFrame, threshold: Fraction, stage: Stage) -> DataFrame:
    """Match ``sets`` (``id``, ``n_copies``, ``shingles``, ``leaders``) that share a blocking key and meet the threshold.

    Each blocking key in ``leaders`` defines an initial region, and a pair is compared under its first shared key.
    Returns one row per set and final region in which it has matches: ``id``, an id in the same connected component
    (``root``) and ``n_links``, the total number of copies of its matches in that region.
    """
    exploded = sets.select("*", posexplode("leaders").alias("place", "leader"))
    initial_cols = {
        "region": col("leader").cast("string"),
        "earlier": F.slice("leaders", 1, col("place")),
        "away": lit(0).cast("long"),
    }
    members = stage(exploded.withColumns(initial_cols).select(_MEMBER_COLUMNS))
    join_inputs = []
    core_link_dfs = []
    for split_round in range(_MAX_SPLIT_ROUNDS + 1):
        large_regions = stage(
            members.groupBy("region")
            .agg(F.sum(_estimate_load()).alias("load"))
            .filter(col("load") > TASK_LOAD)
        )
        if large_regions.isEmpty():
            join_inputs.append(members)
            break
        with_load = join_lookup(
            members, large_regions, ["region"], "left", salt_by="id"
        )
        cells = stage(
            _partition_into_cells(
                with_load.filter("load is not null"), threshold, split_round
            )
        )
        max_cost_ratio = MAX_SPLIT_COST_RATIO if split_round < _MAX_SPLIT_ROUNDS else 0
        split_regions = stage(
            _select_regions_to_split(cells, large_regions, max_cost_ratio)
        )
        home_members = cells.filter(getbit("away", lit(split_round)) == 0)
        tiles, core_links = _partition_into_tiles(
            join_lookup(
                home_members, split_regions, ["region"], "left_anti", salt_by="id"
            )
        )
        join_inputs += [with_load.filter("load is null").select(_MEMBER_COLUMNS), tiles]
        core_link_dfs.append(core_links)
        split_members = join_lookup(
            cells, split_regions, ["region"], "left_semi", salt_by="id"
        )
        members = split_members.withColumn(
            "region", concat_ws("/", "region", "cell")
        ).select(_MEMBER_COLUMNS)
    return reduce(
        DataFrame.union,
        core_link_dfs,
        _join_in_tasks(reduce(DataFrame.union, join_inputs), threshold),
    )


def _estimate_load() -> Column:
    return octet_length("shingles") / 8 + DOCUMENT_OVERHEAD


def _partition_into_cells(
    members: DataFrame, threshold: Fraction, split_round: int
) -> DataFrame:
    """Split large regions into Voronoi cells, returning one row per member and ``cell`` with an ``in_core`` flag."""
    id_hash = xxhash64("id", lit(split_round))
    n_stripes = ceil(col("load") / TASK_LOAD)
    pivots = (
        members.groupBy("region", "load", pmod(id_hash, lit(N_PIVOTS)).alias("slot"))
        .agg(min_by("shingles", id_hash).alias("pivot"))
        .select("region", explode(sequence(lit(0), n_stripes - 1)), "slot", "pivot")
        .toDF("of", "to", "slot", "pivot")
    )

    def assign_cells(stripe, sampled_pivots):
        sets = ShingleSets.from_column(stripe["shingles"].combine_chunks())
        candidates = ShingleSets.from_column(
            sampled_pivots.sort_by("slot")["pivot"].combine_chunks()
        )
        home_cells, membership = _assign_voronoi_cells(sets, candidates, threshold)
        rows, cells = np.nonzero(membership)
        cell_cols = {
            "away": stripe["away"].to_numpy()[rows]
            | (cells != home_cells[rows]).astype(np.int64) << split_round,
            "cell": cells,
            "in_core": 2 * _jaccard_distances(sets, candidates.majority())[rows, 0]
            <= float(1 - threshold) - _EPSILON,
        }
        return pa.table(
            {name: stripe[name].take(rows) for name in _MEMBER_COLUMNS} | cell_cols
        )

    stripes = members.select(
        *_MEMBER_COLUMNS, pmod(xxhash64("id"), n_stripes).alias("stripe")
    )
    cogrouped = stripes.groupBy("region", "stripe").cogroup(pivots.groupBy("of", "to"))
    return cogrouped.applyInArrow(
        assign_cells, f"{_MEMBER_SCHEMA}, cell long, in_core boolean"
    )


def _select_regions_to_split(
    cells: DataFrame, large_regions: DataFrame, max_cost_ratio: float
) -> DataFrame:
    cell_loads = cells.groupBy("region", "cell").agg(
        F.sum(_estimate_load()).alias("cell_load")
    )
    costs = cell_loads.groupBy("region").agg(
        F.sum(col("cell_load") ** 2).alias("pairs_left")
    )
    return (
        costs.join(large_regions, "region")
        .filter(col("pairs_left") <= max_cost_ratio * col("load") ** 2)
        .select("region")
    )


def _partition_into_tiles(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the tiles of dense regions and the links within their cores. A tile joins two stripes of half a task each.

    Documents with the same *skip key* (``bond``) need no comparison: they share an earlier blocking key, are replicas,
    or are in the core. The stripes of a region's highest-load skip key are therefore not joined with each other.
    """
    skip_key = (
        when(size("earlier") > 0, concat(lit("led by "), col("earlier")[0]))
        .when(col("away") != 0, concat(lit("away "), "away"))
        .when(col("in_core"), "core")
    )
    key_stats = members.groupBy("region", skip_key.alias("bond")).agg(
        F.sum(_estimate_load()).alias("load"),
        F.min("id").alias("root"),
        F.sum("n_copies").alias("n_copies"),
    )
    hot_key_stats = F.max(
        when(col("bond").isNotNull(), struct("load", "bond", "root", "n_copies"))
    )
    region_stats = key_stats.groupBy("region").agg(
        F.sum("load").alias("load"), hot_key_stats.alias("common")
    )
    with_stats = join_lookup(members, region_stats, ["region"], salt_by="id")
    has_hot_key = skip_key == col("common.bond")
    hot_key_load = coalesce("common.load", lit(0))
    core_members = with_stats.filter(has_hot_key & (skip_key == "core"))

    n_cold_stripes, n_hot_stripes = (
        ceil(2 * load / TASK_LOAD)
        for load in (col("load") - hot_key_load, hot_key_load)
    )
    id_hash = xxhash64("id")
    other_stripe = col("other")
    stripe = when(has_hot_key, n_cold_stripes + pmod(id_hash, n_hot_stripes)).otherwise(
        pmod(id_hash, n_cold_stripes)
    )
    n_tiles = when(has_hot_key, n_cold_stripes).otherwise(
        n_cold_stripes + n_hot_stripes
    )
    side_bit = (
        when(stripe < other_stripe, 1 << _MAX_SPLIT_ROUNDS + 1)
        .when(stripe > other_stripe, 1 << _MAX_SPLIT_ROUNDS + 2)
        .otherwise(0)
    )
    tile_cols = {
        "region": concat_ws(
            ":", "region", least(stripe, other_stripe), greatest(stripe, other_stripe)
        ),
        "away": col("away").bitwiseOR(side_bit),
    }
    replicated = with_stats.filter(n_tiles > 0).withColumn(
        "other", explode(sequence(lit(0), n_tiles - 1))
    )
    core_links = core_members.selectExpr(
        "id", "common.root", "common.n_copies - n_copies as n_links"
    )
    return replicated.withColumns(tile_cols).select(_MEMBER_COLUMNS), core_links.filter(
        "n_links > 0"
    )


def _join_in_tasks(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join each region. A tile gets its own UDF call; other regions (mostly 2-3 documents) are batched together."""
    is_tile = col("region").contains(":")
    region_hash = xxhash64("region")
    n_batches = (
        int(
            (members.filter(~is_tile).agg(F.sum(_estimate_load())).first()[0] or 0)
            // TASK_LOAD
        )
        + 1
    )

    def join_batch(batch):
        batch = batch.sort_by(
            [("region", "ascending"), ("id", "ascending")]
        ).combine_chunks()
        ids, n_copies, replica_bits = (
            batch[name].to_numpy() for name in ("id", "n_copies", "away")
        )
        sets = ShingleSets.from_column(batch["shingles"].chunk(0))
        key_lists = batch["earlier"].chunk(0)
        earlier_keys = ShingleSets(
            key_lists.values.to_numpy(), key_lists.offsets.to_numpy()
        )
        roots = ids.copy()
        n_links = np.zeros(len(ids), np.int64)
        for rows in np.split(
            np.arange(len(ids)), find_run_starts(batch["region"].to_numpy())
        )[1:]:
            keys = earlier_keys.take(rows)
            pair_mask = (
                (keys.overlaps(keys) == 0)
                & (replica_bits[rows, None] & replica_bits[rows] == 0)
                & (rows[:, None] != rows)
            )
            adjacency = _find_similar_pairs(sets.take(rows), pair_mask, threshold)
            roots[rows], n_links[rows] = (
                ids[rows][_find_component_roots(adjacency)],
                adjacency @ n_copies[rows],
            )
        return pa.table({"id": ids, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    batches = members.withColumn(
        "bundle",
        when(is_tile, region_hash).otherwise(pmod(region_hash, lit(n_batches))),
    )
    return batches.groupBy("bundle").applyInArrow(
        join_batch, "id long, root long, n_links long"
    )


def _find_similar_pairs(
    sets: ShingleSets, pair_mask: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the adjacency matrix of the pairs in the symmetric ``pair_mask`` that meet the similarity threshold."""
    if not pair_mask.any():
        return pair_mask
    if len(sets) > LEAF_SIZE:
        n_pivots = min(N_PIVOTS, int(len(sets) ** 0.5))
        home_cells, membership = _assign_voronoi_cells(
            sets, sets.take(np.arange(n_pivots) * len(sets) // n_pivots), threshold
        )
        if (membership.sum(axis=0) ** 2).sum() <= MAX_SPLIT_COST_RATIO * len(sets) ** 2:
            adjacency = np.zeros_like(pair_mask)
            for cell, rows in enumerate(map(np.flatnonzero, membership.T)):
                is_home = home_cells[rows] == cell
                pairs = np.ix_(rows, rows)
                adjacency[pairs] |= _find_similar_pairs(
                    sets.take(rows),
                    pair_mask[pairs] & (is_home[:, None] | is_home),
                    threshold,
                )
            return adjacency
    n_shared = sets.overlaps(sets)
    return pair_mask & (
        threshold.denominator * n_shared
        >= threshold.numerator * (sets.sizes[:, None] + sets.sizes - n_shared)
    )


def _assign_voronoi_cells(
    sets: ShingleSets, candidates: ShingleSets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's home cell and a set-by-cell membership matrix that includes replicas."""
    window = 2 * float(1 - threshold) + _EPSILON
    # Drop pivots within the window of an earlier one, as all their documents would be replicated to its cell.
    pivots = candidates.take(
        np.flatnonzero(
            ~np.tril(_jaccard_distances(candidates, candidates) <= window, -1).any(
                axis=1
            )
        )
    )
    distances = np.column_stack(
        [_jaccard_distances(sets, pivots), np.full(len(sets), _OUTER_DISTANCE)]
    )
    home_cells = distances.argmin(axis=1)
    in_window = distances <= distances.min(axis=1, keepdims=True) + window
    return home_cells, in_window & (np.arange(len(pivots) + 1) <= home_cells[:, None])


def _jaccard_distances(sets: ShingleSets, other_sets: ShingleSets) -> np.ndarray:
    n_shared = sets.overlaps(other_sets)
    return 1 - n_shared / (sets.sizes[:, None] + other_sets.sizes - n_shared)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each row's connected component, given a symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
