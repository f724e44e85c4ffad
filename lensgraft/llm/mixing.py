"""Mixing sources to target weights by systematic sampling (Madow, 1949).

Sizes are word counts, with words delimited by ASCII whitespace. Each source gets a target size, and each of its
documents has an expected copy count of ``target / source_size``. A cumulative sum of these counts per source, shifted
by one random offset, assigns each document an interval. The document is emitted once per integer in that interval, so
it gets its expected count rounded up or down. Documents are sorted by descending size, which keeps each source's word
count within one document of its target.

A null source is treated as a separate source and sorts last. Null texts and texts without words have size 0 and are
never sampled. Ties in size are broken by a seeded hash of the id, so results are deterministic under any partitioning.
Rows with a null id are dropped, and duplicate ids count once (see :class:`Documents`). Empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from lensgraft.functions.numeric import constant_array, safe_divide
from lensgraft.llm.documents import Documents, unique_column_name
from lensgraft.llm.prefix_sums import with_prefix_sums
from lensgraft.operators.sizing import join_lookup
from lensgraft.session import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Fixed-point scale for expected copy counts, so that their sums are exact in any order.
_ONE_COPY = 1 << 24


@dataclass(frozen=True)
class Mixture:
    """Configuration of how much to sample from each source.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence cycled over the sources
    in name order. A total of ``budget`` times the corpus word count is allocated by weight. Each source is capped at
    ``max_epochs`` times its own word count, and any excess is redistributed among the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "Give at least one weight, and no negative weight, budget or number of epochs"
            )


def plan_mix(
    docs: DataFrame,
    mixture: Mixture,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each document's id, ``size``, its source's ``source_size`` and ``target``, and its sampled ``copies``."""
    return _build_plan(
        Documents.of(docs, id_col, text_col), mixture, source_col
    ).withColumnRenamed("id", id_col)


def mix(
    docs: DataFrame,
    mixture: Mixture,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Resample ``docs`` according to the mixture, returning one row per sampled copy."""
    documents = Documents.of(docs, id_col, text_col)
    plan = _build_plan(documents, mixture, source_col)
    sampled, plan_struct = documents.with_facts(
        plan.filter("copies > 0").select("id", "copies")
    )
    copy_col = unique_column_name(sampled, "_copy")
    return sampled.withColumn(
        copy_col, explode(sequence(lit(1), plan_struct["copies"]))
    ).drop(copy_col, plan_struct)


def _build_plan(documents: Documents, mixture: Mixture, source_col: str) -> DataFrame:
    # Wrap the source in a struct to get a null-safe join key that sorts nulls last.
    source_key = struct(
        col(source_col).isNull().alias("is_null"),
        col(source_col).cast("string").alias("name"),
    )
    word_count = coalesce(
        regexp_count(documents.text_col, lit(_WORD_PATTERN)), lit(0)
    ).cast("long")
    sizes = materialize(
        documents.rows.select(documents.id_col, source_key, word_count).toDF(
            "id", "source", "size"
        )
    )
    targets = _compute_source_targets(
        materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))),
        mixture,
    )

    expected_copies = F.round(
        safe_divide(col("target"), col("source_size")) * _ONE_COPY
    ).cast("long")
    with_targets = join_lookup(sizes, targets, ["source"], salt_by="id")
    with_targets = with_targets.withColumn(
        "expected", when(col("size") > 0, expected_copies).otherwise(0)
    )
    sort_keys = [desc("size"), xxhash64("id", lit(mixture.seed)), "id"]
    cumulative = with_prefix_sums(
        with_targets, ["source"], sort_keys, {"before": col("expected")}
    )

    start = col("before") + pmod(xxhash64("source", lit(mixture.seed)), lit(_ONE_COPY))
    n_copies = floor((pmod(start, lit(_ONE_COPY)) + col("expected")) / _ONE_COPY)
    return cumulative.select(
        col("id").cast("long"),
        "size",
        "source_size",
        "target",
        n_copies.alias("copies"),
    )


def _compute_source_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's target by water-filling: ``min(limit, weight * level)``, with one level for all sources."""
    indexed = with_prefix_sums(sources, [], ["source"], {"place": lit(1)})
    limit = col("source_size") * float(mixture.max_epochs)
    weighted = indexed.withColumns(
        {"weight": _get_source_weight(mixture.weights), "limit": limit}
    )
    n_words, total_weight = weighted.agg(F.sum("source_size"), F.sum("weight")).first()

    # Sources saturate in order of limit / weight. Assuming all earlier sources are saturated, each gives a candidate
    # level of remaining budget / remaining weight. No candidate exceeds the true level, and one of them equals it.
    saturation_order = [try_divide("limit", "weight"), "source"]
    prefix_sum_cols = {
        "words_before": col("source_size"),
        "weight_before": col("weight"),
    }
    cumulative = with_prefix_sums(
        weighted.filter("weight > 0"), [], saturation_order, prefix_sum_cols
    )
    remaining_budget = (
        mixture.budget * (n_words or 0) - col("words_before") * mixture.max_epochs
    )
    level = (
        cumulative.agg(
            F.max(remaining_budget / (lit(total_weight) - col("weight_before")))
        ).first()[0]
        or 0.0
    )
    return weighted.select(
        "source", "source_size", least("limit", level * col("weight")).alias("target")
    )


def _get_source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return constant_array(weights, "double")[
            (col("place") % len(weights)).cast("int")
        ]
    named_weights = {
        name: weight for name, weight in weights.items() if name is not None
    }
    lookup = map_from_arrays(
        constant_array(named_weights, "string"),
        constant_array(named_weights.values(), "double"),
    )
    fallback_weight = when(
        col("source.is_null"), float(weights.get(None, 0))
    ).otherwise(0.0)
    return coalesce(try_element_at(lookup, col("source.name")), fallback_weight)
