"""Near-duplicate detection using the exact Jaccard similarity of word shingle sets.

Two documents are *linked* if the Jaccard similarity of their sets (see :mod:`lensgraft.llm.shingles`) is at least the
threshold, and each connected component forms a group. Identical sets are deduplicated before the similarity join.

Null texts and texts without words have an empty set and match nothing, not even each other. Rows with a null id are
dropped, and duplicate ids count once (see :class:`Documents`). Empty input returns no rows.
"""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, unhex

from lensgraft.llm.arrays import split_batches
from lensgraft.llm.components import find_connected_components
from lensgraft.llm.documents import Documents
from lensgraft.llm.metric_join import similarity_join
from lensgraft.llm.neighbourhoods import compute_shingle_stats, compute_blocking_keys
from lensgraft.llm.shingles import ShingleSets
from lensgraft.llm.staging import materialize_table, workspace
from lensgraft.operators.sizing import join_lookup

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_BATCH_BYTES = 4 << 20


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``n_links``."""
    return _find_duplicate_groups(
        Documents.of(docs, id_col, text_col), shingle_words, threshold
    ).withColumnRenamed("id", id_col)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the document with the smallest id in each near-duplicate group."""
    documents = Documents.of(docs, id_col, text_col)
    duplicate_ids = (
        _find_duplicate_groups(documents, shingle_words, threshold)
        .filter("id != component_id")
        .select("id")
    )
    return documents.with_facts(duplicate_ids, "left_anti")[0]


def _find_duplicate_groups(
    documents: Documents, shingle_words: int, threshold: float
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)

    with workspace(documents.rows.sparkSession, "near-duplicates") as stage:
        shingle_stats = stage(compute_shingle_stats(documents, shingle_words))
        n_shared = col("n_shingles") - col("n_unshared")
        candidate_ids = shingle_stats.filter(
            ratio.denominator * n_shared >= ratio.numerator * col("n_shingles")
        ).select("id")
        sets = stage(
            _build_shingle_sets(
                join_lookup(documents.texts, candidate_ids, ["id"], "left_semi"),
                shingle_words,
            )
        )

        digest_groups = sets.groupBy("digest").agg(
            F.min("id").alias("first"), count("*").alias("n_copies")
        )
        # Materialize the aggregate before joining it back, so Spark can split the skewed join for a very common digest.
        canonical_ids = stage(
            sets.select("id", "digest")
            .join(stage(digest_groups), "digest")
            .drop("digest")
        )
        distinct_sets = join_lookup(
            sets, canonical_ids.filter("id = first").drop("first"), ["id"]
        )
        n_shingles = (
            shingle_stats.join(candidate_ids, "id").agg(F.sum("n_shingles")).first()[0]
            or 0
        )
        keyed_sets = join_lookup(
            distinct_sets,
            compute_blocking_keys(distinct_sets, n_shingles, ratio, stage),
            ["id"],
        )
        links = stage(similarity_join(keyed_sets, ratio, stage))

        roots = find_connected_components(links.select("id", "root")).toDF(
            "first", "root"
        )
        degrees = links.groupBy(col("id").alias("first")).agg(
            F.sum("n_links").alias("n_others")
        )
        group_assignments = canonical_ids.join(
            stage(degrees.join(roots, "first", "left")), "first", "left"
        )
        return materialize_table(
            shingle_stats.join(group_assignments, "id", "left")
            .join(documents.texts.select("id"), "id", "right")
            .select(
                "id",
                coalesce("n_shingles", lit(0)).alias("n_shingles"),
                coalesce("root", "first", "id").alias("component_id"),
                (
                    coalesce("n_others", lit(0)) + coalesce(col("n_copies") - 1, lit(0))
                ).alias("n_links"),
            )
        )


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches):
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            sets = ShingleSets.of_texts(batch["text"], shingle_words)
            yield pa.record_batch({"id": batch["id"], "shingles": sets.to_column()})

    return texts.mapInArrow(shingle_batches, "id long, shingles binary").withColumn(
        "digest", unhex(sha2("shingles", 256))
    )
