"""Exact substring deduplication (Lee et al., 2022) using a distributed suffix array.

Texts are treated as UTF-8 bytes. A byte is removed if it belongs to a substring of ``min_bytes`` bytes that also occurs
earlier, either in a document with a smaller id or at a smaller offset in the same document. Substrings are matched
against the original input and never cross document boundaries.

Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Among identical texts, the one with
the smallest id is kept. Rows with a null id are dropped, and rows with the same id count once (see :class:`Documents`).
Empty input produces empty output.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    lag,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from lensgraft.llm.documents import Documents
from lensgraft.llm.screening import MAX_WINDOW_BYTES, prefilter_windows
from lensgraft.llm.staging import materialize_table, workspace
from lensgraft.llm.suffix_array import find_duplicate_windows
from lensgraft.operators.sizing import join_lookup

MIN_BYTES = 100


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_bytes``, maximal ``removed`` byte ranges (start, end) and ``kept`` bytes."""
    documents = Documents.of(docs, id_col, text_col)
    joined_df, duplicates = documents.with_facts(
        _find_duplicate_ranges(documents, min_bytes), "left"
    )
    content = coalesce(col(text_col).cast("binary"), lit(b""))
    return joined_df.select(
        id_col,
        octet_length(content).cast("long").alias("n_bytes"),
        coalesce(duplicates["removed"], array()).alias("removed"),
        _remove_byte_ranges(content, duplicates["removed"], as_text=False).alias(
            "kept"
        ),
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate substrings from ``docs`` and drop documents that are entirely duplicate content.

    A partially removed multi-byte character is dropped entirely. Null texts and all other columns are unchanged.
    """
    documents = Documents.of(docs, id_col, text_col)
    joined_df, duplicates = documents.with_facts(
        _find_duplicate_ranges(documents, min_bytes), "left"
    )
    first_range = get(duplicates["removed"], 0)
    is_fully_removed = first_range["end"] - first_range["start"] == octet_length(
        text_col
    )
    filtered_df = joined_df.filter(duplicates.isNull() | ~is_fully_removed)
    return filtered_df.withColumn(
        text_col,
        _remove_byte_ranges(col(text_col), duplicates["removed"], as_text=True),
    ).drop(duplicates)


def _find_duplicate_ranges(documents: Documents, min_bytes: int) -> DataFrame:
    """Return ``id`` and the sorted ``removed`` byte ranges for each document that has duplicate content."""
    if not 3 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must lie between 3 and {MAX_WINDOW_BYTES}")
    with workspace(documents.rows.sparkSession, "repeats") as stage:
        prefiltered_df = stage(prefilter_windows(documents, min_bytes))
        candidate_spans = prefiltered_df.filter("not is_copy").groupBy("id")
        candidate_spans = candidate_spans.agg(
            sort_array(collect_list(struct("start", "count"))).alias("spans")
        )
        duplicates_df = find_duplicate_windows(
            join_lookup(documents.texts, candidate_spans, ["id"]), min_bytes, stage
        )
        return materialize_table(
            _spans_to_byte_ranges(
                duplicates_df.union(prefiltered_df.filter("is_copy").drop("is_copy")),
                min_bytes,
            )
        )


def _spans_to_byte_ranges(spans_df: DataFrame, window_bytes: int) -> DataFrame:
    """Convert disjoint spans of window start offsets into the maximal byte ranges covered by those windows."""
    window_spec = Window.partitionBy("id").orderBy("start")
    ranges_df = spans_df.withColumn(
        "end", col("start") + col("count") + (window_bytes - 1)
    )
    flagged_df = ranges_df.withColumn(
        "after_gap", col("start") > lag("end").over(window_spec)
    )
    numbered_df = flagged_df.withColumn("run", count_if("after_gap").over(window_spec))
    merged_df = numbered_df.groupBy("id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged_df.groupBy("id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed")
    )


def _remove_byte_ranges(
    content: Column, removed_ranges: Column, as_text: bool
) -> Column:
    """Remove the given byte ranges from ``content``. Only values with ranges to remove are sent to the Python UDF."""

    def remove_ranges(data, ranges):
        if ranges is None:
            return None
        starts = [0, *(r["end"] for r in ranges)]
        ends = [*(r["start"] for r in ranges), len(data)]
        parts = [data[start:end] for start, end in zip(starts, ends)]
        return (
            "".join(part.decode(errors="ignore") for part in parts)
            if as_text
            else b"".join(parts)
        )

    @arrow_udf("string" if as_text else "binary")
    def remove_ranges_udf(contents: pa.Array, ranges: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_ranges, contents.to_pylist(), ranges.to_pylist()),
            pa.string() if as_text else pa.binary(),
        )

    return coalesce(
        remove_ranges_udf(
            when(removed_ranges.isNotNull(), content.cast("binary")), removed_ranges
        ),
        content,
    )
