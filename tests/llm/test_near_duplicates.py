"""Tests for the Jaccard similarity join against brute force. All texts except the sample data are synthetic."""

from fractions import Fraction

import pyarrow as pa
import pytest

from lensgraft.llm import metric_join, queries
from lensgraft.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from lensgraft.llm.shingles import ShingleSets
from lensgraft.llm.staging import workspace
from tests.llm.support import (
    create_documents_df,
    apply_random_edits,
    create_df,
    jaccard_groups,
    random_text,
)
from tests.support.compare import assert_columns, assert_same_rows
from tests.support.corpora import fail_first_attempt

LONG_TEXT_WORDS = random_text(400, "long").split(" ")
# Overlapping sliding windows, so that texts with no shingles in common are connected transitively.
OVERLAPPING_TEXTS = {
    200 - n: " ".join(LONG_TEXT_WORDS[4 * n : 4 * n + 60]) for n in range(40)
}
NEAR_DUPLICATES = {
    300 + n: apply_random_edits(random_text(120, "base"), n % 4, n) for n in range(40)
}
TEXTS = {
    -(2**63): None,
    -2: "",
    -1: " \t\r\n",
    0: "Two Words",
    1: "two\x0bwords ",
    2: "two",
    3: "É a b",
    4: "é a b",
    5: " ".join(LONG_TEXT_WORDS[300:312]),
    6: " ".join(LONG_TEXT_WORDS[300:314]),
    7: " ".join(LONG_TEXT_WORDS[300:317]),
    8: random_text(30_000, "huge"),
    2**63 - 1: apply_random_edits(random_text(30_000, "huge"), 50, "huge"),
    9: "la " * 500,
    10: "la " * 7,
    **OVERLAPPING_TEXTS,
    **NEAR_DUPLICATES,
}


def test_groups_edge_case_texts_with_small_partitions_and_task_retries(
    spark, in_small_parts
):
    docs_df = fail_first_attempt(
        create_documents_df(
            spark, [*TEXTS.items(), (0, TEXTS[0]), (1, None), (None, "two words")]
        ),
        "doc_id",
    )
    expected = jaccard_groups(TEXTS, 5, 0.8)
    assert {(6, 10, 5, 1), (7, 13, 7, 0), (200, 56, 161, 1)} <= set(expected)
    assert_same_rows(group_near_duplicates(docs_df), expected)


@pytest.mark.parametrize("divided_by_jobs", [False, True])
def test_voronoi_partitioning_alone_counts_each_pair_once(
    spark, request, divided_by_jobs
):
    if divided_by_jobs:
        request.getfixturevalue("in_small_parts")
    texts = OVERLAPPING_TEXTS | {
        doc_id: text for doc_id, text in NEAR_DUPLICATES.items() if doc_id % 4
    }
    shingles = ShingleSets.of_texts(pa.array(texts.values()), 3).to_column().to_pylist()
    rows = [
        (doc_id, 1, shingle_set, [0]) for doc_id, shingle_set in zip(texts, shingles)
    ]
    shingles_df = create_df(
        spark, rows, "id long, n_copies long, shingles binary, leaders array<long>"
    )
    with workspace(spark, "regions") as stage:
        degrees_df = (
            metric_join.similarity_join(shingles_df, Fraction(17, 20), stage)
            .groupBy("id")
            .sum("n_links")
        )
        assert_same_rows(
            degrees_df,
            [(doc_id, n) for doc_id, _, _, n in jaccard_groups(texts, 3, 0.85) if n],
        )


@pytest.mark.parametrize("n_outside", [0, 15])
def test_links_core_of_large_cluster_without_pairwise_comparison(
    spark, in_small_parts, monkeypatch, n_outside
):
    texts = {
        n: apply_random_edits(
            random_text(300, "base"), 4 + n % 3 if n >= 150 else 1, n % 140
        )
        for n in range(150 + n_outside)
    }
    original_join = metric_join._join_in_tasks
    input_counts = []

    def spy_on_join(members_df, threshold):
        input_counts.append(members_df.count())
        return original_join(members_df, threshold)

    monkeypatch.setattr(metric_join, "_join_in_tasks", spy_on_join)
    assert_same_rows(
        group_near_duplicates(create_documents_df(spark, texts.items())),
        jaccard_groups(texts, 5, 0.8),
    )
    assert n_outside or input_counts[0] < len(texts)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        group_near_duplicates(create_documents_df(spark, []), threshold=0)


def test_near_duplicate_groups_match_sql_reference_on_sample(spark, sample):
    result_df = queries.near_duplicate_groups(spark, sample.folder)
    assert_columns(
        result_df,
        "doc_id bigint, n_shingles bigint, component_id bigint, n_links bigint",
    )
    assert_same_rows(
        result_df,
        (
            row.values()
            for row in sample.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).to_pylist()
        ),
    )
