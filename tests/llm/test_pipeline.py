"""End-to-end tests for the corpus pipeline, on sample data with synthetic test cases added."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from lensgraft.llm.staging import materialize_table
from lensgraft.llm.tables import SCHEMAS, read_table
from tests.llm.support import (
    apply_random_edits,
    create_df,
    jaccard_groups,
    remaining_segments,
    find_duplicate_spans,
)


@pytest.fixture(scope="module")
def folder(spark, sample, tmp_path_factory):
    rows = [tuple(row.values()) for row in sample.rows("documents")[:150]]
    base, other = sorted(
        (row[1] or "" for row in rows), key=lambda text: len(set(text.split()))
    )[-2:]
    synthetic_texts = [
        base,
        apply_random_edits(base, 5, 0),
        f"{other.upper()[:900]} {base[:600]}",
        None,
        "",
        "1234 5678",
    ]
    rows += [
        (10_000 + i, text, None, None, None) for i, text in enumerate(synthetic_texts)
    ]
    path = tmp_path_factory.mktemp("corpus")
    create_df(
        spark, [*rows, rows[0], (None, base)], SCHEMAS["documents"]
    ).write.parquet(str(path / "documents.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def outputs(spark, folder):
    """Run the pipeline stages in sequence and return their output rows keyed by stage name."""
    docs_df = read_table(spark, folder, "documents").withColumn("id", lit("clashing"))
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize_table(stage(spark, docs_df, folder))
        assert name == "packing" or result_df.dtypes == docs_df.dtypes
        docs_df, rows_by_stage[name] = result_df, result_df.collect()
    return rows_by_stage


def texts_by_id(rows):
    return {row.doc_id: row.text for row in rows if row.doc_id is not None}


def test_drops_only_texts_without_identifiable_language(outputs):
    retained_ids = set(texts_by_id(outputs["language_id"]))
    assert {doc_id for doc_id in retained_ids if doc_id >= 10_000} == {
        10_000,
        10_001,
        10_002,
    } and len(retained_ids) >= 145


def test_keeps_one_document_per_near_duplicate_group(outputs):
    groups = jaccard_groups(texts_by_id(outputs["language_id"]), 5, 0.8)
    canonical_ids = [
        doc_id for doc_id, _, component_id, _ in groups if doc_id == component_id
    ]
    assert sorted(row.doc_id for row in outputs["near_duplicates"]) == sorted(
        canonical_ids
    )
    assert [doc_id for doc_id in canonical_ids if doc_id >= 10_000] == [10_002]


def test_removes_repeated_passages(outputs):
    input_texts = texts_by_id(outputs["near_duplicates"])
    output_texts = texts_by_id(outputs["repeated_passages"])
    segments = {
        doc_id: remaining_segments(input_texts[doc_id], spans)
        for doc_id, spans in find_duplicate_spans(input_texts, 100).items()
    }
    assert output_texts == {
        doc_id: "".join(segment.decode(errors="ignore") for segment in segments[doc_id])
        for doc_id in segments
        if any(segments[doc_id])
    }
    assert len(output_texts[10_002]) <= 901 and all(
        row.n_chars == len(row.text) for row in outputs["repeated_passages"]
    )


def test_packs_every_copy_sampled_by_mixing(spark, folder, outputs):
    copy_counts = Counter(row.doc_id for row in outputs["mixing"])
    assert set(outputs["mixing"]) <= set(outputs["repeated_passages"]) and set(
        copy_counts.values()
    ) == {1, 2}
    for segments in (outputs["packing"], corpus_pipeline.run(spark, folder).collect()):
        assert (
            Counter(segment.doc_id for segment in segments if segment.start == 0)
            == copy_counts
        )
        n_tokens = sum(segment.doc_tokens for segment in segments if segment.start == 0)
        assert sum(len(segment.ids) for segment in segments) == 4 * n_tokens


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    create_df(spark, [], SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
