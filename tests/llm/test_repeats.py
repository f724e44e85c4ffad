"""Tests for exact substring deduplication against brute force. All texts except the sample data are synthetic."""

import hashlib
import random

import pytest

from lensgraft.llm import queries
from lensgraft.llm.repeats import find_repeats, remove_repeats
from lensgraft.llm.staging import workspace
from lensgraft.llm.suffix_array import find_duplicate_windows
from tests.llm.support import (
    create_documents_df,
    apply_random_edits,
    create_df,
    remaining_segments,
    random_text,
    find_duplicate_spans,
)
from tests.support.compare import assert_columns, assert_same_rows

PASSAGE = random_text(60, "passage", "abcdef")
TEXTS = {
    -(2**63): None,
    -3: "",
    7: PASSAGE,
    5: f"{random_text(9, 1)} {PASSAGE} {random_text(9, 2)}",
    8: PASSAGE,
    9: f"<{PASSAGE[:99]}>",
    10: f"<{PASSAGE[50:150]}>",
    11: PASSAGE[:100] + PASSAGE[200:300],
    12: random_text(12, "halves")[:60],
    13: random_text(12, "others")[:60],
    14: random_text(12, "halves")[:60] + random_text(12, "others")[:60],
    15: "a" * 40_000,
    16: "\0" * 101 + "ab\0" * 90,
    17: "é" + random_text(30, "split") + "é",
    18: "ĩ" + random_text(30, "split") + "è!",
    2**63 - 1: apply_random_edits(PASSAGE, 1, "last"),
    **{
        100 + n: f"{random_text(3, n)} {apply_random_edits(PASSAGE, n % 3, n)}"
        for n in range(30)
    },
}


def test_suffix_array_alone_finds_all_duplicate_windows(spark, in_small_parts):
    rng, window_size = random.Random(0), 13
    texts = {
        n: "".join(rng.choices("ab\0", [6, 3, 1], k=rng.randint(window_size, 150)))
        for n in range(30)
    }
    texts |= {30: "a" * 1500, 31: "abc" * 40}
    seen, expected = set(), []
    for doc_id, text in texts.items():
        for start in range(len(text) - window_size + 1):
            if text[start : start + window_size] in seen:
                expected.append((doc_id, start))
            seen.add(text[start : start + window_size])

    rows = [
        (doc_id, text, [(0, len(text) - window_size + 1)])
        for doc_id, text in texts.items()
    ]
    excerpts_df = create_df(
        spark, rows, "id long, text string, spans array<struct<start long, count long>>"
    )
    with workspace(spark, "suffixes") as stage:
        spans_df = find_duplicate_windows(excerpts_df, window_size, stage)
        assert_same_rows(
            spans_df.selectExpr("id", "explode(sequence(start, start + count - 1))"),
            expected,
        )


def test_remove_repeats_keeps_valid_utf8_and_drops_emptied_documents(spark):
    docs_df = create_documents_df(
        spark, [(*entry, "web", "own id") for entry in TEXTS.items()]
    )
    expected = []
    for doc_id, spans in find_duplicate_spans(TEXTS, 9).items():
        segments = remaining_segments(TEXTS[doc_id], spans)
        if any(segments) or not spans:
            text = (
                "".join(segment.decode(errors="ignore") for segment in segments)
                if spans
                else TEXTS[doc_id]
            )
            expected.append((doc_id, text, "own id"))
    deduplicated_df = remove_repeats(docs_df, min_bytes=9)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(deduplicated_df.select("doc_id", "text", "id"), expected)


def test_handles_empty_input_and_rejects_invalid_min_bytes(spark):
    assert find_repeats(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="min_bytes"):
        find_repeats(create_documents_df(spark, []), min_bytes=0)


def test_repeated_passages_match_reference_on_sample(spark, sample, sample_texts):
    result_df = queries.repeated_passages(spark, sample.folder)
    assert_columns(
        result_df,
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    )
    expected = []
    for doc_id, spans in find_duplicate_spans(sample_texts, 100).items():
        n_bytes = len((sample_texts[doc_id] or "").encode())
        retained = b"".join(remaining_segments(sample_texts[doc_id], spans))
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(retained),
                len(spans),
                hashlib.sha256(retained).hexdigest(),
            )
        )
    assert_same_rows(result_df, expected)
