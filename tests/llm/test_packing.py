"""Round-trip tests for sequence packing against the tokenizer's ids. All texts except the sample data are synthetic."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from lensgraft.llm import packing, queries
from lensgraft.llm.tokens import Encoder, read_tokenizer
from tests.llm.support import create_documents_df, random_text
from tests.support.compare import assert_columns
from tests.support.corpora import fail_first_attempt

EDGE_CASE_STRINGS = [
    "a",
    "B",
    "'s",
    "1",
    ".",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    "\u0301",
    "Σ",
    "İ",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def tokenizers(spark, request):
    tokenizer_json = read_tokenizer(spark, request.param)
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def definition(spark):
    return read_tokenizer(spark, queries.TOKENIZER_FILE)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_full_text_tokenization(tokenizers, texts):
    encoder, tokenizer = tokenizers
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_does_not_split_on_control_character_removed_by_normalizer():
    # Synthetic vocabulary.
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "some": 1, "thing": 2, "something": 3}, unk_token="?")
    )
    tokenizer.normalizer, tokenizer.pre_tokenizer = (
        normalizers.BertNormalizer(),
        pre_tokenizers.Whitespace(),
    )
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array(["some\x0cthing some thing"]))
    assert ids.tolist() == [3, 1, 2]


def test_packing_round_trips_all_rows_with_task_retries(spark, definition):
    rows = [
        (1, None),
        (2, ""),
        (3, random_text(900, 3)),
        (None, "no id"),
        *[(4, random_text(9, 4))] * 3,
        (5, "a " * 14),
    ]
    segments_df = packing.split_into_segments(
        fail_first_attempt(create_documents_df(spark, rows), "doc_id"),
        definition,
        2,
        sequence_length=15,
    )
    sequences = sorted(
        packing.assemble_sequences(segments_df, pad_id=7, sequence_length=15).collect()
    )
    assert [(row.sequence_id, row.n_tokens) for row in sequences[:-1]] == [
        (n, 15) for n in range(len(sequences) - 1)
    ]

    unpacked = []
    for sequence in sequences:
        for segment in sequence.boundaries:
            if segment.start == 0:
                unpacked.append([segment.doc_id])
            unpacked[-1] += np.frombuffer(sequence.ids, "<u4")[
                segment.offset : segment.offset + segment.length
            ].tolist()
    tokenizer = Tokenizer.from_str(definition)
    assert Counter(map(tuple, unpacked)) == Counter(
        (doc_id, *encode_text(tokenizer, text), 2) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "n_documents, ids", [(0, None), (3, [2, 2, 2, 7, 7, 7]), (4, [2, 2, 2, 2])]
)
def test_pads_short_sequence_unless_length_is_power_of_two(
    spark, definition, n_documents, ids
):
    segments_df = packing.split_into_segments(
        create_documents_df(spark, [(0, None)] * n_documents),
        definition,
        2,
        sequence_length=6,
    )
    sequences = packing.assemble_sequences(
        segments_df, pad_id=7, sequence_length=6
    ).collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == (
        [ids] if ids else []
    )


def test_packed_segments_cover_sample_documents_and_fill_sequences(
    spark, sample, sample_texts, definition
):
    result_df = queries.packed_pieces(spark, sample.folder)
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    assert_columns(result_df, ", ".join(f"{name} bigint" for name in columns))

    tokenizer = Tokenizer.from_str(definition)
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    ids = {
        doc_id: np.array([*encode_text(tokenizer, text), 2], "<u4")
        for doc_id, text in sample_texts.items()
    }
    for segment in result_df.collect():
        tokens = ids[segment.doc_id]
        assert segment.ids_crc32 == zlib.crc32(
            tokens[segment.start :][: segment.length]
        ) and segment.doc_tokens == len(tokens)
        by_document[segment.doc_id].append((segment.start, segment.length))
        by_sequence[segment.sequence_id].append((segment.offset, segment.length))

    def get_contiguous_length(spans):
        starts, lengths = zip(*sorted(spans))
        assert list(starts) == [0, *accumulate(lengths[:-1])]
        return sum(lengths)

    assert {
        doc_id: get_contiguous_length(spans) for doc_id, spans in by_document.items()
    } == {doc_id: len(ids[doc_id]) for doc_id in ids}
    assert {
        get_contiguous_length(by_sequence[sequence_id])
        for sequence_id in range(len(by_sequence) - 1)
    } == {4096}
