"""Tokenize texts inside Spark tasks, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lensgraft.llm.arrays import lengths_to_offsets, concat_ranges
from lensgraft.sources import storage

# A worker clears its word cache once the cached words and their token ids exceed this size.
MAX_CACHE_BYTES = 96 << 20

_TEXTS_PER_CALL = 4096
# Each ASCII whitespace character also appears alone between two words, as some tokenizers delete certain ones instead
# of splitting on them.
_PROBE_TEXT = " It's 12,5  naïve\twords.\n\n(And)\r\nso\x0bon\x0cand\rso\nforth \x0c"


def read_tokenizer(
    spark: SparkSession, file_name: str, folder: str | None = None
) -> str:
    """Read a tokenizer file as a string. ``folder`` defaults to the local directory set in ``TOKENIZER_DIR``."""
    folder = folder or "file://" + os.path.abspath(os.environ["TOKENIZER_DIR"])
    return storage.read_bytes(spark, f"{folder}/{file_name}").decode()


class Encoder:
    """Encodes texts without adding special tokens. Share one instance so that each worker loads the tokenizer once.

    If the tokenizer discards whitespace, a text's token ids are the concatenation of its words' ids, so each distinct
    word is encoded once and cached. Otherwise, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._forget_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it. Nulls are treated as empty strings."""
        texts = pc.fill_null(texts, "")
        if not self._drops_white_space:
            return self._encode_each(texts)
        words = pc.ascii_split_whitespace(texts)
        vocabulary = words.flatten().dictionary_encode()
        cache_indices = self._remember(vocabulary.dictionary)
        word_indices = vocabulary.indices.to_numpy()
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - self._offsets[cache_indices])[
            word_indices
        ]
        return (
            self._ids[concat_ranges(starts[word_indices], lengths)],
            lengths_to_offsets(lengths)[words.offsets.to_numpy()],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        return np.array_equal(
            *(
                self._encode_each(pa.array(texts))[0]
                for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
            )
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, np.uint32)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts[start : start + _TEXTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
            lengths += map(len, encodings)
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return each word's cache index. ``words`` must be distinct."""
        if (
            self._words.nbytes + self._ids.nbytes + self._offsets.nbytes
            > MAX_CACHE_BYTES
        ):
            self._forget_words()
        cache_indices = np.full(len(words), -1)
        input_indices = pc.index_in(self._words, words)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()

        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        ids, offsets = self._encode_each(words.take(cache_misses))
        self._words = pa.concat_arrays(
            [self._words, words.take(cache_misses).cast(pa.string())]
        )
        self._ids, self._offsets = np.append(self._ids, ids), np.append(
            self._offsets, len(self._ids) + offsets[1:]
        )
        # Arrow's memory pool would otherwise retain the buffers of all previous word arrays.
        pa.default_memory_pool().release_unused()
        return cache_indices

    def _forget_words(self) -> None:
        self._words, self._ids, self._offsets = (
            pa.array([], pa.string()),
            np.zeros(0, np.uint32),
            np.zeros(1, np.int64),
        )
