"""Compression-based language identification (after Benedetto et al., 2002).

Each language gets a zstandard raw-content dictionary built from excerpts of its labelled documents. The full text is
compressed with every dictionary and assigned the language with the smallest compressed size. The *margin* is the
relative size reduction over the second-best language, and a text is rejected if its margin is too low.

Null texts and texts without letters are labelled ``und`` with a margin of 0 and rejected, as is every text if the model
has no languages. Ties are broken by labelled document count (descending), then by language name. With a single language
every margin is 1. Rows are classified independently, so duplicates are preserved. Empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    count,
    greatest,
    length,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from lensgraft.llm.documents import TEXT_BYTES_PER_TASK
from lensgraft.operators.sizing import spread
from lensgraft.session import share

UNDETERMINED = "und"

# Maximum number of excerpts per dictionary, and of characters per excerpt.
N_EXCERPTS = 1024
EXCERPT_CHARS = 512
# Dictionaries are sent to every executor. With many languages, each gets fewer excerpts to stay within this limit.
MAX_MODEL_CHARS = 32 << 20
MIN_MARGIN = 0.01

# Every text is compressed at the first level, falling back to the second if the margin is below CLEAR_MARGIN.
# Each level has a minimum match length; the fast level does better without short matches common to all languages.
MIN_MATCH_BY_LEVEL = {6: 6, 19: 3}
CLEAR_MARGIN = 0.05

# A long text would mostly match itself rather than the dictionary, so compress it in chunks and sum their sizes.
_PART_BYTES = 4096
# Wrap each chunk in sentence delimiters. The zero padding stops zstandard from storing very short chunks uncompressed.
_TEXT_TEMPLATE = bytes(64) + b". %b "
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Compression dictionaries by language, in descending order of language frequency."""

    dictionaries: dict[str, bytes]

    def identify(self, text: bytes) -> tuple[str, float]:
        """Return the predicted language of a text and its margin over the second-best language."""
        languages = list(self.dictionaries)
        if len(languages) < 2:
            return (languages[0], 1.0) if languages else (UNDETERMINED, 0.0)
        chunks = [
            _TEXT_TEMPLATE % text[start : start + _PART_BYTES]
            for start in range(0, max(len(text), 1), _PART_BYTES)
        ]
        for compressors in self._compressors:
            sizes = [
                sum(map(len, map(compressor.compress, chunks)))
                for compressor in compressors
            ]
            best_size, second_size = sorted(sizes)[:2]
            if 1 - best_size / second_size >= CLEAR_MARGIN:
                break
        return languages[sizes.index(best_size)], 1 - best_size / second_size

    @cached_property
    def _compressors(self) -> list[list[zstandard.ZstdCompressor]]:
        return [
            [
                _build_compressor(content, level)
                for content in self.dictionaries.values()
            ]
            for level in MIN_MATCH_BY_LEVEL
        ]


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        level, min_match=MIN_MATCH_BY_LEVEL[level]
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def fit_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    n_excerpts: int = N_EXCERPTS,
    excerpt_chars: int = EXCERPT_CHARS,
) -> LanguageModel:
    """Build dictionaries from a bounded sample: one excerpt from each of up to ``n_excerpts`` texts per language.

    Texts and excerpts are sampled by text hash, so duplicates count once and the model is independent of partitioning.
    Rows without a language or a text are ignored.
    """
    examples = (
        labelled.select(col(lang_col).cast("string"), text_col)
        .toDF("lang", "text")
        .filter("lang is not null")
    )
    n_languages = examples.select("lang").distinct().count()
    n_buckets = min(
        n_excerpts, MAX_MODEL_CHARS // (excerpt_chars * max(n_languages, 1))
    )
    if n_buckets < 1:
        raise ValueError(
            f"{n_languages} languages leave no room for an excerpt of each"
        )

    text_hash = xxhash64("text")
    start = (
        pmod(
            shiftright(text_hash, 32),
            greatest(length("text") - excerpt_chars + 1, lit(1)),
        )
        + 1
    )
    excerpt = struct(
        text_hash.alias("draw"),
        substring("text", start.cast("int"), excerpt_chars).alias("text"),
    )
    bucketed = examples.filter("text != ''").select(
        "lang", pmod(text_hash, lit(n_buckets)), excerpt
    )
    by_bucket = bucketed.toDF("lang", "slot", "excerpt").groupBy("lang", "slot")
    sampled = by_bucket.agg(
        F.min("excerpt").alias("excerpt"), count("*").alias("n_texts")
    )
    content = array_join(sort_array(collect_list("excerpt"))["text"], "\n").cast(
        "binary"
    )
    languages = (
        sampled.groupBy("lang")
        .agg(F.sum("n_texts").alias("n_texts"), content.alias("content"))
        .collect()
    )
    sorted_languages = sorted(languages, key=lambda row: (-row.n_texts, row.lang))
    return LanguageModel({row.lang: bytes(row.content) for row in sorted_languages})


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_margin: float = MIN_MARGIN,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the columns ``lang_pred``, ``score`` (the margin, from 0 to 1) and ``rejected``."""
    prediction = _predict_language(docs, model, min_margin, text_col)
    output_cols = ("lang_pred", "score", "rejected")
    return spread(docs, TEXT_BYTES_PER_TASK).withColumns(
        {name: prediction[name] for name in output_cols}
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_margin: float = MIN_MARGIN,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows of ``docs`` whose language prediction is rejected."""
    return spread(docs, TEXT_BYTES_PER_TASK).filter(
        ~_predict_language(docs, model, min_margin, text_col)["rejected"]
    )


def _predict_language(
    docs: DataFrame, model: LanguageModel, min_margin: float, text_col: str
) -> Column:
    # Share the model so each worker precomputes the dictionaries once and reuses them across tasks.
    shared_model = share(docs.sparkSession, LanguageModel(model.dictionaries))

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
            predictions = [
                (
                    shared_model.value.identify(text.as_buffer())
                    if has_letters
                    else (UNDETERMINED, 0.0)
                )
                for text, has_letters in zip(texts, letter_mask)
            ]
            margins = np.array([margin for _, margin in predictions], float)
            rejected = (margins == 0) | (margins < min_margin)
            fields = [
                pa.array([language for language, _ in predictions], pa.string()),
                margins,
                rejected,
            ]
            yield pa.StructArray.from_arrays(fields, ["lang_pred", "score", "rejected"])

    return predict_batches(text_col)
