"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes only ``docs``. All but the last preserve the input columns.
The first stage drops null and empty texts; later stages also accept them, as documented by their operators. The two
deduplication stages and the mixing stage drop rows with a null id and deduplicate by id. Mixing duplicates upsampled
rows, and packing processes every row. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lensgraft.llm import language, mixing, near_duplicates, packing, repeats
from lensgraft.llm.queries import MIXTURE, SEPARATOR_ID, TOKENIZER_FILE
from lensgraft.llm.staging import workspace
from lensgraft.llm.tables import read_table
from lensgraft.llm.tokens import read_tokenizer


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the document labels and drop texts that clearly match no known language."""
    return language.drop_unidentified(docs, language.fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates (5-word shingles, similarity threshold 0.8) and keep the smallest id per cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 100-byte substrings, keeping the first occurrence, and drop documents that become empty."""
    return repeats.remove_repeats(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to its source weight."""
    return mixing.mix(docs, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into 4096-token sequences, returning one row per document segment with its token ids."""
    return packing.split_into_segments(
        docs, read_tokenizer(spark, TOKENIZER_FILE), SEPARATOR_ID
    )


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, staging intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, pack) = STAGES
    with workspace(spark, "pipeline") as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        # Packing materializes the tokens itself, so its result does not depend on the workspace.
        return pack(spark, docs, sf_dir)
