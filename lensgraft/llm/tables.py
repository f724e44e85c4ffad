"""The standard tables of a text corpus and their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lensgraft.sources import storage
from lensgraft.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return storage.read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])
