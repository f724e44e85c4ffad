"""Shared input representation for operators that compare documents."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    max_by,
    octet_length,
    struct,
    to_json,
)

from lensgraft.operators.sizing import join_lookup, spread

# Text processing is expensive per byte, so even a partition this small justifies a task.
TEXT_BYTES_PER_TASK = 512 << 10


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


@dataclass(frozen=True)
class Documents:
    """Documents keyed by a unique integer id. Create instances with :meth:`of`."""

    rows: DataFrame
    id_col: str
    text_col: str
    given: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, id_col: str, text_col: str) -> Documents:
        """Drop rows with a null id and deduplicate by id, keeping the row with the lexicographically greatest text."""
        df = docs.filter(col(id_col).isNotNull())
        has_duplicate_ids = df.agg(count("*") > count_distinct(id_col)).first()[0]
        if has_duplicate_ids:
            row_struct = struct("*")
            candidates = df.select(
                col(id_col).alias("id"),
                row_struct.alias("row"),
                col(text_col).alias("text"),
            )
            max_row = max_by("row", struct("text", to_json("row")))
            df = candidates.groupBy("id").agg(max_row.alias("row")).select("row.*")
        return cls(df, id_col, text_col, docs)

    @cached_property
    def n_bytes(self) -> int:
        """Total text size of the original input in bytes. The first access triggers a full scan."""
        return self.given.agg(F.sum(octet_length(self.text_col))).first()[0] or 0

    @property
    def texts(self) -> DataFrame:
        """The documents projected to ``id`` and ``text`` columns."""
        texts_df = self.rows.select(
            col(self.id_col).cast("long").alias("id"), col(self.text_col).alias("text")
        )
        return spread(texts_df, TEXT_BYTES_PER_TASK, "id")

    def with_facts(
        self, facts: DataFrame, how: str = "inner"
    ) -> tuple[DataFrame, Column]:
        """Join ``facts`` (at most one row per ``id``) as a struct, returning the DataFrame and the struct column."""
        join_key = unique_column_name(self.rows, "_id")
        facts_col = unique_column_name(self.rows, "_facts")
        keyed_df = self.rows.withColumn(join_key, col(self.id_col).cast("long"))
        lookup_df = facts.select(
            col("id").alias(join_key), struct("*").alias(facts_col)
        )
        return join_lookup(keyed_df, lookup_df, [join_key], how).drop(join_key), col(
            facts_col
        )
