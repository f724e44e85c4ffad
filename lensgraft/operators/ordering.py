"""Skew-tolerant row numbers, running sums and forward fills over ordered groups.

A standard window sorts each group in one task, which fails when one class, run or log holds a large share of all
rows. Here windows run over the slices from :mod:`lensgraft.operators.slices`, and each slice is then joined with a
one-row summary of the preceding slices. The results are identical to those of a standard window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    max_by,
    row_number,
    when,
)

from lensgraft.operators.sizing import is_tiny
from lensgraft.operators.slices import SLICE_COLUMN, with_slice_id

# Up to this many rows, sorting in a single task is faster than running a sampling job.
SMALL_ROW_COUNT = 100_000


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped on the ``by`` columns and ordered by a non-null ``key``. Create instances with :meth:`cut`.

    The rows are read more than once, so materialize them first if they are expensive to compute.
    """

    rows: DataFrame
    by: Sequence[str]
    key: str

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        sort_key: str,
        n_rows: int | None = None,
    ) -> OrderedGroups:
        """Split large groups into slices. Pass ``n_rows``, if known, to skip the sampling job for a small table."""
        if not group_cols:
            raise ValueError(
                "Name at least one group column; for a single group, add a constant one"
            )
        is_small = is_tiny(df) if n_rows is None else n_rows <= SMALL_ROW_COUNT
        return cls(
            df if is_small else with_slice_id(df, group_cols, sort_key),
            group_cols,
            sort_key,
        )

    @property
    def is_cut(self) -> bool:
        """Whether any group was large enough to be sliced."""
        return SLICE_COLUMN in self.rows.columns

    @property
    def parts(self) -> list[str]:
        """The window partition columns, which keep each partition small enough to sort in one task."""
        return [SLICE_COLUMN, *self.by] if self.is_cut else list(self.by)

    def within_part(self, descending: bool = False) -> WindowSpec:
        """Return a window from the start of the partition up to and including the current row."""
        order = desc(self.key) if descending else asc(self.key)
        return (
            Window.partitionBy(*self.parts)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    def earlier_slices(self, descending: bool = False) -> WindowSpec:
        """Return a window over the preceding slices of the same group. Expects one row per slice."""
        order = desc(SLICE_COLUMN) if descending else asc(SLICE_COLUMN)
        return (
            Window.partitionBy(*self.by)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def merge_ties(self, *aggregates: Column) -> OrderedGroups:
        """Aggregate to one row per group and key. Map-side aggregation keeps hot keys from causing skew."""
        return replace(
            self, rows=self.rows.groupBy(*self.parts, self.key).agg(*aggregates)
        )

    def with_position(self, name: str, limit: int | Column | None = None) -> DataFrame:
        """Add a 1-based row number per group. Keys must be unique within a group.

        If ``limit`` is set, only rows numbered up to it are kept, and later slices are never shuffled or sorted.
        """
        df = self.rows
        position = row_number().over(self.within_part()).cast("bigint")
        if self.is_cut:
            offsets = {"_before": F.sum("_size").over(self.earlier_slices())}
            df = df.join(
                broadcast(self._per_slice([count("*").alias("_size")], offsets)),
                SLICE_COLUMN,
                "left",
            )
            offset = coalesce("_before", lit(0))
            position += offset
            if limit is not None:
                df = df.filter(offset < limit)
        numbered_df = df.withColumn(name, position).drop(SLICE_COLUMN, "_before")
        return numbered_df if limit is None else numbered_df.filter(col(name) <= limit)

    def with_running_sums(
        self, columns: Sequence[str], descending: bool = False
    ) -> DataFrame:
        """Add the inclusive cumulative sum ``running_<column>`` and the group total ``total_<column>``."""
        sums_df = self.rows.withColumns(
            _window_sums(self.within_part(descending), columns)
        )
        if not self.is_cut:
            return sums_df

        slice_sums = _window_sums(self.earlier_slices(descending), columns, prefix="_")
        summary_df = self._per_slice(
            [F.sum(name).alias(name) for name in columns], slice_sums
        )
        group_sums = {}
        for name in columns:
            group_sums[f"running_{name}"] = col(f"running_{name}") + coalesce(
                f"_running_{name}", lit(0)
            )
            group_sums[f"total_{name}"] = coalesce(f"_total_{name}", f"total_{name}")
        return (
            sums_df.join(broadcast(summary_df), SLICE_COLUMN, "left")
            .withColumns(group_sums)
            .drop(SLICE_COLUMN, *slice_sums)
        )

    def fill_forward(self, name: str) -> DataFrame:
        """Forward-fill nulls in a column with the last non-null value in the same group."""
        last_non_null = last(name, ignorenulls=True)
        if not self.is_cut:
            return self.rows.withColumn(name, last_non_null.over(self.within_part()))

        last_in_slice = max_by(name, when(col(name).isNotNull(), col(self.key))).alias(
            name
        )
        summary_df = self._per_slice(
            [last_in_slice], {"_before": last_non_null.over(self.earlier_slices())}
        )
        # Values can be arbitrarily large, so join on the window's partitioning instead of broadcasting.
        filled_df = self.rows.repartition(SLICE_COLUMN).withColumn(
            name, last_non_null.over(self.within_part())
        )
        joined_df = filled_df.join(summary_df.hint("merge"), SLICE_COLUMN, "left")
        return joined_df.withColumn(name, coalesce(name, "_before")).drop(
            SLICE_COLUMN, "_before"
        )

    def _per_slice(
        self, aggregates: Sequence[Column], window_cols: Mapping[str, Column]
    ) -> DataFrame:
        """Compute ``aggregates`` per slice, then evaluate ``window_cols`` over them.

        Returns one row per slice, which is fewer than two rows per split point.
        """
        # Filtering on an aggregate leaves the upstream plan unchanged, so Spark can reuse its shuffles.
        agg_df = self.rows.groupBy(*self.parts).agg(
            bool_or(col(SLICE_COLUMN) >= 0).alias("_is_slice"), *aggregates
        )
        return (
            agg_df.filter("_is_slice")
            .withColumns(dict(window_cols))
            .select(SLICE_COLUMN, *window_cols)
        )


def _window_sums(
    window: WindowSpec, columns: Sequence[str], prefix: str = ""
) -> dict[str, Column]:
    """Return expressions for each column's sum over the window frame and over the whole partition."""
    frames = {
        "running": window,
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        f"{prefix}{kind}_{name}": F.sum(name).over(frame)
        for name in columns
        for kind, frame in frames.items()
    }
