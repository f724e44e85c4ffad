"""Prefix sums within arbitrarily large groups, ordered by multiple columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
)

from lensgraft.session import materialize


def with_prefix_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in ``values``, holding its sum over the preceding rows of the same group.

    Rows are range-partitioned by (group, order), so a large group spans many tasks. Each partition sums its own rows
    and adds the total of the preceding partitions. ``df`` is read twice, so materialize it if it is costly to compute.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding_rows = (
        Window.partitionBy("_range", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_partitions = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    keyed = partitioned.withColumn("_group", struct(lit(0), *group_by))
    totals = keyed.groupBy("_range", "_group").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    preceding_totals = struct(
        *(F.sum(name).over(preceding_partitions).alias(name) for name in values)
    )
    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    offsets = (
        totals.withColumns(
            {
                "_carried": preceding_totals,
                "_n_earlier": count("*").over(preceding_partitions),
            }
        )
        .filter("_n_earlier > 0")
        .select("_range", "_group", "_carried")
    )
    sums = {
        name: coalesce(F.sum(value).over(preceding_rows), lit(0))
        + coalesce(col("_carried")[name], lit(0))
        for name, value in values.items()
    }
    joined = keyed.join(broadcast(offsets), ["_range", "_group"], "left")
    return joined.withColumns(sums).select(*df.columns, *values)
