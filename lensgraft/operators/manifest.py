"""Derive class files, classes and class labels from directory listings and file tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from lensgraft.functions import paths
from lensgraft.operators.ordering import OrderedGroups
from lensgraft.operators.sizing import join_lookup
from lensgraft.session import materialize


def label_by_name(files_df: DataFrame) -> DataFrame:
    """Keep rows whose ``path`` is directly inside a class folder, and add the folder name as ``class_name``."""
    path = col("path")
    return files_df.filter(paths.is_class_file(path)).withColumn(
        "class_name", paths.class_name(path)
    )


def get_class_files(listing_df: DataFrame) -> DataFrame:
    """Return the class files in a raw ``(path, is_dir, size_bytes)`` listing, deduplicated by path."""
    path = col("path")
    files_df = listing_df.filter(~col("is_dir") & paths.is_class_file(path))
    return (
        files_df.groupBy("path")
        .agg(F.max("size_bytes").alias("size_bytes"))
        .select(
            "path",
            paths.class_name(path).alias("class_name"),
            paths.file_name(path).alias("file_name"),
            "size_bytes",
        )
    )


def get_distinct_classes(listing_df: DataFrame) -> DataFrame:
    """Return the distinct ``class_name`` values of the class folders and class files in a raw listing."""
    return (
        _filter_class_entries(listing_df)
        .select(paths.class_name(col("path")).alias("class_name"))
        .distinct()
    )


def assign_class_labels(classes_df: DataFrame) -> DataFrame:
    """Add a zero-based ``label`` in code-point order of ``class_name``.

    Expects one row per class and scales to any number of classes.
    """
    single_group_df = materialize(classes_df.withColumn("_catalog", lit(0)))
    numbered_df = OrderedGroups.cut(
        single_group_df, ["_catalog"], "class_name"
    ).with_position("label")
    return numbered_df.withColumn("label", (col("label") - 1).cast("int")).drop(
        "_catalog"
    )


def class_catalog(listing_df: DataFrame) -> DataFrame:
    """Return the label, file count and total bytes per class in a raw listing. Empty folders still get a label."""
    is_file = col("path").contains("/")
    classes_df = (
        _filter_class_entries(listing_df)
        .groupBy("path")
        .agg(F.max("size_bytes").alias("size_bytes"))
        .groupBy(paths.class_name(col("path")).alias("class_name"))
        .agg(
            count_if(is_file).alias("n_files"),
            F.sum(when(is_file, col("size_bytes"))).alias("total_bytes"),
        )
    )
    return (
        assign_class_labels(classes_df)
        .select("class_name", "label", "n_files", "total_bytes")
        .fillna(0, "total_bytes")
    )


def label_by_index(
    files_df: DataFrame, catalog_df: DataFrame, key: str = "path"
) -> DataFrame:
    """Look up each row's class ``label`` in the catalog. ``key`` identifies a row and is used to salt the join."""
    labels_df = catalog_df.select("class_name", "label")
    return join_lookup(files_df, labels_df, ["class_name"], salt_by=key).select(
        *files_df.columns, "label"
    )


def union_classes(dfs_by_class: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-class DataFrames, keeping duplicates, and add ``class_name`` and a ``label`` in name order."""
    labelled_dfs = (
        dfs_by_class[name].withColumns({"class_name": lit(name), "label": lit(label)})
        for label, name in enumerate(sorted(dfs_by_class))
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def _filter_class_entries(listing_df: DataFrame) -> DataFrame:
    path = col("path")
    return listing_df.filter(
        when(col("is_dir"), paths.is_class_folder(path)).otherwise(
            paths.is_class_file(path)
        )
    )
