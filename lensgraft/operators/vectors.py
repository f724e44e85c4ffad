"""Clean and profile tables of precomputed feature vectors: ``(image_id, network, label, features)``."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    first,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
    struct,
    when,
)

from lensgraft.functions.numeric import constant_array, is_valid_vector
from lensgraft.operators.sizing import join_lookup
from lensgraft.session import materialize, overridden

# Above this many keys per task (default 128), Spark falls back from hash-based to sort-based aggregation.
_SORT_FALLBACK_THRESHOLD_KEY = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)


def filter_valid_vectors(vectors: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Keep the rows of the given networks whose vector has the expected width and only finite values."""
    network = col("network")
    width = coalesce(
        *(when(network == name, size) for name, size in widths.items()), lit(0)
    )
    return vectors.filter(
        network.isin(list(widths)) & is_valid_vector(col("features"), width)
    )


def filter_valid_for_networks(vectors: DataFrame, networks: DataFrame) -> DataFrame:
    """Like :func:`filter_valid_vectors`, but look up the expected widths in the ``networks`` table."""
    widths = networks.select("network", F.size("biases").alias("_width"))
    joined = join_lookup(vectors, widths, ["network"])
    return joined.filter(is_valid_vector(col("features"), col("_width"))).drop("_width")


def deduplicate_vectors(vectors: DataFrame, networks: DataFrame) -> DataFrame:
    """Return the valid vectors, deduplicated by image and network."""
    return filter_valid_for_networks(vectors, networks).dropDuplicates(
        ["image_id", "network"]
    )


def build_binary_examples(vectors: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Return one row per image that has a valid vector and the same label (0 or 1) for every given network.

    The vectors are stored as fields of the ``feature_sets`` struct.
    """
    label = col("label")
    consistent_label = when(F.min(label) == F.max(label), F.min(label)).alias("label")
    valid_df = filter_valid_vectors(vectors.filter(label.isin(0, 1)), widths)
    return aggregate_feature_sets(
        valid_df, "image_id", list(widths), consistent_label
    ).filter(label.isNotNull())


def aggregate_feature_sets(
    vectors: DataFrame, key: str, networks: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return ``extra_aggs`` and a ``feature_sets`` struct for each key that has a vector for every network.

    A single aggregation both deduplicates the vectors and pivots them by network.
    """
    network = col("network")
    features = col("features")
    fields = (
        first(when(network == name, features), ignorenulls=True).alias(name)
        for name in networks
    )
    pivoted = vectors.groupBy(key).agg(
        *extra_aggs, struct(*fields).alias("feature_sets")
    )
    return pivoted.filter(
        reduce(
            operator.and_, (col("feature_sets")[name].isNotNull() for name in networks)
        )
    )


def scaling_stats(vectors: DataFrame) -> DataFrame:
    """Compute the count, non-zero count, mean, sample standard deviation and range per network and feature."""
    value = col("value")
    # Rounding error can give a constant feature a tiny standard deviation, which would inflate its standardized values.
    stddev = when(F.min(value) < F.max(value), stddev_samp(value)).otherwise(0.0)
    return (
        _explode_features(vectors)
        .groupBy("network", "feature")
        .agg(
            count("*").alias("n_images"),
            count_if(value != 0).alias("n_nonzero"),
            avg(value).alias("mean"),
            stddev.alias("std"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def compute_bin_boundaries(
    vectors: DataFrame, n_features: int, bins: int = 32, rank_error: float = 0.001
) -> DataFrame:
    """Compute ``bins - 1`` equal-frequency bin boundaries per feature using mergeable quantile sketches.

    ``n_features`` is the total across all networks. Each task keeps one sketch per feature to avoid sorting values.
    """
    probabilities = constant_array([index / bins for index in range(1, bins)], "double")
    quantiles = (
        _explode_features(vectors)
        .groupBy("network", "feature")
        .agg(
            count("*").alias("n_images"),
            percentile_approx("value", probabilities, round(1 / rank_error)).alias(
                "values"
            ),
        )
    )
    with overridden(vectors.sparkSession, _SORT_FALLBACK_THRESHOLD_KEY, n_features + 1):
        quantiles = materialize(quantiles)
    boundaries = quantiles.select(
        "network", "feature", "n_images", posexplode("values").alias("index", "value")
    )
    return boundaries.select(
        "network", "feature", (col("index") + 1).alias("cut"), "n_images", "value"
    )


def _explode_features(vectors: DataFrame) -> DataFrame:
    exploded = vectors.select(
        "network", posexplode("features").alias("feature", "value")
    )
    return exploded.withColumn("value", col("value").cast("double"))
