"""Queries that extract, store and summarize feature vectors."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, posexplode, size

from lensgraft.functions.numeric import array_sum, position_weighted_sum
from lensgraft.operators import featurize, vectors
from lensgraft.operators.manifest import label_by_name
from lensgraft.plans import features
from lensgraft.session import new_scratch_dir
from lensgraft.sources.networks import NetworkTable, read_backbones, read_networks
from lensgraft.sources.tables import read_table

VALID_VECTORS_SQL = """
sound AS (
    SELECT DISTINCT image_id, network, label, features
    FROM feature_vectors JOIN networks USING (network)
    WHERE len(features) = len(biases) AND len(list_filter(features, lambda x: isfinite(x))) = len(biases)
)"""


def featurize_images(
    spark: SparkSession, data_dir: str, network_name: str = "ridgenet"
) -> DataFrame:
    """The features of every sound image under one network, a row per value. An unknown network is an error."""
    (network,) = read_networks(read_table(spark, data_dir, "networks"), [network_name])
    featurized = featurize.featurize_images(
        read_table(spark, data_dir, "decoded_images"), network
    )
    return featurized.select("image_id", "class_name", _posexplode_features())


def featurize_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool each image's brightness by row and by block, as a baseline that needs no network."""
    files = label_by_name(read_table(spark, data_dir, "image_files"))
    featurized = featurize.featurize_with_each(files, list(featurize.POOLINGS.values()))
    return featurized.select(
        "path", col("network").alias("featurizer"), _posexplode_features()
    )


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a feature vector for each image and network, and return a summary of each stored vector."""
    return _build_and_summarize_features(
        spark, data_dir, NetworkTable(read_table(spark, data_dir, "networks")).batches()
    )


def featurize_pretrained_backbones(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    inference: featurize.Inference = featurize.Inference(),
) -> DataFrame:
    """Build a feature table like :func:`build_feature_table`, using the five ONNX backbones in ``model_dir``."""
    return _build_and_summarize_features(
        spark, data_dir, [read_backbones(spark, model_dir, inference=inference)]
    )


def _build_and_summarize_features(
    spark: SparkSession,
    data_dir: str,
    network_batches: Iterable[Sequence[featurize.Network]],
) -> DataFrame:
    """Build a feature table with the given networks and return each vector's length, maximum and checksums."""
    files = read_table(spark, data_dir, "image_files")
    feature_table = features.build_feature_table(
        files, network_batches, new_scratch_dir(spark, "features")
    )
    features_col = col("features")
    return feature_table.select(
        "path",
        "network",
        "class_name",
        size(features_col).alias("n_features"),
        array_sum(features_col).alias("feature_sum"),
        array_max(features_col).cast("double").alias("feature_max"),
        position_weighted_sum(features_col).alias("weighted_sum"),
    )


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize an edgenet feature table from the corpus, merge in the uploads and return each vector's checksums.

    Only the latest change per path is applied, so superseded uploads are not featurized. A path has no vector if its
    latest change is a delete or fails to decode.
    """
    (network,) = read_networks(read_table(spark, data_dir, "networks"), ["edgenet"])
    table = features.open_live_feature_table(
        spark, new_scratch_dir(spark, "live-features")
    )
    features.initialize_live_features(
        table, read_table(spark, data_dir, "image_files"), network
    )
    features.refresh_live_features(
        table, read_table(spark, data_dir, "image_uploads"), network
    )
    features_col = col("features")
    return table.read().select(
        "path",
        "upload_id",
        array_sum(features_col).alias("feature_sum"),
        position_weighted_sum(features_col).alias("weighted_sum"),
    )


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean, standard deviation and range.

    These statistics standardize the inputs of linear classifiers and reveal dead features. Only finite vectors that
    match their network's output dimension are included, deduplicated per image.
    """
    return vectors.scaling_stats(_read_distinct_vectors(spark, data_dir))


FEATURE_SCALING_STATS_SQL = f"""
WITH {VALID_VECTORS_SQL}
SELECT network, feature, count(*) AS n_images, count(*) FILTER (value <> 0) AS n_nonzero, avg(value) AS mean,
    coalesce(stddev_samp(value), 0) AS std, min(value) AS min_value, max(value) AS max_value
FROM (SELECT network, unnest(range(len(features)))::INT AS feature, unnest(features)::DOUBLE AS value FROM sound)
GROUP BY ALL
"""


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate boundaries of 32 equal-frequency bins per feature, as used by tree models.

    Each boundary is an observed feature value, with a rank error of at most 0.1% of the image count.
    """
    n_features = (
        read_table(spark, data_dir, "networks").agg(F.sum(size("biases"))).first()[0]
    )
    return vectors.compute_bin_boundaries(
        _read_distinct_vectors(spark, data_dir), n_features or 0
    )


def _read_distinct_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.deduplicate_vectors(
        *(read_table(spark, data_dir, name) for name in ("feature_vectors", "networks"))
    )


def _posexplode_features() -> Column:
    return posexplode(col("features").cast("array<double>")).alias("feature", "value")
