"""Batch scoring and comparison of any number of models stored as weights.

Models are processed in batches of bounded size, with one scan per batch. Their names are joined from a catalog table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from lensgraft.functions.numeric import array_index_of
from lensgraft.operators import curves, metrics
from lensgraft.operators.models import Model, decide_pictures
from lensgraft.operators.sizing import join_lookup
from lensgraft.operators.weights import (
    decision_scores,
    decision_to_prediction,
    decision_to_probability,
)
from lensgraft.session import materialize, create_small_df, union_sequentially

ModelBatches = Iterable[Sequence[Model]]

_CATALOG_SCHEMA = (
    "model int, batch int, place int, network string, place_in_network int, model_name string, family string,"
    " class_names array<string>"
)


def classify_with_each(vectors: DataFrame, batches: ModelBatches) -> DataFrame:
    """Apply every model to the valid feature vectors from its network.

    The result has one row per ``model_name`` and ``image_id``. Rows are deduplicated after scoring, so the
    shuffle moves a few numbers per row instead of the full vectors.
    """
    family = col("family")
    decision = col("decision")
    return _predict_vectors(vectors, batches)[0].select(
        "model_name",
        "image_id",
        "label",
        "decision",
        decision_to_probability(family, decision).alias("probability1"),
        decision_to_prediction(family, decision).alias("prediction"),
    )


def evaluate_models(files: DataFrame, batches: ModelBatches) -> DataFrame:
    """Compute each model's confusion counts, ratios and AUROC on labelled image files, decoded once per batch.

    A model is evaluated only on images in its own classes. Its metrics are zero if there are none.
    """
    batch_scores, catalog = _predict_per_batch(
        files, ["class_name"], batches, decide_pictures
    )
    exploded = materialize(batch_scores).select(
        "batch", "class_name", posexplode("decisions").alias("place", "score")
    )
    label = array_index_of(col("class_names"), col("class_name"))
    prediction = decision_to_prediction(col("family"), col("score"))
    scored = join_lookup(exploded, catalog, ["batch", "place"])
    scored = scored.withColumns(
        {"label": label, "target": label, "prediction": prediction}
    )
    return (
        catalog.join(metrics.binary_metrics(scored, ["model"]), "model", "left")
        .join(curves.area_under_roc(scored, ["model"]), "model", "left")
        .select(
            "model_name",
            col("n_counted").alias("n_images"),
            *metrics.COUNTS,
            *metrics.RATIOS,
            "auroc",
        )
        .fillna(0)
    )


def count_disagreements(vectors: DataFrame, batches: ModelBatches) -> DataFrame:
    """For each pair of model names, count the images both score, their disagreements, and those each gets right.

    Each image is reduced to one outcome pattern and identical patterns are counted, so models are
    compared once per pattern without a self-join.
    """
    scored, catalog = _predict_vectors(vectors, batches)
    prediction = decision_to_prediction(col("family"), col("decision"))
    outcome = struct(
        "model",
        (prediction == 1).alias("predicted"),
        (prediction == col("label")).alias("correct"),
    )
    image_patterns = scored.groupBy("image_id").agg(
        sort_array(collect_list(outcome)).alias("pattern")
    )
    pair_counts = (
        image_patterns.groupBy("pattern")
        .count()
        .selectExpr("*", "posexplode(pattern) as (place, a)")
        .selectExpr(
            "count", "a", "explode(slice(pattern, place + 2, size(pattern))) as b"
        )
        .selectExpr("*", "if(a.predicted != b.predicted, count, 0) as differing")
        .groupBy(col("a.model").alias("first"), col("b.model").alias("second"))
        .agg(
            expr("sum(count) as n_both"),
            expr("sum(differing) as n_differ"),
            expr("sum(if(a.correct, differing, 0)) as a_right"),
            expr("sum(if(b.correct, differing, 0)) as b_right"),
        )
    )
    for id_col, name_col in (("first", "model_a"), ("second", "model_b")):
        pair_counts = join_lookup(
            pair_counts,
            catalog.select("model", "model_name").toDF(id_col, name_col),
            [id_col],
        )
    return pair_counts.select(
        "model_a", "model_b", "n_both", "n_differ", "a_right", "b_right"
    )


def _predict_vectors(
    vectors: DataFrame, batches: ModelBatches
) -> tuple[DataFrame, DataFrame]:
    """Return one ``decision`` score per image and model with a matching network, along with the model catalog."""

    def score_batch(df: DataFrame, models: Sequence[Model]) -> DataFrame:
        weights = [(model.network, model.classifier) for model in models]
        matching = df.filter(
            col("network").isin(sorted({model.network for model in models}))
        )
        return matching.withColumn(
            "decisions",
            decision_scores(df.sparkSession, col("network"), col("features"), weights),
        )

    batch_scores, catalog = _predict_per_batch(
        vectors, ["image_id", "network", "label"], batches, score_batch
    )
    deduplicated = batch_scores.distinct()
    exploded = deduplicated.select(
        "*", posexplode("decisions").alias("place_in_network", "decision")
    )
    return (
        join_lookup(exploded, catalog, ["batch", "network", "place_in_network"]),
        catalog,
    )


def _predict_per_batch(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    batches: ModelBatches,
    score_batch: Callable[[DataFrame, Sequence[Model]], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return ``passthrough_cols`` with the ``decisions`` of each ``batch``, and a catalog that maps them to models."""
    records = []

    def iter_scored_batches() -> Iterator[DataFrame]:
        for batch_idx, models in enumerate(batches):
            network_counts = Counter()
            for model_idx, model in enumerate(models):
                index_fields = {
                    "model": len(records),
                    "batch": batch_idx,
                    "place": model_idx,
                }
                model_fields = {
                    "model_name": model.name,
                    "family": model.family,
                    "class_names": model.class_names,
                }
                network_fields = {
                    "network": model.network,
                    "place_in_network": network_counts[model.network],
                }
                records.append(index_fields | model_fields | network_fields)
                network_counts[model.network] += 1
            yield score_batch(df, models).select(
                *passthrough_cols, lit(batch_idx).alias("batch"), "decisions"
            )
        if not records:
            yield df.limit(0).selectExpr(
                *passthrough_cols, "0 as batch", "array(0d) as decisions"
            )

    batch_scores = union_sequentially(iter_scored_batches())
    return batch_scores, create_small_df(df.sparkSession, records, _CATALOG_SCHEMA)
