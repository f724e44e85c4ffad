"""Trained models and inference on images and feature vectors."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import ClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, coalesce, col, get, lit, when

from lensgraft.functions.matrices import to_lists
from lensgraft.functions.numeric import constant_array, array_index_of
from lensgraft.operators import classifiers
from lensgraft.operators.featurize import Featurizer, featurize_images, map_features
from lensgraft.operators.weights import (
    Weights,
    decision_scores,
    decision_to_prediction,
    decision_to_probability,
)
from lensgraft.session import share


@dataclass(frozen=True)
class Model:
    """A binary classifier with its featurizer and class names.

    Without a ``featurizer`` it can classify precomputed feature vectors from its ``network``, but not images.
    """

    network: str
    family: str
    class_names: tuple[str, ...]
    classifier: ClassificationModel | Weights
    featurizer: Featurizer | None = None

    @property
    def name(self) -> str:
        """The name that the model is saved under."""
        return f"{self.network}_{self.family}"

    @property
    def fingerprint(self) -> str:
        """A hash that distinguishes models with the same name, e.g. after retraining. Unchanged by saving."""
        description = repr((self.name, self.class_names, self.featurizer))
        parts = [description.encode(), getattr(self.featurizer, "model_file", b"")]
        if isinstance(self.classifier, Weights):
            parts += [
                np.asarray(values).tobytes()
                for values in vars(self.classifier).values()
            ]
        else:
            parts.append(self.classifier.uid.encode())
        return hashlib.sha256(b"".join(parts)).hexdigest()[:32]

    def label_of(self, class_name: Column) -> Column:
        """Return the label index for a class name, or null if the class is unknown to the model."""
        return array_index_of(constant_array(self.class_names, "string"), class_name)

    def classify(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``probability1``, ``prediction`` and ``predicted_class``, propagating nulls."""
        features = col("features")
        if isinstance(self.classifier, Weights):
            scores = decision_scores(
                df.sparkSession,
                lit(self.network),
                features,
                [(self.network, self.classifier)],
            )
            return self._from_decisions(
                df.withColumn("decisions", scores).drop("features")
            )

        # MLlib rejects null vectors, so substitute zero vectors and discard their predictions.
        zero_vector = array_repeat(lit(0).cast("float"), self.classifier.numFeatures)
        filled_df = df.withColumns(
            {
                "_given": features.isNotNull(),
                "features": coalesce(features, zero_vector),
            }
        )
        scored_df = classifiers.classify(self.classifier, filled_df)
        output_cols = (
            when(col("_given"), value)
            for value in (col("probability")[1], col("prediction"))
        )
        return self._with_outcome(scored_df, *output_cols).drop(
            "features", "_given", "raw_prediction", "probability"
        )

    def predict(self, pictures: DataFrame, keep_invalid: bool = False) -> DataFrame:
        """Featurize and classify a batch or streaming DataFrame.

        Rows without a valid image are dropped, or kept with null predictions if ``keep_invalid`` is set.
        """
        if self.featurizer is None:
            raise ValueError(
                f"Model {self.name} came without its network, so it cannot read pictures"
            )
        if not isinstance(self.classifier, Weights):
            return self.classify(
                featurize_images(pictures, self.featurizer, keep_invalid)
            )

        scores_df = decide_pictures(pictures, [self])
        return self._from_decisions(
            scores_df
            if keep_invalid
            else scores_df.filter(col("decisions").isNotNull())
        )

    def _from_decisions(self, df: DataFrame) -> DataFrame:
        family = lit(self.family)
        score = col("decisions")[0]
        scored_df = self._with_outcome(
            df,
            decision_to_probability(family, score),
            decision_to_prediction(family, score),
        )
        return scored_df.drop("decisions")

    def _with_outcome(
        self, df: DataFrame, probability: Column, prediction: Column
    ) -> DataFrame:
        return df.select(
            *(name for name in df.columns if name != "prediction"),
            probability.alias("probability1"),
            prediction.alias("prediction"),
            get(
                constant_array(self.class_names, "string"), prediction.cast("int")
            ).alias("predicted_class"),
        )


def decide_pictures(pictures: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Replace the image column with ``decisions``, one score per :class:`Weights` model.

    Featurization and scoring run in a single pass.
    """
    shared = share(
        pictures.sparkSession, [(model.network, model.classifier) for model in models]
    )

    def compute_scores(features: Mapping[str, np.ndarray]) -> pa.Array:
        return to_lists(
            np.column_stack([clf.decide(features[name]) for name, clf in shared.value]),
            pa.float64(),
        )

    featurizers = {model.network: model.featurizer for model in models}
    return map_features(
        pictures,
        list(featurizers.values()),
        compute_scores,
        pa.field("decisions", pa.list_(pa.float64())),
    )
