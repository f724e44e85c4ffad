"""Import standalone MLlib classifiers saved by legacy training runs and score a corpus with each of them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lensgraft.operators.classifiers import FAMILIES
from lensgraft.operators.featurize import Featurizer, featurize_images
from lensgraft.session import materialize, run_concurrently, create_small_df
from lensgraft.sources import storage
from lensgraft.sources.corpus import read_corpus
from lensgraft.sources.model_store import (
    import_classifier,
    is_complete_classifier,
    save_model,
)
from lensgraft.sources.predictions import write_predictions

_SCHEMA = (
    "label string, prediction double, path string, probability1 double,"
    " model_name string, network string, family string"
)


class AdoptionOutputs(NamedTuple):
    """Output paths for the imported models, the per-model CSV predictions and the table of rejected folders."""

    models: str
    predictions: str
    unusable: str

    @classmethod
    def under(cls, root: str) -> AdoptionOutputs:
        """Return the default output paths under ``root``."""
        return cls(f"{root}/models", f"{root}/predictions", f"{root}/unusable")


def import_classifiers(
    spark: SparkSession,
    source_dir: str,
    networks: Mapping[str, Featurizer],
    corpus: str | DataFrame,
    outputs: AdoptionOutputs,
    class_names: Sequence[str] = ("0", "1"),
) -> DataFrame:
    """Save each ``<source_dir>/<network>_<family>`` classifier with its network and export its corpus predictions.

    Returns the exports read back from storage, with ``model_name``, ``network`` and ``family``. Folders that are
    misnamed, incomplete or need an unknown network are recorded with a reason and skipped. No model is refitted,
    the source folders are not modified, and images are featurized once per network.
    """
    storage.require_disjoint_paths(spark, source_dir, *outputs)
    files = read_corpus(spark, corpus)
    families_by_network = defaultdict(list)
    rejected = []
    for name in sorted(storage.list_subfolders(spark, source_dir)):
        network, _, family = name.rpartition("_")
        if family not in FAMILIES:
            rejected.append({"folder": name, "reason": "unknown family"})
        elif not is_complete_classifier(spark, f"{source_dir}/{name}", family):
            rejected.append({"folder": name, "reason": "incomplete"})
        elif network not in networks:
            rejected.append({"folder": name, "reason": "unknown network"})
        else:
            families_by_network[network].append(family)
    storage.overwrite_table(
        create_small_df(spark, rejected, "folder string, reason string"),
        outputs.unusable,
    )

    def import_and_score(
        featurizer: Featurizer, vectors: DataFrame, family: str
    ) -> DataFrame:
        name = f"{featurizer.name}_{family}"
        model = import_classifier(
            spark, f"{source_dir}/{name}", featurizer, class_names
        )
        save_model(spark, model, outputs.models)
        scored = model.classify(vectors).selectExpr(
            "class_name as label", "prediction", "path", "probability1"
        )
        exported = write_predictions(
            scored, f"{outputs.predictions}/{storage.escape_segment(name)}"
        )
        metadata = {
            "model_name": name,
            "network": model.network,
            "family": model.family,
        }
        return exported.withColumns(
            {column: lit(value) for column, value in metadata.items()}
        )

    exports = [create_small_df(spark, [], _SCHEMA)]
    for network, families in families_by_network.items():
        featurizer = networks[network]
        vectors = materialize(
            featurize_images(files, featurizer).select("path", "class_name", "features")
        )
        exports += run_concurrently(
            spark,
            partial(import_and_score, featurizer, vectors),
            families,
            len(families),
        )
    return reduce(DataFrame.union, exports)
