"""Binary classifiers stored as raw weights, from which MLlib cannot construct models.

Each returns one *decision score* per vector, higher for class 1: the margin of a linear model, or the class 1
probability of a tree or forest. Scoring uses NumPy on Arrow batches, because column expressions over wide vectors
either do not support code generation or exceed its size limits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, Row, SparkSession
from pyspark.sql.functions import arrow_udf, exp, when

from lensgraft.functions.matrices import to_lists, to_matrix
from lensgraft.session import share

LINEAR_FAMILIES = ("LogisticRegression", "LinearSVC")
TREE_FAMILIES = ("DecisionTree", "RandomForest")


class LinearWeights:
    """The coefficients and intercept of a linear classifier."""

    def __init__(self, coefficients: Sequence[float], intercept: float) -> None:
        self.coefficients = np.array(coefficients, np.float64)
        self.intercept = intercept

    def decide(self, vectors: np.ndarray) -> np.ndarray:
        """Return the margins. Each row is summed independently, so equal vectors get bitwise-identical margins."""
        return (vectors * self.coefficients).sum(axis=1) + self.intercept


class TreeWeights:
    """A decision tree or forest built from node rows. Each tree's root is node 0, and leaves have no feature."""

    def __init__(self, nodes: Sequence[Row]) -> None:
        node_index = {(node.tree, node.node): index for index, node in enumerate(nodes)}

        def get_child_indices(node: Row) -> list[int]:
            """Return the child indices. A leaf points to itself so that traversal can be vectorized over a batch."""
            child_ids = (
                (node.node, node.node)
                if node.feature is None
                else (node.left_child, node.right_child)
            )
            return [node_index[node.tree, child_id] for child_id in child_ids]

        self.roots = [
            node_index[tree, 0] for tree in sorted({node.tree for node in nodes})
        ]
        self.left, self.right = np.array([get_child_indices(node) for node in nodes]).T
        self.feature = np.array([node.feature or 0 for node in nodes])
        self.threshold = np.array([node.threshold or 0.0 for node in nodes])
        self.share = np.array(
            [
                node.count1 / (node.count0 + node.count1) if node.count1 else 0.0
                for node in nodes
            ]
        )

    def decide(self, vectors: np.ndarray) -> np.ndarray:
        """Return the class 1 probability at each vector's leaf, averaged over the trees."""
        return sum(
            self.share[self._leaves(vectors, root)] for root in self.roots
        ) / len(self.roots)

    def _leaves(self, vectors: np.ndarray, root: int) -> np.ndarray:
        rows = np.arange(len(vectors))
        idx = np.full(len(vectors), root)
        for _ in self.feature:
            next_idx = np.where(
                vectors[rows, self.feature[idx]] <= self.threshold[idx],
                self.left[idx],
                self.right[idx],
            )
            if np.array_equal(next_idx, idx):
                return idx
            idx = next_idx
        raise ValueError("The nodes form a cycle")


Weights = LinearWeights | TreeWeights


def decision_scores(
    spark: SparkSession,
    network: Column,
    features: Column,
    weights: Sequence[tuple[str, Weights]],
) -> Column:
    """Return an array of decision scores for a valid vector, one per ``(network, weights)`` matching its network."""
    models_by_network = defaultdict(list)
    for name, classifier in weights:
        models_by_network[name].append(classifier)
    models_bc = share(spark, models_by_network)

    @arrow_udf("array<double>")
    def score_batch(networks: pa.Array, vectors: pa.Array) -> pa.Array:
        chunks = [pa.nulls(1, pa.list_(pa.float64()))]
        take_indices = np.zeros(len(vectors), int)
        for name in (
            models_bc.value.keys()
            & pc.unique(networks.filter(vectors.is_valid())).to_pylist()
        ):
            rows = pc.indices_nonzero(
                pc.and_(pc.equal(networks, name), vectors.is_valid())
            ).to_numpy()
            matrix = to_matrix(vectors.take(rows))
            take_indices[rows] = sum(map(len, chunks)) + np.arange(len(rows))
            chunks.append(
                to_lists(
                    np.column_stack(
                        [model.decide(matrix) for model in models_bc.value[name]]
                    ),
                    pa.float64(),
                )
            )
        return pa.concat_arrays(chunks).take(take_indices)

    # Mark the UDF nondeterministic so the optimizer cannot inline it into filters that run before vector validation.
    return score_batch.asNondeterministic()(network, features)


def decision_to_probability(family: Column, decision: Column) -> Column:
    """Convert a decision score to the class 1 probability; null for LinearSVC."""
    sigmoid = 1 / (1 + exp(-decision))
    return when(family.isin(*TREE_FAMILIES), decision).when(
        family == "LogisticRegression", sigmoid
    )


def decision_to_prediction(family: Column, decision: Column) -> Column:
    """Convert a decision score to the predicted class index; ties resolve to class 0."""
    return (decision > when(family.isin(*TREE_FAMILIES), 0.5).otherwise(0.0)).cast(
        "double"
    )
