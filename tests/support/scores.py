"""Runs of ``(score, is_positive)`` pairs that are edge cases for binned or sketch-based AUC approximations."""

import numpy as np


def edge_case_runs(size):
    rng = np.random.default_rng(0)
    balanced_labels = rng.random(size) < 0.5
    imbalanced_labels = np.arange(size) < 4
    noise = rng.normal(size=size)
    runs = {
        "smooth": (noise + balanced_labels, balanced_labels),
        "few values": (np.round(noise + balanced_labels), balanced_labels),
        "crowded near one": (
            1 - 1e-9 * np.exp(noise - balanced_labels),
            balanced_labels,
        ),
        "one dominant score": (
            np.where(rng.random(size) < 0.4, 0.25, noise + balanced_labels),
            balanced_labels,
        ),
        "rare positives": (noise + 3 * imbalanced_labels, imbalanced_labels),
        "rare negatives": (noise - imbalanced_labels, ~imbalanced_labels),
        "reversed": (noise - 9 * balanced_labels, balanced_labels),
        "only positives": (noise, np.ones(size, bool)),
        "only negatives": (noise, np.zeros(size, bool)),
    }
    return {
        name: list(zip(scores.tolist(), labels.tolist()))
        for name, (scores, labels) in runs.items()
    }
