"""Naive reference implementations that share no code with the library."""

import math
from collections import defaultdict
from fractions import Fraction
from functools import cache
from typing import NamedTuple

import numpy as np

HALF = Fraction(1, 2)


def is_finite(value):
    return value is not None and math.isfinite(value)


def is_class_file(path):
    segments = path.split("/")
    return len(segments) == 2 and all(
        segment and segment[0] not in "._" for segment in segments
    )


def class_of(path):
    return path.split("/")[0]


def class_slice(paths, offset, count):
    """Return the sorted paths at 1-based positions ``offset + 1`` to ``offset + count`` within each class."""
    paths_by_class = defaultdict(list)
    for path in sorted(paths):
        paths_by_class[class_of(path)].append(path)
    return [
        path
        for class_paths in paths_by_class.values()
        for path in class_paths[offset : offset + count]
    ]


def image_to_pixels(image):
    """Convert an image struct to a pixel array, or return None if it is invalid."""
    shape = tuple(
        (image or {}).get(name) or 0 for name in ("height", "width", "nchannels")
    )
    if (
        min(shape) < 1
        or shape[2] not in (1, 3, 4)
        or len(image["data"] or b"") != math.prod(shape)
    ):
        return None
    return np.frombuffer(image["data"], np.uint8).reshape(shape)


@cache
def _resize_weights(length, size, method):
    """Return the source-to-target pixel interpolation weights, in units of ``1 / (2 * size)``."""
    weights = np.zeros((size, length), np.int64)
    for i in range(size):
        centre = (i + HALF) * length / size
        position = (
            math.floor(centre)
            if method == "nearest"
            else min(max(centre - HALF, 0), length - 1)
        )
        for source in {math.floor(position), math.ceil(position)}:
            weights[i, source] = (1 - abs(position - source)) * 2 * size
    return weights


def resize(pixels, size, method, channel_order):
    """Resize grayscale or BGR(A) pixels to a ``[3, size, size]`` array."""
    height, width, channels = pixels.shape
    planes = np.array(
        [
            pixels[:, :, "BGR".index(colour) if channels > 1 else 0]
            for colour in channel_order
        ]
    )
    weighted = (
        _resize_weights(height, size, method)
        @ planes
        @ _resize_weights(width, size, method).T
    )
    return (weighted + 2 * size**2) // (4 * size**2)


def features(pixels, network):
    """Extract features using the kernels of a ``networks`` row rather than its model file."""
    resized = resize(
        pixels, network["input_size"], network["resize"], network["channel_order"]
    )
    normalized = (resized - np.reshape(network["pixel_mean"], (3, 1, 1))) * network[
        "pixel_scale"
    ]
    patches = np.lib.stride_tricks.sliding_window_view(normalized, (3, 3, 3)).reshape(
        -1, 27
    )
    return np.maximum(
        patches @ np.reshape(network["kernels"], (-1, 27)).T + network["biases"], 0
    ).mean(axis=0)


class Prediction(NamedTuple):
    score: float
    probability1: float | None
    prediction: float


def apply_model(model, vector):
    """Score one feature vector with the model in a ``saved_models`` row."""
    if model["nodes"] is None:
        margin = float(np.dot(model["coefficients"], vector)) + model["intercept"]
        probability = (
            (1 + math.tanh(margin / 2)) / 2
            if model["family"] == "LogisticRegression"
            else None
        )
        return Prediction(margin, probability, float(margin > 0))

    nodes = {(node["tree"], node["node"]): node for node in model["nodes"]}
    tree_probabilities = []
    for tree in sorted({tree for tree, _ in nodes}):
        node = nodes[tree, 0]
        while node["feature"] is not None:
            child_key = (
                "left_child"
                if vector[node["feature"]] <= node["threshold"]
                else "right_child"
            )
            node = nodes[tree, node[child_key]]
        tree_probabilities.append(node["count1"] / (node["count0"] + node["count1"]))
    probability = sum(tree_probabilities) / len(tree_probabilities)
    return Prediction(probability, probability, float(probability > 0.5))


def confusion_counts(pairs):
    """tp, tn, fp and fn of ``(label, prediction)`` pairs of two classes."""
    return tuple(list(pairs).count(pair) for pair in ((1, 1), (0, 0), (0, 1), (1, 0)))


def classification_metrics(tp, tn, fp, fn):
    """Return accuracy, precision, recall and F1."""
    fractions = (
        (tp + tn, tp + tn + fp + fn),
        (tp, tp + fp),
        (tp, tp + fn),
        (2 * tp, 2 * tp + fp + fn),
    )
    return tuple(
        numerator / denominator if denominator else 0.0
        for numerator, denominator in fractions
    )


def auroc(pairs):
    """Compute the AUROC of ``(score, is_positive)`` pairs by comparing every positive with every negative."""
    positives, negatives = _split_scores_by_class(pairs)
    if not len(positives) or not len(negatives):
        return float(len(positives) > 0)
    return (
        float(np.mean([np.mean(np.sign(score - negatives)) for score in positives]) + 1)
        / 2
    )


def aupr(pairs):
    """Compute the area under the precision-recall curve of ``(score, is_positive)`` pairs by the trapezoidal rule."""
    positives, negatives = _split_scores_by_class(pairs)
    if not len(positives):
        return 0.0
    thresholds = np.unique(np.concatenate([positives, negatives]))[::-1]
    tp, fp = (
        np.array([np.sum(scores >= threshold) for threshold in thresholds])
        for scores in (positives, negatives)
    )
    precision = tp / (tp + fp)
    return float(np.trapezoid([precision[0], *precision], [0, *tp / len(positives)]))


def _split_scores_by_class(pairs):
    pairs = list(pairs)
    return (
        np.array([score for score, is_positive in pairs if is_positive == label])
        for label in (True, False)
    )
