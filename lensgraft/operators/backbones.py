"""Standard pretrained architectures. Their weights come from user-supplied model files."""

from __future__ import annotations

from typing import NamedTuple

from lensgraft.functions.network_input import InputSpec


class Backbone(NamedTuple):
    """A pretrained architecture's canonical name and the input spec that its published weights expect."""

    name: str
    input: InputSpec


# The two ImageNet preprocessing conventions: RGB scaled to [-1, 1], and BGR with per-channel mean subtraction.
_UNIT_RANGE_INPUT = InputSpec(299, "bilinear", "RGB", (127.5, 127.5, 127.5), 1 / 127.5)
_MEAN_CENTRED_INPUT = InputSpec(224, "bilinear", "BGR", (103.939, 116.779, 123.68), 1.0)

# Backbones keyed by their identifier in run settings.
BACKBONES = {
    "inception_v3": Backbone("InceptionV3", _UNIT_RANGE_INPUT),
    "vgg16": Backbone("VGG16", _MEAN_CENTRED_INPUT),
    "vgg19": Backbone("VGG19", _MEAN_CENTRED_INPUT),
    "xception": Backbone("Xception", _UNIT_RANGE_INPUT),
    "resnet50": Backbone("ResNet50", _MEAN_CENTRED_INPUT),
}
