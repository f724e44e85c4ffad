"""Preprocess image stacks to match a network's input size, channel order and scale."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

RESIZE_METHODS = ("nearest", "bilinear")
CHANNEL_ORDERS = ("RGB", "BGR")

# Interpolation and scaling make several passes over the data, so they use blocks that fit in one core's cache.
_CACHED_VALUES = 1 << 16


@dataclass(frozen=True)
class InputSpec:
    """Network input specification: square three-channel images, mean-subtracted and then scaled."""

    size: int
    resize: str = "bilinear"
    channel_order: str = "RGB"
    pixel_mean: tuple[float, float, float] = (0.0, 0.0, 0.0)
    pixel_scale: float = 1.0

    def __post_init__(self) -> None:
        if self.size < 1 or len(self.pixel_mean) != 3:
            raise ValueError(
                "A network input needs a positive size and one mean per colour channel"
            )
        if self.resize not in RESIZE_METHODS:
            raise ValueError(
                f"Unknown resize method {self.resize!r}; choose from {RESIZE_METHODS}"
            )
        if self.channel_order not in CHANNEL_ORDERS:
            raise ValueError(
                f"Unknown channel order {self.channel_order!r}; choose from {CHANNEL_ORDERS}"
            )

    @property
    def n_values(self) -> int:
        """The number of input values per image."""
        return 3 * self.size * self.size

    def resized(self, stacks: Sequence[np.ndarray]) -> np.ndarray:
        """Resize all stacks into one ``uint8[n, 3, size, size]`` array, dropping alpha and broadcasting grayscale."""
        resized = np.empty((sum(map(len, stacks)), 3, self.size, self.size), np.uint8)
        resize_into = _resize_nearest if self.resize == "nearest" else _resize_bilinear
        start = 0
        for stack in stacks:
            planes = stack[..., :3].transpose(0, 3, 1, 2)
            resize_into(
                resized[start : start + len(stack)],
                planes[:, ::-1] if self.channel_order == "RGB" else planes,
            )
            start += len(stack)
        return resized

    def scaled(self, resized: np.ndarray, dtype: type = np.float32) -> np.ndarray:
        """Normalize resized images by subtracting ``pixel_mean`` and multiplying by ``pixel_scale``."""
        values = np.empty(resized.shape, dtype)
        self.scale_into(values, resized)
        return values

    def scale_into(self, target: np.ndarray, resized: np.ndarray) -> None:
        """Like :meth:`scaled`, but write into the reusable ``target`` buffer."""
        step = max(1, _CACHED_VALUES // self.n_values)
        mean = np.array(self.pixel_mean, target.dtype)[:, None, None]
        channels = range(3) if self.n_values > _CACHED_VALUES else [slice(None)]
        for start, channel in product(range(0, len(resized), step), channels):
            values = target[start : start + step, channel]
            values[:] = resized[start : start + step, channel]
            if any(self.pixel_mean):
                values -= mean[channel]
            if self.pixel_scale != 1:
                values *= target.dtype.type(self.pixel_scale)


def _resize_nearest(target: np.ndarray, planes: np.ndarray) -> None:
    """Resize with nearest-neighbour sampling at the centre of each target pixel."""
    size = target.shape[-1]
    rows, columns = (
        (2 * np.arange(size) + 1) * length // (2 * size) for length in planes.shape[2:]
    )
    target[:] = planes[:, :, rows].take(columns, axis=3)


def _resize_bilinear(target: np.ndarray, planes: np.ndarray) -> None:
    """Resize bilinearly in fixed-point units of ``1 / (2 * size)``, so the single final rounding is exact.

    Target rows between the same two source rows form a run in which each column has a constant slope.
    Only the first row of a run is interpolated; each subsequent row needs just one addition.
    """
    size, (_, n_channels, height, width) = target.shape[-1], planes.shape
    scale = 2 * size
    upper, lower, y_weight = _get_interpolation_coords(height, size)
    left, right, x_weight = _get_interpolation_coords(width, size)
    _, run_starts, run_ids = np.unique(
        upper + lower, return_index=True, return_inverse=True
    )
    offset_in_run = np.arange(size) - run_starts[run_ids]
    source_indices, (upper, lower) = np.unique(
        [upper[run_starts], lower[run_starts]], return_inverse=True
    )

    step = max(1, _CACHED_VALUES // (n_channels * len(run_starts) * size))
    for start in range(0, len(planes), step):
        rows = planes[start : start + step, :, source_indices]
        x_interp = (
            rows.take(left, axis=3) * (scale - x_weight)
            + rows.take(right, axis=3) * x_weight
            + scale // 2
        )
        # Negative slopes wrap around in unsigned arithmetic, and wrap back when added.
        values = x_interp.take(upper, axis=2)
        slopes = x_interp.take(lower, axis=2)
        slopes -= values
        values *= scale
        values += slopes * y_weight[run_starts, None]
        slopes *= 2 * height
        output_rows = _interpolate_rows(
            values, slopes, offset_in_run.max() + 1, scale * scale
        )

        # Broadcast the single plane of a grayscale image to all three channels.
        plane_indices = (
            np.arange(len(rows))[:, None, None] * n_channels
            + np.arange(3)[:, None] % n_channels
        )
        gather_indices = (offset_in_run * len(rows) * n_channels + plane_indices) * len(
            run_starts
        ) + run_ids
        output_rows.reshape(-1, size).take(
            gather_indices, axis=0, out=target[start : start + step], mode="clip"
        )


def _interpolate_rows(
    values: np.ndarray, slopes: np.ndarray, count: int, divisor: int
) -> np.ndarray:
    """Return ``(values + k * slopes) // divisor`` as uint8 for ``k`` in ``range(count)``. Mutates ``values``."""
    output_rows = np.empty((count, *values.shape), np.uint8)
    quotients = np.empty_like(values)
    for k in range(count):
        if k:
            values += slopes
        output_rows[k] = np.floor_divide(values, divisor, out=quotients)
    return output_rows


def _get_interpolation_coords(
    length: int, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the two source indices around each target pixel centre, and the second's weight out of ``2 * size``."""
    floor_index, weight = np.divmod((2 * np.arange(size) + 1) * length - size, 2 * size)
    weight_dtype = np.promote_types(
        np.min_scalar_type(256 * (2 * size) ** 2), np.uint32
    )
    return (
        np.maximum(floor_index, 0),
        np.minimum(floor_index + 1, length - 1),
        weight.astype(weight_dtype),
    )
