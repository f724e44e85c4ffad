"""Validate, decode and resize images without a shuffle.

Images are stored either as encoded files of any format in ``content`` or as decoded Spark image structs in
``image``. Every operator here and in :mod:`lensgraft.operators.featurize` accepts both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    assert_true,
    coalesce,
    col,
    concat,
    create_map,
    lit,
    octet_length,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from lensgraft.functions import formats, paths
from lensgraft.functions.network_input import InputSpec
from lensgraft.functions.pixels import iter_image_chunks

PixelFunction = Callable[[list[np.ndarray]], pa.Array]

# Maps channel count to the OpenCV type stored in the mode field of Spark's image struct.
MODES = {1: 0, 3: 16, 4: 24}

_SHAPE_FIELDS = [
    ("height", pa.int32()),
    ("width", pa.int32()),
    ("nchannels", pa.int32()),
]
_SUMMARY_FUNCTIONS = {"input_min": np.min, "input_max": np.max, "input_sum": np.sum}


def get_image_column(df: DataFrame) -> str:
    """Return the name of the column that holds the images."""
    for name in ("image", "content"):
        if name in df.columns:
            return name
    raise ValueError(f"Expected a column 'image' or 'content' among {df.columns}")


def is_valid_image(image: Column) -> Column:
    """Check that an image struct has positive dimensions, a supported channel count and a matching byte length."""
    height = image["height"]
    width = image["width"]
    channels = image["nchannels"]
    has_expected_length = (
        octet_length(image["data"]) == height.cast("double") * width * channels
    )
    return (height >= 1) & (width >= 1) & channels.isin(*MODES) & has_expected_length


def map_images(
    df: DataFrame,
    pixel_fn: PixelFunction,
    output_field: pa.Field,
    working_bytes: int = 0,
) -> DataFrame:
    """Replace the image column with ``output_field``, computed from the pixels. Rows without a valid image get null.

    ``pixel_fn`` takes image stacks and returns one value per image, using ``working_bytes`` of memory per image.
    """

    @arrow_udf(from_arrow_type(output_field.type))
    def from_pixels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for images in batches:
            for stacks, indices in iter_image_chunks(images, working_bytes):
                yield (
                    pixel_fn(stacks).take(indices)
                    if stacks
                    else pa.nulls(len(indices), output_field.type)
                )

    # The UDF is deterministic; the flag only stops the optimizer from duplicating this expensive call into filters.
    output_col = from_pixels.asNondeterministic()(_get_pixel_struct(df))
    return df.withColumn(output_field.name, output_col).drop(get_image_column(df))


def _get_pixel_struct(df: DataFrame) -> Column:
    """Return a struct of ``height``, ``width``, ``nchannels`` and ``data``, or null for an invalid image."""
    if get_image_column(df) == "image":
        image = col("image")
        fields = (
            image[name].alias(name) for name in ("height", "width", "nchannels", "data")
        )
        return when(is_valid_image(image), struct(*fields))
    return formats.read_picture(df.sparkSession, col("content"))


def get_image_shape(df: DataFrame) -> Column:
    """Return a struct of ``height``, ``width`` and ``nchannels``, or null for an invalid image."""
    if get_image_column(df) == "image":
        image = col("image")
        return when(
            is_valid_image(image),
            struct(*(image[name].alias(name) for name, _ in _SHAPE_FIELDS)),
        )

    # Wrap the image in an array so that it is decoded once rather than once per selected field.
    return transform(
        array(_get_pixel_struct(df)), lambda decoded: decoded.dropFields("data")
    )[0]


def filter_valid_images(
    df: DataFrame, on_invalid: str = "drop", key: str = "path"
) -> DataFrame:
    """Add ``height``, ``width`` and ``nchannels``. Invalid images are dropped or raise, per ``on_invalid``."""
    if on_invalid not in ("drop", "error"):
        raise ValueError(f"on_invalid must be 'drop' or 'error', not {on_invalid!r}")
    is_valid = col("_shape").isNotNull()
    if on_invalid == "error":
        error_message = concat(lit("Not a whole picture: "), col(key).cast("string"))
        is_valid = assert_true(is_valid, error_message).isNull()
    shape_cols = {name: col("_shape")[name] for name, _ in _SHAPE_FIELDS}
    return (
        df.withColumn("_shape", get_image_shape(df))
        .where(is_valid)
        .withColumns(shape_cols)
        .drop("_shape")
    )


def decode_images(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with an ``image`` struct and a ``pixel_sum`` for detecting blank frames.

    As in Spark's image source, a file that fails to decode gets -1 for every dimension.
    """
    output_field = pa.field(
        "_pixels",
        pa.struct([*_SHAPE_FIELDS, ("data", pa.binary()), ("total", pa.int64())]),
    )

    def to_pixel_structs(stacks: list[np.ndarray]) -> pa.Array:
        records = [
            (*image_array.shape, image_array.tobytes(), pixel_sum)
            for stack in map(np.ascontiguousarray, stacks)
            for image_array, pixel_sum in zip(stack, stack.sum(axis=(1, 2, 3)).tolist())
        ]
        return pa.array(records, output_field.type)

    def fill_null(value: Column) -> Column:
        return coalesce(value, lit(-1))

    pixels = col("_pixels")
    modes = create_map(*(lit(number) for pair in MODES.items() for number in pair))
    image = struct(
        col("path").alias("origin"),
        fill_null(pixels["height"]).alias("height"),
        fill_null(pixels["width"]).alias("width"),
        fill_null(pixels["nchannels"]).alias("nChannels"),
        fill_null(try_element_at(modes, pixels["nchannels"])).alias("mode"),
        coalesce(pixels["data"], lit(b"")).alias("data"),
    )
    decoded_df = map_images(files_df, to_pixel_structs, output_field)
    return decoded_df.withColumns({"image": image, "pixel_sum": pixels["total"]}).drop(
        "_pixels"
    )


def prepare_images(df: DataFrame, spec: InputSpec) -> DataFrame:
    """Replace the image column with preprocessed network input, dropping rows without a valid image.

    ``pixels`` holds the resized 8-bit values in channels-first order, a quarter of the size of the scaled input.
    ``input_min``, ``input_max`` and ``input_sum`` summarize the scaled input, for checking a network's settings.
    """
    fields = [
        pa.field("pixels", pa.binary()),
        *(pa.field(name, pa.float64()) for name in _SUMMARY_FUNCTIONS),
    ]

    def preprocess(stacks: list[np.ndarray]) -> pa.Array:
        resized = spec.resized(stacks)
        scaled = spec.scaled(resized, np.float64).reshape(len(resized), -1)
        pixels = pa.array([image.tobytes() for image in resized], pa.binary())
        summaries = (
            pa.array(summarize(scaled, axis=1))
            for summarize in _SUMMARY_FUNCTIONS.values()
        )
        return pa.StructArray.from_arrays([pixels, *summaries], fields=fields)

    prepared_df = map_images(
        df, preprocess, pa.field("_input", pa.struct(fields)), 8 * spec.n_values
    )
    return (
        prepared_df.where(col("_input").isNotNull())
        .select("*", "_input.*")
        .drop("_input")
    )


def compute_colour_means(df: DataFrame) -> DataFrame:
    """Replace the image column with ``mean_red``, ``mean_green``, ``mean_blue`` and ``corner_mean``.

    ``corner_mean`` averages all three colours over the top-left quadrant, which helps detect flipped or rotated
    images. Rows without a valid image get nulls.
    """
    names = ("mean_red", "mean_green", "mean_blue", "corner_mean")
    output_field = pa.field(
        "_means", pa.struct([(name, pa.float64()) for name in names])
    )

    def compute_stack_means(stack: np.ndarray) -> np.ndarray:
        n_images, height, width, _ = stack.shape
        channel_sums = stack.sum(axis=1, dtype=np.int64).sum(axis=1)[:, 2::-1]
        corner_means = stack[:, : (height + 1) // 2, : (width + 1) // 2, :3].mean(
            axis=(1, 2, 3)
        )
        return np.column_stack(
            [
                np.broadcast_to(channel_sums / (height * width), (n_images, 3)),
                corner_means,
            ]
        )

    def compute_means(stacks: list[np.ndarray]) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(np.concatenate(list(map(compute_stack_means, stacks))).T), names
        )

    return (
        map_images(df, compute_means, output_field)
        .select("*", "_means.*")
        .drop("_means")
    )


def add_file_status(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``size_bytes`` and a ``status`` indicating whether jobs can use the file.

    The status is the first match among misplaced, hidden, unreadable, empty, undecodable and ok.
    ``class_name`` is null for misplaced and hidden files.
    """
    path, size = col("path"), col("size_bytes")
    status = (
        when(~paths.has_two_segments(path), "misplaced")
        .when(col("class_name").isNull(), "hidden")
        .when(size.isNull(), "unreadable")
        .when(size == 0, "empty")
        .when(col("_shape").isNull(), "undecodable")
        .otherwise("ok")
    )
    metadata_cols = {
        "class_name": when(paths.is_class_file(path), paths.class_name(path)),
        "size_bytes": octet_length("content").cast("bigint"),
        "_shape": get_image_shape(files_df),
    }
    return (
        files_df.withColumns(metadata_cols)
        .withColumn("status", status)
        .drop("content", "_shape")
    )
