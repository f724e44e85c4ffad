"""Tests for decoding each image format from a binary column. All corrupt files are synthetic."""

import struct
import zlib

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lensgraft.operators.images import decode_images, filter_valid_images
from tests.support.compare import get_physical_plan
from tests.support.corpora import create_image_files_df
from tests.support.photo_files import encode_with_imageio, edge_case_pngs
from tests.support.png_files import SIGNATURE, chunk, encode, random_pixels

GRADIENT_IMAGE = (
    np.add.outer(np.arange(24), np.arange(32))[..., None] + [20, 90, 160]
).astype(np.uint8)


def decode_to_arrays(spark, files):
    images = {
        row.path: row.image
        for row in decode_images(
            create_image_files_df(spark, files).coalesce(1)
        ).collect()
    }
    return {
        path: np.frombuffer(image.data, np.uint8).reshape(image[1:4])
        for path, image in images.items()
    }


def test_lossless_formats_decode_to_exact_pixels(spark):
    cases = edge_case_pngs() | {
        name: (encode_with_imageio(spark, GRADIENT_IMAGE, name), GRADIENT_IMAGE)
        for name in ("png", "bmp", "gif", "tiff")
    }
    actual = decode_to_arrays(
        spark.newSession(), {name: content for name, (content, _) in cases.items()}
    )
    assert {name: actual[name].tolist() for name in cases} == {
        name: case[1].tolist() for name, case in cases.items()
    }


def test_decoding_is_independent_of_jvm_overload_order(untyped_overload_first):
    assert (
        decode_to_arrays(untyped_overload_first, {"a": encode(GRADIENT_IMAGE)})[
            "a"
        ].tolist()
        == GRADIENT_IMAGE.tolist()
    )


@pytest.mark.parametrize(
    "pixels", [GRADIENT_IMAGE, GRADIENT_IMAGE[..., :1]], ids=["colour", "gray"]
)
def test_jpeg_decodes_within_tolerance_without_colour_correction(spark, pixels):
    actual = decode_to_arrays(
        spark, {"a.png": encode_with_imageio(spark, pixels, "jpeg")}
    )["a.png"]
    assert actual.shape == pixels.shape and abs(actual.astype(int) - pixels).mean() < 1


def test_filters_out_truncated_and_corrupt_images(spark):
    valid_files = {
        "jpeg": encode_with_imageio(spark, random_pixels(16, 16, 3), "jpeg"),
        "png": edge_case_pngs()["palette"][0],
    }
    truncated = {
        f"{name} {size}": data[:size]
        for name, data in valid_files.items()
        for size in range(len(data))
    }
    corrupt_png = (
        valid_files["png"][:50]
        + bytes([valid_files["png"][50] ^ 1])
        + valid_files["png"][51:]
    )
    valid_df = filter_valid_images(
        create_image_files_df(
            spark, truncated | valid_files | {"flipped": corrupt_png}
        ).coalesce(2)
    )
    assert sorted(row.path for row in valid_df.collect()) == list(valid_files)


def test_known_format_without_decoder_raises(spark):
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="Unsupported format: webp"
    ):
        filter_valid_images(
            create_image_files_df(spark, {"a": b"RIFF\0\0\0\0WEBPVP8 "})
        ).collect()


def test_image_exceeding_row_size_limit_raises(spark):
    height = 1 << 14
    width = 1 << 15
    compressor = zlib.compressobj(wbits=-15)
    row = compressor.compress(bytes(1 + 4 * width)) + compressor.flush(
        zlib.Z_FULL_FLUSH
    )
    stream = (
        b"\x78\x9c"
        + row * height
        + compressor.flush()
        + struct.pack(">HH", height * (1 + 4 * width) % 65521, 1)
    )
    header = chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0))
    files_df = create_image_files_df(
        spark, {"a": SIGNATURE + header + chunk(b"IDAT", stream) + chunk(b"IEND", b"")}
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="too large"):
        filter_valid_images(files_df).collect()


def test_image_validation_decodes_once_without_python_udf(spark):
    valid_df = filter_valid_images(
        create_image_files_df(spark, {"a": encode(random_pixels(3, 2, 4))}).coalesce(1)
    )
    assert (
        "Python" not in get_physical_plan(valid_df)
        and get_physical_plan(valid_df).count("read_picture") == 1
    )
    assert valid_df.select("height", "width", "nchannels").collect() == [(3, 2, 4)]
