"""Image files in formats that the JVM decodes, with their expected grayscale or BGR pixels."""

import struct
import zlib

import numpy as np

from tests.support.png_files import SIGNATURE, chunk, encode, random_pixels

# The seven Adam7 interlace passes from the PNG specification: (start row, start column, row step, column step).
_ADAM7_PASSES = [
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
    (1, 0, 2, 1),
]


def _encode_png(samples, colour_type, interlaced=False, palette=None):
    height, width, _ = samples.shape
    passes = (
        [samples[y::y_step, x::x_step] for y, x, y_step, x_step in _ADAM7_PASSES]
        if interlaced
        else [samples]
    )
    scanlines = b"".join(
        b"\0" + row.tobytes() for subimage in passes for row in subimage if row.size
    )
    header = chunk(
        b"IHDR",
        struct.pack(
            ">IIBBBBB",
            width,
            height,
            8 * samples.itemsize,
            colour_type,
            0,
            0,
            interlaced,
        ),
    )
    palette_chunk = b"" if palette is None else chunk(b"PLTE", palette.tobytes())
    return (
        SIGNATURE
        + header
        + palette_chunk
        + chunk(b"IDAT", zlib.compress(scanlines))
        + chunk(b"IEND", b"")
    )


def edge_case_pngs():
    """Return ``(content, expected_pixels)`` pairs keyed by case name."""
    rgb = random_pixels(9, 11, 3)
    palette = random_pixels(1, 256, 3, seed=1)[0]
    rgb16 = (rgb.astype(np.uint16) << 8 | 0xFF).astype(">u2")
    return {
        "interlaced": (_encode_png(rgb, 2, interlaced=True), rgb[..., ::-1]),
        "16-bit": (_encode_png(rgb16, 2), rgb[..., ::-1]),
        "16-bit gray": (_encode_png(rgb16[..., :1], 0), rgb[..., :1]),
        "gray and alpha": (_encode_png(rgb[..., :2], 4), rgb[..., :1]),
        "palette": (
            _encode_png(rgb[..., :1], 3, palette=palette),
            palette[rgb[..., 0], ::-1],
        ),
    }


def encode_with_imageio(spark, pixels, format_name):
    """Encode the pixels in the given format using Java ImageIO."""
    jvm = spark._jvm
    output_stream = spark._jvm.java.io.ByteArrayOutputStream()
    image = jvm.javax.imageio.ImageIO.read(
        jvm.java.io.ByteArrayInputStream(encode(pixels))
    )
    jvm.javax.imageio.ImageIO.write(image, format_name, output_stream)
    return bytes(output_stream.toByteArray())
