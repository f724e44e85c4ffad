"""Byte-by-byte reference PNG codec. Pixels are ``[height, width, channels]`` arrays in grayscale or BGR(A)."""

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
COLOUR_TYPES = {1: 0, 3: 2, 4: 6}


def random_pixels(height, width, channels, seed=0):
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), dtype=np.uint8
    )


def chunk(chunk_type, data):
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode(pixels, filters=(0,), chunk_size=1 << 20):
    """Encode a PNG, cycling through ``filters`` by scanline, with IDAT chunks of at most ``chunk_size`` bytes."""
    height, width, channels = pixels.shape
    stream, prev_row = bytearray(), bytes(width * channels)
    for y, row in enumerate(line.tobytes() for line in _swap_red_and_blue(pixels)):
        filter_type = filters[y % len(filters)]
        stream += bytes(
            [
                filter_type,
                *(
                    (
                        row[i]
                        - _filter_predictor(filter_type, row, prev_row, i, channels)
                    )
                    % 256
                    for i in range(len(row))
                ),
            ]
        )
        prev_row = row
    header = chunk(
        b"IHDR",
        struct.pack(">IIBBBBB", width, height, 8, COLOUR_TYPES[channels], 0, 0, 0),
    )
    data = zlib.compress(stream)
    idat_chunks = b"".join(
        chunk(b"IDAT", data[start : start + chunk_size])
        for start in range(0, len(data), chunk_size)
    )
    return SIGNATURE + header + idat_chunks + chunk(b"IEND", b"")


def decode(content):
    """Decode a PNG to pixels, or return None if the content is not a complete PNG."""
    if not content or not content.startswith(SIGNATURE):
        return None
    chunks, remaining = {}, content[len(SIGNATURE) :]
    while b"IEND" not in chunks:
        length = int.from_bytes(remaining[:4])
        chunk_type = remaining[4:8]
        if not remaining.startswith(chunk(chunk_type, remaining[8 : 8 + length])):
            return None
        chunks[chunk_type] = chunks.get(chunk_type, b"") + remaining[8 : 8 + length]
        remaining = remaining[12 + length :]

    width, height, _, colour_type = struct.unpack(">IIBB", chunks[b"IHDR"][:10])
    channels = {code: count for count, code in COLOUR_TYPES.items()}[colour_type]
    stream = zlib.decompress(chunks[b"IDAT"])
    stride = 1 + width * channels
    rows = [bytearray(stride - 1)]
    for start in range(0, height * stride, stride):
        row = bytearray(stream[start + 1 : start + stride])
        for i in range(len(row)):
            row[i] = (
                row[i] + _filter_predictor(stream[start], row, rows[-1], i, channels)
            ) % 256
        rows.append(row)
    return _swap_red_and_blue(
        np.array(rows[1:], np.uint8).reshape(height, width, channels)
    )


def _swap_red_and_blue(pixels):
    channels = pixels.shape[2]
    return pixels if channels == 1 else pixels[..., [2, 1, 0, 3][:channels]]


def _filter_predictor(filter_type, row, prev_row, i, channels):
    left, upper_left = (
        (row[i - channels], prev_row[i - channels]) if i >= channels else (0, 0)
    )
    if filter_type == 4:
        return min(
            (left, prev_row[i], upper_left),
            key=lambda value: abs(left + prev_row[i] - upper_left - value),
        )
    return (0, left, prev_row[i], (left + prev_row[i]) // 2)[filter_type]
