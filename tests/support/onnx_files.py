"""Minimal ONNX models, encoded directly as protobuf fields to avoid an extra dependency."""


def channel_means_model(input_shape, spatial_axes):
    """Build a model that averages each channel. Each ``input_shape`` dimension is an int, or a name if dynamic."""
    return _build_model(input_shape, "ReduceMean", axes=spatial_axes)


def block_means(size, pool_size):
    """Build a model that average-pools each channel, producing 3 * (size // pool_size) ** 2 features."""
    return _build_model(
        ["n", 3, size, size],
        "AveragePool",
        kernel_shape=[pool_size, pool_size],
        strides=[pool_size, pool_size],
    )


def _build_model(input_shape, op_type, **attributes):
    shape_proto = _encode_message(
        *(
            (1, _encode_message((2 if isinstance(dim, str) else 1, dim)))
            for dim in input_shape
        )
    )
    attribute_fields = (
        (
            5,
            _encode_message(
                (1, name), *((8, value) for value in attributes[name]), (20, 7)
            ),
        )
        for name in attributes
    )
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "pixels"), (2, "means"), (4, op_type), *attribute_fields
            ),
        ),
        (2, op_type),
        (
            11,
            _encode_message(
                (1, "pixels"),
                (2, _encode_message((1, _encode_message((1, 1), (2, shape_proto))))),
            ),
        ),
        (
            12,
            _encode_message(
                (1, "means"), (2, _encode_message((1, _encode_message((1, 1)))))
            ),
        ),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _encode_message(*fields):
    encoded = b""
    for tag, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(tag << 3) + _encode_varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += _encode_varint(tag << 3 | 2) + _encode_varint(len(data)) + data
    return encoded


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
