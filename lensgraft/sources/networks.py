"""Load user-supplied networks from a table or from the model files of standard pretrained backbones."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, greatest, lit, octet_length

from lensgraft.functions.network_input import InputSpec
from lensgraft.operators.backbones import BACKBONES
from lensgraft.operators.featurize import Inference, Network
from lensgraft.sources import storage

# Maximum batch size for collecting networks and models and sending them to executors. A larger row is its own batch.
BATCH_BYTES = 64 << 20
# Approximate minimum worker memory for an inference session, however small the model file is.
SESSION_BYTES = 1 << 20

_NETWORK_COLUMNS = (
    "network",
    "input_size",
    "resize",
    "channel_order",
    "pixel_mean",
    "pixel_scale",
    "model_file",
)


def read_backbones(
    spark: SparkSession,
    directory: str,
    keys: Sequence[str] = tuple(BACKBONES),
    inference: Inference = Inference(),
) -> list[Network]:
    """Load ``<directory>/<key>.onnx`` for each key. Each file is a backbone exported up to its last hidden layer."""
    unknown_keys = [key for key in keys if key not in BACKBONES]
    if unknown_keys:
        raise ValueError(
            f"Unknown backbones {unknown_keys}; choose from {list(BACKBONES)}"
        )
    return [
        Network(
            *BACKBONES[key],
            storage.read_bytes(spark, f"{directory}/{key}.onnx"),
            inference,
        )
        for key in keys
    ]


def read_networks(networks: DataFrame, names: Sequence[str]) -> list[Network]:
    """Load networks by name from a networks table, in the order given."""
    return [
        _network_from_row(row)
        for row in fetch_rows_by_key(
            networks.select(*_NETWORK_COLUMNS), "network", names
        )
    ]


class NetworkTable(Mapping[str, Network]):
    """A lazy, table-backed mapping of names to networks. Only names are cached; model files are fetched on access."""

    def __init__(self, networks: DataFrame) -> None:
        self._table = networks.select(*_NETWORK_COLUMNS)
        self._names = sorted(
            row.network for row in networks.select("network").collect()
        )

    def __getitem__(self, name: str) -> Network:
        return read_networks(self._table, [name])[0]

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def batches(self) -> Iterator[list[Network]]:
        """Yield all networks in batches sized for a single pass over the images."""
        size = greatest(octet_length("model_file"), lit(SESSION_BYTES))
        return (
            [_network_from_row(row) for row in rows]
            for rows in iter_row_batches(self._table, "network", size)
        )


def fetch_rows_by_key(df: DataFrame, key_col: str, keys: Sequence[str]) -> list[Row]:
    """Collect rows by the unique ``key_col``, in the order of ``keys``. Raise ``LookupError`` if a key is missing."""
    rows_by_key = {
        row[key_col]: row for row in df.filter(col(key_col).isin(list(keys))).collect()
    }
    missing_keys = [key for key in keys if key not in rows_by_key]
    if missing_keys:
        raise LookupError(f"No row has {key_col} {', '.join(map(repr, missing_keys))}")
    return [rows_by_key[key] for key in keys]


def iter_row_batches(
    df: DataFrame, key_col: str, size_col: Column
) -> Iterator[list[Row]]:
    """Yield all rows ordered by the unique ``key_col``, in batches of at most ``BATCH_BYTES`` or one oversized row."""
    batch_keys, total_bytes = [], 0
    for key, row_bytes in sorted(df.select(key_col, size_col).collect()):
        if batch_keys and total_bytes + row_bytes > BATCH_BYTES:
            yield fetch_rows_by_key(df, key_col, batch_keys)
            batch_keys, total_bytes = [], 0
        batch_keys.append(key)
        total_bytes += row_bytes
    if batch_keys:
        yield fetch_rows_by_key(df, key_col, batch_keys)


def _network_from_row(row: Row) -> Network:
    spec = InputSpec(
        row.input_size,
        row.resize,
        row.channel_order,
        tuple(row.pixel_mean),
        row.pixel_scale,
    )
    return Network(row.network, spec, bytes(row.model_file))
