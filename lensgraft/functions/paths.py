"""Parse and validate paths relative to a corpus root. Names are compared verbatim."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, substring_index, url_decode

_SEGMENT = "[^/]++"
_VISIBLE_SEGMENT = "[^/._][^/]*+"


def class_name(path: Column) -> Column:
    """Return the first path segment."""
    return substring_index(path, "/", 1)


def file_name(path: Column) -> Column:
    """Return the last path segment."""
    return substring_index(path, "/", -1)


def decode_uri_path(encoded_path: Column) -> Column:
    """Decode a percent-encoded path from Spark's file metadata, preserving plus signs."""
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def has_two_segments(path: Column) -> Column:
    """Check that the path has the form ``folder/name``. Hidden segments are allowed."""
    return path.rlike(rf"\A{_SEGMENT}/{_SEGMENT}\z")


def is_class_file(path: Column) -> Column:
    """Check that the path has the form ``class/name``, where neither segment is empty or starts with ``.`` or ``_``."""
    return path.rlike(rf"\A{_VISIBLE_SEGMENT}/{_VISIBLE_SEGMENT}\z")


def is_class_folder(path: Column) -> Column:
    """Check that the path is a single non-hidden segment."""
    return path.rlike(rf"\A{_VISIBLE_SEGMENT}\z")
