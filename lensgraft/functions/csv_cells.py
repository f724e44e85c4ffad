"""Parse CSV lines with a variable number of cells, which ``from_csv`` cannot do because it needs a fixed schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    split,
    substring,
    when,
)

# Matches a cell and its comma; group 2 is the unquoted text. A badly quoted cell consumes the rest of the line.
_CELL_PATTERN = r'(?s)\G(?:("?+)((?<=")(?:[^"]++|"")*+|[^,]*+)\1,|.+)'


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells, stripping enclosing double quotes without unescaping the contents."""
    parsed_cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_PATTERN), 2)
    return when(line.contains('"'), parsed_cells).otherwise(split(line, ","))


def unquote(cell: Column) -> Column:
    """Strip the enclosing double quotes from a well-formed cell without unescaping its contents."""
    return when(cell.startswith('"'), substring(cell, 2, length(cell) - 2)).otherwise(
        cell
    )
