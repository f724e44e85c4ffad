"""Build hyperparameter search grids from a table of submitted run settings.

Candidates are indexed by classifier alias, then featurizer alias, then the family's parameters, with the last
varying fastest. Each classifier alias therefore maps to a *block* of consecutive indices. An offset within a block
is a mixed-radix number whose bases are the range sizes and whose digits are the positions in those ranges.
Decoding candidates from their indices avoids both a cross join of the ranges and a row-numbering window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, least, lit, sequence

from lensgraft.operators.backbones import BACKBONES
from lensgraft.operators.classifiers import FAMILIES, PARAMETER_TYPES
from lensgraft.operators.sizing import spread

# A run's candidates are partitioned in chunks of this size, so a very large grid does not cause a straggler task.
CANDIDATES_PER_CHUNK = 8192
# Settings are highly repetitive, so this many stored bytes hold thousands of runs.
_BYTES_PER_TASK = 64 << 10

# (range column, family, parameter) for every grid axis.
_AXES = [
    (axis, name, parameter)
    for name, family in FAMILIES.items()
    for parameter, axis in family.axes.items()
]


def with_grid(experiments_df: DataFrame) -> DataFrame:
    """Add each run's ``featurizers`` and ``classifiers`` as canonical names, and its ``n_candidates``.

    Settings are parsed leniently: unknown aliases are ignored, duplicates are kept, and a family with a missing or
    invalid range has no candidates. Each range gets a ``size`` field, and ``block_sizes`` holds the number of
    candidates per classifier alias.
    """
    sized_ranges = {
        axis: expr(
            f"struct({axis}.min, {axis}.max, {axis}.num, {_range_size_sql(axis, parameter)} as size)"
        )
        for axis, _, parameter in _AXES
    }
    backbone_aliases = {alias: backbone.name for alias, backbone in BACKBONES.items()}
    family_aliases = {family.word: name for name, family in FAMILIES.items()}
    block_size_exprs = {
        name: " * ".join(
            ["size(featurizers)", *(f"{axis}.size" for axis in family.axes.values())]
        )
        for name, family in FAMILIES.items()
    }
    sized_df = spread(experiments_df, _BYTES_PER_TASK, "run_id").withColumns(
        sized_ranges
    )
    return sized_df.selectExpr(
        "*",
        f"{_resolve_aliases_sql('featurizer_names', backbone_aliases)} as featurizers",
        f"{_resolve_aliases_sql('classifier_names', family_aliases)} as classifiers",
        f"transform(classifiers, family -> {_case_when_sql('family', block_size_exprs)}) as block_sizes",
        f"{_array_sum_sql('block_sizes')} as n_candidates",
    )


def search_space_map() -> Column:
    """Map each range used by the run's families to its values. Requires the columns from :func:`with_grid`."""
    entries = []
    for axis, family, parameter in _AXES:
        value_sql = _range_value_sql(axis, parameter, "step")
        array_sql = f"transform(array_repeat(0, int({axis}.size)), (_, step) -> double({value_sql}))"
        entries.append(
            f"'{axis}', if(array_contains(classifiers, '{family}'), {array_sql}, null)"
        )
    return expr(
        f"map_filter(map({', '.join(entries)}), (name, searched) -> searched is not null)"
    )


def expand_grids(experiments_df: DataFrame) -> DataFrame:
    """Return one row per run and ``candidate``, with its featurizer, family and parameters."""
    start = col("_start")
    candidates_df = (
        _build_grid_blocks(experiments_df)
        .withColumn(
            "_start", explode(sequence("_first", "_last", lit(CANDIDATES_PER_CHUNK)))
        )
        .repartition("run_id", start)
        .withColumn(
            "candidate",
            explode(sequence(start, least(start + CANDIDATES_PER_CHUNK - 1, "_last"))),
        )
    )
    return _decode_candidate(candidates_df, ["run_id", "int(candidate) as candidate"])


def with_candidate_params(df: DataFrame, experiments_df: DataFrame) -> DataFrame:
    """Add featurizer, family and parameters to rows of ``(run_id, candidate)``, without expanding any grid.

    The added columns are null if the run or candidate is not found in the settings.
    """
    blocks_df = _build_grid_blocks(experiments_df).withColumnRenamed(
        "run_id", "_run_id"
    )
    joined_df = df.join(
        blocks_df,
        expr("run_id = _run_id and candidate between _first and _last"),
        "left",
    )
    return _decode_candidate(joined_df, df.columns)


def _build_grid_blocks(experiments_df: DataFrame) -> DataFrame:
    """Return one row per non-empty block, with its first and last candidate index and its parameter ranges."""
    range_exprs = (
        _case_when_sql(
            "_family",
            {family: axis for axis, family, name in _AXES if name == parameter},
        )
        + f" as _{parameter}"
        for parameter in PARAMETER_TYPES
    )
    return (
        with_grid(experiments_df)
        .selectExpr("*", "posexplode_outer(classifiers) as (_place, _family)")
        .filter("block_sizes[_place] > 0")
        .selectExpr(
            "run_id",
            "_family",
            "featurizers as _featurizers",
            f"{_array_sum_sql('slice(block_sizes, 1, _place)')} as _first",
            "_first + block_sizes[_place] - 1 as _last",
            *range_exprs,
        )
    )


def _decode_candidate(df: DataFrame, passthrough_exprs: Sequence[str]) -> DataFrame:
    """Decode ``candidate`` into digits, least significant first. The final quotient is the featurizer index."""
    quotient = "(candidate - _first)"
    digit_exprs = []
    for parameter in reversed(PARAMETER_TYPES):
        digit_exprs.append(f"{quotient} % _{parameter}.size as _{parameter}_step")
        quotient = f"({quotient} div nvl(_{parameter}.size, 1))"
    value_exprs = (
        f"try_cast({_range_value_sql(f'_{parameter}', parameter, f'_{parameter}_step')} as {sql_type}) as {parameter}"
        for parameter, sql_type in PARAMETER_TYPES.items()
    )
    name_exprs = (f"_featurizers[int({quotient})] as featurizer", "_family as family")
    return df.selectExpr("*", *digit_exprs).selectExpr(
        *passthrough_exprs, *name_exprs, *value_exprs
    )


def _range_size_sql(axis: str, parameter: str) -> str:
    """Return SQL for a range's distinct value count. Integer ranges are limited to the integers within bounds."""
    if PARAMETER_TYPES[parameter] == "int":
        n_distinct = (
            f"least(floor({axis}.num), abs(floor({axis}.max) - floor({axis}.min)) + 1)"
        )
    else:
        n_distinct = f"if({axis}.min = {axis}.max, 1, floor({axis}.num))"
    is_valid = f"{axis}.num >= 1 and abs({axis}.min) + abs({axis}.max) + {axis}.num < double('inf')"
    return f"if({is_valid}, {n_distinct}, 0)"


def _range_value_sql(axis: str, parameter: str, step: str) -> str:
    """Return SQL for the range's distinct value at index ``step``."""
    first = f"{axis}.min"
    last = f"{axis}.max"
    n_intervals = f"greatest(floor({axis}.num) - 1, 1)"
    if PARAMETER_TYPES[parameter] != "int":
        return f"if({step} = {n_intervals}, {last}, {first} + {step} * ({last} - {first}) / {n_intervals})"

    # Duplicates only occur when the spacing is below 1, so the values then cover every integer between the bounds.
    consecutive = f"floor({first}) + if({last} < {first}, -{step}, {step})"
    # Use decimals so that floating-point error cannot floor an exact integer to the one below it.
    first_decimal, last_decimal = (
        f"cast({bound} as decimal(22, 12))" for bound in (first, last)
    )
    weighted_sum = (
        f"{first_decimal} * int({n_intervals} - {step}) + {last_decimal} * int({step})"
    )
    return f"if({axis}.size <= {n_intervals}, {consecutive}, bigint(floor(({weighted_sum}) / int({n_intervals}))))"


def _case_when_sql(key: str, cases: Mapping[str, str]) -> str:
    return (
        f"case {key} "
        + " ".join(f"when '{literal}' then {value}" for literal, value in cases.items())
        + " end"
    )


def _resolve_aliases_sql(column: str, aliases: Mapping[str, str]) -> str:
    canonical_name = _case_when_sql(
        "word", {alias: f"'{name}'" for alias, name in aliases.items()}
    )
    return f"array_compact(transform(split(nvl({column}, ''), ' '), word -> {canonical_name}))"


def _array_sum_sql(array_sql: str) -> str:
    return f"aggregate({array_sql}, 0L, (total, size) -> total + size)"
