"""Parse CSV logs from earlier training runs, given as rows of ``(log_id, line_no, line)``.

Each run appended a header and a data line whose columns depend on its search space and best model, so a log has
no fixed CSV schema. A line is a valid record if it has as many fields as the nearest preceding header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    sort_array,
    struct,
    when,
)

from lensgraft.functions.csv_cells import split_cells
from lensgraft.functions.numeric import with_optimizer_barrier
from lensgraft.operators.ordering import OrderedGroups

HEADER_PREFIX = "C1N,"

# SQL templates for parsing a field. Numeric values that are not finite or not of the expected type become null.
_STRING_EXPR = "{0}"
_DOUBLE_EXPR = (
    "if(abs(try_cast({0} as double)) < double('inf'), try_cast({0} as double), null)"
)
_INT_EXPR = "if(try_cast({0} as double) % 1 = 0, try_cast(try_cast({0} as double) as int), null)"
_STRING_ARRAY_EXPR = """regexp_extract_all({0}, "'([^']*)'", 1)"""
# The lambda also makes Spark split the generated code for a record, which is too large to compile as one method.
_DOUBLE_ARRAY_EXPR = (
    r"transform(regexp_extract_all({0}, r'[^\[\]\s,]+', 0), word -> "
    + _DOUBLE_EXPR.format("word")
    + ")"
)

# Log format: maps each output column to its SQL template and the header names it may appear under.
_RESULT_FIELDS = {
    "images_per_class": (_INT_EXPR, ["C1N"]),
    "train_seconds": (_DOUBLE_EXPR, ["ExecutionTime(sec)"]),
    "accuracy": (_DOUBLE_EXPR, ["Accuracy"]),
    "precision": (_DOUBLE_EXPR, ["Precision"]),
    "recall": (_DOUBLE_EXPR, ["Recall"]),
    "f1": (_DOUBLE_EXPR, ["F1-measure"]),
    "aupr": (_DOUBLE_EXPR, ["Aucpr"]),
    "auroc": (_DOUBLE_EXPR, ["Auroc"]),
    "train_ratio": (_DOUBLE_EXPR, ["TrainRatio"]),
    "test_ratio": (_DOUBLE_EXPR, ["TestRatio"]),
    "featurizers": (_STRING_ARRAY_EXPR, ["Featurizers"]),
    "classifiers": (_STRING_ARRAY_EXPR, ["Classifiers"]),
    "best_featurizer": (_STRING_EXPR, ["best_featurizer"]),
    "best_classifier": (_STRING_EXPR, ["best_classifier"]),
    "best_max_iter": (_INT_EXPR, ["best_logistic_maxIter", "best_lSVC_maxIter"]),
    "best_reg_param": (_DOUBLE_EXPR, ["best_logistic_regParam", "best_lSVC_regParam"]),
    "best_elastic_net": (_DOUBLE_EXPR, ["best_logistic_elasticNetParam"]),
    "best_num_trees": (_INT_EXPR, ["best_randomForest_numTrees"]),
}
SEARCH_RANGE_FIELDS = {
    "logistic_max_iter": (_DOUBLE_ARRAY_EXPR, ["logistic_maxIters"]),
    "logistic_reg_param": (_DOUBLE_ARRAY_EXPR, ["logistic_regParams"]),
    "logistic_elastic_net": (_DOUBLE_ARRAY_EXPR, ["logistic_elasticNetParams"]),
    "forest_num_trees": (_DOUBLE_ARRAY_EXPR, ["randomForest_numTreess"]),
    "svc_max_iter": (_DOUBLE_ARRAY_EXPR, ["linearSVC_maxIters"]),
    "svc_reg_param": (_DOUBLE_ARRAY_EXPR, ["linearSVC_regParams"]),
}


def merge_wrapped_lines(lines: DataFrame) -> DataFrame:
    """Merge each line with its space-indented continuation lines (long ranges wrap) and add ``n_lines``.

    Any additional column must be constant within a log.
    """
    line_no = col("line_no")
    marked_lines = lines.withColumn(
        "first", when(~col("line").startswith(" ") | (line_no == 1), line_no)
    )
    filled_lines = OrderedGroups.cut(marked_lines, ["log_id"], "line_no").fill_forward(
        "first"
    )
    merged_line = array_join(
        sort_array(collect_list(struct("line_no", "line")))["line"], "\n"
    )
    grouped_lines = filled_lines.groupBy(
        *lines.drop("line_no", "line").columns, col("first").alias("line_no")
    )
    return grouped_lines.agg(
        count("*").cast("int").alias("n_lines"), merged_line.alias("line")
    )


def with_header(lines: DataFrame) -> DataFrame:
    """Forward-fill the nearest preceding ``header`` within each log, dropping empty lines and header lines."""
    line = col("line")
    is_header = line.startswith(HEADER_PREFIX)
    marked = lines.filter(line != "").withColumns(
        {"line": when(~is_header, line), "header": when(is_header, line)}
    )
    return (
        OrderedGroups.cut(marked, ["log_id"], "line_no")
        .fill_forward("header")
        .filter(line.isNotNull())
    )


def parse_log_records(lines: DataFrame) -> DataFrame:
    """Parse the valid records in the output of :func:`with_header`. Missing or malformed fields become null."""

    def build_lookup_expr(aliases: list[str]) -> str:
        lookups = ", ".join(
            f"get(cells, int(array_position(headings, '{alias}')) - 1)"
            for alias in aliases
        )
        return f"coalesce({lookups})"

    fields = {**_RESULT_FIELDS, **SEARCH_RANGE_FIELDS}
    exprs = (
        f"{template.format(build_lookup_expr(aliases))} as {name}"
        for name, (template, aliases) in fields.items()
    )
    passthrough_cols = lines.drop("line", "header").columns
    return (
        _with_parsed_fields(lines)
        .filter("size(cells) = size(headings)")
        .selectExpr(*passthrough_cols, *exprs)
    )


def rejected_log_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines in the output of :func:`with_header`, with a rejection ``reason``."""
    rejected = _with_parsed_fields(lines).filter(
        "header is null or size(cells) != size(headings)"
    )
    reason = when(col("header").isNull(), "no header").otherwise(
        "wrong number of cells"
    )
    return rejected.select(*lines.drop("header").columns, reason.alias("reason"))


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    split_lines = lines.withColumn(
        "cells", with_optimizer_barrier(split_cells(col("line")))
    )
    return split_lines.withColumn(
        "headings", with_optimizer_barrier(split_cells(col("header")))
    )
