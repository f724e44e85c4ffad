"""Queries that build labelled, capped and split manifests from a raw archive listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, count, floor

from lensgraft.operators import manifest, sampling
from lensgraft.session import new_scratch_dir
from lensgraft.sources import storage
from lensgraft.sources.tables import read_table

IS_CLASS_FILE_SQL = "regexp_full_match(path, '[^/._][^/]*/[^/._][^/]*')"

_FILES_SQL = f"""
files AS (
    SELECT *, row_number() OVER (PARTITION BY class_name ORDER BY path) AS class_position, count(*) OVER () AS total
    FROM (
        SELECT DISTINCT path, split_part(path, '/', 1) AS class_name, size_bytes
        FROM folder_entries WHERE NOT is_dir AND {IS_CLASS_FILE_SQL}
    )
)"""

_CLASSES_SQL = """
classes AS (
    SELECT class_name, (row_number() OVER (ORDER BY class_name) - 1)::INT AS label
    FROM (
        SELECT class_name FROM files
        UNION SELECT path FROM folder_entries WHERE is_dir AND regexp_full_match(path, '[^/._][^/]*')
    )
)"""

_SPLIT_HASH_SQL = "('0x' || md5('1234:' || path)[1:8])::BIGINT / 4294967296"
_FOLD_HASH_SQL = "('0x' || md5('fold:1234:' || path)[1:8])::BIGINT / 4294967296"


def list_class_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files directly inside class folders, using the folder name as the class name.

    Paths are deduplicated. There is no filter on extension or size, so empty files are included.
    """
    return manifest.get_class_files(read_table(spark, data_dir, "folder_entries"))


LIST_CLASS_FILES_SQL = f"""
WITH {_FILES_SQL}
SELECT path, class_name, split_part(path, '/', 2) AS file_name, size_bytes FROM files
"""


def class_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label index, file count and total bytes of each class, including empty class folders.

    Labels are assigned in code-point order of the raw class names, so they do not depend on the listing order.
    """
    return manifest.class_catalog(read_table(spark, data_dir, "folder_entries"))


CLASS_CATALOG_SQL = f"""
WITH {_FILES_SQL}, {_CLASSES_SQL}
SELECT class_name, label, count(path) AS n_files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM classes LEFT JOIN files USING (class_name)
GROUP BY ALL
"""


def label_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each class file with the class index required for training."""
    classes = manifest.assign_class_labels(
        manifest.get_distinct_classes(read_table(spark, data_dir, "folder_entries"))
    )
    return manifest.label_by_index(_read_class_files(spark, data_dir), classes)


LABEL_BY_INDEX_SQL = f"""
WITH {_FILES_SQL}, {_CLASSES_SQL}
SELECT path, class_name, label FROM files JOIN classes USING (class_name)
"""


def limit_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first files of each class in path order, capping each class at 1% of the total file count.

    The cap reduces class imbalance. With fewer than 100 files it rounds down to 0, which means no limit.
    """
    files = _read_class_files(spark, data_dir)
    return sampling.limit_per_class(files, floor(_file_count_subquery(files) / 100))


LIMIT_PER_CLASS_SQL = f"""
WITH {_FILES_SQL}
SELECT path, class_name, class_position FROM files WHERE total < 100 OR class_position <= total // 100
"""


def holdout_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the files after the :func:`limit_per_class` cap, up to 4% of the total file count per class.

    ``class_position`` is still relative to the start of the class. Small classes return fewer rows, or none.
    """
    files = _read_class_files(spark, data_dir)
    return sampling.holdout_per_class(
        files,
        floor(_file_count_subquery(files) / 100),
        floor(_file_count_subquery(files) / 25),
    )


HOLDOUT_PER_CLASS_SQL = f"""
WITH {_FILES_SQL}
SELECT path, class_name, class_position FROM files WHERE class_position - total // 100 BETWEEN 1 AND total // 25
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the class files 80/20 into train and test sets, independently of row order."""
    return sampling.stratified_split(_read_class_files(spark, data_dir), weights=(4, 1))


STRATIFIED_SPLIT_SQL = f"""
WITH {_FILES_SQL}
SELECT path, class_name, if({_SPLIT_HASH_SQL} < 0.8, 'train', 'test') AS side FROM files
"""


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each class file to one of five cross-validation folds, independently of row order."""
    return sampling.assign_folds(_read_class_files(spark, data_dir), folds=5)


ASSIGN_FOLDS_SQL = f"""
WITH {_FILES_SQL}
SELECT path, class_name, floor({_FOLD_HASH_SQL} * 5)::INT AS fold FROM files
"""


def plan_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a manifest that marks each file as train (with its fold), test, score or unused.

    Each class contributes up to 1% of the total file count to fitting, with a 70/30 train/test split and three folds.
    Up to the same number is held out for later scoring.
    """
    files = _read_class_files(spark, data_dir)
    per_class_limit = ceil(_file_count_subquery(files) / 100)
    plan = sampling.plan_dataset(
        files, per_class_limit, per_class_limit, weights=(0.7, 0.3), folds=3
    )
    return storage.overwrite_table(plan, new_scratch_dir(spark, "manifest"))


PLAN_DATASET_SQL = f"""
WITH {_FILES_SQL}
SELECT path, class_name,
    CASE ceil(class_position / ceil(total / 100)) WHEN 1 THEN 'fit' WHEN 2 THEN 'score' ELSE 'unused' END AS stage,
    CASE WHEN stage = 'fit' THEN if({_SPLIT_HASH_SQL} < 0.7, 'train', 'test') END AS side,
    CASE WHEN side = 'train' THEN floor({_FOLD_HASH_SQL} * 3)::INT END AS fold
FROM files
"""


def _read_class_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_class_files(spark, data_dir).select("path", "class_name")


def _file_count_subquery(files: DataFrame) -> Column:
    """Return the file count as a scalar subquery, which reuses the shuffle that deduplicates paths."""
    return files.agg(count("*")).scalar()
