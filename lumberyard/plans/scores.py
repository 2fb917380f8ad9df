"""Keyed jobs over the class score table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lumberyard.operators import keyed as ops
from lumberyard.session import use_utc
from lumberyard.sources.tables import read_table

SCORE_COLUMNS = ["record_id", "class_name", "score", "recorded_at"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "class_scores").select(*SCORE_COLUMNS)


def truncated_avg_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer-division mean score per class, as float."""
    return ops.truncated_avg_by_key(_scores(spark, data_dir), "class_name", "score")


def max_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest score per class, never below zero."""
    return ops.max_by_key(_scores(spark, data_dir), "class_name", "score", 0)


def first_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest recorded score per class."""
    return ops.first_by_key(_scores(spark, data_dir), "class_name", "score", ["recorded_at"], "record_id")


def last_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest recorded score per class."""
    return ops.last_by_key(_scores(spark, data_dir), "class_name", "score", ["recorded_at"], "record_id")


def collect_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """All scores of each class as one ascending list, with the class's row count."""
    return ops.collect_sorted_by_key(_scores(spark, data_dir), "class_name", "score")


def key_lookup(spark: SparkSession, data_dir: str, key: str = "class1") -> DataFrame:
    """Every row of one class (the filter reaches the Parquet scan)."""
    return _scores(spark, data_dir).where(F.col("class_name") == key)


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table in ascending class order, ties by record id.

    The secondary key lets range partitioning split a large class over tasks."""
    return _scores(spark, data_dir).orderBy("class_name", "record_id")


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` rows by record id with the table's total row count."""
    return ops.preview(_scores(spark, data_dir), "record_id", n)


def observed_sum(spark: SparkSession, data_dir: str, total: Observation | None = None) -> DataFrame:
    """Rows unchanged; ``sum(score)`` is reported to ``total`` as ``score_total`` once the
    rows have been produced."""
    return ops.observed_sum(_scores(spark, data_dir), "score", "score_total", total)[0]


def partition_profile(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Rows per partition when placed by ``record_id mod n``."""
    return ops.partition_profile(_scores(spark, data_dir), n, F.col("record_id"))


def null_skipping_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per class skipping nulls, NaN for a class with no scores.

    Also registers the aggregate for SQL as ``null_skipping_mean``."""
    from lumberyard.functions.sql import register_null_skipping_mean
    register_null_skipping_mean(spark)
    return ops.null_skipping_mean(_scores(spark, data_dir), "class_name", "score")


def assign_bucket(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each row with a repeatable bucket in ``0..n-1``."""
    return ops.assign_bucket(_scores(spark, data_dir), "record_id", n)


# DuckDB statements of the same results, used by the tests (tables as views by name).
TRUNCATED_AVG_BY_KEY_SQL = """
SELECT class_name, CAST(CASE WHEN count(score) > 0
       THEN trunc(CAST(sum(score) AS DOUBLE) / count(score)) END AS FLOAT) AS avg_score
FROM class_scores GROUP BY class_name
"""

MAX_BY_KEY_SQL = """
SELECT class_name, CAST(greatest(coalesce(max(score), 0), 0) AS INTEGER) AS max_score
FROM class_scores GROUP BY class_name
"""

FIRST_BY_KEY_SQL = """
SELECT class_name, arg_min(score, (recorded_at, record_id)) AS first_score,
       arg_min(record_id, (recorded_at, record_id)) AS first_record_id
FROM class_scores WHERE score IS NOT NULL GROUP BY class_name
"""

LAST_BY_KEY_SQL = """
SELECT class_name, arg_max(score, (recorded_at, record_id)) AS last_score,
       arg_max(record_id, (recorded_at, record_id)) AS last_record_id
FROM class_scores WHERE score IS NOT NULL GROUP BY class_name
"""

COLLECT_BY_KEY_SQL = """
SELECT class_name, coalesce(list_sort(list(score) FILTER (WHERE score IS NOT NULL)), []) AS scores,
       count(*) AS n
FROM class_scores GROUP BY class_name
"""

KEY_LOOKUP_SQL = """
SELECT record_id, class_name, score, recorded_at FROM class_scores WHERE class_name = 'class1'
"""

SORT_BY_KEY_SQL = """
SELECT record_id, class_name, score, recorded_at FROM class_scores ORDER BY class_name, record_id
"""

PREVIEW_SQL = """
SELECT record_id, class_name, score, recorded_at, (SELECT count(*) FROM class_scores) AS total_rows
FROM class_scores ORDER BY record_id LIMIT 20
"""

OBSERVED_SUM_SQL = """
SELECT record_id, class_name, score, recorded_at FROM class_scores
"""

PARTITION_PROFILE_SQL = """
SELECT CAST(((record_id % 8) + 8) % 8 AS INTEGER) AS partition_id, count(*) AS rows
FROM class_scores GROUP BY 1
"""

NULL_SKIPPING_MEAN_SQL = """
SELECT class_name, coalesce(avg(score), 'NaN'::DOUBLE) AS avg_score FROM class_scores GROUP BY 1
"""
