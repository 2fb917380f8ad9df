"""Member table jobs: parsing, SQL functions and views, exports and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumberyard.functions.sql import register_member_functions
from lumberyard.operators import cells as C
from lumberyard.operators import members as ops
from lumberyard.session import new_run_dir
from lumberyard.sources import catalog, files
from lumberyard.sources.tables import read_table

MEMBER_SCHEMA = "member_id bigint, name string, age int"
PEOPLE_VIEW = "people"


def member_delimited_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimited ``name,age`` member lines as a typed table."""
    return ops.parse_members(read_table(spark, data_dir, "member_lines"))


def _people_view(spark: SparkSession, data_dir: str) -> str:
    member_delimited_scan(spark, data_dir).createOrReplaceTempView(PEOPLE_VIEW)
    return PEOPLE_VIEW


def add_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """``add_name(name)`` from SQL over the member view."""
    register_member_functions(spark)
    view = _people_view(spark, data_dir)
    return spark.sql(f"SELECT member_id, add_name(name) AS greeting FROM {view}")


def add_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """``add_five(age)`` from SQL over the member view."""
    register_member_functions(spark)
    view = _people_view(spark, data_dir)
    return spark.sql(f"SELECT member_id, add_five(age) AS age_plus_five FROM {view}")


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per age, answered in SQL over the view ``people``."""
    view = _people_view(spark, data_dir)
    return spark.sql(f"SELECT age, count(*) AS members FROM {view} "
                     "WHERE age IS NOT NULL GROUP BY age")


def threshold_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members older than twenty."""
    return ops.threshold_filter(member_delimited_scan(spark, data_dir), "age", 20)


def rows_to_cells(spark: SparkSession, data_dir: str, family: str = "cf",
                  version: int = 1) -> DataFrame:
    """Member rows as wide-column cells, one per non-null name or age."""
    members = member_delimited_scan(spark, data_dir)
    return C.rows_to_cells(members, F.col("member_id"), family, ["name", "age"], version)


def text_sink(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Member rows written as ``name,age`` lines to a new folder, read back.

    Writing fails, changing nothing, when ``target`` already exists."""
    target = target or new_run_dir(spark, "member_lines_out")
    files.write_text_lines(ops.to_lines(member_delimited_scan(spark, data_dir)), target)
    return files.text_scan(spark, target)


def compressed_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Members exported as Snappy tab-separated text (overwriting) and reloaded."""
    target = target or new_run_dir(spark, "member_export")
    files.export_tsv_snappy(member_delimited_scan(spark, data_dir), target)
    return files.reload_tsv(spark, target, MEMBER_SCHEMA)


WAREHOUSE = "warehouse"


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members saved as ``warehouse.members`` unless that table exists; read back."""
    catalog.ensure_namespace(spark, WAREHOUSE, new_run_dir(spark, "warehouse.db"))
    return catalog.publish_table(member_delimited_scan(spark, data_dir), WAREHOUSE, "members")


# DuckDB statements of the same results, used by the tests (tables as views by name).
MEMBER_DELIMITED_SCAN_SQL = r"""
SELECT member_id, parts[1] AS name,
  CASE WHEN regexp_full_match(regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
       THEN TRY_CAST(regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS age
FROM (SELECT member_id,
        CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN ['']
             WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
             ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS parts
      FROM member_lines)
"""

THRESHOLD_FILTER_SQL = f"SELECT * FROM ({MEMBER_DELIMITED_SCAN_SQL}) WHERE age > 20"

SQL_OVER_VIEW_SQL = f"""
SELECT age, count(*) AS members FROM ({MEMBER_DELIMITED_SCAN_SQL}) WHERE age IS NOT NULL GROUP BY age
"""

ADD_NAME_SQL = f"""
SELECT member_id, 'Name: ' || coalesce(name, 'null') AS greeting FROM ({MEMBER_DELIMITED_SCAN_SQL})
"""

ADD_FIVE_SQL = f"""
SELECT member_id, CAST(age + 5 AS INTEGER) AS age_plus_five FROM ({MEMBER_DELIMITED_SCAN_SQL})
"""

ROWS_TO_CELLS_SQL = f"""
SELECT CAST(member_id AS VARCHAR) AS row_key, 'cf' AS family, 'name' AS qualifier, 1 AS version,
       name AS value FROM ({MEMBER_DELIMITED_SCAN_SQL}) WHERE name IS NOT NULL
UNION ALL
SELECT CAST(member_id AS VARCHAR), 'cf', 'age', 1, CAST(age AS VARCHAR)
FROM ({MEMBER_DELIMITED_SCAN_SQL}) WHERE age IS NOT NULL
"""

TEXT_SINK_SQL = f"""
SELECT coalesce(name, 'null') || ',' || coalesce(CAST(age AS VARCHAR), 'null') AS value
FROM ({MEMBER_DELIMITED_SCAN_SQL})
"""

COMPRESSED_EXPORT_SQL = MEMBER_DELIMITED_SCAN_SQL
PUBLISH_TABLE_SQL = MEMBER_DELIMITED_SCAN_SQL
