"""Wide-column jobs over the ledger cell table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumberyard.functions.text import jtrim
from lumberyard.operators import cells as C
from lumberyard.operators import ledger as L
from lumberyard.operators.regions import key_regions, write_regions
from lumberyard.session import new_run_dir
from lumberyard.sources.tables import read_table, stored


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_cells").select(*C.CELL_COLUMNS)


def ledger_cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cf1 ledger cells as one typed row per row key."""
    return L.ledger_rows(_cells(spark, data_dir))


def credit_use_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored balance with the limit valid at that moment and the share of it in use."""
    return L.credit_use_history(_cells(spark, data_dir))


def latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every cell."""
    return C.latest_cells(_cells(spark, data_dir))


def rowkey_range_scan(spark: SparkSession, data_dir: str, start: str = "03",
                      stop: str = "05202401") -> DataFrame:
    """All stored versions with ``start <= row_key < stop``."""
    return C.rowkey_range(_cells(spark, data_dir), start, stop)


def rowkey_date_scan(spark: SparkSession, data_dir: str, date: str = "20240215") -> DataFrame:
    """All cells of rows whose key contains ``date``."""
    return C.rowkey_contains(_cells(spark, data_dir), date)


def union_all(spark: SparkSession, data_dir: str,
              ranges: tuple[tuple[str, str], ...] = (("00", "03"), ("02", "05"))) -> DataFrame:
    """Concatenated key-range scans; overlapping rows appear once per scan."""
    cells = _cells(spark, data_dir)
    out = None
    for start, stop in ranges:
        part = C.rowkey_range(cells, start, stop)
        out = part if out is None else out.unionByName(part)
    return out


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell table without exact duplicate rows."""
    return C.distinct_rows(_cells(spark, data_dir))


def _is(family: str | None, qualifier: str) -> Column:
    c = F.col("qualifier") == qualifier
    return c if family is None else c & (F.col("family") == family)


def get_versions(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Newest ``n`` versions of every cf1 AMT_CRLM cell."""
    return C.newest_versions(_cells(spark, data_dir), _is("cf1", "AMT_CRLM"), n)


def _redact_and_trim_puts(cur_v: Column, cur_val: Column) -> Column:
    """Puts: 'redacted' over every current REMARK value; a trimmed BAL_DB copy one version up."""
    at_current = F.col("version") == cur_v
    redact = F.struct(F.col("family").alias("family"), cur_v.alias("version"),
                      F.lit("redacted").alias("value"))
    trimmed = F.struct(F.col("family").alias("family"), (cur_v + 1).alias("version"),
                       jtrim(cur_val).alias("value"))
    empty = F.array().cast("array<struct<family:string,version:bigint,value:string>>")
    return (F.when(at_current & _is(None, "REMARK"), F.array(redact))
            .when(at_current & _is("cf1", "BAL_DB"), F.array(trimmed))
            .otherwise(empty))


def put_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell table after a batch of puts (redacted remarks, trimmed balances)."""
    return C.put_cells(_cells(spark, data_dir), _redact_and_trim_puts)


def delete_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell table without the newest version of each cf1 AMT_CRLM cell."""
    return C.delete_latest_version(_cells(spark, data_dir), _is("cf1", "AMT_CRLM"))


def copy_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell table after copying current cf1 NUM_CUST values to cf2."""
    return C.copy_column(_cells(spark, data_dir), "NUM_CUST", "cf1", "cf2")


REPORT_COLUMNS = ["NUM_ACC_CPT", "MONTH_TR", "CUST_CNT_MONTH"]


def report_row_key(account, month):
    """``<length of account>:<account>|<month>``: distinct (account, month) pairs never
    share a key, even when an account contains ``|``."""
    return F.format_string("%d:%s|%s", F.length(account), account, month)


def write_report_cells(report: DataFrame, path: str, version: int) -> None:
    """Store report rows as cf1 cells, one row key per (account, month)."""
    cells = C.rows_to_cells(report, report_row_key(F.col("NUM_ACC_CPT"), F.col("MONTH_TR")), "cf1",
                            REPORT_COLUMNS, version)
    C.write_cells(cells, path)


def read_report_cells(spark: SparkSession, path: str) -> DataFrame:
    rows = C.cells_to_rows(spark.read.parquet(path), "cf1", REPORT_COLUMNS)
    return rows.select("NUM_ACC_CPT", "MONTH_TR",
                       F.col("CUST_CNT_MONTH").cast("bigint").alias("CUST_CNT_MONTH"))


def shared_counterparty_report(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """Accounts serving at least five distinct over-half-limit customers in a month.

    The report is written back as cf1 cells of a report cell table and returned read
    back from it."""
    report = L.shared_counterparty_report(_cells(spark, data_dir))
    out = new_run_dir(spark, "counterparty_report_cells")
    write_report_cells(report, out, version)
    return read_report_cells(spark, out)


def counterparty_report_lookback(spark: SparkSession, data_dir: str,
                                 run_date: str = "20240315") -> DataFrame:
    """The report over the six whole months before ``run_date``."""
    return L.counterparty_report_lookback(_cells(spark, data_dir), run_date)


def approx_counterparty_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct qualifying customers per account and month."""
    return L.approx_counterparty_customers(_cells(spark, data_dir))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of a month who are linked, directly or through others, by shared accounts."""
    return L.linked_customer_groups(stored(L.qualifying_rows(_cells(spark, data_dir)), "qualifying_rows"))


def counterparty_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts by their weight in the network of customers and accounts over all months."""
    return L.counterparty_influence(L.qualifying_rows(_cells(spark, data_dir)))


def bulk_load_regions(spark: SparkSession, data_dir: str, regions: int = 16) -> DataFrame:
    """Cells cut by row key into regions of like size, each written in key order; returns the regions."""
    cells = stored(C.distinct_rows(_cells(spark, data_dir)), "distinct_cells")
    borders = stored(key_regions(cells, regions), "regions")
    write_regions(cells, [row[0] for row in borders.orderBy("region").select("start_key").collect()],
                  new_run_dir(spark, "region_files"))
    return borders


def normalize_ledger_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned ``account|month`` pair keys of the ledger rows, split back."""
    return L.normalize_keys(L.ledger_rows(_cells(spark, data_dir)))


def pack_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger text columns packed as a map, an array and comma text."""
    return L.pack_columns(L.ledger_rows(_cells(spark, data_dir)), L.TEXT_QUALIFIERS)


# DuckDB statements of the same results, used by the tests (tables as views by name).
LATEST_CELLS_SQL = """
SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value
FROM ledger_cells GROUP BY 1, 2, 3
"""

ROWKEY_RANGE_SCAN_SQL = """
SELECT * FROM ledger_cells WHERE row_key >= '03' AND row_key < '05202401'
"""

ROWKEY_DATE_SCAN_SQL = """
SELECT * FROM ledger_cells WHERE contains(row_key, '20240215')
"""

UNION_ALL_SQL = """
SELECT * FROM ledger_cells WHERE row_key >= '00' AND row_key < '03'
UNION ALL
SELECT * FROM ledger_cells WHERE row_key >= '02' AND row_key < '05'
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM ledger_cells"

GET_VERSIONS_SQL = """
SELECT row_key, family, qualifier, version, value, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, dense_rank() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rnk
  FROM (SELECT DISTINCT * FROM ledger_cells WHERE family = 'cf1' AND qualifier = 'AMT_CRLM'))
WHERE rnk <= 4
"""

DELETE_LATEST_VERSION_SQL = """
WITH d AS (SELECT DISTINCT * FROM ledger_cells),
m AS (SELECT row_key, family, qualifier, max(version) AS mv FROM d GROUP BY 1, 2, 3)
SELECT d.* FROM d JOIN m USING (row_key, family, qualifier)
WHERE NOT (d.family = 'cf1' AND d.qualifier = 'AMT_CRLM' AND d.version = m.mv)
"""

_CURRENT_SQL = """
  SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value
  FROM ledger_cells GROUP BY 1, 2, 3"""

PUT_CELLS_SQL = rf"""
WITH d AS (SELECT DISTINCT * FROM ledger_cells),
cur AS ({_CURRENT_SQL}),
puts AS (
  SELECT row_key, family, qualifier, version, 'redacted' AS value FROM cur WHERE qualifier = 'REMARK'
  UNION ALL
  SELECT row_key, family, qualifier, version + 1,
         regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
  FROM cur WHERE family = 'cf1' AND qualifier = 'BAL_DB')
SELECT * FROM puts
UNION ALL
SELECT d.* FROM d ANTI JOIN puts USING (row_key, family, qualifier, version)
"""

COPY_COLUMN_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ledger_cells),
cur AS ({_CURRENT_SQL}),
puts AS (SELECT row_key, 'cf2' AS family, qualifier, version, value FROM cur
         WHERE family = 'cf1' AND qualifier = 'NUM_CUST' AND value IS NOT NULL)
SELECT * FROM puts
UNION ALL
SELECT d.* FROM d ANTI JOIN puts USING (row_key, family, qualifier, version)
"""

_LEDGER_ROWS_TEXT_SQL = """
  SELECT row_key,
    arg_max(value, version) FILTER (WHERE qualifier = 'NUM_ACC_CPT') AS NUM_ACC_CPT,
    arg_max(value, version) FILTER (WHERE qualifier = 'MONTH_TR') AS MONTH_TR,
    arg_max(value, version) FILTER (WHERE qualifier = 'NUM_CUST') AS NUM_CUST,
    arg_max(value, version) FILTER (WHERE qualifier = 'AMT_CRLM') AS AMT_CRLM,
    arg_max(value, version) FILTER (WHERE qualifier = 'BAL_DB') AS BAL_DB,
    bool_or(qualifier = 'NUM_ACC_CPT') AS has_acc, bool_or(qualifier = 'MONTH_TR') AS has_month,
    bool_or(qualifier = 'NUM_CUST') AS has_cust, bool_or(qualifier = 'AMT_CRLM') AS has_lim,
    bool_or(qualifier = 'BAL_DB') AS has_bal
  FROM ledger_cells
  WHERE family = 'cf1' AND qualifier IN ('NUM_ACC_CPT', 'MONTH_TR', 'NUM_CUST', 'AMT_CRLM', 'BAL_DB')
  GROUP BY row_key"""

_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _plain_num(x: str) -> str:
    t = _TRIM.format(x=x)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({t} AS DOUBLE) END"


def _java_num(x: str) -> str:
    t = _TRIM.format(x=x)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({t} AS DOUBLE) "
            f"WHEN regexp_full_match({t}, '[+-]?(NaN|Infinity)') "
            f"THEN CAST(replace({t}, 'Infinity', 'inf') AS DOUBLE) END")


LEDGER_CELLS_TO_ROWS_SQL = f"""
SELECT row_key, NUM_ACC_CPT, MONTH_TR, NUM_CUST, {_plain_num('AMT_CRLM')} AS AMT_CRLM,
       {_plain_num('BAL_DB')} AS BAL_DB
FROM ({_LEDGER_ROWS_TEXT_SQL})
"""

_QUALIFYING_SQL = f"""
  SELECT {_TRIM.format(x='NUM_ACC_CPT')} AS acc, {_TRIM.format(x='MONTH_TR')} AS month,
         {_TRIM.format(x='NUM_CUST')} AS cust
  FROM (SELECT *, {_java_num('AMT_CRLM')} AS lim, {_java_num('BAL_DB')} AS bal
        FROM ({_LEDGER_ROWS_TEXT_SQL}))
  WHERE NUM_ACC_CPT IS NOT NULL AND MONTH_TR IS NOT NULL AND NUM_CUST IS NOT NULL
    AND AMT_CRLM IS NOT NULL AND BAL_DB IS NOT NULL
    AND lim > 0 AND NOT isnan(lim) AND NOT isnan(bal / lim) AND bal / lim > 0.5"""

CREDIT_USE_HISTORY_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM ledger_cells WHERE family = 'cf1'),
b AS (SELECT row_key, version, value FROM c WHERE qualifier = 'BAL_DB'),
l AS (SELECT row_key, version, value FROM c WHERE qualifier = 'AMT_CRLM'),
v AS (SELECT b.row_key, b.version, l.version AS limit_version, {_plain_num('b.value')} AS balance,
             {_plain_num('l.value')} AS credit_limit
      FROM b ASOF LEFT JOIN l ON b.row_key = l.row_key AND b.version >= l.version)
SELECT *, CASE WHEN credit_limit > 0 THEN balance / credit_limit END AS credit_use FROM v
"""

SHARED_COUNTERPARTY_REPORT_SQL = f"""
SELECT acc AS NUM_ACC_CPT, month AS MONTH_TR, count(DISTINCT cust) AS CUST_CNT_MONTH
FROM ({_QUALIFYING_SQL}) GROUP BY 1, 2 HAVING count(DISTINCT cust) >= 5
"""

LINKED_CUSTOMER_GROUPS_SQL = f"""
WITH RECURSIVE q AS MATERIALIZED (SELECT DISTINCT acc, month, cust FROM ({_QUALIFYING_SQL})),
e AS MATERIALIZED (SELECT DISTINCT a.month, a.cust AS x, b.cust AS y FROM q a JOIN q b ON a.month = b.month AND a.acc = b.acc),
r AS (SELECT month, x, y FROM e UNION SELECT r.month, r.x, e.y FROM r JOIN e ON r.month = e.month AND r.y = e.x),
g AS (SELECT month, x AS cust, min(y) AS root, count(DISTINCT y) AS n FROM r GROUP BY 1, 2),
n AS (SELECT month, root, count(DISTINCT acc) AS accounts FROM g JOIN q USING (month, cust) GROUP BY 1, 2)
SELECT month AS MONTH_TR, cust AS NUM_CUST, root AS group_id, n AS group_size, accounts FROM g JOIN n USING (month, root)
"""

COUNTERPARTY_REPORT_LOOKBACK_SQL = f"""
SELECT acc AS NUM_ACC_CPT, month AS MONTH_TR, count(DISTINCT cust) AS CUST_CNT_MONTH
FROM ({_QUALIFYING_SQL})
WHERE regexp_full_match(month, '[0-9]{{6}}') AND month > '202308' AND month <= '202402'
GROUP BY 1, 2 HAVING count(DISTINCT cust) >= 5
"""

NORMALIZE_LEDGER_KEYS_SQL = rf"""
WITH r AS ({_LEDGER_ROWS_TEXT_SQL}),
c AS (SELECT row_key,
        regexp_replace(replace(replace({_TRIM.format(x='NUM_ACC_CPT')}, '[', ''), ']', ''),
                       '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '|' ||
        regexp_replace(replace(replace({_TRIM.format(x='MONTH_TR')}, '[', ''), ']', ''),
                       '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pair_key
      FROM r WHERE NUM_ACC_CPT IS NOT NULL AND MONTH_TR IS NOT NULL)
SELECT row_key, pair_key, split_part(pair_key, '|', 1) AS account,
       split_part(pair_key, '|', 2) AS month FROM c
"""

PACK_COLUMNS_SQL = f"""
SELECT row_key,
       map_from_entries(list_filter([{{'k': 'NUM_ACC_CPT', 'v': NUM_ACC_CPT}}, {{'k': 'MONTH_TR', 'v': MONTH_TR}},
                                     {{'k': 'NUM_CUST', 'v': NUM_CUST}}], lambda x: x.v IS NOT NULL)) AS fields,
       [NUM_ACC_CPT, MONTH_TR, NUM_CUST] AS parts, concat_ws(',', NUM_ACC_CPT, MONTH_TR, NUM_CUST) AS parts_text
FROM ({_LEDGER_ROWS_TEXT_SQL})
"""
