"""Telemetry scans and calendar jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumberyard.operators import telemetry as ops
from lumberyard.session import use_utc
from lumberyard.sources.tables import read_table


def _telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "telemetry")


def salted_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry rows answering each scan request, across all salt buckets."""
    return ops.salted_range_scan(_telemetry(spark, data_dir), read_table(spark, data_dir, "scan_requests"))


def salted_scan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches and salt buckets per scan request."""
    return ops.salted_scan_counts(_telemetry(spark, data_dir), read_table(spark, data_dir, "scan_requests"))


def scan_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest time without a record within each scan request."""
    return ops.scan_silences(_telemetry(spark, data_dir), read_table(spark, data_dir, "scan_requests"))


def convert_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.convert_times(_telemetry(spark, data_dir))


def request_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return ops.request_time_keys(read_table(spark, data_dir, "scan_requests"))


def shift_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.shift_times(_telemetry(spark, data_dir))


def set_time_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.set_time_fields(_telemetry(spark, data_dir))


def lookback_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.lookback_start(_telemetry(spark, data_dir), 6)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message timestamps split into date, time of day and day of month, and rebuilt."""
    use_utc(spark)
    m = read_table(spark, data_dir, "broker_messages")
    ts = F.col("timestamp")
    parts = m.select("topic", "partition", "offset", F.to_date(ts).alias("msg_date"),
                     F.date_format(ts, "HH:mm:ss").alias("time_text"),
                     F.dayofmonth(ts).alias("day_of_month"))
    return parts.withColumn(
        "rebuilt", F.to_timestamp(F.concat_ws(" ", F.col("msg_date").cast("string"), "time_text"),
                                  "yyyy-MM-dd HH:mm:ss"))


# DuckDB statements of the same results, used by the tests (tables as views by name).
_EVENT_TS_SQL = ("CASE WHEN regexp_full_match(event_time, '[0-9]{17}') "
                 "THEN try_strptime(event_time, '%Y%m%d%H%M%S%g') END")
_REQ_TS = "try_strptime({x}, '%Y-%m-%d %H:%M:%S:%g')"

SALTED_RANGE_SCAN_SQL = f"""
WITH t AS (SELECT *, {_EVENT_TS_SQL} AS ts FROM telemetry),
r AS (SELECT *, {_REQ_TS.format(x='start_time')} AS s, {_REQ_TS.format(x='end_time')} AS e
      FROM scan_requests)
SELECT r.request_id, t.record_id, t.salt, t.event_time, t.payload
FROM r JOIN t ON r.system_id = t.system_id AND r.station_id = t.station_id AND r.msg_id = t.msg_id
  AND r.sink_id = t.sink_id AND r.source_id = t.source_id AND t.ts > r.s AND t.ts < r.e
"""

SALTED_SCAN_COUNTS_SQL = f"""
WITH m AS ({SALTED_RANGE_SCAN_SQL})
SELECT q.request_id, count(m.record_id) AS matches, count(DISTINCT m.salt) AS salts
FROM scan_requests q LEFT JOIN m ON q.request_id = m.request_id GROUP BY q.request_id
"""

SCAN_SILENCES_SQL = f"""
WITH q AS (SELECT request_id, {_REQ_TS.format(x='start_time')} AS s, {_REQ_TS.format(x='end_time')} AS e FROM scan_requests),
hits AS (SELECT request_id, {_EVENT_TS_SQL} AS moment, 1 AS n FROM ({SALTED_RANGE_SCAN_SQL})),
moments AS (SELECT * FROM hits UNION ALL SELECT request_id, unnest([s, e]), 0 FROM q WHERE s < e),
gaps AS (SELECT *, lag(moment) OVER (PARTITION BY request_id ORDER BY moment) AS since FROM moments),
widest AS (SELECT request_id, sum(n) AS records, max(date_diff('ms', since, moment)) AS ms FROM gaps GROUP BY 1)
SELECT q.request_id, coalesce(records, 0) AS records, ms AS longest_silence_ms,
       (SELECT min(since) FROM gaps g WHERE g.request_id = q.request_id AND date_diff('ms', since, moment) = ms) AS silence_start
FROM q LEFT JOIN widest USING (request_id)
"""

CONVERT_TIMES_SQL = f"""
SELECT record_id, ts AS event_ts, epoch_ms(ts) AS epoch_ms,
       strftime(ts, '%Y-%m-%d %H:%M:%S.%g') AS iso_text, strftime(ts, '%Y%m%d') AS day_text
FROM (SELECT record_id, {_EVENT_TS_SQL} AS ts FROM telemetry)
"""

REQUEST_TIME_KEYS_SQL = f"""
SELECT request_id, strftime({_REQ_TS.format(x='start_time')}, '%Y%m%d%H%M%S%g') AS start_key,
       strftime({_REQ_TS.format(x='end_time')}, '%Y%m%d%H%M%S%g') AS end_key
FROM scan_requests
"""

SHIFT_TIMES_SQL = f"""
SELECT record_id, ts - INTERVAL 1 MONTH AS minus_month, ts + INTERVAL 2 DAY AS plus_days,
       ts - INTERVAL 3 HOUR AS minus_hours
FROM (SELECT record_id, {_EVENT_TS_SQL} AS ts FROM telemetry)
"""

LOOKBACK_START_SQL = f"""
SELECT DISTINCT CAST(ts AS DATE) AS day,
       CAST(CAST(ts AS DATE) - INTERVAL (day(ts)) DAY - INTERVAL 6 MONTH AS DATE) AS lookback
FROM (SELECT {_EVENT_TS_SQL} AS ts FROM telemetry) WHERE ts IS NOT NULL
"""

CALENDAR_PARTS_SQL = """
SELECT topic, partition, "offset", CAST("timestamp" AS DATE) AS msg_date,
       strftime("timestamp", '%H:%M:%S') AS time_text, CAST(day("timestamp") AS INTEGER) AS day_of_month,
       date_trunc('second', "timestamp") AS rebuilt
FROM broker_messages
"""

SET_TIME_FIELDS_SQL = f"""
SELECT record_id, ts + to_months(2 - month(ts)) AS set_month,
       CASE WHEN day(ts + to_months(4 - month(ts))) = day(ts) THEN ts + to_months(4 - month(ts)) END
         AS set_april_day
FROM (SELECT record_id, {_EVENT_TS_SQL} AS ts FROM telemetry)
"""
