"""App-log warehouse jobs: ingest, quality report, start and event tables, daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumberyard.operators import applog as ops
from lumberyard.operators import summaries
from lumberyard.session import new_run_dir, use_utc
from lumberyard.sources.tables import read_table


def _kept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_and_route(read_table(spark, data_dir, "app_log").select("line_id", "log_date", "line"))


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write a Parquet table with one folder per value of ``partition_cols``.

    No shuffle before the write: log files arrive one per day, so each task holds
    one day's lines and writes a file per (day, kind) it meets, and Spark sorts each
    task's rows by the partition columns so only one file is open at a time.  A
    shuffle here would move the whole table (and a range partitioner would first
    run the JSON parsing a second time to sample it)."""
    (df.write.mode("errorifexists")
     .option("maxRecordsPerFile", 5_000_000)
     .partitionBy(*partition_cols).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: str, columns: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*columns)


def applog_clean_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw lines, drop failures, and write survivors to one folder per topic,
    partitioned by log day.  Returns the routed lines read back."""
    kept = _kept_lines(spark, data_dir)
    out = new_run_dir(spark, "routed_logs")
    write_partitioned(kept, out, ["topic", "log_date"])
    return read_partitioned(spark, out, "line_id bigint, line string, topic string, log_date date",
                            ["line_id", "log_date", "topic", "line"])


def log_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count of raw lines per topic and validation outcome."""
    return ops.line_quality(read_table(spark, data_dir, "app_log").select("log_date", "line"))


START_LOG_SCHEMA = "line_id bigint, " + ", ".join(f"{c} string" for c in ops.START_FIELDS) + \
    ", log_date date"


def start_log_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.start_log_rows(_kept_lines(spark, data_dir))


def start_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 24-column start-log table, written partitioned by log day."""
    out = new_run_dir(spark, "start_log")
    write_partitioned(start_log_frame(spark, data_dir), out, ["log_date"])
    return read_partitioned(spark, out, START_LOG_SCHEMA, ["line_id", "log_date"] + ops.START_FIELDS)


BASE_COLUMNS = ["line_id", "log_date", "st"] + ops.COMMON_FIELDS + ["et"]
BASE_SCHEMA = "line_id bigint, st string, " + ", ".join(f"{c} string" for c in ops.COMMON_FIELDS) + \
    ", et string, log_date date"


def event_base_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.event_base_rows(_kept_lines(spark, data_dir))


def event_base_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base table of kept event lines, written partitioned by log day.

    The same extraction is registered for SQL as ``base_field(line, key)``."""
    from lumberyard.functions.sql import register_log_functions
    register_log_functions(spark)
    out = new_run_dir(spark, "event_base")
    write_partitioned(event_base_frame(spark, data_dir), out, ["log_date"])
    return read_partitioned(spark, out, BASE_SCHEMA, BASE_COLUMNS)


EVENT_COLUMNS = ["line_id", "log_date", "mid", "uid", "st", "event_pos", "event_name", "ett",
                 "event_json"]
EVENT_SCHEMA = ("line_id bigint, mid string, uid string, st string, event_pos int, ett string, "
                "event_json string, log_date date, event_name string")


def event_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.explode_events(event_base_frame(spark, data_dir))


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """An event table written by :func:`event_explode`."""
    return read_partitioned(spark, path, EVENT_SCHEMA, EVENT_COLUMNS)


def event_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event of each kept event line, written partitioned by day and kind.

    The kind is also kept as a data column, since a folder name cannot tell an empty
    name from a missing one.

    The explode is also registered for SQL as the table function ``event_rows(et)``."""
    from lumberyard.functions.sql import register_log_functions
    register_log_functions(spark)
    out = new_run_dir(spark, "events")
    events = event_frame(spark, data_dir).withColumn("event_kind", F.col("event_name"))
    write_partitioned(events, out, ["log_date", "event_kind"])
    return read_partitioned(spark, out, EVENT_SCHEMA, EVENT_COLUMNS)


def _event_kind_job(kind: str):
    text_fields, int_fields = ops.EVENT_KINDS[kind]
    columns = ["line_id", "event_pos", "log_date", "mid", "uid", "server_time", "event_time"] + \
        text_fields + int_fields
    schema = ("line_id bigint, event_pos int, mid string, uid string, server_time bigint, "
              "event_time bigint, " + ", ".join([f"`{f}` string" for f in text_fields]
                                                + [f"`{f}` int" for f in int_fields])
              + ", log_date date")

    def job(spark: SparkSession, data_dir: str, events_path: str | None = None) -> DataFrame:
        events = read_events(spark, events_path) if events_path else event_frame(spark, data_dir)
        out = new_run_dir(spark, f"event_{kind}")
        write_partitioned(ops.event_kind_rows(events, kind), out, ["log_date"])
        return read_partitioned(spark, out, schema, columns)

    job.__name__ = f"{kind}_event_table"
    job.__qualname__ = job.__name__
    job.__doc__ = (f"Typed '{kind}' event table, written partitioned by log day.\n\n"
                   "With ``events_path`` (a table written by :func:`event_explode`) only the "
                   f"'{kind}' partitions of that table are read.")
    return job


display_event_table = _event_kind_job("display")
newsdetail_event_table = _event_kind_job("newsdetail")
loading_event_table = _event_kind_job("loading")
ad_event_table = _event_kind_job("ad")
notification_event_table = _event_kind_job("notification")
active_background_event_table = _event_kind_job("active_background")
error_event_table = _event_kind_job("error")
comment_event_table = _event_kind_job("comment")
favorites_event_table = _event_kind_job("favorites")
praise_event_table = _event_kind_job("praise")


def daily_event_kind_counts(spark: SparkSession, data_dir: str,
                            events_path: str | None = None) -> DataFrame:
    """Events and distinct devices per log day and event kind (from ``events_path``
    when an event table has been written)."""
    events = read_events(spark, events_path) if events_path else event_frame(spark, data_dir)
    return ops.daily_event_kind_counts(events)


def device_daily_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """App starts and distinct users per device and log day."""
    return ops.device_daily_starts(start_log_frame(spark, data_dir))


def approx_daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active devices per log day over start and event lines."""
    return ops.approx_daily_active_devices(_kept_lines(spark, data_dir))


SKETCH_SCHEMA = "devices binary, log_date date"


def add_device_sketches(lines: DataFrame, path: str) -> None:
    """Store a summary of the devices in some days' log lines below ``path``, one per day.

    Adding a day again does no harm, and earlier lines are not read."""
    summaries.daily_device_sketches(ops.line_devices(ops.clean_and_route(lines))).write.mode("append").partitionBy("log_date").parquet(path)


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly active devices for each log day, from stored daily summaries."""
    path = new_run_dir(spark, "device_sketches")
    add_device_sketches(read_table(spark, data_dir, "app_log").select("line_id", "log_date", "line"), path)
    return summaries.rolling_active_devices(spark.read.schema(SKETCH_SCHEMA).parquet(path))


def loading_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long successful loads take per app version and network type."""
    return summaries.loading_time_percentiles(ops.explode_events(event_base_frame(spark, data_dir), extra=("vn", "nw")))


EVENT_LINE_SCHEMA = "line_id bigint, log_date date, server_time bigint, line string, server_date date"


def load_event_lines(spark: SparkSession, lines: DataFrame, path: str) -> None:
    """Add one log file's event lines to the table at ``path``, by the day they were sent.

    Of equal texts the smallest ``line_id`` counts.  Texts that the table already holds are
    left out, so loading a file again, or after it stopped half way, changes nothing.  A text
    carries its own time, so only the days that the file's lines were sent on are compared."""
    sent = ops.sent_lines(ops.clean_and_route(lines))
    first, last = sent.agg(F.min("server_date"), F.max("server_date")).first()
    if first is None:
        return
    known = (spark.read.schema(EVENT_LINE_SCHEMA).parquet(path)
             .where(F.col("server_date").between(first, last)).select(F.unhex(F.sha2("line", 256)).alias("digest")))
    copy = F.row_number().over(Window.partitionBy("digest").orderBy("line_id"))
    new = sent.join(known, "digest", "left_anti").withColumn("copy", copy).where("copy = 1").drop("copy", "digest")
    new.write.mode("append").partitionBy("server_date").parquet(path)


def load_event_lines_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event lines arranged by the day they were sent, loaded one daily log file after the other."""
    use_utc(spark)
    path = new_run_dir(spark, "event_lines")
    spark.createDataFrame([], EVENT_LINE_SCHEMA).write.partitionBy("server_date").parquet(path)
    log = read_table(spark, data_dir, "app_log").select("line_id", "log_date", "line")
    for (day,) in log.select("log_date").distinct().orderBy("log_date").collect():
        load_event_lines(spark, log.where(F.col("log_date") == day), path)
    return read_partitioned(spark, path, EVENT_LINE_SCHEMA, ["server_date", "line_id", "log_date", "server_time", "line"])


# DuckDB statements of the same results, used by the tests (tables as views by name).
_LINE_RULES_SQL = r"""
  SELECT line_id, log_date, line,
         coalesce(contains(line, 'start'), false) AS is_start,
         regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '\|+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\|+$', ''), '|') END AS parts
  FROM app_log"""

_VALIDITY_SQL = f"""
  SELECT line_id, log_date, line,
         CASE WHEN is_start THEN 'topic_start' ELSE 'topic_event' END AS topic,
         coalesce(CASE WHEN is_start THEN starts_with(t, '{{') AND ends_with(t, '}}')
              ELSE len(parts) = 2 AND regexp_full_match(parts[1], '[0-9]{{13}}')
                   AND starts_with(regexp_replace(parts[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '{{')
                   AND ends_with(regexp_replace(parts[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '}}')
              END, false) AS is_valid
  FROM ({_LINE_RULES_SQL})"""

APPLOG_CLEAN_ROUTE_SQL = f"""
SELECT line_id, log_date, topic, line FROM ({_VALIDITY_SQL}) WHERE is_valid
"""

LOAD_EVENT_LINES_BY_DAY_SQL = f"""
SELECT CAST(make_timestamp(CAST(line[:13] AS BIGINT) * 1000) AS DATE) AS server_date, line_id, log_date,
       CAST(line[:13] AS BIGINT) AS server_time, line
FROM ({APPLOG_CLEAN_ROUTE_SQL}) WHERE topic = 'topic_event'
QUALIFY row_number() OVER (PARTITION BY line ORDER BY log_date, line_id) = 1
"""

LOG_LINE_QUALITY_SQL = f"""
SELECT log_date, topic, is_valid, count(*) AS lines FROM ({_VALIDITY_SQL}) GROUP BY 1, 2, 3
"""


def late_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event lines that arrived in a later day's file, per log day and server day."""
    use_utc(spark)
    return ops.late_event_lines(_kept_lines(spark, data_dir))


def repeated_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per log day and how many repeat an earlier line's exact text."""
    return ops.repeated_lines(read_table(spark, data_dir, "app_log").select("line_id", "log_date", "line"))


LATE_EVENT_LINES_SQL = f"""
WITH k AS ({APPLOG_CLEAN_ROUTE_SQL}),
b AS (SELECT log_date, split_part(line, '|', 1) AS st FROM k WHERE topic = 'topic_event'),
s AS (SELECT log_date, CAST(make_timestamp(CAST(st AS BIGINT) * 1000) AS DATE) AS server_day
      FROM b WHERE regexp_full_match(st, '[0-9]{{13}}'))
SELECT log_date, server_day, count(*) AS lines, CAST(date_diff('day', server_day, log_date) AS INTEGER) AS days_late
FROM s WHERE server_day < log_date GROUP BY 1, 2
"""

REPEATED_LOG_LINES_SQL = """
WITH f AS (SELECT line, min(line_id) AS first_id FROM app_log WHERE line IS NOT NULL GROUP BY line)
SELECT a.log_date, count(*) AS lines,
       count(*) FILTER (WHERE a.line IS NOT NULL AND a.line_id <> f.first_id) AS repeated_lines
FROM app_log a LEFT JOIN f ON a.line = f.line GROUP BY a.log_date
"""


def hourly_event_kind_counts(spark: SparkSession, data_dir: str,
                             events_path: str | None = None) -> DataFrame:
    """Events and distinct devices per UTC server hour and event kind."""
    use_utc(spark)
    events = read_events(spark, events_path) if events_path else event_frame(spark, data_dir)
    return ops.hourly_event_kind_counts(events)
