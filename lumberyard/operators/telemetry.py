"""Salted telemetry scans and time conversions.

Telemetry rows are spread over 76 salt buckets so that writes to one channel do not
hit one region.  A scan request names a channel (system, station, message, sink,
source) and an open time interval; it must see every bucket.  Here the buckets are a
column: one scan of the table, joined to the requests, covers all of them at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumberyard.functions import times as T
from lumberyard.operators.timelines import longest_gaps

CHANNEL = ["system_id", "station_id", "msg_id", "sink_id", "source_id"]


def request_bounds(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", *CHANNEL,
                           T.parse_request_time(F.col("start_time")).alias("_start"),
                           T.parse_request_time(F.col("end_time")).alias("_end"))


def salted_range_scan(telemetry: DataFrame, requests: DataFrame) -> DataFrame:
    """Every (request, telemetry row) with equal channel ids and start < t < end.

    Spark broadcasts the requests while they are small, so the large, station-skewed
    telemetry side is not shuffled."""
    reqs = request_bounds(requests).where(F.col("_start") < F.col("_end"))
    tel = (telemetry.select("record_id", "salt", "event_time", "payload", *CHANNEL)
           .withColumn("_t", T.parse_compact(F.col("event_time")))
           .where(F.col("_t").isNotNull()))
    r = reqs.alias("r")
    t = tel.alias("t")
    cond = [F.col(f"r.{c}") == F.col(f"t.{c}") for c in CHANNEL]
    cond += [F.col("t._t") > F.col("r._start"), F.col("t._t") < F.col("r._end")]
    return t.join(r, cond, "inner").select("r.request_id", "t.record_id", "t.salt",
                                           "t.event_time", "t.payload")


def salted_scan_counts(telemetry: DataFrame, requests: DataFrame) -> DataFrame:
    """Matches and distinct salt buckets per request, zero for requests without matches."""
    per_req = (salted_range_scan(telemetry, requests)
               .groupBy("request_id")
               .agg(F.count(F.lit(1)).alias("matches"), F.count_distinct("salt").alias("salts")))
    return (requests.select("request_id")
            .join(per_req, "request_id", "left")
            .select("request_id", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
                    F.coalesce("salts", F.lit(0)).cast("long").alias("salts")))


def convert_times(telemetry: DataFrame) -> DataFrame:
    """Compact event times as timestamp, epoch ms, ISO-like text and day text."""
    ts = T.parse_compact(F.col("event_time"))
    return (telemetry.select("record_id", ts.alias("event_ts"))
            .select("record_id", "event_ts",
                    F.unix_millis("event_ts").alias("epoch_ms"),
                    F.date_format("event_ts", "yyyy-MM-dd HH:mm:ss.SSS").alias("iso_text"),
                    F.date_format("event_ts", "yyyyMMdd").alias("day_text")))


def request_time_keys(requests: DataFrame) -> DataFrame:
    """Request times re-rendered as 17-digit compact keys."""
    return requests.select(
        "request_id",
        T.compact_key(T.parse_request_time(F.col("start_time"))).alias("start_key"),
        T.compact_key(T.parse_request_time(F.col("end_time"))).alias("end_key"))


def shift_times(telemetry: DataFrame) -> DataFrame:
    ts = T.parse_compact(F.col("event_time"))
    return telemetry.select(
        "record_id",
        T.minus_months_clamped(ts, 1).alias("minus_month"),
        F.timestamp_add("DAY", F.lit(2), ts).alias("plus_days"),
        F.timestamp_add("HOUR", F.lit(-3), ts).alias("minus_hours"))


def set_time_fields(telemetry: DataFrame) -> DataFrame:
    ts = T.parse_compact(F.col("event_time"))
    return telemetry.select("record_id",
                            T.set_month_clamped(ts, 2).alias("set_month"),
                            T.set_month_exact(ts, 4).alias("set_april_day"))


def lookback_start(telemetry: DataFrame, months: int = 6) -> DataFrame:
    days = (telemetry.select(F.to_date(T.parse_compact(F.col("event_time"))).alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    return days.select("day", T.lookback_start(F.col("day"), months).alias("lookback"))


def scan_silences(telemetry: DataFrame, requests: DataFrame, slice_ms: int = 3_600_000) -> DataFrame:
    """Per scan request: its matches and the longest time without one between its two ends.

    Of equally long silences the earliest counts.  An interval that is empty or cannot be
    read has no silence."""
    matches = (salted_range_scan(telemetry, requests)
               .groupBy("request_id", F.unix_millis(T.parse_compact(F.col("event_time"))).alias("at"))
               .agg(F.count("*").alias("records")))
    valid = request_bounds(requests).where(F.col("_start") < F.col("_end"))
    ends = valid.select("request_id", F.explode(F.array(F.unix_millis("_start"), F.unix_millis("_end"))).alias("at"),
                        F.lit(0).cast("long").alias("records"))
    moments = matches.unionByName(ends)
    counts = moments.groupBy("request_id").agg(F.sum("records").alias("records"))
    return (requests.select("request_id").join(counts, "request_id", "left")
            .join(longest_gaps(moments, ["request_id"], "at", slice_ms), "request_id", "left")
            .select("request_id", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                    F.col("gap").alias("longest_silence_ms"), F.timestamp_millis("since").alias("silence_start")))
