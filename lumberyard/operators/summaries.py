"""Reports that are answered from small mergeable summaries of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumberyard.functions.jsonmaps import parsed_rows
from lumberyard.functions.text import is_digits
from lumberyard.operators.behaviour import event_details

#: Registers of a device sketch, as a power of two: an error of about 0.8 %.
SKETCH_BITS = 14


def daily_device_sketches(device_days: DataFrame) -> DataFrame:
    """One distinct-count sketch of the devices (``mid``) of each ``log_date``."""
    return device_days.groupBy("log_date").agg(F.hll_sketch_agg("mid", SKETCH_BITS).alias("devices"))


def rolling_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimated devices active in the 7 and 30 days that end with each day of ``sketches``.

    A day may have several sketches, also repeated ones: a union counts each device once."""
    ahead = F.posexplode(F.sequence(F.col("log_date"), F.date_add("log_date", 29)))
    spread = sketches.select("devices", ahead.alias("days_ago", "log_date"))
    return (spread.groupBy("log_date")
            .agg(F.min("days_ago").alias("newest"),
                 F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("days_ago") < 7, F.col("devices")))).alias("week"),
                 F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("month"))
            .where("newest = 0")
            .select("log_date", F.col("week").cast("double").alias("devices_7d"), F.col("month").cast("double").alias("devices_30d")))


def loading_time_percentiles(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and slow tail of successful loads per app version (``vn``) and network (``nw``).

    Quantile summaries are merged before the shuffle, so a common version is no burden;
    an estimate's rank is wrong by at most 1 / ``accuracy``."""
    details = event_details(events, ["loading"], "action:string,loading_time:string", ["vn", "nw"])
    text = F.col("kv.loading_time")
    load = F.struct("vn", "nw", F.when((F.col("kv.action") == "2") & is_digits(text, 1, 18), text.try_cast("bigint")).alias("ms"))
    loads = parsed_rows(details, [], load, lambda r: r["ms"].isNotNull(), "r").select("r.*")
    return (loads.groupBy("vn", "nw")
            .agg(F.count("*").alias("loads"), F.percentile_approx("ms", [0.5, 0.9, 0.99], accuracy).alias("p"), F.max("ms").alias("slowest"))
            .select("vn", "nw", "loads", *[F.col("p")[i].cast("double").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
                    "slowest"))
