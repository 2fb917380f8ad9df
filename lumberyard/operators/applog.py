"""Mobile app-log ETL: validate, route, flatten and explode collected log lines.

Two line formats arrive in the same daily files:

* start line: one flat JSON object with the 17 common fields and 7 start fields;
* event line: ``<13-digit server epoch ms>|{"cm": {...}, "ap": "app", "et": [...]}``.

Everything here is a column expression (no Python workers), so each function runs
inside whole-stage code generation and works unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumberyard.functions.jsonmaps import (INEXACT_NUMBER, ends_with_object, object_elements_sql, object_schema, parsed_rows,
                                           quoted_numbers, single_object_sql, struct_schema)
from lumberyard.functions.text import is_digits, jtrim

TOPIC_START = "topic_start"
TOPIC_EVENT = "topic_event"

# The 17 common fields, in the order the base table lists them.
COMMON_FIELDS = ["mid", "uid", "vc", "vn", "l", "sr", "os", "ar", "md", "ba", "sv",
                 "g", "hw", "t", "nw", "ln", "la"]

# Start-log table columns, in table order: common fields, then the start fields.
START_FIELDS = ["mid", "uid", "g", "vc", "vn", "sv", "os", "l", "sr", "ar", "md", "ba",
                "hw", "nw", "t", "ln", "la", "entry", "open_ad_type", "action",
                "loading_time", "detail", "extend1", "en"]

# kv fields of each event kind; the integer fields are JSON integers, the rest text.
EVENT_KINDS: dict[str, tuple[list[str], list[str]]] = {
    "display": (["action", "goodsid", "place", "extend1", "category"], []),
    "newsdetail": (["entry", "action", "goodsid", "showtype", "news_staytime",
                    "loading_time", "type1", "category"], []),
    "loading": (["action", "loading_time", "loading_way", "extend1", "extend2", "type",
                 "type1"], []),
    "ad": (["entry", "action", "contentType", "displayMills", "itemId", "activityId"], []),
    "notification": (["action", "type", "ap_time", "content"], []),
    "active_background": (["active_source"], []),
    "error": (["errorBrief", "errorDetail"], []),
    "comment": (["content", "addtime"], ["comment_id", "userid", "p_comment_id",
                                         "other_id", "praise_count", "reply_count"]),
    "favorites": (["add_time"], ["id", "course_id", "userid"]),
    "praise": (["add_time"], ["id", "userid", "target_id", "type"]),
}


def is_start_line(line: Column) -> Column:
    """Routing test: a line mentioning ``start`` anywhere is a start line."""
    return F.coalesce(line.contains("start"), F.lit(False))


def json_object_shape(text: Column) -> Column:
    """Trimmed text starts with ``{`` and ends with ``}``; the JSON is not parsed."""
    t = jtrim(text)
    return t.startswith("{") & t.endswith("}")


def valid_start_line(line: Column) -> Column:
    return F.coalesce(json_object_shape(line), F.lit(False))


# An event line: exactly 13 ASCII digits, '|', then one piece whose trimmed text starts
# with '{' and ends with '}' and holds no '|', then only trailing '|' (empty pieces).
# Equivalent to splitting on '|' with trailing empty pieces dropped and checking the
# two pieces, but one anchored regex pass per line.
EVENT_LINE_PATTERN = "\\A[0-9]{13}\\|[\\x00-\\x20]*\\{[^|]*\\}[\\x00-\\x20]*\\|*\\z"


def valid_event_line(line: Column) -> Column:
    """Exactly two ``|`` pieces (trailing empty pieces dropped); 13 digits, then JSON shape."""
    return F.coalesce(line.rlike(EVENT_LINE_PATTERN), F.lit(False))


def with_topic_and_validity(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``topic`` (routing) and ``is_valid`` (the cleaning rule of that topic)."""
    line = F.col(line_col)
    start = is_start_line(line)
    return (lines
            .withColumn("topic", F.when(start, F.lit(TOPIC_START)).otherwise(F.lit(TOPIC_EVENT)))
            .withColumn("is_valid", F.when(start, valid_start_line(line))
                        .otherwise(valid_event_line(line))))


def clean_and_route(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep the lines that pass their topic's validation, tagged with ``topic``."""
    return (with_topic_and_validity(lines, line_col)
            .where(F.col("is_valid"))
            .drop("is_valid"))


def line_quality(lines: DataFrame) -> DataFrame:
    """Per (log_date, topic, is_valid): how many raw lines arrived."""
    return (with_topic_and_validity(lines)
            .groupBy("log_date", "topic", "is_valid")
            .agg(F.count(F.lit(1)).alias("lines")))


def start_log_rows(kept: DataFrame) -> DataFrame:
    """Kept start lines to the 24-column start-log table (text fields as written).

    Lines whose trimmed text is not one JSON object give no row; a repeated field
    keeps its last value."""
    body = jtrim(F.col("line"))
    starts = (kept.where(F.col("topic") == TOPIC_START)
              .select("line_id", "log_date", F.when(body.rlike(INEXACT_NUMBER), quoted_numbers(body)).otherwise(body).alias("_body")))
    fields = ",".join(f"`{f}`:string" for f in START_FIELDS)
    parsed = F.from_json(F.expr(single_object_sql("_body")), object_schema(fields))
    return (parsed_rows(starts, ["line_id", "log_date"], parsed, ends_with_object, "_f")
            .select("line_id", "log_date", *[F.col("_f")[0].getField(k).alias(k) for k in START_FIELDS]))


def _event_parts(line: Column) -> tuple[Column, Column]:
    """Text before the first ``|`` and the trimmed text after it (``''`` without a pipe)."""
    pos = F.instr(line, "|")
    head = F.when(pos > 0, F.substring_index(line, "|", 1)).otherwise(line)
    body = F.when(pos > 0, F.substr(line, pos + F.lit(1))).otherwise(F.lit(""))
    return head, jtrim(body)


def parse_event_lines(lines: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    """``keep`` columns plus ``_head``, ``_ok``, the parsed body ``_j`` and ``_cm``.

    The body is parsed once, in its own projection, and ``cm`` is read as a struct
    of the 17 common fields in the next one; the field lookups that follow read that
    struct instead of re-parsing per field.  A ``cm`` that is not an object gives an
    empty field set without spoiling the rest of the line.  As struct fields, a
    repeated key keeps its last value and names match case-sensitively.

    Few bodies have numbers that a JSON reader would respell, or an ``et`` that is a string;
    these alone are read once more, for ``_exact`` common fields or the ``_et`` in quotes."""
    head, body = _event_parts(F.col(line_col))
    staged = lines.select(*keep, head.alias("_head"), body.alias("_body"),
                          F.when(body.rlike(INEXACT_NUMBER), quoted_numbers(body)).alias("_quoted"),
                          F.when(body.rlike(r'"et"\s*:\s*"'), body).alias("_text_et"))
    parsed = staged.select(*keep, "_head", json_object_shape(F.col("_body")).alias("_shape"),
                           F.from_json(F.expr(single_object_sql("_body")), object_schema("cm:string,et:string")).alias("_a"),
                           F.from_json(F.expr(single_object_sql("_quoted")), object_schema(f"cm:{struct_schema(COMMON_FIELDS)}")).alias("_exact"),
                           F.from_json(F.expr(single_object_sql("_text_et")), object_schema("et:variant")).alias("_et"))
    ok = F.coalesce(F.col("_shape"), F.lit(False)) & ends_with_object(F.col("_a"))
    return parsed.select(*keep, "_head", ok.alias("_ok"), F.get("_a", F.lit(0)).alias("_j"),
                         F.to_json(F.get("_et", F.lit(0)).getField("et")).alias("_et"),
                         F.coalesce(F.get("_exact", F.lit(0)).getField("cm"),
                                    F.from_json(F.get("_a", F.lit(0)).getField("cm"), struct_schema(COMMON_FIELDS))).alias("_cm"))


def base_field_columns() -> list[Column]:
    """``st``, the 17 common fields and ``et`` from :func:`parse_event_lines` output."""
    ok, cm = F.col("_ok"), F.col("_cm")
    cols = [F.when(ok, jtrim(F.col("_head"))).otherwise(F.lit("")).alias("st")]
    cols += [F.when(ok, F.coalesce(cm.getField(k), F.lit(""))).otherwise(F.lit("")).alias(k)
             for k in COMMON_FIELDS]
    cols.append(F.when(ok, F.coalesce("_et", F.col("_j.et"), F.lit(""))).otherwise(F.lit("")).alias("et"))
    return cols


def event_base_rows(kept: DataFrame) -> DataFrame:
    """Kept event lines to the base table: server time, common fields, raw event array."""
    events = kept.where(F.col("topic") == TOPIC_EVENT)
    return (parse_event_lines(events, ["line_id", "log_date"])
            .select("line_id", "log_date", *base_field_columns()))


def explode_events(base: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``et`` that is an object with a non-null ``en`` field.

    Each element keeps its own JSON text; only ``en`` and ``ett`` are read from it.
    ``extra`` names further columns of ``base`` to carry along."""
    arr = F.expr(object_elements_sql("et"))
    line = ["line_id", "log_date", "mid", "uid", "st", *extra]
    exploded = base.select(*line, F.posexplode(arr).alias("event_pos", "event_json"))
    head = F.from_json(F.col("event_json"), "struct<en:string,ett:string>")
    return (parsed_rows(exploded, [*line, "event_pos", "event_json"], head, lambda x: x.getField("en").isNotNull(), "_e")
            .select(*line,
                    F.col("event_pos").cast("int").alias("event_pos"),
                    F.col("_e.en").alias("event_name"),
                    F.col("_e.ett").alias("ett"),
                    "event_json"))


def event_kind_rows(events: DataFrame, kind: str) -> DataFrame:
    """Typed table of one event kind from exploded events."""
    text_fields, int_fields = EVENT_KINDS[kind]
    kv_schema = ",".join([f"`{f}`:string" for f in text_fields]
                         + [f"`{f}`:int" for f in int_fields])
    kv = F.from_json(F.col("event_json"), f"struct<kv:struct<{kv_schema}>>").getField("kv")
    st, ett = F.col("st"), F.col("ett")
    return (events.where(F.col("event_name") == kind)
            .select("line_id", "event_pos", "log_date", "mid", "uid",
                    F.when(is_digits(st, 13), st.cast("bigint")).alias("server_time"),
                    F.when(is_digits(ett, 1, 18), ett.cast("bigint")).alias("event_time"),
                    kv.alias("_kv"))
            .select("line_id", "event_pos", "log_date", "mid", "uid", "server_time",
                    "event_time",
                    *[F.col("_kv").getField(f).alias(f) for f in text_fields + int_fields]))


def daily_event_kind_counts(events: DataFrame) -> DataFrame:
    """Events and distinct devices per (log_date, event_name)."""
    return (events.groupBy("log_date", "event_name")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("mid").alias("devices")))


def device_daily_starts(starts: DataFrame) -> DataFrame:
    """App starts and distinct non-empty users per (log_date, device)."""
    uid = F.col("uid")
    return (starts.where(F.col("mid").isNotNull())
            .groupBy("log_date", "mid")
            .agg(F.count(F.lit(1)).alias("starts"),
                 F.count_distinct(F.when(uid != "", uid)).alias("users")))


def line_devices(kept: DataFrame) -> DataFrame:
    """``(log_date, mid)`` of every kept line, from one pass over the lines.

    Start lines give the top-level ``mid`` of their object, event lines the ``mid``
    of ``cm``.  Each line is parsed once, for its own kind and with only the fields
    needed, in a projection of its own (a parse referenced several times inside a
    conditional would be re-run per reference).  Lines that give no device
    (unparsable, absent, null or ``''``) are dropped."""
    is_start = F.col("topic") == TOPIC_START
    _, body = _event_parts(F.col("line"))
    staged = kept.select("log_date", "topic", F.when(is_start, jtrim(F.col("line"))).otherwise(body).alias("_body"))
    whole = F.expr(single_object_sql("_body"))
    parsed = staged.select(
        "log_date",
        F.when(is_start, F.from_json(whole, object_schema("mid:string"))).alias("_s"),
        F.when(~is_start & json_object_shape(F.col("_body")),
               F.from_json(whole, object_schema("cm:struct<mid:string>"))).alias("_e"))
    mid = F.coalesce(F.when(ends_with_object(F.col("_s")), F.get("_s", F.lit(0)).getField("mid")),
                     F.when(ends_with_object(F.col("_e")), F.get("_e", F.lit(0)).getField("cm").getField("mid")))
    return parsed_rows(parsed, ["log_date"], mid, lambda m: m.isNotNull() & (m != ""), "mid")


def approx_daily_active_devices(kept: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per day over start and event lines.

    ``rsd=0.01`` puts the required 10% at ten standard errors; with one sketch per
    day its 13 KB cost nothing, and sketches merge partially before the shuffle."""
    return (line_devices(kept).groupBy("log_date")
            .agg(F.approx_count_distinct("mid", rsd).cast("double").alias("devices_estimate")))


def sent_lines(kept: DataFrame) -> DataFrame:
    """Kept event lines with the time and UTC day they were sent, and a digest of their text."""
    sent = F.substring("line", 1, 13).cast("bigint")
    return (kept.where(F.col("topic") == TOPIC_EVENT)
            .select("line_id", "log_date", sent.alias("server_time"), "line",
                    F.to_date(F.timestamp_millis(sent)).alias("server_date"), F.unhex(F.sha2("line", 256)).alias("digest")))


def late_event_lines(kept: DataFrame) -> DataFrame:
    """Per log day and server day: kept event lines collected in a later day's file.

    The server day is the UTC date of the line's 13-digit server time (before the
    first ``|``); lines whose server day precedes their file's ``log_date`` arrived
    late.  ``days_late`` is the gap in days."""
    st = F.substring_index(F.col("line"), "|", 1)
    server_day = F.to_date(F.timestamp_millis(st.cast("bigint")))
    return (kept.where((F.col("topic") == TOPIC_EVENT) & is_digits(st, 13))
            .select("log_date", server_day.alias("server_day"))
            .where(F.col("server_day") < F.col("log_date"))
            .groupBy("log_date", "server_day")
            .agg(F.count(F.lit(1)).alias("lines"))
            .withColumn("days_late", F.datediff("log_date", "server_day")))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Per log day: raw lines, and lines repeating the text of a line with a smaller id.

    Texts are compared by their SHA-256 digest, so the shuffles carry 32 bytes per
    line instead of texts of several kilobytes.  Lines are first counted per
    (text, day), so the window that finds each text's first occurrence runs over at
    most one row per day of a text, however often a text repeats; null lines have no
    text and are not repeats."""
    per_day = (lines.where(F.col("line").isNotNull())
               .groupBy(F.unhex(F.sha2(F.col("line"), 256)).alias("_text"), "log_date")
               .agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first_id")))
    first = F.min("first_id").over(Window.partitionBy("_text"))
    repeats = (per_day.withColumn("_first", first)
               .select("log_date", (F.col("n") - F.when(F.col("first_id") == F.col("_first"), 1)
                                    .otherwise(0)).alias("repeats"))
               .groupBy("log_date").agg(F.sum("repeats").alias("repeated_lines")))
    totals = lines.groupBy("log_date").agg(F.count(F.lit(1)).alias("lines"))
    return (totals.join(repeats, "log_date", "left")
            .select("log_date", "lines",
                    F.coalesce("repeated_lines", F.lit(0)).cast("long").alias("repeated_lines")))


def hourly_event_kind_counts(events: DataFrame) -> DataFrame:
    """Events and distinct devices per UTC server hour and event kind.

    The hour comes from the line's server time, so a line collected in a later day's
    file is counted in the hour it was sent; events whose server time is not 13
    digits are left out."""
    st = F.col("st")
    hour = F.date_trunc("hour", F.timestamp_millis(st.cast("bigint")))
    return (events.where(is_digits(st, 13))
            .groupBy(hour.alias("event_hour"), "event_name")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("mid").alias("devices")))
