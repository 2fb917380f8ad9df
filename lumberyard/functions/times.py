"""Calendar helpers for compact and delimited time texts.

All functions assume the session time zone is UTC (jobs pin it with
:func:`lumberyard.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lumberyard.functions.text import is_digits

COMPACT_FORMAT = "yyyyMMddHHmmssSSS"
REQUEST_PATTERN = "\\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}\\z"


def parse_compact(text: Column) -> Column:
    """``yyyyMMddHHmmssSSS`` (exactly 17 digits) to a timestamp; otherwise null.

    Spark formats but does not parse adjacent millisecond digits, so a dot is put
    before them."""
    dotted = F.concat(F.substr(text, F.lit(1), F.lit(14)), F.lit("."), F.substr(text, F.lit(15), F.lit(3)))
    return F.when(is_digits(text, 17), F.try_to_timestamp(dotted, F.lit("yyyyMMddHHmmss.SSS")))


def parse_request_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss:SSS`` to a timestamp; otherwise null."""
    return F.when(text.rlike(REQUEST_PATTERN),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss:SSS")))


def compact_key(ts: Column) -> Column:
    """Timestamp rendered as the 17-digit key ``yyyyMMddHHmmssSSS``."""
    return F.date_format(ts, COMPACT_FORMAT)


def minus_months_clamped(ts: Column, months: int) -> Column:
    """Calendar month shift; the day is clamped to the target month's end."""
    return F.timestamp_add("MONTH", F.lit(-months), ts)


def set_month_clamped(ts: Column, month: int) -> Column:
    """Same time with the month set; the day is clamped to that month's end."""
    return F.timestamp_add("MONTH", F.lit(month) - F.month(ts), ts)


def set_month_exact(ts: Column, month: int) -> Column:
    """Same day and time with the month set; null when that day does not exist."""
    moved = set_month_clamped(ts, month)
    return F.when(F.dayofmonth(moved) == F.dayofmonth(ts), moved)


def lookback_start(day: Column, months: int = 6) -> Column:
    """Last day of the month before ``day``, minus ``months`` months (clamped)."""
    return F.add_months(F.date_sub(day, F.dayofmonth(day)), -months)


def reformat_time(text: Column, from_format: str, to_format: str) -> Column:
    """Time text in ``from_format`` re-rendered in ``to_format``; null when it does not parse.

    ``epoch_ms`` as either format means milliseconds since 1970-01-01 UTC."""
    if from_format == "epoch_ms":
        ts = F.timestamp_millis(text.try_cast("bigint"))
    elif from_format == COMPACT_FORMAT:
        ts = parse_compact(text)
    else:
        ts = F.try_to_timestamp(text, F.lit(from_format))
    if to_format == "epoch_ms":
        return F.unix_millis(ts).cast("string")
    return F.date_format(ts, to_format)
