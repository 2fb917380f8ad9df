"""Jobs about device behaviour against a plain-Python reading of the log."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from lumberyard.plans import applog, messages
from tests.compare import assert_same
from tests.test_applog_bruteforce import  plain_reading

__all__ = ["plain_reading"]
DAY_MS = 86_400_000


@pytest.fixture(scope="module")
def plain_events(plain_reading):
    """Per event: line, position, log day, device, app version, kind, time and kv fields."""
    kept, base, events = plain_reading
    day = {line_id: d for line_id, d, _, _ in kept}
    out = []
    for (line_id, pos), (en, ett, el) in events.items():
        kv = el.get("kv") if isinstance(el.get("kv"), dict) else {}
        time = int(ett) if ett is not None and re.fullmatch("[0-9]{1,18}", ett) else None
        out.append((line_id, pos, day[line_id], base[line_id][1], base[line_id][4], en, time, kv))
    return out


def credit(touches, within=DAY_MS):
    """Brute force: for each view the latest click of its device."""
    clicks = defaultdict(list)
    for mid, time, touch, activity, line_id, pos in touches:
        if touch == "click":
            clicks[mid].append((time, line_id, pos, activity))
    views = Counter()
    for mid, time, touch, *_ in touches:
        before = [c for c in clicks[mid] if c[0] <= time] if touch == "view" else []
        if before and time - max(before)[0] <= within:
            views[(mid, max(before)[3])] += 1
    return views


def test_records_of_a_key_share_a_partition(spark, sf_dir, duck):
    rows = messages.repartition_topics_by_key(spark, sf_dir)
    assert_same(rows.drop("partition"), duck, messages.REPUBLISHED_SQL)
    places = defaultdict(set)
    for r in rows.where("key IS NOT NULL").collect():
        places[r.key].add(r.partition)
    assert all(len(p) == 1 for p in places.values()) and set().union(*places.values()) == {0, 1, 2}


def test_loading_a_log_file_again_changes_nothing(spark, tmp_path):
    # The log lines are made up for the test.
    line = '%d|{"cm":{"mid":"1"},"et":[]}'
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    files = [[(2, line % 1709251200000), (1, line % 1709251200000), (3, "junk")],
             [(4, line % 1709251200000), (5, line % 1709251199999), (6, line % 1709337600000)]]
    path = str(tmp_path / "lines")
    spark.createDataFrame([], applog.EVENT_LINE_SCHEMA).write.partitionBy("server_date").parquet(path)
    for i in (0, 0, 1, 0, 1):
        rows = [(line_id, days[i], text) for line_id, text in files[i]]
        applog.load_event_lines(spark, spark.createDataFrame(rows, "line_id long, log_date date, line string"), path)
    got = {(r.line_id, str(r.server_date)) for r in spark.read.schema(applog.EVENT_LINE_SCHEMA).parquet(path).collect()}
    assert got == {(1, "2024-03-01"), (5, "2024-02-29"), (6, "2024-03-02")}
