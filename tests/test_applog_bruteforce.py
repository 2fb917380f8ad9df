"""App-log jobs against a plain-Python reading of the same rules, row by row.

The plain reading uses Python's json module with number texts kept as written,
so it checks the Spark jobs' JSON handling independently."""

from __future__ import annotations

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from lumberyard.operators import applog as ops
from lumberyard.plans import applog

BLANKS = "".join(chr(c) for c in range(0x21))


class JInt(str):
    """A JSON integer, kept as its text."""


class JNum(str):
    """A JSON non-integer number, kept as its text."""


def loads_one_object(text):
    """The object when ``text`` is one JSON object plus only surplus '}' and blanks."""
    try:
        obj, end = json.JSONDecoder(parse_int=JInt, parse_float=JNum).raw_decode(text)
    except ValueError:
        return None
    if not isinstance(obj, dict) or any(c not in "}" + BLANKS for c in text[end:]):
        return None
    return obj


def to_json(v):
    """JSON text with kept number texts written back as numbers."""
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + to_json(x) for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(to_json(x) for x in v) + "]"
    if isinstance(v, (JInt, JNum)):
        return str(v)
    return json.dumps(v, ensure_ascii=False)


def as_text(v):
    if v is None:
        return None
    if isinstance(v, (dict, list)):
        return to_json(v)
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def java_split(text, sep):
    parts = text.split(sep)
    if text == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def is_valid(line):
    if line is None:
        return "topic_event", False
    if "start" in line:
        t = line.strip(BLANKS)
        return "topic_start", t.startswith("{") and t.endswith("}")
    parts = java_split(line, "|")
    ok = (len(parts) == 2 and re.fullmatch("[0-9]{13}", parts[0]) is not None
          and parts[1].strip(BLANKS).startswith("{") and parts[1].strip(BLANKS).endswith("}"))
    return "topic_event", ok


def kept_lines(path):
    t = pq.read_table(path, columns=["line_id", "log_date", "line"]).to_pylist()
    out = []
    for r in t:
        topic, ok = is_valid(r["line"])
        if ok:
            out.append((r["line_id"], r["log_date"], topic, r["line"]))
    return out


def expected_base(kept):
    rows = {}
    for line_id, day, topic, line in kept:
        if topic != "topic_event":
            continue
        head, _, body = line.partition("|")
        obj = loads_one_object(body.strip(BLANKS))
        if obj is None:
            rows[line_id] = ("", *[""] * 17, "")
            continue
        cm = obj.get("cm") if isinstance(obj.get("cm"), dict) else {}
        fields = [as_text(cm.get(k)) if cm.get(k) is not None else "" for k in ops.COMMON_FIELDS]
        et = as_text(obj["et"]) if obj.get("et") is not None else ""
        rows[line_id] = (head.strip(BLANKS), *fields, et)
    return rows


def expected_events(base):
    rows = {}
    for line_id, b in base.items():
        et = b[-1]
        arr = json.loads(et, parse_int=JInt, parse_float=JNum) if et else None
        if not isinstance(arr, list):
            continue
        for pos, el in enumerate(arr):
            if isinstance(el, dict) and el.get("en") is not None:
                rows[(line_id, pos)] = (as_text(el["en"]), as_text(el.get("ett")), el)
    return rows


@pytest.fixture(scope="module")
def plain_reading(sf_dir):
    kept = kept_lines(os.path.join(sf_dir, "app_log.parquet"))
    base = expected_base(kept)
    return kept, base, expected_events(base)


def same_json(a, b):
    return json.loads(a) == json.loads(b)


def test_clean_route(spark, sf_dir, plain_reading):
    kept, _, _ = plain_reading
    got = sorted(tuple(r) for r in applog.applog_clean_route(spark, sf_dir).collect())
    assert got == sorted(kept)


def test_start_log_table(spark, sf_dir, plain_reading):
    kept, _, _ = plain_reading
    want = {}
    for line_id, _, topic, line in kept:
        if topic == "topic_start":
            obj = loads_one_object(line.strip(BLANKS))
            if obj is not None:
                want[line_id] = tuple(as_text(obj.get(k)) for k in ops.START_FIELDS)
    got = {r.line_id: tuple(r[k] for k in ops.START_FIELDS)
           for r in applog.start_log_table(spark, sf_dir).collect()}
    assert got == want


def test_event_base_fields(spark, sf_dir, plain_reading):
    _, base, _ = plain_reading
    got = {r.line_id: tuple(r[c] for c in ["st"] + ops.COMMON_FIELDS + ["et"])
           for r in applog.event_base_fields(spark, sf_dir).collect()}
    assert got.keys() == base.keys()
    for k, want in base.items():
        assert got[k][:-1] == want[:-1], k
        assert (got[k][-1] == want[-1] == "") or same_json(got[k][-1], want[-1]), k


def test_event_explode(spark, sf_dir, plain_reading):
    _, _, events = plain_reading
    got = {(r.line_id, r.event_pos): r for r in applog.event_explode(spark, sf_dir).collect()}
    assert got.keys() == events.keys()
    for k, (en, ett, el) in events.items():
        r = got[k]
        assert (r.event_name, r.ett) == (en, ett), k
        assert json.loads(r.event_json) == json.loads(to_json(el)), k


@pytest.mark.parametrize("kind", sorted(ops.EVENT_KINDS))
def test_event_tables(spark, sf_dir, plain_reading, kind):
    _, base, events = plain_reading
    text_fields, int_fields = ops.EVENT_KINDS[kind]
    want = {}
    for (line_id, pos), (en, ett, el) in events.items():
        if en != kind:
            continue
        st = base[line_id][0]
        kv = el.get("kv") if isinstance(el.get("kv"), dict) else {}
        texts = tuple(as_text(kv.get(f)) for f in text_fields)
        ints = tuple(int(kv[f]) if isinstance(kv.get(f), JInt) and -2**31 <= int(kv[f]) < 2**31
                     else None for f in int_fields)
        want[(line_id, pos)] = (int(st) if re.fullmatch("[0-9]{13}", st) else None,
                                int(ett) if ett is not None and re.fullmatch("[0-9]{1,18}", ett) else None,
                                *texts, *ints)
    job = getattr(applog, f"{kind}_event_table")
    got = {(r.line_id, r.event_pos): (r.server_time, r.event_time,
                                      *[r[f] for f in text_fields + int_fields])
           for r in job(spark, sf_dir).collect()}
    assert got == want


def test_daily_counts_and_starts(spark, sf_dir, plain_reading):
    from collections import Counter, defaultdict
    kept, base, events = plain_reading
    day_of = {line_id: day for line_id, day, _, _ in kept}
    ev, devs = Counter(), defaultdict(set)
    for (line_id, _), (en, _, _) in events.items():
        ev[(day_of[line_id], en)] += 1
        devs[(day_of[line_id], en)].add(base[line_id][1])
    want = {k: (n, len(devs[k])) for k, n in ev.items()}
    got = {(r.log_date, r.event_name): (r.events, r.devices)
           for r in applog.daily_event_kind_counts(spark, sf_dir).collect()}
    assert got == want

    starts, users = Counter(), defaultdict(set)
    for line_id, day, topic, line in kept:
        if topic == "topic_start":
            obj = loads_one_object(line.strip(BLANKS))
            if obj is not None and obj.get("mid") is not None:
                key = (day, as_text(obj["mid"]))
                starts[key] += 1
                uid = as_text(obj.get("uid"))
                if uid:
                    users[key].add(uid)
    want = {k: (n, len(users[k])) for k, n in starts.items()}
    got = {(r.log_date, r.mid): (r.starts, r.users)
           for r in applog.device_daily_starts(spark, sf_dir).collect()}
    assert got == want


def test_active_devices_within_ten_percent(spark, sf_dir, plain_reading):
    from collections import defaultdict
    kept, base, _ = plain_reading
    mids = defaultdict(set)
    for line_id, day, topic, line in kept:
        if topic == "topic_start":
            obj = loads_one_object(line.strip(BLANKS))
            mid = as_text(obj.get("mid")) if obj is not None else None
        else:
            mid = base[line_id][1]
        if mid:
            mids[day].add(mid)
    got = {r.log_date: r.devices_estimate for r in applog.approx_daily_active_devices(spark, sf_dir).collect()}
    assert got.keys() == mids.keys()
    for day, s in mids.items():
        assert abs(got[day] - len(s)) <= 0.1 * len(s), day


def test_hourly_event_kind_counts(spark, sf_dir, plain_reading):
    import datetime as dt
    from collections import Counter, defaultdict
    _, base, events = plain_reading
    n, devs = Counter(), defaultdict(set)
    for (line_id, _), (en, _, _) in events.items():
        st = base[line_id][0]
        if re.fullmatch("[0-9]{13}", st):
            hour = dt.datetime.fromtimestamp(int(st) // 1000, dt.timezone.utc).replace(
                minute=0, second=0, tzinfo=None)
            n[(hour, en)] += 1
            devs[(hour, en)].add(base[line_id][1])
    want = {k: (c, len(devs[k])) for k, c in n.items()}
    got = {(r.event_hour, r.event_name): (r.events, r.devices)
           for r in applog.hourly_event_kind_counts(spark, sf_dir).collect()}
    assert got == want
