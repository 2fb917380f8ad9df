"""Validation, routing and extraction rules of the app-log jobs on hand-built lines.

The log lines below are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from lumberyard.operators import applog

DAY = dt.date(2024, 3, 1)
START = '{"mid":"7","uid":"7","en":"start","entry":"3","action":"1"}'
EVENT = ('1704067207179|{"ap":"app","cm":{"mid":"8","ln":0},"et":[{"ett":"1704067200000",'
         '"en":"display","kv":{"goodsid":"12","action":"2"}}]}')
LINES = [
    (1, START),
    (2, EVENT),
    (3, '1704067207179|{"ap":"app","cm":{"mid":"9"}}'),          # no et
    (4, '170406720717|{"ap":"app","cm":{"mid":"9"}}'),           # 12-digit time
    (5, '1704067207179|{"ap":"app","cm":{"mid":"a|b"}}'),        # pipe inside a value
    (6, '1704067207179|{"cm":{"errorDetail":"restart"}}'),       # mentions restart
    (7, '1704067207179|{bad}'),
    (8, ''),
    (9, None),
    (10, ' \t' + START + '\t '),                                 # blanks around a start line
    (11, '1704067207179 |{"cm":{}}'),                            # space before the pipe
    (12, '1704067207179|{"cm":{"mid":"9"}}}}  '),                # surplus closing braces
    (13, '1704067207179|{"cm":{"mid":"9"}}||'),                  # trailing pipes
    (14, '1704067207179|{"cm":{"mid":"9"},"et":[{"en":"ad","ett":"5"},{"x":1},{"en":"error"}]}'),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(i, DAY, line) for i, line in LINES],
                                 "line_id bigint, log_date date, line string")


def test_validity_and_topics(lines):
    got = {r.line_id: (r.topic, r.is_valid) for r in applog.with_topic_and_validity(lines).collect()}
    assert got[1] == ("topic_start", True)
    assert got[2] == ("topic_event", True)
    assert got[3] == ("topic_event", True)
    assert got[4] == ("topic_event", False)
    assert got[5] == ("topic_event", False)
    assert got[6] == ("topic_start", False)
    assert got[7] == ("topic_event", True)
    assert got[8] == ("topic_event", False)
    assert got[9] == ("topic_event", False)
    assert got[10] == ("topic_start", True)
    assert got[11] == ("topic_event", False)
    assert got[12] == ("topic_event", True)
    assert got[13] == ("topic_event", True)


def test_base_fields(lines):
    kept = applog.clean_and_route(lines)
    base = {r.line_id: r for r in applog.event_base_rows(kept).collect()}
    assert base[2].mid == "8" and base[2].ln == "0" and base[2].uid == ""
    assert base[2].st == "1704067207179"
    assert json.loads(base[2].et)[0]["en"] == "display"
    assert base[3].et == "" and base[3].mid == "9"
    bad = base[7]
    assert bad.st == "" and bad.mid == "" and bad.et == ""
    assert base[12].mid == "9" and base[12].st == "1704067207179"
    assert base[13].st == "" and base[13].mid == ""
    assert all(v is not None for r in base.values() for v in r)


def test_explode_skips_elements_without_en(lines):
    kept = applog.clean_and_route(lines)
    ev = applog.explode_events(applog.event_base_rows(kept)).collect()
    got = sorted((r.line_id, r.event_pos, r.event_name, r.ett) for r in ev)
    assert got == [(2, 0, "display", "1704067200000"), (14, 0, "ad", "5"), (14, 2, "error", None)]


def test_start_table_reads_numbers_as_written(spark):
    rows = spark.createDataFrame(
        [(1, DAY, '{"mid":"7","ln":-54.0,"la":12,"t":null,"en":"start"}}', "topic_start")],
        "line_id bigint, log_date date, line string, topic string")
    r = applog.start_log_rows(rows).collect()[0]
    assert (r.mid, r.ln, r.la, r.t, r.uid) == ("7", "-54.0", "12", None, None)


def test_typed_event_integers(spark):
    elem = ('{"en":"comment","ett":"123","kv":{"comment_id":5,"userid":"6","p_comment_id":3000000000,'
            '"content":"hi\\tthere","addtime":17}}')
    ev = spark.createDataFrame([(1, 0, DAY, "m", "u", "1704067207179", "comment", "123", elem)],
                               "line_id bigint, event_pos int, log_date date, mid string, uid string, "
                               "st string, event_name string, ett string, event_json string")
    r = applog.event_kind_rows(ev, "comment").collect()[0]
    assert r.server_time == 1704067207179 and r.event_time == 123
    assert (r.comment_id, r.userid, r.p_comment_id) == (5, None, None)
    assert r.content == "hi\tthere" and r.addtime == "17"


def test_no_python_in_log_plan(lines):
    kept = applog.clean_and_route(lines)
    plan = applog.explode_events(applog.event_base_rows(kept))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan



def test_event_tables_from_written_events(spark, sf_dir_regular):
    from collections import Counter

    from lumberyard.plans import applog as jobs
    written = jobs.event_explode(spark, sf_dir_regular)
    path = written.inputFiles()[0].split("/log_date=")[0]
    for name in ("display_event_table", "praise_event_table"):
        job = getattr(jobs, name)
        assert Counter(job(spark, sf_dir_regular, events_path=path).collect()) == \
            Counter(job(spark, sf_dir_regular).collect())
    assert Counter(jobs.daily_event_kind_counts(spark, sf_dir_regular, events_path=path).collect()) == \
        Counter(jobs.daily_event_kind_counts(spark, sf_dir_regular).collect())


def test_non_object_cm_keeps_server_time(spark):
    lines = spark.createDataFrame([(1, DAY, '1704067207179|{"cm":"plain","et":[{"en":"ad"}]}')],
                                  "line_id bigint, log_date date, line string")
    r = applog.event_base_rows(applog.clean_and_route(lines)).collect()[0]
    assert r.st == "1704067207179" and r.mid == "" and '"ad"' in r.et


def test_repeated_keys_keep_the_last_value(spark):
    from lumberyard.functions.sql import register_log_functions
    rows = spark.createDataFrame(
        [(1, DAY, '{"mid":"1","mid":"2","MID":"9","en":"start"}', "topic_start"),
         (2, DAY, '1704067207179|{"cm":{"mid":"1","mid":"2","MID":"9"}}', "topic_event")],
        "line_id bigint, log_date date, line string, topic string")
    assert applog.start_log_rows(rows).collect()[0].mid == "2"
    assert applog.event_base_rows(rows).collect()[0].mid == "2"
    register_log_functions(spark)
    rows.createOrReplaceTempView("repeated_key_lines")
    got = spark.sql("SELECT base_field(line, 'mid') FROM repeated_key_lines WHERE line_id = 2").first()[0]
    assert got == "2"


def test_line_devices_equal_start_and_event_devices(spark, sf_dir_regular):
    from pyspark.sql import functions as F

    from lumberyard.plans import applog as jobs
    kept = jobs._kept_lines(spark, sf_dir_regular)
    one_pass = applog.line_devices(kept)
    two_pass = (applog.start_log_rows(kept).select("log_date", "mid")
                .unionByName(applog.event_base_rows(kept).select("log_date", "mid"))
                .where(F.col("mid").isNotNull() & (F.col("mid") != "")))
    assert sorted(one_pass.collect()) == sorted(two_pass.collect())


@pytest.mark.parametrize("after, accepted", [("", True), ("}", True), (" } }", True), (" junk}", False), ('{"mid":"2"}', False),
                                             (',{"mid":"2"}', False), (" ,}", False), ("]}", False)])
@pytest.mark.parametrize("text", ['{"mid":"1","en":"start"}', '{"mid":"1","g":"{{ \\\\\\" } \\\\\\\\","x":{"y":{}}}'])
def test_only_surplus_braces_may_follow_the_object(spark, text, after, accepted):
    from lumberyard.functions.sql import register_log_functions
    body = text + after
    rows = spark.createDataFrame([(1, DAY, body, "topic_start"), (2, DAY, '1704067207179|{"cm":' + text + "}" + after, "topic_event")],
                                 "line_id bigint, log_date date, line string, topic string")
    assert [r.mid for r in applog.start_log_rows(rows).collect()] == ["1"] * accepted
    assert applog.event_base_rows(rows).first().mid == ("1" if accepted else "")
    register_log_functions(spark)
    rows.createOrReplaceTempView("followed_lines")
    assert spark.sql("SELECT base_field(line, 'mid') FROM followed_lines WHERE line_id = 2").first()[0] == ("1" if accepted else "")


def test_flagged_records_are_one_object(spark):
    from lumberyard.operators.messages import flagged_details
    good = '{"ob_test":"Y","detail":{"rowKey":"1","a":null}}'
    values = [good, good + " x", good + good, good + "," + good, good + "]", f"[{good}]", "", None, "7", '{"ob_test":"Y","detail":"x"}',
              '{"ob_test":"y","detail":{}}', f" {good}\n"]
    rows = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(values)], "topic string, partition int, offset long, value string")
    assert sorted(r.offset for r in flagged_details(rows).collect()) == [0, 11]


def test_numbers_strings_and_endings_are_read_as_written(spark):
    """One line per rule: respelled numbers, text in place of arrays and objects, forged endings."""
    st = "1704067207179|"
    lines = spark.createDataFrame([(i, DAY, text) for i, text in enumerate([
        '{"mid":"a","vn":1.50,"l":-1e3,"sr":-0,"os":":5.0","en":"start"}',
        st + '{"cm":{"mid":"b","vn":1.50,"ln":-113.10,"la":1E2,"md":"x\\":2.50"},"et":[{"en":"ad","kv":{"n":7}}]}',
        st + '{"cm":{"mid":"c"},"et":"[{\\"en\\":\\"ad\\"}]"}',
        st + '{"cm":{"mid":"d"},"et":["{\\"en\\":\\"ad\\"}",{"en":"error"}]}',
        st + '{"cm":{"mid":"e"}},{}]}',
        '{"mid":"f","en":"start"},{}]}'])], "line_id bigint, log_date date, line string")
    kept = applog.clean_and_route(lines)
    starts = applog.start_log_rows(kept).collect()
    assert [(r["mid"], r["vn"], r["l"], r["sr"], r["os"]) for r in starts] == [("a", "1.50", "-1e3", "-0", ":5.0")]
    base = {r["line_id"]: r for r in applog.event_base_rows(kept).collect()}
    assert [base[1][f] for f in ("mid", "vn", "ln", "la", "md")] == ["b", "1.50", "-113.10", "1E2", 'x":2.50']
    assert json.loads(base[2]["et"]) == '[{"en":"ad"}]' and base[4]["mid"] == base[4]["st"] == ""
    events = applog.explode_events(applog.event_base_rows(kept)).collect()
    assert sorted((r["mid"], r["event_pos"], r["event_name"]) for r in events) == [("b", 0, "ad"), ("d", 1, "error")]
    from lumberyard.functions.sql import register_log_functions
    register_log_functions(spark)
    kept.createOrReplaceTempView("kept_lines")
    for key in ("mid", "vn", "la", "et"):
        found = spark.sql(f"SELECT line_id, base_field(line, '{key}') AS v FROM kept_lines WHERE topic = 'topic_event'").collect()
        assert all(r["v"] == base[r["line_id"]][key] or json.loads(r["v"]) == json.loads(base[r["line_id"]][key]) for r in found)
