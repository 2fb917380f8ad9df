"""Stream jobs on small file streams built here; each run resumes from its checkpoint.

The log lines and messages below are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter


from pyspark.sql import functions as F

from lumberyard.session import new_run_dir
from lumberyard.streaming import jobs
from lumberyard.streaming.sources import file_stream

LOG_SCHEMA = "line_id bigint, log_date date, line string"
MSG_SCHEMA = "topic string, partition int, offset bigint, key string, value string, timestamp timestamp"


def _arrive(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_routing_resumes_without_loss_or_repeat(spark):
    src, out, ckpt = (new_run_dir(spark, n) for n in ("src", "out", "ckpt"))
    day = dt.date(2024, 3, 1)
    first = [(1, day, '{"en":"start","mid":"1"}'), (2, day, '1704067207179|{"cm":{}}'), (3, day, "junk")]
    second = [(4, day, '1704067207179|{"cm":{"mid":"2"}}'), (5, day, None), (6, day, ' {"en":"start"} ')]
    for rows in (first, second):
        _arrive(spark, rows, LOG_SCHEMA, src)
        _run(jobs.clean_route_to_topics(file_stream(spark, src, LOG_SCHEMA), out, ckpt, available_now=True))
    got = Counter()
    for topic in ("topic_start", "topic_event"):
        for r in spark.read.parquet(f"{out}/{topic}").collect():
            got[(r.line_id, topic)] += 1
    assert got == Counter({(1, "topic_start"): 1, (2, "topic_event"): 1, (4, "topic_event"): 1,
                           (6, "topic_start"): 1})


def test_keyed_upsert_replaces_and_sums_keys(spark):
    src, out, ckpt = (new_run_dir(spark, n) for n in ("src", "out", "ckpt"))
    ts = dt.datetime(2024, 3, 1, 0, 0, 0)
    batches = [[("words", 0, 0, "u", "[a] b", ts)], [("words", 0, 1, "u", "a a", ts)]]
    for rows in batches:
        _arrive(spark, rows, MSG_SCHEMA, src)
        _run(jobs.keyed_upsert_counts(file_stream(spark, src, MSG_SCHEMA), out, ckpt, available_now=True))
    assert sorted(tuple(r) for r in jobs.read_upserted(spark, out).collect()) == [("a", 3), ("b", 1)]


def test_running_top_ads_rewrites_ranking(spark):
    src, out, ckpt = (new_run_dir(spark, n) for n in ("src", "out", "ckpt"))
    lines = ["1 p c u 7", "1 p c u 7", "1 p c u 8", "1 p c u 9", "1 p c u 10", "1 q c u 1", "1\tq\tc\tu\t2"]
    for part in (lines[:3], lines[3:]):
        _arrive(spark, [(x,) for x in part], "line string", src)
        _run(jobs.running_top_ads(file_stream(spark, src, "line string"), out, ckpt, 3, available_now=True))
    got = sorted(tuple(r) for r in jobs.read_complete(spark, out).select("province", "ad", "clicks", "rnk").collect())
    assert got == [("p", "10", 1, 2), ("p", "7", 2, 1), ("p", "8", 1, 3), ("q", "1", 1, 1)]


def test_sliding_windows_count_each_record_twice(spark):
    src, out, ckpt = (new_run_dir(spark, n) for n in ("src", "out", "ckpt"))
    t = dt.datetime(2024, 3, 1, 0, 0, 4)
    _arrive(spark, [("words", 0, 0, None, "x", t)], MSG_SCHEMA, src)
    _run(jobs.sliding_word_count(file_stream(spark, src, MSG_SCHEMA), out, ckpt, available_now=True))
    got = sorted((r.window_start.second, r.window_end.second, r.word, r["count"])
                 for r in jobs.read_complete(spark, out).collect())
    assert got == [(0, 6, "x", 1), (3, 9, "x", 1)]


def test_flagged_cells_keep_last_repeated_field(spark):
    msgs = spark.createDataFrame(
        [("ob_detail", 0, 7, None, '{"ob_test":"Y","detail":{"rowKey":"r","name":"a","name":" b ","age":null}}', None),
         ("ob_detail", 0, 8, None, '{"ob_test":"y","detail":{"rowKey":"s"}}', None),
         ("ob_detail", 0, 9, None, '{"ob_test":"Y","detail":{"rowKey":"t"', None)],
        MSG_SCHEMA)
    from lumberyard.operators import messages
    cells = sorted(tuple(r) for r in messages.settled_cells(messages.details_to_cells(messages.flagged_details(msgs))).collect())
    assert cells == [("r", "cf1", "name", 7, " b "), ("r", "cf1", "rowKey", 7, "r")]
    cols = messages.details_to_columns(messages.flagged_details(msgs), ["name", "age", "uuid"]).collect()
    assert [tuple(r) for r in cols] == [(0, 7, "b", None, None)]


def test_failed_handler_batch_is_replayed_after_restart(spark):
    src, out, ckpt = (new_run_dir(spark, n) for n in ("src", "out", "ckpt"))
    ts = dt.datetime(2024, 3, 1)
    for i in range(3):
        _arrive(spark, [("words", 0, i, "k", f"v{i}", ts)], MSG_SCHEMA, src)
    calls = {"n": 0}

    def flaky_append(batch, batch_id):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("handler failed")
        batch.select("topic", "partition", "offset", "key", "value").write.mode("append").parquet(out)

    def start():
        return jobs.per_batch(file_stream(spark, src, MSG_SCHEMA, files_per_batch=1), flaky_append, ckpt,
                              available_now=True)
    q = start()
    try:
        q.awaitTermination()
    except Exception:
        pass
    assert q.exception() is not None
    _run(start())
    got = sorted(r.offset for r in spark.read.parquet(out).distinct().collect())
    assert got == [0, 1, 2]


def test_compacted_snapshot_plus_later_batches_reads_the_same(spark):
    src, out, ckpt, snap = (new_run_dir(spark, n) for n in ("src", "out", "ckpt", "snap"))
    ts = dt.datetime(2024, 3, 1)
    for rows in ([("words", 0, 0, "u", "a b", ts)], [("words", 0, 1, "u", "a", ts)], [("words", 0, 2, "u", "c", ts)]):
        _arrive(spark, rows, MSG_SCHEMA, src)
        _run(jobs.keyed_upsert_counts(file_stream(spark, src, MSG_SCHEMA), out, ckpt, available_now=True))
    before = sorted(tuple(r) for r in jobs.read_upserted(spark, out).collect())
    jobs.compact_upserted(spark, out, 1, snap)
    later = spark.read.schema("word string, count bigint, batch_id bigint").parquet(out).where("batch_id > 1")
    merged = spark.read.parquet(snap).unionByName(later)
    after = sorted((r["word"], r["count"]) for r in merged.groupBy("word").agg(
        F.max_by("count", "batch_id").alias("count")).collect())
    assert before == after == [("a", 2), ("b", 1), ("c", 1)]
