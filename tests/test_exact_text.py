"""Values that are hard to store or split as text, made up for these tests."""

from __future__ import annotations

import time

from pyspark.sql import Observation
from pyspark.sql import functions as F

from lumberyard.functions.sql import register_split_words
from lumberyard.functions.text import split_tokens
from lumberyard.plans import applog, scores
from lumberyard.session import new_run_dir
from lumberyard.sources import files


def test_export_gives_every_value_back(spark):
    names = [" Grace ", "a\tb", 'say "hi"', "two\nlines\r\n", "\\N", "\\", "\\\\t", "\\n", "''", "", None, "é😀"]
    rows = [(i, name, None if i % 3 else i) for i, name in enumerate(names)]
    schema = "member_id bigint, name string, age int"
    path = new_run_dir(spark, "export")
    files.export_tsv_snappy(spark.createDataFrame(rows, schema), path)
    assert sorted(map(tuple, files.reload_tsv(spark, path, schema).collect())) == rows


def test_long_runs_of_blanks_split_quickly(spark):
    text = "a" + " " * 100_000 + "b  "
    df = spark.createDataFrame([(text,), ("",), ("   ",), (None,), (" x",)], "t string")
    register_split_words(spark)
    started = time.time()
    got = [r[0] for r in df.select(split_tokens("t", " ")).collect()]
    df.createOrReplaceTempView("long_texts")
    rows = spark.sql("SELECT count(*) FROM long_texts, LATERAL split_words(t, ' ')").first()[0]
    assert time.time() - started < 10
    assert len(got[0]) == 100_001 and got[1:] == [[""], [], None, ["", "x"]]
    assert rows == 100_001 + 1 + 2


def test_log_scans_keep_their_splits(spark, sf_dir_regular):
    plan = applog._kept_lines(spark, sf_dir_regular)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_the_total_is_readable_through_the_job(spark, sf_dir_regular):
    total = Observation("score_total")
    rows = scores.observed_sum(spark, sf_dir_regular, total).collect()
    assert total.get["score_total"] == sum(r["score"] for r in rows if r["score"] is not None)


def test_empty_event_names_survive(spark, tmp_path):
    line = '1709251200000|{"cm":{"mid":"1"},"ap":"app","et":[{"ett":"1","en":"","kv":{}},{"ett":"2","en":"ad","kv":{}}]}'
    day = F.to_date(F.lit("2024-03-01"))
    (spark.createDataFrame([(1, line)], "line_id bigint, line string").withColumn("log_date", day)
     .write.parquet(f"{tmp_path}/app_log.parquet"))
    assert {r["event_name"] for r in applog.event_explode(spark, str(tmp_path)).collect()} == {"", "ad"}
