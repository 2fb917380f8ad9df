"""Jobs whose result is not fully fixed: estimates, side metrics, arbitrary buckets."""

from __future__ import annotations

from pyspark.sql import functions as F

from lumberyard.operators import keyed
from lumberyard.plans import ledger, scores
from lumberyard.sources.tables import read_table
from tests.compare import duck_rows


def test_counterparty_estimate_within_ten_percent(spark, sf_dir, duck):
    exact = duck_rows(duck, ledger.SHARED_COUNTERPARTY_REPORT_SQL.replace(
        "HAVING count(DISTINCT cust) >= 5", ""))
    want = {(a, m): n for (a, m, n) in exact}
    got = {(r.NUM_ACC_CPT, r.MONTH_TR): r.cust_estimate
           for r in ledger.approx_counterparty_customers(spark, sf_dir).collect()}
    assert got.keys() == want.keys()
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.1 * n, k


def test_observed_sum_reports_the_total(spark, sf_dir):
    df, obs = keyed.observed_sum(read_table(spark, sf_dir, "class_scores"), "score")
    assert df.count() == read_table(spark, sf_dir, "class_scores").count()
    want = read_table(spark, sf_dir, "class_scores").agg(F.sum("score")).first()[0]
    assert obs.get["score_total"] == want


def test_buckets_are_repeatable_and_in_range(spark, sf_dir):
    a = {r.record_id: r.bucket for r in scores.assign_bucket(spark, sf_dir).collect()}
    b = {r.record_id: r.bucket for r in scores.assign_bucket(spark, sf_dir).collect()}
    assert a == b and set(a.values()) <= set(range(10))
    alone = spark.createDataFrame([(rid,) for rid in list(a)[:5]], "record_id bigint")
    assert {r.record_id: r.bucket for r in keyed.assign_bucket(alone, "record_id").collect()} == \
        {rid: a[rid] for rid in list(a)[:5]}


def test_sort_order_is_kept(spark, sf_dir):
    rows = scores.sort_by_key(spark, sf_dir).collect()
    keys = [(r.class_name.encode(), r.record_id) for r in rows]
    assert keys == sorted(keys)


def test_named_mean_aggregate_from_sql(spark, sf_dir):
    scores.null_skipping_mean(spark, sf_dir)
    read_table(spark, sf_dir, "class_scores").createOrReplaceTempView("scores_for_mean")
    via_sql = {r[0]: r[1] for r in spark.sql(
        "SELECT class_name, null_skipping_mean(score) FROM scores_for_mean GROUP BY class_name").collect()}
    built_in = {r.class_name: r.avg_score for r in scores.null_skipping_mean(spark, sf_dir).collect()}
    assert via_sql.keys() == built_in.keys()
    for k, v in built_in.items():
        assert (v != v and via_sql[k] != via_sql[k]) or abs(v - via_sql[k]) < 1e-9


def test_split_words_function_edge_cases(spark):
    from lumberyard.functions.sql import register_split_words
    register_split_words(spark)
    got = spark.sql("SELECT t.pos, t.world FROM VALUES (' a\\tb  '), (''), ('  ') AS m(v), "
                    "LATERAL split_words(m.v, '[ \\t]+') t").collect()
    assert sorted((r.pos, r.world) for r in got) == [(0, ""), (0, ""), (1, "a"), (2, "b")]
