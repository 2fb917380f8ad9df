"""Personal data is learned from every document; the numbers are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from lumberyard.llm import pii


def test_trees_learn_from_the_candidates_of_all_documents(spark, monkeypatch):
    """Repeating every text changes nothing, however many candidates there are."""
    texts = ["call +49 30 1234567 now", "part +12 34 of it", "host 10.1.2.3 is up", "version 999.1.2.3 is out",
             "card 4111 1111 1111 1111 paid", "order 4111 1111 1111 1112 sent", "mail a.b@example.com"] * 30
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    many = docs.select("doc_id", F.explode(F.array_repeat("text", 150)).alias("text"))
    learned, stored = [], pii.stored
    monkeypatch.setattr(pii, "stored", lambda df, name: learned.append(stored(df, name)) or learned[-1])
    thresholds = [pii.fit_margin(d, "doc_id", "text")[1] for d in (docs, many)]
    assert thresholds[0] and thresholds[0] == thresholds[1]
    few, all_ = (rows.agg(F.sum("weight")).first()[0] for rows in learned)
    assert few >= len(texts) and all_ == 150 * few
