"""Numbers that stand side by side.  Addresses and numbers are invented or well-known test numbers."""

from __future__ import annotations

from lumberyard.llm import pii


def test_numbers_beside_other_digits_are_found(spark):
    plain = ["mail a.b@x.example.org now", "from 10.0.0.255 and 10.0.0.256 on", "pay 4111 1111 1111 1111 now",
             "pay 4111111111111111 now", "take 4111111111111112 or 12", "call +1 (555) 010-9999 now"] * 6
    texts = [*plain, "pay 4111111111111111 5500005555555559 now", "pay 1234567812345678 4111111111111111 now",
             "call +1 (555) 010-9999 190.137.223.204 now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in pii.find_personal_data(docs, "doc_id").collect()}
    first = len(plain)
    assert [tuple(s) for s in got[first]["spans"]] == [("card", 4, 20), ("card", 21, 37)]
    assert [tuple(s) for s in got[first + 1]["spans"]] == [("card", 21, 37)]
    assert [tuple(s) for s in got[first + 2]["spans"]] == [("phone", 5, 22), ("ip", 23, 38)]
    assert not got[first]["strict"] and got[4]["spans"] == []
