"""The split and trim helpers against a plain statement of their rules, on random text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lumberyard.functions.text import CONTROL_AND_SPACE, jtrim, split_tokens

ALPHABET = [" ", "\t", ",", "|", "a", "b", "é", "\n", "\x01", "😀"]
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)


def java_split(text, sep):
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_split_and_trim_match_the_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", split_tokens(F.col("t"), " ").alias("sp"), split_tokens(F.col("t"), ",").alias("sc"),
                    split_tokens(F.col("t"), "\\|").alias("sb"), jtrim(F.col("t")).alias("tr")).collect()
    for r in got:
        t = texts[r.i]
        assert r.sp == java_split(t, " "), t
        assert r.sc == java_split(t, ","), t
        assert r.sb == java_split(t, "|"), t
        assert r.tr == t.strip(CONTROL_AND_SPACE), t
