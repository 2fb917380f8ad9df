"""Languages with few documents.  The texts are random letters."""

from __future__ import annotations

import random

from lumberyard.llm import language_id


def test_a_rare_language_is_learned_from_a_small_sample(spark):
    rng = random.Random(12)
    alphabets = {"aa": "abcde", "bb": "vwxyz", "cc": "klmno"}
    rows = [(i, " ".join("".join(rng.choices(alphabets[lang], k=5)) for _ in range(30)), lang)
            for i, lang in enumerate(["aa", "bb"] * 300 + ["cc"] * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 602"), "doc_id", "text", "lang", sample=40)
    assert model.labels == ["aa", "bb", "cc"]
    assert all(model.predict(text)[0] == lang for _, text, lang in rows)


def test_many_languages_keep_the_sample_small(spark, monkeypatch):
    rows = [(i, f"{chr(0x4E00 + i % 60)} " * (1 + i % 7), f"l{i % 60}") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sizes = []
    fit = language_id.fit_ftrl
    monkeypatch.setattr(language_id, "fit_ftrl", lambda vectors, *rest: sizes.append(len(vectors)) or fit(vectors, *rest))
    model = language_id.fit(docs, "doc_id", "text", "lang", sample=120)
    # Two documents of each language: one for the weights, one for the temperature.
    assert len(model.labels) == 60 and sizes == [60]
