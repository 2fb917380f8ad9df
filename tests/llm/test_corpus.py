"""Corpus operators on small rows built here, odd ones among them.

All texts are made up for these tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

pytest.importorskip("tokenizers")

from tokenizers import Tokenizer

from lumberyard.llm import (decontamination, html_text, language_id, line_dedup, near_dup, packing, pii,
                            token_counts, warc)
from lumberyard.session import new_run_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " ", "\n\n", "a", "it's  'they'll\t<|endoftext|> é́ 漢字 ²x", "!" * 300, "word " * 3000, "x" * 5000]


@pytest.fixture(scope="module")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def docs_of(spark, texts, **more):
    rows = [(i, t, more.get("lang", "en"), f"site{i % 12}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def test_token_counts_equal_the_library(spark, tokenizer_dir):
    library = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    rng = random.Random(4)
    pieces = ["'s", "'re", "'", " ", "  ", "\n", "the", "ll", "é", "!", "12", "<|endoftext|>", "漢", "　", "T"]
    texts = ODD_TEXTS + ["".join(rng.choices(pieces, k=rng.randint(1, 15))) for _ in range(300)]
    found = token_counts.with_token_counts(docs_of(spark, texts).withColumnRenamed("lang", "n_tokens"), "byte_bpe_50k.json")
    got = {r["doc_id"]: r["n_tokens"] for r in found.collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_packing_keeps_every_token_and_fills_sequences(spark, tokenizer_dir):
    library = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    texts = ODD_TEXTS + ["Ünder the SEA, they'd sing. " * n for n in range(0, 90, 7)]
    encoded = packing.with_token_ids(docs_of(spark, texts), "word_bpe_49k.json", end_id=1)
    rows = packing.pack(packing.cut_documents(encoded, 64), "doc_id", 64).collect()
    joined = {i: b"" for i in range(len(texts))}
    for r in sorted(rows, key=lambda r: r["start"]):
        assert len(joined[r["doc_id"]]) == 4 * r["start"]
        joined[r["doc_id"]] += bytes(r["ids"])
    for i, text in enumerate(texts):
        assert np.frombuffer(joined[i], "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids + [1]
    sizes: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sizes.get(r["sequence_id"], 0)
        sizes[r["sequence_id"]] = r["offset"] + r["length"]
    partial = [n for n in sizes.values() if n < 64]
    assert max(sizes.values()) <= 64 and len(set(partial)) == len(partial) and all(n & (n - 1) == 0 for n in partial)
    assert packing.pack(packing.cut_documents(encoded.limit(0), 64), "doc_id", 64).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = words(rng, 120)
        for edits in (0, 0, 1, 2, 4, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = words(rng, 1)[0]
            texts.append(" ".join(copy).upper() if edits == 2 else "\n".join(copy))
    found = near_dup.near_duplicates(docs_of(spark, texts), "doc_id", size=3, percent=85)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()}
    sets = []
    for text in texts:
        split = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(split[i:i + 3]) for i in range(max(1, len(split) - 2))} if split else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_large_groups_are_linked_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dup, "BLOCK_SHINGLES", 400)
    monkeypatch.setattr(near_dup, "BLOCK_DOCS", 4)
    rng = random.Random(6)
    base = words(rng, 100)
    texts = [" ".join(base[:i] + words(rng, 1) + base[i + 1:]) for i in range(20)]
    found = near_dup.near_duplicates(docs_of(spark, texts), "doc_id", size=3, percent=85)
    assert {r["component_id"] for r in found.collect()} == {0}


@pytest.mark.parametrize("broadcast_windows", [5_000_000, 1])
def test_decontamination_finds_long_and_short_items(spark, monkeypatch, broadcast_windows):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast_windows)
    rng = random.Random(7)
    passage, clean = words(rng, 25), words(rng, 60)
    items = [("q1", " ".join(passage)), ("q2", "Tiny, item!"), ("q3", None), ("q4", "..."), ("q5", " ".join(passage[3:14]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    texts = ODD_TEXTS + [" ".join(clean[:20] + passage[5:16] + clean[20:]).upper(), " ".join(clean), "a TINY-item b"]
    docs = docs_of(spark, texts)
    got = {r["doc_id"]: r for r in decontamination.find_contamination(docs, benchmark, "doc_id").collect()}
    first = len(ODD_TEXTS)
    assert got[first]["hits"] == list(range(20, 31)) and got[first]["items"] == ["q1"]
    assert got[first + 2]["hits"] == [1, 2] and got[first + 2]["items"] == ["q2"]
    assert all(not got[i]["hits"] for i in (*range(first), first + 1)) and got[0]["n_words"] == 0
    kept = {r["doc_id"] for r in decontamination.without_contaminated(docs, benchmark, "doc_id").collect()}
    assert kept == set(range(len(texts))) - {first, first + 2}
    assert decontamination.without_contaminated(docs, benchmark.limit(0), "doc_id").count() == len(texts)


def test_line_dedup_cuts_lines_of_many_sites_but_keeps_one_copy(spark):
    texts = [None, ""] + [f"own line {i}\nShare this page\n\nend {i % 6}" for i in range(24)] + ["Share this page"]
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_boilerplate(
        docs_of(spark, texts), "doc_id", "source", min_sites=10).collect()}
    assert got[0] is None and got[1] == "" and got[26] == ""
    assert got[2] == texts[2]
    assert all(got[i] == f"own line {i - 2}\n\nend {(i - 2) % 6}" for i in range(3, 26))


def test_archives_give_pages_back(spark):
    html = [None, "", "<p>é</p>", "<p>é</p>", "x" * 100_000, "y", "y", "y"]
    pages = spark.createDataFrame([(i, None if i == 5 else f"http://a.example/{i}\r\n", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    path = new_run_dir(spark, "warc_test")
    warc.write_archives(pages, path, "page_id")
    got = {int(r["record_id"]): r for r in warc.read_archives(spark, path).collect()}
    last = {h or "": i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        original = last[h or ""]
        assert got[i]["payload_bytes"] == len((h or "").encode())
        assert got[i]["refers_to"] == (None if original == i else str(original))
        assert got[i]["target_uri"] == (None if i == 5 else f"http://a.example/{i}\r\n")
        if original == i:
            assert bytes(got[i]["payload"]).decode() == (h or "")


def test_damaged_archives_are_refused():
    data = b"".join(warc.frames(iter([warc.record("1", "u", b"text", warc.digest(b"text"), None)] * 3)))
    assert len([warc.parse_record(r) for r in warc.read_archive(data)]) == 3
    with pytest.raises(Exception):
        list(warc.read_archive(data[:-5]))
    with pytest.raises(ValueError):
        warc.parse_record(warc.record("1", "u", b"text", warc.digest(b"other"), None))


def test_main_text_leaves_out_what_surrounds_the_article():
    article = "<h1>Title</h1><p>First, long paragraph &amp; more\n text, with commas, here.<p>Second <b>one</b>.<br>Next"
    page = (f"<html><head><title>t</title></head><body><nav><a href=/>Menu</a></nav><div class=sidebar>side</div>"
            f"<article>{article}</article><div class='comments'><p>{'A comment, long. ' * 50}</p></div>"
            f"<script>var x='<p>';</script><footer>foot</footer>")
    assert html_text.main_text(page) == ("Title\nFirst, long paragraph & more text, with commas, here.\nSecond one. Next")
    assert [html_text.main_text(h) for h in ("", "<", "plain", "<p>", "<nav><p>x</p></nav>")] == ["", "<", "plain", "", ""]


def test_language_is_learned_and_unknown_texts_are_marked(spark):
    rng = random.Random(8)
    alphabets = {"aa": "abcde", "bb": "vwxyz"}
    rows = [(i, " ".join("".join(rng.choices(alphabets[lang], k=5)) for _ in range(30)), lang, "s", 0)
            for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, DOCS)
    model = language_id.fit(docs.where("doc_id < 80"), "doc_id", "text", "lang")
    odd = spark.createDataFrame([(500, None, None, None, None), (501, "12 !", None, None, None)], DOCS)
    got = {r["doc_id"]: r for r in language_id.with_language(docs.unionAll(odd), model).collect()}
    assert all(got[i]["lang_pred"] == lang and got[i]["score"] > 0.5 for i, _, lang, _, _ in rows)
    assert {got[500]["lang_pred"], got[501]["lang_pred"]} == {"und"}
    assert language_id.fit(docs.limit(0), "doc_id", "text", "lang") is None


def test_personal_data_is_found_and_redacted(spark):
    # Addresses and numbers are invented; the card number is a well-known test number.
    texts = ODD_TEXTS + ["😀 mail a.b@x.example.org or 10.0.0.255 and 10.0.0.256", "pay 4111 1111 1111 1111 or 4111 1111 1111 1112",
                         "call +1 (555) 010-9999 now", "+12 is short"] * 3
    docs = docs_of(spark, texts)
    got = {r["doc_id"]: [tuple(s) for s in r["strict"]] for r in pii.find_personal_data(docs, "doc_id").collect()}
    first = len(ODD_TEXTS)
    assert got[first] == [("email", 7, 24), ("ip", 28, 38)]
    assert got[first + 1] == [("card", 4, 23)] and got[first + 2] == [("phone", 5, 22)]
    assert got[first + 3] == [] and all(got[i] == [] for i in range(first))
    clean = {r["doc_id"]: r["text"] for r in pii.redacted(docs, "doc_id").collect()}
    assert clean[first] == "😀 mail <email> or <ip> and 10.0.0.256" and clean[0] is None
