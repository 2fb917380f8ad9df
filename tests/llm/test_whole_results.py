"""Results that must not lose rare, short or neighbouring parts.  All texts are made up."""

from __future__ import annotations

import pytest

pytest.importorskip("tokenizers")

from lumberyard.llm import html_text

LONG = "<p>" + "A long paragraph, with commas, and more. " * 10 + "</p>"


def test_main_text_keeps_short_parts_of_an_article():
    page = f"<body><nav>n</nav><article><h1>Title</h1><p>Short intro</p><div>{LONG * 3}</div><p>End</p></article>"
    got = html_text.main_text(page).split("\n")
    assert got[:2] == ["Title", "Short intro"] and got[-1] == "End" and len(got) == 6


def test_main_text_keeps_headings_and_short_text_beside_the_best_container():
    page = (f"<body><h1><a href='/a'>Title</a></h1><p>Short</p>Bare <b>text</b><ul><li><a href='/a'>Link</a></ul>"
            f"<div>{LONG * 3}</div><section><p>Last</p></section><div class=sidebar>side</div>")
    got = html_text.main_text(page).split("\n")
    assert got[:3] == ["Title", "Short", "Bare text"] and got[-1] == "Last" and len(got) == 7


def test_packing_knows_letters_newer_than_python():
    import os

    from tokenizers import Tokenizer

    from lumberyard.llm import packing
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = f"{folder}/word_bpe_49k.json"
    library, encoder = Tokenizer.from_file(path), packing.WordEncoder(path)
    for text in ("aᲉb c", "ᲊᲉ", "1ᲊ x"):
        assert list(memoryview(encoder.encode(text)).cast("I")) == library.encode(text, add_special_tokens=False).ids
