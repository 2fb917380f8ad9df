"""Markup that must not cost an article any text, and archives of many records.  All made up."""

from __future__ import annotations

import time

import pytest

from lumberyard.llm import html_text

LONG = "A long paragraph, with commas, and more. " * 10
ARTICLE = f"<h1>Title</h1><p>{LONG}</p><p>End</p>"


@pytest.mark.parametrize("page", [
    f"<div class='content no-sidebar'>{ARTICLE}</div><div class=sidebar>side</div>",
    f"<div><svg/>{ARTICLE}</div>",
    f"<div><h1>Title</h1><p class='related'>{LONG}</p><p id=share>End</p></div>",
    f"<div><h1 class=\"x>Title</h1><p>{LONG}</p><p>End</p></div>",
])
def test_no_part_of_an_article_is_lost(page):
    assert html_text.main_text(page).split("\n") == ["Title", LONG.strip(), "End"]


@pytest.mark.parametrize("page", [
    lambda n: "<div>" * n + "</section>" * n + "x",
    lambda n: "<b>" * n + "<p>x" * n,
    lambda n: "<i><p>x</i>" * n,
])
def test_broken_markup_costs_linear_time(page):
    def seconds(n: int) -> float:
        start = time.perf_counter()
        html_text.parse(page(n))
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(32_000) < 32 * max(seconds(4000), 0.002)


def test_archives_are_read_in_linear_time():
    warc = pytest.importorskip("lumberyard.llm.warc")

    def seconds(n: int) -> float:
        records = [warc.record(str(i), "u", bytes(2000) + str(i).encode() * 500, "x", None) for i in range(n)]
        archive = b"".join(warc.frames(iter(records)))
        start = time.perf_counter()
        assert list(warc.read_archive(archive)) == records
        return time.perf_counter() - start

    seconds(100)
    assert seconds(16_000) < 24 * seconds(2000)
