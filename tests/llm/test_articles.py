"""Main texts of small pages, which are made up for the tests."""

from __future__ import annotations

import pytest

from shopwright.llm import articles

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
<header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div id="cookie-notice">We use cookies, all of them.</div>
{before}<h1>Bread &amp; butter</h1><p>First,   with <b>commas</b>, and<br>enough words to count as text.<p>Second <a href="#">link</a>&nbsp;here.
<script>var t="</p><p>no</p>";</script><form><p>Write to us</form><div class="ad">Buy now, cheap, today</div><p>Of.</p>{after}
<aside>More, more, more</aside><div class="sidebar"><p>Elsewhere, on, this, site, long, text</div>
<section id="comments"><article><p>A reader, who, writes, many, commas, and, far, more, text, than, the, article, itself, for, no, good, reason</article></section>
<footer>&copy; Us</footer></body></html>"""
TEXT = "Bread & butter\nFirst, with commas, and enough words to count as text.\nSecond link here.\nOf."


@pytest.mark.parametrize(("before", "after"), [("<article>", "</article>"), ("<article>", ""), ("<main>", "</main>"), ('<div class="content">', "</div>"),
                                               ("<table><tr><td>", "</table>")])
def test_the_article_stays_without_its_surroundings(before, after):
    assert articles.main_text(PAGE.format(before=before, after=after)) == TEXT


def test_lists_stay_but_menus_go():
    page = "<article><p>Two, things, to, buy, today:<ul><li>one<li>two <a href=1>x</a></ul><ul><li><a href=1>A</a><li><a href=2>B</a><li><a href=3>C</a></ul></article>"
    assert articles.main_text(page) == "Two, things, to, buy, today:\none\ntwo x"


def test_broken_and_very_deep_pages():
    assert [articles.main_text(page) for page in (None, "", "only text", "<p>a<!-- never ends <p>b", "<p>1 < 2 &lt; 3", "<p>a<p class='b", "<nav>x</nav>")] == [
        "", "", "only text", "a", "1 < 2 < 3", "a", ""]
    assert articles.main_text("<div>" * 50_000 + "deep") == "deep"


def test_pages_keep_their_rows_and_columns(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a", "x"), (1, "u", "<p>a", "x"), (None, None, None, "x")], "page_id long, url string, html string, text string")
    assert sorted(map(str, articles.extract_text(pages).collect())) == sorted(map(str, [*spark.createDataFrame(
        [(1, "u", "a"), (1, "u", "a"), (None, None, "")], "page_id long, url string, text string").collect()]))
    assert articles.extract_text(pages.limit(0)).count() == 0
