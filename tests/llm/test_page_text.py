"""Main text of small made-up pages."""

from __future__ import annotations

import random

import pytest

from ledgerwatch.llm.page_text import extract_page_text, page_blocks, shared_blocks


def longest_common(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_alignment_is_longest_for_distinct_lines():
    draw = random.Random(4)
    for _ in range(200):
        a, b = (draw.sample(range(12), draw.randint(0, 12)) for _ in range(2))
        found = shared_blocks(a, b)
        common = [a[k] for k in found]
        rest = iter(b)
        assert len(found) == longest_common(a, b) and all(x in rest for x in common)
    assert shared_blocks([1, 1, 1, 2], [1, 2, 1]) in ([0, 1], [0, 3])


@pytest.mark.parametrize(("html", "text"), [
    ("<html><body class='has-sidebar'><nav>menu</nav><article><h1>T &amp; U</h1><p>one <b>two</b><br>three\n four<p>five"
     "<aside>side</aside><form>ask<input></form></article><footer>end</footer></body></html>", "T & U\n\none two three four\n\nfive"),
    ("<div id=wrapper class=\"with-sidebar\"><main><header><h1>Head</h1></header><p>Body</p><div class='share-buttons'>tweet</div>"
     "</main><div class=sidebar><p>more</p></div></div>", "Head\n\nBody"),
    ("<article><p>a</p><section class='comments'><article class='comment'><p>nice</p></article></section><p>b</p></article>",
     "a\n\nb"),
    ("<article>x<script>if (a<b) '</p>'</script><style>p{}</style><!-- <p>no</p> -->y</article><div class='cookie-notice'>ok</div>",
     "xy"),
    ("<article><p>1 < 2 and &lt;b&gt; &#233;&nbsp;!</p></article>", "1 < 2 and <b> é !"),
    ("<p>plain</p> words", "plain\n\nwords"), ("no markup", "no markup"), ("", ""), (None, ""), ("<article></article>", ""),
    ("<article><p>open", "open"), ("<article><p>" + "w " * 100_000, ("w " * 100_000).strip())])
def test_markup(html, text):
    blocks = page_blocks(html or "")
    assert "\n\n".join(t for t, mark in blocks if mark) == text


def test_pages_without_article_lose_what_their_neighbour_has(spark):
    frame = "<div>Site name</div><div>{}</div><div>All rights reserved</div>"
    rows = [(1, "http://a.example/news/1", frame.format("first story")), (2, "http://a.example/news/2?x=1", frame.format("second")),
            (3, "http://b.example/", frame.format("alone")), (4, None, None), (5, "http://a.example/zoo", "<article>whole</article>"),
            (5, "http://a.example/zoo", "<article>whole</article>"), (None, "", "")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, key string")
    out = [(r.page_id, r.text, r.n_chars) for r in extract_page_text(pages).collect()]
    assert sorted(out, key=str) == sorted([
        (1, "first story", 11), (2, "second", 6), (3, "Site name\n\nalone\n\nAll rights reserved", 37), (4, "", 0),
        (5, "whole", 5), (5, "whole", 5), (None, "", 0)], key=str)
    assert extract_page_text(pages.limit(0)).count() == 0
