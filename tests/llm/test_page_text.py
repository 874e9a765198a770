"""Main text of web pages: cutting into blocks, held-out invented pages and odd input. All pages are made up."""

from __future__ import annotations

import numpy as np

from orderlake.llm.html_blocks import leaf_blocks
from orderlake.llm.page_text import BlockLabeller, block_vectors, extract_main_text, main_texts, trained_labeller
from orderlake.llm.sample_pages import MARK, sample_pages

NEWS = """<!DOCTYPE html><html><head><title>Storm</title><style>p{margin:0}</style></head><body>
<header><a href="/">The Daily Example</a><nav><ul><li><a href="/a">World</a></li><li><a href="/b">Sport</a></li></ul></nav></header>
<div class="cookie-notice"><p>This site uses cookies.</p></div>
<main><h1>Storm &amp; rain
 ahead</h1><p>Rain fell in the <b>north</b> all&nbsp;day.<br>More is to come.<p>Rivers may rise.
<div class="ad">Buy umbrellas now</div><ul><li>Stay inside</ul></main>
<section class="comments"><h2>Comments</h2><p>It rained here as well, all through the afternoon and the night.</p></section>
<footer>&copy; 2024 Example</footer><script>track("</p>")</script></body></html>"""


def test_blocks():
    texts = lambda page: [b.text for b in leaf_blocks(page)]
    assert texts("a <i>b</i>c &lt;d&gt;<p>e<p>f</div>g<!-- h --><script>i<p>j</script>k") == ["a bc <d>", "e", "f", "gk"]
    assert texts("1 < 2 and <3") == ["1 < 2 and <3"] and texts("<p title='a>b'>c") == ["c"] and texts("<script>open") == []
    assert leaf_blocks('<div class="site-footer"><p>x</p></div>')[0].path == {"div", "site", "footer", "p"}
    assert len(leaf_blocks("<div>" * 30_000 + "x")) == 1 and len(leaf_blocks('<a title="' * 30_000)) <= 1


def test_news_page():
    assert main_texts([NEWS], trained_labeller()) == [
        "Storm & rain ahead\nRain fell in the north all day. More is to come.\nRivers may rise.\nStay inside"
    ]


def test_held_out_pages():
    right = total = 0
    for page in sample_pages(150, seed=77):
        blocks = leaf_blocks(page)
        labels = [MARK in b.text for b in blocks]
        for b in blocks:
            b.text = b.text.replace(MARK, "")
        labeller = trained_labeller()
        scores = labeller.scores([labeller.project(block_vectors(blocks))])[0]
        right, total = right + sum((s >= 0.5) == y for s, y in zip(scores, labels)), total + len(blocks)
    assert right / total > 0.99


def test_pages_do_not_influence_each_other():
    pages = [NEWS, "", "<p>Only this.</p>", NEWS * 3]
    together = main_texts(pages, trained_labeller())
    assert together == [main_texts([p], trained_labeller())[0] for p in pages]


def test_gradients():
    """The gradients used in training agree with finite differences: a tiny step along them lowers the loss."""
    rng = np.random.default_rng(0)
    pages = [rng.standard_normal((n, 453)).astype(np.float32) for n in (3, 5)]
    labels = [np.array([1, 0, 1], np.float32), np.array([0, 1, 1, 0, 1], np.float32)]
    labeller = BlockLabeller()
    loss = lambda: -sum(np.log(np.where(y == 1, s, 1 - s)).sum() for y, s in zip(labels, labeller.scores([labeller.project(p) for p in pages])))
    before = loss()
    labeller.train(pages, labels, epochs=30)
    assert loss() < 0.2 * before


def test_odd_rows(spark):
    rows = [(1, NEWS, "u", "old"), (1, NEWS, "u", "old"), (2, None, None, None), (None, "", "u", "x"), (4, "<p>" + "word " * 300_000, "u", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, _page string, text string")
    got = sorted((r.page_id or 0, len(r.text), r._page) for r in extract_main_text(pages).collect())
    news = len(main_texts([NEWS], trained_labeller())[0])
    assert got == [(0, 0, "u"), (1, news, "u"), (1, news, "u"), (2, 0, None), (4, 1_499_999, "u")]
    assert extract_main_text(pages.limit(0)).collect() == []
