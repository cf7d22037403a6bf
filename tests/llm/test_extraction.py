"""Main texts of web pages, on pages made up here."""

import pytest

from reviewscope.llm import extraction
from reviewscope.llm.dom import FEATURES, Page, features
from reviewscope.llm.sample_pages import sample_page

PROSE = "The river rose slowly that spring, and the people of the town moved their boats to higher ground. "
PAGES = {
    # A blog: menus, a sidebar, sharing links and reader comments around one post.
    "blog": (
        f"""<html><head><title>No</title><style>p {{}}</style></head><body><form class="search"><label>Search</label></form>
        <header id="masthead"><a href="/">My blog</a></header><nav class="menu"><ul><li><a href="/a">Home</a><li><a href="/b">About</a></ul></nav>
        <div id="content"><div class="post"><h1>High&nbsp;water &amp; mud</h1><p>{PROSE * 3}<p>Short.<ul><li>One <i>boat</i></li><li>Two&#x20;boats</li></ul>
        <script>var x = "</p>";</script><!-- no --><p>{PROSE}</p><div class="share"><a href="/s">Share</a> <a href="/t">Post</a></div></div>
        <div id="comments"><h3>2 comments</h3><div class="comment"><p>I remember that spring very well. {PROSE}</p></div></div></div>
        <div class="sidebar"><h3>Recent posts</h3><ul><li><a href="/1">Older story</a></li></ul></div><footer>&copy; Me. All rights reserved.</footer></body></html>""",
        ["High water & mud", (PROSE * 3).strip(), "Short.", "One boat", "Two boats", PROSE.strip()],
    ),
    # A news page with a notice over it and an advert within the article; its end is missing.
    "news": (
        f"""<body><div class="cookie-notice"><p>We use cookies to make this page better. Please agree.</p></div><main><article><h1>Flood</h1>
        <p><b>{PROSE}</b><br>Second   line.</p><div class="advert">Buy boats now, they are cheap today.</div><p>{PROSE * 2}</p></article></main><footer>Imprint""",
        ["Flood", f"{PROSE} Second line.".replace("  ", " "), (PROSE * 2).strip()],
    ),
    "empty": ("", []),
    "null": (None, []),
    "menu only": ("<nav><ul><li><a href='/'>Home</a></li><li><a href='/b'>About</a></li></ul></nav>", []),
}


@pytest.fixture(scope="module")
def trees(spark):
    return extraction.fit_extractor(spark)


def test_main_texts(spark, trees):
    pages = spark.createDataFrame([(i, "u", html, "x") for i, (html, _) in enumerate(PAGES.values())] * 2, "page_id long, url string, html string, text string")
    got = extraction.extract_text(pages, trees).collect()
    assert len(got) == 2 * len(PAGES)
    for row in got:
        assert row.text.split("\n\n") == (list(PAGES.values())[row.page_id][1] or [""])
    assert extraction.extract_text(pages.limit(0), trees).collect() == []


def test_unseen_pages(trees):
    """At most 2% of the main text is missed, and as little is taken from elsewhere."""
    main = missed = extra = 0
    for seed in range(10**6, 10**6 + 200):
        page = Page(sample_page(seed))
        marks = [0]
        for parent, mark in zip(page.parents[1:], page.marks[1:]):
            marks.append(marks[parent] if mark is None else int(mark))
        rows = features(page)
        kept = extraction.decode(page.parents, trees.chances(rows), rows[:, FEATURES.index("text")] > 0)
        main += sum(len(t) for n, t in page.texts if marks[n])
        missed += sum(len(t) for n, t in page.texts if marks[n] and not kept[n])
        extra += sum(len(t) for n, t in page.texts if kept[n] and not marks[n])
    assert missed < 0.02 * main and extra < 0.02 * main


def test_decoding_keeps_nothing_outside_the_article():
    import numpy as np

    # body > (menu > item), (article > (paragraph, advert > text)); the item and the advert's text look like prose.
    parents = [-1, 0, 1, 0, 3, 3, 5]
    chances = np.array([0.01, 0.01, 0.7, 0.95, 0.95, 0.02, 0.6])
    assert extraction.decode(parents, chances, np.ones(7, bool)) == [False, False, False, True, True, False, False]


def test_broken_markup():
    page = Page("<div><p>a<p>b<b>c</div>d</p></b></i>e<table><tr><td>f<td>g</div>h</table><a href=x>i<div>j" + "<div>" * 3000 + "k &lt; l < m")
    assert [t for _, t in page.texts] == ["a", "bc", "d", "e", "f", "gh", "i", "j", "k < l < m"]
    assert page.links and len(features(page)) == len(page.tags)
