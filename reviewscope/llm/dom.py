"""HTML pages as trees of block elements with their texts, and features of each element."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np

# Elements that hold no text of the page.
SILENT = set("head title script style noscript template svg math iframe object canvas audio video select textarea button".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr output q rp rt ruby s samp small span strike strong sub "
    "sup time tt u var".split()
)
CONTENT_TAGS, ASIDE_TAGS = {"article", "main"}, {"nav", "aside", "footer", "form", "dialog", "menu"}
HEADINGS, PROSE, LISTED = {"h1", "h2", "h3", "h4", "h5", "h6"}, {"p", "pre", "blockquote"}, {"li", "dt", "dd", "td", "th"}
# An opening tag ends an open element of its own kind, unless one of the elements on the right lies between.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
CELLS = {"td", "th", "caption"}  # an end tag inside doesn't reach out of them
CONTENT_WORDS = set("article content post entry body main text story prose articlebody".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement aside alert banner breadcrumb breadcrumbs byline comment comments consent cookie cookies copyright discussion "
    "disqus follow foot footer form gdpr header login masthead menu meta modal more nav navbar navigation newsletter notice notices pager pagination "
    "popular popup promo recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe tags teaser "
    "toolbar widget widgets".split()
)
FEATURES = [
    "content_tag", "aside_tag", "header_tag", "heading", "prose", "listed", "content_words", "aside_words", "content_above", "aside_above", "depth",
    "text", "own_text", "link_share", "density", "stops", "siblings", "place", "alike", "parent_share", "page_share", "prose_within",
]


class Page(HTMLParser):
    """Block elements in page order, each after its parent, and the texts between their tags."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.names, self.marks = [-1], ["body"], [()], [None]
        self.texts: list[tuple[int, str]] = []  # (element, text), white space made single spaces
        self.links: dict[int, int] = {}
        self._open: list[tuple[str, int]] = [("body", 0)]  # elements and the block that they lie in
        self._count = Counter({"body": 1})  # open elements by tag
        self._silent, self._pieces = [], []
        self.feed(html)
        self.close()
        self._end_text()

    def _end_text(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            self.texts.append((self._open[-1][1], text))
        self._pieces = []

    def _close_to(self, k: int) -> None:
        self._end_text()
        self._count.subtract(tag for tag, _ in self._open[k:])
        del self._open[k:]

    def _find(self, tags: set[str], until: set[str]) -> int | None:
        if not any(self._count[t] for t in tags):
            return None
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k][0] in tags:
                return k
            if self._open[k][0] in until:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._silent:
            if tag == self._silent[-1]:
                self._silent.append(tag)
        elif tag in SILENT:
            self._silent.append(tag)
        elif tag in VOID:
            self._pieces.append(" ")
        elif tag in INLINE:
            self._open.append((tag, self._open[-1][1]))
            self._count[tag] += 1
        elif tag not in ("html", "body"):
            same, until = SIBLINGS.get(tag, ({"p"}, CELLS))
            k = self._find(same, until)
            if k:
                self._close_to(k)
            self._end_text()
            given = dict(attrs)
            self.parents.append(self._open[-1][1])
            self.tags.append(tag)
            words = " ".join(given.get(a) or "" for a in ("class", "id", "role", "itemprop"))
            self.names.append(tuple(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", words).lower())) if words.strip() else ())
            self.marks.append(given.get("data-main"))
            self._open.append((tag, len(self.tags) - 1))
            self._count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # only void elements end at once, whatever their slash says

    def handle_endtag(self, tag: str) -> None:
        if self._silent:
            if tag == self._silent[-1]:
                self._silent.pop()
            return
        if tag in INLINE:
            k = len(self._open) - 1
            while self._count[tag] and self._open[k][0] in INLINE:
                if self._open[k][0] == tag:
                    del self._open[k]
                    self._count[tag] -= 1
                    return
                k -= 1
            return
        k = self._find({tag}, CELLS if tag not in ("td", "th", "tr", "table", "tbody", "thead", "tfoot", "caption") else {"table"} - {tag})
        if k:
            self._close_to(k)
        elif tag in ("p", "br"):
            self._end_text()

    def handle_data(self, data: str) -> None:
        if not self._silent:
            self._pieces.append(data)
            if self._count["a"]:
                node = self._open[-1][1]
                self.links[node] = self.links.get(node, 0) + len(data)


def features(page: Page) -> np.ndarray:
    """FEATURES of every element of the page, a row each."""
    n = len(page.tags)
    parents, tags, names = page.parents, page.tags, page.names
    own, stops, links = [0] * n, [0] * n, [page.links.get(i, 0) for i in range(n)]
    for node, text in page.texts:
        own[node] += len(text)
        stops[node] += text.count(". ") + text.count(", ") + (text[-1] in ".!?…")
    total, inside, prose = own[:], [1] * n, [o * (t in PROSE) for o, t in zip(own, tags)]
    for i in range(n - 1, 0, -1):
        p = parents[i]
        total[p] += total[i]
        stops[p] += stops[i]
        links[p] += links[i]
        inside[p] += inside[i]
        prose[p] += prose[i]
    content = [(t in CONTENT_TAGS) + any(w in CONTENT_WORDS for w in c) for t, c in zip(tags, names)]
    aside = [(t in ASIDE_TAGS) + any(w in ASIDE_WORDS for w in c) for t, c in zip(tags, names)]
    depth, content_above, aside_above, place, children, alike = [0] * n, [0] * n, [0] * n, [0] * n, [0] * n, {}
    for i in range(1, n):
        p = parents[i]
        depth[i] = depth[p] + 1
        content_above[i] = content_above[p] + content[p]
        aside_above[i] = aside_above[p] + aside[p]
        place[i] = children[p]
        children[p] += 1
        alike[p, tags[i]] = alike.get((p, tags[i]), 0) + 1
    total_, size = np.array(total, float), np.maximum(np.array(total, float), 1)
    up = np.maximum(np.array(parents), 0)
    siblings = np.maximum(np.array(children, float)[up], 1)
    flag = lambda group: np.array([t in group for t in tags], float)
    named = lambda group: np.array([any(w in group for w in c) for c in names], float)
    return np.column_stack([
        flag(CONTENT_TAGS), flag(ASIDE_TAGS), flag({"header"}), flag(HEADINGS), flag(PROSE), flag(LISTED), named(CONTENT_WORDS), named(ASIDE_WORDS),
        content_above, aside_above, depth, np.log1p(total_), np.log1p(own), np.minimum(np.array(links) / size, 1), np.log1p(total_ / inside), np.array(stops) / size * 100,
        siblings, np.array(place) / siblings, [alike.get((p, t), 1) for p, t in zip(parents, tags)] / siblings, total_ / size[up], total_ / size[0], np.array(prose) / size,
    ])
