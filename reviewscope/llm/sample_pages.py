"""Made-up web pages with known main text, for fitting the page extractor.

Pages are put together at random from the parts that web pages have: headers, menus, notices,
adverts, sidebars, reader comments, footers and an article. Parts are named by their element, by
their class, or not at all. ``data-main`` marks what belongs to the article (1) and what doesn't (0).
"""

from __future__ import annotations

from random import Random

LETTERS = ["aeiou", "bcdfghjklmnprstvw"]


def _word(r: Random) -> str:
    return "".join(r.choice(LETTERS[(i + r.randrange(5) // 4) % 2]) for i in range(r.randint(1, 9)))


def _words(r: Random, n: int) -> str:
    return " ".join(_word(r) for _ in range(n))


def _sentences(r: Random, n: int) -> str:
    said = []
    while n > 0:
        size = min(n, r.randint(2, 18))
        said.append(_words(r, size).capitalize() + r.choice([".", ".", ".", "!", "?", " %%%", ""]))
        n -= size
    return " ".join(said)


def _part(r: Random, tags: list[str], names: list[str], inner: str, main: int | None = None) -> str:
    """An element known by its tag, by its class or id, by both, or by neither."""
    kind = r.random()
    tag = r.choice(tags) if kind < 0.5 and tags else r.choice(["div", "div", "section"])
    name = r.choice(names) if kind > 0.3 and r.random() < 0.9 else r.choice(["", "c" + _word(r), "row", "box wide"])
    given = f' {r.choice(["class", "class", "id"])}="{name}"' if name else ""
    mark = "" if main is None else f' data-main="{main}"'
    return f"<{tag}{given}{mark}>{inner}</{tag}>"


def _links(r: Random, n: int) -> str:
    items = [f'<a href="/{_word(r)}">{_words(r, r.randint(1, 4))}</a>' for _ in range(n)]
    return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if r.random() < 0.7 else r.choice([" | ", " "]).join(items)


def _text(r: Random, most: int) -> str:
    said = _sentences(r, r.randint(2, most))
    return said if r.random() < 0.5 else f"<p>{said}</p>"


def _menu(r: Random) -> str:
    return _part(r, ["nav"], ["nav", "menu", "navbar", "main-navigation", "breadcrumbs"], _links(r, r.randint(2, 12)), 0)


def _header(r: Random) -> str:
    inner = r.choice(["", f"<h1>{_words(r, 2)}</h1>"]) + r.choice(["", f"<p>{_words(r, 6)}</p>"]) + _links(r, r.randint(1, 6))
    return _part(r, ["header"], ["header", "site-header", "masthead"], inner, 0)


def _advert(r: Random) -> str:
    return _part(r, [], ["ad", "ads", "advert", "ad-slot", "sponsored", "promo", "banner"], _text(r, 30), 0)


def _notice(r: Random) -> str:
    return _part(r, ["dialog", "aside"], ["notice", "cookie-consent", "alert", "newsletter-popup", "gdpr"], _text(r, 40) + r.choice(["", _links(r, 2)]), 0)


def _form(r: Random) -> str:
    return f'<form data-main="0"><label>{_words(r, 3)}</label><input name="q">{r.choice(["", _text(r, 12)])}</form>'


def _sidebar(r: Random) -> str:
    boxes = [f"<h3>{_words(r, 2)}</h3>" + r.choice([_links(r, r.randint(2, 8)), _text(r, 40)]) for _ in range(r.randint(1, 4))]
    return _part(r, ["aside"], ["sidebar", "widget", "related-posts", "aside", "popular"], "".join(boxes), 0)


def _comments(r: Random) -> str:
    said = [
        _part(r, [], ["comment", "reply", "comment-body"], r.choice(["", f"<b>{_word(r)}</b> ", f"<h4>{_word(r)}</h4>"]) + f"<p>{_sentences(r, r.randint(1, 60))}</p>")
        for _ in range(r.randint(1, 6))
    ]
    name = r.choice(["comments", "comments", "discussion", "user-comments", "replies", "respond"])
    return f'<{(tag := r.choice(["div", "section", "ol"]))} {r.choice(["class", "id"])}="{name}" data-main="0"><h3>{_words(r, 2)}</h3>{"".join(said)}</{tag}>'


def _footer(r: Random) -> str:
    return _part(r, ["footer"], ["footer", "copyright", "site-footer"], f"&copy; {_sentences(r, r.randint(2, 30))}" + r.choice(["", _links(r, 5)]), 0)


def _paragraph(r: Random) -> str:
    said = _sentences(r, r.choice([r.randint(1, 8), r.randint(5, 60), r.randint(30, 250)]))
    if r.random() < 0.2:
        said += f' <a href="/x">{_words(r, 3)}</a> {_words(r, 4)}.'
    return r.choice([f"<p>{said}</p>"] * 6 + [f"<p><b>{said}<br>", f"<blockquote>{said}</blockquote>", f"<div>{said}</div>", f"<pre>{said}</pre>"])


def _article(r: Random) -> str:
    title = f"<h1>{_words(r, r.randint(1, 10))}</h1>"
    inner = [r.choice([title, title, f"<header>{title}</header>", ""])]
    for _ in range(r.choice([1, r.randint(1, 4), r.randint(3, 20)])):
        inner.append(_paragraph(r))
        if r.random() < 0.12:
            inner.append(f"<h2>{_words(r, r.randint(1, 6))}</h2>")
        if r.random() < 0.06:
            items = [_sentences(r, r.randint(1, 15)) for _ in range(r.randint(2, 6))]
            inner.append(r.choice(["<ul><li>" + "</li><li>".join(items) + "</li></ul>", "<table><tr><td>" + "</td><td>".join(items) + "</td></tr></table>"]))
        if r.random() < 0.05:
            inner.append(r.choice([_advert, _form, _sidebar, _notice])(r))
    if r.random() < 0.15:
        inner.append(r.choice([_comments, _menu, _footer])(r))
    names = ["content", "post-content", "article-body", "entry", "story", "main", "text"]
    out = _part(r, ["article"] * 3 + ["main"], names, "".join(inner), 1)
    for _ in range(r.randrange(3)):
        out = _part(r, ["main"], ["wrapper", "container", "content-wrap", "page"], out)
    return out


def sample_page(seed: int) -> str:
    """A page that depends on ``seed`` alone."""
    r = Random(seed)
    some = lambda chance, part: part(r) if r.random() < chance else ""
    parts = [some(0.5, _notice), some(0.5, _header), some(0.7, _menu), some(0.4, _advert), some(0.2, _sidebar), _article(r)]
    parts += [some(0.35, _comments), some(0.4, _sidebar), some(0.2, _advert), some(0.2, _form), some(0.8, _footer)]
    return "<!DOCTYPE html><html><head><title>x</title></head><body>" + "".join(parts) + "</body></html>"
