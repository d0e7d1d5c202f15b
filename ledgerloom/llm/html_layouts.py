"""Generated web pages whose every element is known to belong to the article or not.

They teach the content model. Each page takes an article and a random choice of surroundings
(menus, notices, adverts, comments, forms and so on), written with semantic elements, with class
names, or with neither. The words are made up, so that a model can only learn from structure.
"""

from __future__ import annotations

import random

MARK = "data-keep"  # "1" on elements of the article, "0" on the rest

SURROUNDINGS = {
    # kind: elements it may be written as, class names that such blocks carry
    "menu": (("nav", "ul", "div"), ("nav", "menu", "navbar", "breadcrumbs", "main-navigation")),
    "header": (("header", "div"), ("header", "masthead", "site-header", "topbar")),
    "footer": (("footer", "div"), ("footer", "site-footer", "copyright", "colophon")),
    "sidebar": (("aside", "div", "section"), ("sidebar", "widget", "related", "recommended", "popular")),
    "notice": (("div", "section"), ("notice", "cookie-banner", "alert", "consent", "popup", "disclaimer")),
    "advert": (("div", "aside", "ins"), ("ad", "ads", "advert", "sponsored", "promo", "banner")),
    "comments": (("section", "div", "ol"), ("comments", "comment-list", "responses", "replies", "discussion")),
    "form": (("form",), ("newsletter", "subscribe", "signup", "search", "login")),
    "share": (("div", "ul"), ("share", "social", "share-buttons", "toolbar")),
}
SHORT_ARTICLES = 0.2  # the share of pages whose article is a line, often shorter than what surrounds it
ARTICLE_CLASSES = ("content", "article-body", "post", "entry-content", "story", "text", "main", "")


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices("aeioubdklmnrst", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high))]
    return " ".join(words)


def _prose(rng: random.Random, sentences: int) -> str:
    return " ".join(_words(rng, 4, 18).capitalize() + rng.choice("...?!") for _ in range(sentences))


def _tag(name: str, keep: bool, inner: str, css: str = "", rng: random.Random | None = None) -> str:
    where = "id" if rng and rng.random() < 0.3 else "class"
    return f'<{name} {MARK}="{int(keep)}"' + (f' {where}="{css}"' if css else "") + f">{inner}</{name}>"


def _links(rng: random.Random, keep: bool, low: int, high: int, item: str = "li") -> str:
    return "".join(_tag(item, keep, f'<a href="/x">{_words(rng, 1, 4)}</a>') for _ in range(rng.randint(low, high)))


def _surrounding(rng: random.Random, kind: str) -> str:
    names, classes = SURROUNDINGS[kind]
    name = rng.choice(names)
    # A plain div says what it is by its class; other elements often have none.
    css = rng.choice(classes) if name in ("div", "section", "ins", "ol", "ul") or rng.random() < 0.5 else ""
    paragraphs = lambda n, low, high: "".join(_tag("p", False, _prose(rng, rng.randint(low, high))) for _ in range(n))
    if kind in ("menu", "share"):
        inner = _links(rng, False, 3, 12)
        inner = inner if name == "ul" else _tag("ul", False, inner) if rng.random() < 0.7 else _links(rng, False, 3, 9, "span")
    elif kind == "comments":
        one = lambda: _tag(rng.choice(("li", "div", "article")), False, paragraphs(rng.randint(1, 2), 1, 5), rng.choice(("comment", "reply", "")))
        inner = _tag("h3", False, _words(rng, 1, 3)) + "".join(one() for _ in range(rng.randint(1, 8)))
    elif kind == "form":
        inner = _tag("label", False, _words(rng, 1, 3)) + "<input><button>ok</button>" + paragraphs(rng.randint(0, 1), 1, 2)
    elif kind == "sidebar":
        inner = _tag("h3", False, _words(rng, 1, 4)) + rng.choice((_tag("ul", False, _links(rng, False, 2, 8)), paragraphs(2, 1, 3)))
    else:
        plain = _prose(rng, rng.randint(1, 3))
        inner = rng.choice((plain, paragraphs(rng.randint(1, 2), 1, 2), _tag("p", False, plain) + _links(rng, False, 1, 5, "span")))
    return _tag(name, False, inner, css, rng)


def _article(rng: random.Random) -> str:
    parts = [_tag("h1", True, _words(rng, 2, 12))] if rng.random() < 0.9 else []
    if rng.random() < SHORT_ARTICLES:
        parts = [*parts[: rng.randint(0, 1)], _tag("p", True, _words(rng, 1, 12).capitalize() + rng.choice((".", "")))]
    for _ in range(0 if len(parts) and parts[-1].startswith("<p") else rng.choice((1, 2, 3, 5, 9, 20))):
        kind = rng.random()
        if kind < 0.75:
            text = _prose(rng, rng.choice((1, 1, 2, 4, 9)))
            parts.append(_tag("p", True, text if rng.random() < 0.7 else f'{text} <a href="/y">{_words(rng, 1, 5)}</a>.'))
        elif kind < 0.83:
            parts.append(_tag(rng.choice(("h2", "h3")), True, _words(rng, 1, 8)))
        elif kind < 0.89:
            items = "".join(_tag("li", True, _words(rng, 2, 20)) for _ in range(rng.randint(2, 7)))
            parts.append(_tag(rng.choice(("ul", "ol")), True, items))
        elif kind < 0.93:
            parts.append(_tag("blockquote", True, _tag("p", True, _prose(rng, 2))))
        elif kind < 0.96:
            cells = lambda: _tag("tr", True, "".join(_tag("td", True, _words(rng, 1, 4)) for _ in range(3)))
            parts.append(_tag("table", True, cells() + cells()))
        else:
            parts.append(rng.choice((_tag("pre", True, _words(rng, 5, 40)), _tag("figure", True, _tag("figcaption", True, _words(rng, 3, 12))))))
        if rng.random() < 0.04:
            parts.append(_surrounding(rng, rng.choice(("advert", "share", "form", "sidebar"))))
    body = "".join(parts)
    name = rng.choice(("article", "article", "main", "div", "section"))
    body = _tag(name, True, body, rng.choice(ARTICLE_CLASSES), rng)
    return _tag(rng.choice(("main", "div")), True, body, rng.choice(ARTICLE_CLASSES), rng) if rng.random() < 0.4 else body


def layout_page(seed: int) -> str:
    """One page; the same seed gives the same page."""
    rng = random.Random(seed)
    before = [k for k in ("notice", "header", "menu", "advert", "share", "form") if rng.random() < 0.45]
    after = [k for k in ("share", "advert", "comments", "sidebar", "form", "notice", "menu", "footer") if rng.random() < 0.45]
    rng.shuffle(before)
    blocks = [_surrounding(rng, k) for k in before] + [_article(rng)] + [_surrounding(rng, k) for k in after]
    body = "".join(blocks)
    if rng.random() < 0.3:
        body = _tag("div", True, body, rng.choice(("page", "wrapper", "container", "site")))
    return f"<html><head><title>x</title></head><body>{body}</body></html>"
