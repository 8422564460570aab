"""Labelled web pages to train main-text extraction on: common page layouts filled with made-up words.

Each page is made of parts whose role is known. Parts come with semantic
tags, with telling class names or bare, and stand in usual places, so that a
model learns from each of these signs.
"""

from __future__ import annotations

import random

CONTENT_NAMES = ("content", "main", "article", "post", "entry", "story", "text", "body", "page")
# Class and id words of the parts that are not the article, with the tag each part often has.
PARTS = {
    "nav": ("nav", ("nav", "menu", "navbar", "breadcrumb", "breadcrumbs", "navigation", "links", "pagination")),
    "header": ("header", ("header", "masthead", "topbar", "banner", "logo", "branding")),
    "aside": ("aside", ("sidebar", "aside", "widget", "related", "recommended", "popular", "trending", "more")),
    "ad": ("div", ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "promotion", "adsense", "sponsor")),
    "notice": ("div", ("notice", "cookie", "cookies", "consent", "alert", "gdpr", "popup", "modal", "overlay", "paywall", "disclaimer")),
    "form": ("form", ("form", "newsletter", "subscribe", "signup", "login", "search", "contact")),
    "share": ("div", ("share", "social", "tags", "follow", "meta", "byline", "toolbar")),
    "comments": ("section", ("comments", "comment", "replies", "discussion", "respond", "disqus", "reactions")),
    "footer": ("footer", ("footer", "copyright", "legal", "bottom", "colophon", "imprint")),
}


class _Maker:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.content: set[str] = set()
        self.count = 0

    def words(self, low: int, high: int) -> str:
        """Unlike words each time, so that a text names its block."""
        r, self.count = self.random, self.count + 1
        noise = r.choice(("", "", "", "", "!!", "***", " |"))
        words = ["".join(r.choice("aeioutnrslhdéüñ") for _ in range(r.randint(1, 9))) + noise for _ in range(r.randint(low, high))]
        words.append(f"w{self.count}")
        text = " ".join(words) + r.choice((".", ".", ".", "", "?"))
        return text.upper() if r.random() < 0.1 else text[0].upper() + text[1:]

    def wrap(self, tag: str, names: tuple[str, ...], inside: str) -> str:
        r = self.random
        style = r.random()
        if style < 0.35 and tag != "div":
            return f"<{tag}>{inside}</{tag}>"
        name = r.choice(names)
        name = r.choice((name, name, f"{name}-{r.choice(('box', 'area', 'wrap', 'top', 'inner'))}", f"site-{name}", name.title()))
        return f'<{tag if style < 0.6 else "div"} {r.choice(("class", "class", "id"))}="{name}">{inside}</{tag if style < 0.6 else "div"}>'

    def links(self) -> str:
        items = [f'<a href="/{i}">{self.words(0, 3)}</a>' for i in range(self.random.randint(2, 8))]
        return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>" if self.random.random() < 0.7 else " ".join(items)

    def part(self, role: str) -> str:
        """A part that is not the article."""
        r = self.random
        text = f"<p>{self.words(3, 60)}</p>" if r.random() < 0.5 else self.words(1, 30)
        if role == "nav" or role in ("aside", "footer") and r.random() < 0.5:
            text = self.links()
        elif role == "form":
            text = f"<label>{self.words(0, 3)}</label><input name=q><button>{self.words(0, 2)}</button>"
            return f"<form>{text}</form>" if r.random() < 0.5 else self.wrap("form", PARTS[role][1], text)
        elif role == "comments":
            text = f"<h3>{self.words(0, 3)}</h3>" + "".join(
                f'<div class="{r.choice(("comment", "reply", "c"))}"><p>{self.words(3, 50)}</p></div>' for _ in range(r.randint(1, 5)))
        elif role == "footer":
            text = f"&copy; {self.words(2, 12)}"
        elif role == "header":
            text = f"<h1>{self.words(0, 4)}</h1><p>{self.words(1, 8)}</p>"
        return self.wrap(*PARTS[role], text)

    def article(self) -> str:
        r, out = self.random, []

        def kept(low: int, high: int) -> str:
            text = self.words(low, high)
            self.content.add(text)
            return text

        if r.random() < 0.9:
            out.append(f"<h1>{kept(1, 9)}</h1>")
        for _ in range(r.choice((1, 2, 3, 5, 8, 12))):
            kind = r.random()
            if kind < 0.68:
                text = kept(1, 90)
                out.append(f"<p>{text}</p>" if r.random() < 0.8 else f"<p><b>{text}</b><br>")
            elif kind < 0.74:
                out.append(f"<h2>{kept(0, 6)}</h2>")
            elif kind < 0.79:
                out.append("<ul>" + "".join(f"<li>{kept(1, 20)}</li>" for _ in range(3)) + "</ul>")
            elif kind < 0.82:
                out.append(f"<blockquote>{kept(3, 40)}</blockquote>")
            elif kind < 0.85:
                out.append(f"<table><tr><td>{kept(0, 4)}</td><td>{kept(0, 4)}</td></tr></table>")
            else:
                out.append(self.part(r.choice(("ad", "share", "aside", "form", "notice"))))
        if r.random() < 0.15:
            out.append(self.part(r.choice(("comments", "share", "aside"))))
        return self.wrap(r.choice(("article", "article", "main")), CONTENT_NAMES, "".join(out))


def labelled_page(seed: int) -> tuple[str, set[str]]:
    """A page's html and the texts of its blocks that belong to the article."""
    maker = _Maker(seed)
    r = maker.random
    some = lambda *roles: "".join(maker.part(x) for x in roles if r.random() < 0.55)
    before = some("notice", "header", "nav", "ad", "nav", "aside", "form")
    after = some("share", "ad", "comments", "aside", "form", "notice", "nav", "footer")
    inside = before + (maker.article() if r.random() < 0.97 else "") + after
    return f"<!DOCTYPE html><html><head><title>{maker.words(1, 5)}</title></head><body>{inside}</body></html>", maker.content
