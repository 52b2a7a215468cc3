"""Invented web pages with known main text, on which the block labeller is trained.

Each page puts an article among the things that surround articles on the web: menus, headers,
sidebars, adverts, notices, forms, comments and footers, named as sites commonly name them.
Pieces of the main text carry ``MARK``, a character that no real page uses.
"""

from __future__ import annotations

import random
import re

MARK = "\ue000"

# Tags and attributes that hold the main text, and parts of it.
MAIN = ("article", "main", "main><article", "div class=content", "div id=content", "div class=post",
        "div class=entry-content", "div class=article-body", "div class=story", "div class=post-content",
        "section class=article", "div class=text", "div id=main", "div", "div id=content role=main",
        "div id=body-content", "div class=article-text", "table><tr><td", "section", "div class=single-post",
        "div class=blog-entry", "div itemprop=article-body class=page-text")
MAIN_PARTS = ("p", "p", "p", "p", "p", "h2", "h3", "li", "blockquote", "pre", "td", "figcaption", "div", "dd")

# Elements that hold a whole page or all of its main text; some name what else a page has.
WRAPPERS = ("div", "div", "div class=container", "div class=wrapper", "div id=page", "div class=row", "div class=column", "div class=inner",
            "div class=site", "div id=wrap", "div class=grid", "div class=layout", "div class=body", "div class=page-with-sidebar",
            "div class=has-sidebar", "div class=cookie-consent-open", "div class=no-ads", "div class=has-menu", "section")

# Names of elements around it.
MENUS = ("nav", "nav class=menu", "div class=menu", "div id=nav", "div class=navbar", "ul class=menu", "menu",
         "div class=breadcrumbs", "div class=pagination", "div role=navigation", "div class=toc", "div class=tags")
HEADERS = ("header", "div id=header", "div class=header", "div class=masthead", "div class=topbar", "div class=banner")
SIDEBARS = ("aside", "div class=sidebar", "div id=sidebar", "div class=widget", "div class=related",
            "section class=related", "div class=trending", "aside class=sidebar", "div class=recommended")
ADVERTS = ("div class=ad", "div class=ads", "div class=advert", "div class=advertisement", "div class=promo",
           "div class=sponsored", "div id=ad", "section class=ad", "p class=ad", "aside class=ad", "div class=sponsor")
NOTICES = ("div class=cookie", "div class=notice", "div class=consent", "div class=alert", "div id=cookie-banner",
           "div class=popup", "div class=modal", "p class=notice", "div role=alert", "dialog", "div class=disclaimer",
           "div class=newsletter", "div class=subscribe", "div class=share", "div class=social", "div class=paywall")
COMMENTS = ("div class=comments", "section class=comments", "div id=comments", "section id=comments",
            "ol class=comment-list", "div class=comment", "article class=comment", "ul class=comments",
            "div class=replies", "div class=discussion")
FOOTERS = ("footer", "div id=footer", "div class=footer", "div class=copyright", "footer class=footer", "div class=legal")

SMALL_TALK = ("home", "login", "menu", "search", "about", "contact", "privacy", "terms", "cookies", "accept",
              "subscribe", "newsletter", "copyright", "reserved", "share", "reply", "comments", "sponsored", "more",
              "next", "follow", "email", "submit", "cart", "shop", "rights")


class PageMaker:
    """Writes pages one after another from a seeded source of chance.

    Some pages have generated names, as style tools make them, or none. There only tags and the
    text itself tell what is what, so those pages have no comments or other running text outside
    the article.
    """

    def __init__(self, seed: int) -> None:
        self.chance = random.Random(seed)
        self.plain = False

    def words(self, least: int, most: int, talk: float = 0.0) -> str:
        letters = "aeiouäéôstnrlmdkpgbh"
        made = ["".join(self.chance.choices(letters, k=self.chance.randint(2, 9))) for _ in
                range(self.chance.randint(least, most))]
        made = [self.chance.choice(SMALL_TALK) if self.chance.random() < talk else w for w in made]
        return " ".join(made).capitalize() + self.chance.choice((".", "", ".", "!"))

    def wrap(self, names: str, inside: str) -> str:
        """Put ``inside`` into an element, or several written one in another."""
        opened = names.split("><")
        if self.plain:
            opened = [n.split()[0] + self.chance.choice(("", f" class=css-{self.chance.randrange(1 << 20):x}")) for n in opened]
        return "".join(f"<{n}>" for n in opened) + inside + "".join(f"</{n.split()[0]}>" for n in reversed(opened))

    def text(self) -> str:
        """A piece of main text, now and then with inline markup or left open."""
        words = MARK + (self.words(1, 5) if self.chance.random() < 0.25 else self.words(5, 90, 0.01))
        inline = self.chance.random()
        if inline < 0.2:
            return f"<b>{words}<br>"
        return words + f" <a href=x>{self.words(1, 3)}</a>" if inline < 0.35 else words

    def article(self) -> str:
        parts = [f"<h1>{MARK}{self.words(2, 12)}</h1>"] if self.chance.random() < 0.85 else []
        if parts and self.chance.random() < 0.15:
            parts = [f"<header>{parts[0]}</header>"]
        flowing = self.chance.random() < 0.1  # text without elements of its own
        for _ in range(self.chance.choice((0, 1, 1, 2, 3, 5, 8, 13, 20))):
            if flowing:
                parts.append(self.text() + "<br><br>")
                continue
            tag = self.chance.choice(MAIN_PARTS) if self.chance.random() < 0.4 else "p"
            part = f"<{tag}>{self.text()}" + (f"</{tag}>" if self.chance.random() < 0.9 else "")
            parts.append(self.wrap("div", part) if self.chance.random() < 0.1 else part)
            if self.chance.random() < 0.06:
                parts.append(self.extra())
        if self.chance.random() < 0.15:
            parts.append(self.extra())
        if not parts:
            parts = [f"<p>{self.text()}</p>"]
        return self.wrapped(self.wrap(self.chance.choice(MAIN), "".join(parts)), (0, 0, 0, 1, 2))

    def wrapped(self, inside: str, times: tuple[int, ...]) -> str:
        for _ in range(self.chance.choice(times)):
            inside = self.wrap(self.chance.choice(WRAPPERS), inside)
        return inside

    def extra(self) -> str:
        """Something that is not main text, whether outside the article or in it."""
        kind = self.chance.random()
        if kind < (0.6 if self.plain else 0.2):
            return self.menu()
        if kind < (0.8 if self.plain else 0.3):
            return self.wrap("form", "".join(f"<{t}>{self.words(1, 6, 0.3)}</{t}>" for t in self.chance.choices(
                ("label", "button", "option", "legend", "textarea", "p"), k=self.chance.randint(1, 5))))
        if self.plain:
            return self.wrap("aside", f"<p>{self.words(2, 30, 0.05)}</p>")
        names = self.chance.choice((SIDEBARS, ADVERTS, ADVERTS, NOTICES, NOTICES, COMMENTS, COMMENTS))
        part = self.chance.choice(("p", "p", "div", "li", "h3", "span"))
        count = self.chance.choice((1, 1, 2, 4))
        return self.wrap(self.chance.choice(names), "".join(
            f"<{part}>{self.words(1, 40, 0.05)}</{part}>" for _ in range(count)) if self.chance.random() < 0.7
            else self.words(2, 30, 0.05))

    def menu(self) -> str:
        links = "".join(f"<li><a href=x>{self.words(1, 2, 0.2)}</a></li>" for _ in range(self.chance.randint(2, 9)))
        return self.wrap(self.chance.choice(MENUS), f"<ul>{links}</ul>" if self.chance.random() < 0.8 else links)

    def page(self) -> str:
        self.plain = self.chance.random() < 0.25
        body = []
        if self.chance.random() < 0.3:
            header = "header" if self.plain else self.chance.choice(HEADERS)
            body.append(self.wrap(header, f"<h1>{self.words(1, 4)}</h1>{self.words(0, 8, 0.2)}"))
        if self.chance.random() < 0.8:
            body.append(self.menu())
        body += [self.extra() for _ in range(self.chance.choice((0, 1, 1, 2)))]
        body.append(self.article())
        body += [self.extra() for _ in range(self.chance.choice((0, 0, 1, 2)))]
        body = [self.wrapped("".join(body), (0, 0, 1, 2))]
        if self.chance.random() < 0.85:
            footer = "footer" if self.plain else self.chance.choice(FOOTERS)
            body.append(self.wrap(footer, f"&copy; {self.words(2, 25, 0.1)}"))
        return f"<html><head><title>{self.words(2, 9)}</title></head><body>{''.join(body)}</body></html>"


def name_parts(attribute: str) -> set[str]:
    """The words that a class, id or role is made of."""
    return {n for n in re.split(r"[^a-z]+", attribute.lower()) if n}


def known_names() -> set[str]:
    """All parts of names that occur in invented pages; a network learns nothing about others."""
    elements = [n for names in (MAIN, WRAPPERS, MENUS, HEADERS, SIDEBARS, ADVERTS, NOTICES, COMMENTS, FOOTERS)
                for name in names for n in name.split("><")]
    return set().union(*(name_parts(value.split("=")[1]) for e in elements for value in e.split()[1:]))
