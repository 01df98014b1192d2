"""Random page layouts with known main text, to train the block labeller.

A layout is a list of (block, is main text).  Around and inside the article it
places what sites usually do: menus, headers, adverts, notices, forms, sidebars,
related links, reader comments and footers, under varied tags and names.  Words
are random syllables, so that layout and typical site words decide, not a language.
"""

from __future__ import annotations

import numpy as np

from riskatlas.llm.html_blocks import Block

SYLLABLES = "an be con der el fa gi he in ja ke lo mi no or pa que re sa ti un ve wa xi yo zu th ß é ción".split()

# Names of containers, as tag or tag and class, by role.
MAIN = ("article", "main", "article .post", "div .content", "div .article .body", "section .story",
        "div .entry .content", "main article", "div .post", "div .main", "div .text", "")
OTHER = {
    "menu": ("nav ul li", "div .menu ul li", "ul .nav li", "header nav", "div .navbar", "div .breadcrumb"),
    "header": ("header", "div .header", "div .masthead", "div .top .bar"),
    "advert": ("div .ad", "div .ads", "aside .advert", "div .sponsored", "div .promo", "div .banner"),
    "notice": ("div .cookie .notice", "div .consent", "div .notice", "div .alert", "div .popup", "div .modal"),
    "form": ("form", "form div", "div .newsletter", "div .subscribe form", "div .login", "form fieldset"),
    "sidebar": ("aside", "div .sidebar", "aside div", "div .widget", "div .related ul li", "div .share"),
    "comments": ("section .comments", "div .comments .comment", "ol .comment .list li", "div .disqus",
                 "div .comment .body", "section .responses", "div .replies"),
    "footer": ("footer", "div .footer", "footer ul li", "div .copyright", "div .site .info"),
}
SITE_WORDS = {
    "menu": "home about contact news search", "header": "welcome search login",
    "advert": "advertisement sponsored buy offer now", "notice": "cookies accept privacy consent policy",
    "form": "email password submit subscribe name", "sidebar": "related popular share follow tags",
    "comments": "reply comment says ago posted", "footer": "© copyright rights reserved privacy terms",
}
LONG_ROLES = ("comments", "sidebar", "advert", "notice", "footer")


def _words(rng: np.random.Generator, count: int) -> list[str]:
    picks = rng.integers(0, len(SYLLABLES), (count, 3))
    return ["".join(SYLLABLES[i] for i in row[:n]) for row, n in zip(picks, rng.integers(1, 4, count))]


def _path(*parts: str) -> tuple[str, ...]:
    return tuple(dict.fromkeys(("html", "body", *" ".join(parts).split())))


def random_layout(rng: np.random.Generator) -> list[tuple[Block, bool]]:
    """One page."""
    wrap = ("", "div", "div .wrapper", "div .container", "div .page")[rng.integers(5)]

    def other(role: str, inside: str = "") -> list[tuple[Block, bool]]:
        name, blocks = OTHER[role][rng.integers(len(OTHER[role]))], []
        for _ in range(rng.integers(1, 9 if role in ("menu", "comments") else 4)):
            count = rng.integers(3, 60) if role in LONG_ROLES and rng.random() < 0.6 else rng.integers(1, 6)
            words = _words(rng, count)
            if rng.random() < 0.4:
                site = SITE_WORDS[role].split()
                words[rng.integers(len(words))] = site[rng.integers(len(site))]
            text = " ".join(words)
            linked = role in ("menu", "sidebar", "footer") and rng.random() < 0.7
            leaf = "p" if rng.random() < 0.3 else ""
            blocks.append((Block(text, _path(wrap, inside, name, leaf), len(text) if linked else 0), False))
        return blocks

    page: list[tuple[Block, bool]] = []
    for role in ("header", "menu", "notice", "advert", "form"):
        if rng.random() < 0.45:
            page += other(role)
    main = MAIN[rng.integers(len(MAIN))]
    if rng.random() < 0.9:
        page.append((Block(" ".join(_words(rng, rng.integers(1, 14))), _path(wrap, main, "h1"), 0), True))
    for _ in range(rng.integers(1, 16)):
        if rng.random() < 0.06:
            page += other(("advert", "sidebar", "form")[rng.integers(3)], main)
        leaf = ("p",) * 7 + ("h2", "ul li", "blockquote", "pre", "", "table tr td")
        count = int(np.exp(rng.uniform(0, 5.5)))
        text = " ".join(_words(rng, count))
        linked = int(len(text) * rng.random() * 0.3) if rng.random() < 0.2 else 0
        page.append((Block(text, _path(wrap, main, leaf[rng.integers(len(leaf))]), linked), True))
    for role in ("comments", "sidebar", "form", "advert", "footer"):
        if rng.random() < 0.5:
            page += other(role, main if role == "comments" and rng.random() < 0.3 else "")
    return page
