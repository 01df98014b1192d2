"""Text blocks of HTML pages with the path of tags above each.

Works on broken markup as browsers do: unclosed elements end with their parent,
stray end tags are ignored, and what follows an unclosed comment or script is
part of it.  Of the elements whose content is skipped, only an svg can close itself.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

# A quote opens a value only right after the equals sign.
ATTRIBUTES = r"""(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg(?=[\s/>]){ATTRIBUTES}>(?<=/>)"
    r"|<(script|style|title|noscript|template|textarea|iframe|svg)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({ATTRIBUTES}>|[^>]*(?:>|\Z))", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
NAME_WORD = re.compile(r"[a-z]+")

INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the first kind ends an open element of the second, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
CLOSE_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 "
                    "h6 header hr main menu nav ol p pre section table ul".split())


class Block(NamedTuple):
    """Text of one block, the distinct names of tags, classes and ids above it,
    and how many of its characters are link text."""

    text: str
    path: tuple[str, ...]
    link_chars: int


def _path_names(tag: str, attributes: str) -> list[str]:
    names = [tag]
    if "=" in attributes:
        for groups in NAMES.findall(attributes):
            names += ["." + w for w in NAME_WORD.findall("".join(groups).lower())]
    return names


def text_blocks(page: str | None) -> list[Block]:
    """The non-empty blocks of a whole page in page order.  Character references
    are decoded; white space becomes single spaces, none at the ends."""
    page = page or ""
    blocks: list[Block] = []
    # Open elements: tag, names above and of it, and where the nearest block element is.
    open_: list[tuple[str, tuple[str, ...], int]] = []
    depths: dict[str, list[int]] = {}
    pieces: list[str] = []
    link_chars = links = 0

    def end_block() -> None:
        nonlocal link_chars
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, open_[-1][1] if open_ else (), min(link_chars, len(text))))
        pieces.clear()
        link_chars = 0

    def open_element(tag: str, path: tuple[str, ...], block: int) -> None:
        depths.setdefault(tag, []).append(len(open_))
        open_.append((tag, path, block))

    def close_to(depth: int) -> None:
        nonlocal links
        for tag, *_ in open_[depth:]:
            depths[tag].pop()
            links -= tag == "a"
        del open_[depth:]

    at = 0
    for match in TOKEN.finditer(page):
        if match.start() > at:
            piece = page[at:match.start()]
            pieces.append(piece)
            link_chars += len(piece) if links else 0
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if match[2]:
            if tag not in INLINE:
                end_block()
            if depths.get(tag):
                close_to(depths[tag][-1])
            continue
        if tag in INLINE:
            if tag == "a":
                links += 1
            if tag not in VOID:
                open_element(tag, *(open_[-1][1:] if open_ else ((), -1)))
            continue
        end_block()
        if tag in VOID:
            continue
        ends = ENDS.get(tag, {"p"} if tag in CLOSE_P else ())
        block = open_[-1][2] if open_ else -1
        if block >= 0 and open_[block][0] in ends:
            close_to(block)
        above = open_[-1][1] if open_ else ()
        new = [n for n in _path_names(tag, match[4]) if n not in above]
        open_element(tag, above + tuple(new), len(open_))
    pieces.append(page[at:])
    end_block()
    return blocks
