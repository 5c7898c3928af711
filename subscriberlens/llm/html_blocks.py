"""Text blocks of an HTML page with the part of the page that each stands in."""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import xxhash

#: Comments, unseen elements, tags and declarations. Each runs to the end of the page if nothing closes it, and no
#: repetition gives characters back, so a page is read once however broken it is.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|iframe)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9-]*+)((?:[^>=]++|=\s*+"[^"]*+(?:"|\Z)|=\s*+'[^']*+(?:'|\Z)|=)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s"'>]++)))?""")
_SPACE = re.compile(r"\s+")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open element of the same kind when they begin.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: Elements that hold the main text, and elements that never do.
ARTICLE_TAGS = frozenset("article main".split())
CHROME_TAGS = frozenset("head title nav header footer aside form button select menu dialog".split())
#: Words in classes, ids and roles that mark the parts around the main text ...
CHROME_WORDS = frozenset(
    "ad ads adslot adsense advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies discussion disqus footer header masthead menu nav navbar navigation newsletter notice "
    "pagination popup promo related respond search share sharing sidebar social sponsor sponsored subscribe toolbar "
    "topbar widget".split())
#: ... and words that do so beside one of them. With any other word, as in share-price, a name tells nothing.
PLACE_WORDS = frozenset(
    "area articles bar block bottom box buttons container content form global inner item items left links list main news "
    "outer page panel posts primary right secondary section site slot stories thread top unit wrap wrapper".split())
AROUND, OPEN, ARTICLE = range(3)


class Element(NamedTuple):
    """An open element: hashes of its path and of the nearest named or main element around its text, and its area."""

    path: int
    frame: int
    area: int


class Block(NamedTuple):
    """A text with its area (ARTICLE, OPEN or AROUND the main text) and hashes of its frame and of itself in its place."""

    area: int
    frame: int
    token: int
    text: str


def _is_chrome(name: str, beside: frozenset[str]) -> bool:
    words = {word.lower() for word in _WORD.findall(name)}
    return bool(words & CHROME_WORDS) and words <= CHROME_WORDS | beside


@lru_cache(1 << 14)
def _enter(around: Element, tag: str, attributes: str) -> Element:
    """The element that a start tag opens inside another.

    A header inside an article belongs to the article, and an article is one
    unless its name says nothing but, say, comment.
    """
    named = [(key.lower(), "".join(value)) for key, *value in _ATTRIBUTE.findall(attributes)]
    names = [name for key, value in named if key in ("class", "id", "role") for name in value.split()]
    path = xxhash.xxh3_64_intdigest(f"{around.path} {tag} {' '.join(names)}")
    article = tag in ARTICLE_TAGS or ("role", "main") in named
    beside = frozenset() if article else PLACE_WORDS
    area = around.area
    if (tag in CHROME_TAGS and not (tag == "header" and area == ARTICLE)) or (
            tag not in ("html", "body") and any(_is_chrome(name, beside) for name in names)):
        area = AROUND
    elif article and area == OPEN:
        area = ARTICLE
    return Element(path, path if names or article or tag == "body" else around.frame, area)


def blocks(html: str) -> list[Block]:
    """Blocks in page order.

    Scripts, styles, comments and other unseen parts are left out. Character references are
    decoded, and white space inside a block becomes one space. An end tag closes
    everything opened since its start tag and is ignored without one.
    """
    found: list[Block] = []
    element = Element(0, 0, OPEN)
    opened: list[tuple[str, Element]] = []
    number: dict[str, int] = {}
    waiting: list[str] = []
    at = 0

    def end_block() -> None:
        text = _SPACE.sub(" ", unescape("".join(waiting))).strip()
        if text:
            token = xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace"), element.path)
            found.append(Block(element.area, element.frame, token, text))
        waiting.clear()

    def leave() -> tuple[str, Element]:
        tag, around = opened.pop()
        number[tag] -= 1
        return tag, around

    for markup in _MARKUP.finditer(html):
        if markup.start() > at:
            waiting.append(html[at:markup.start()])
        at = markup.end()
        tag = (markup[3] or "").lower()
        if not tag or tag in INLINE:
            continue
        if waiting:
            end_block()
        if markup[2]:
            closed = None
            while number.get(tag) and closed != tag:
                closed, element = leave()
        elif tag not in VOID:
            if tag in SELF_CLOSING and opened and opened[-1][0] == tag:
                element = leave()[1]
            opened.append((tag, element))
            number[tag] = number.get(tag, 0) + 1
            element = _enter(element, tag, markup[4])
    waiting.append(html[at:])
    end_block()
    return found
