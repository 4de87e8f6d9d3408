"""The main text of web pages by two passes of block rules.

A page is cut into blocks at block-level tags. Menus, headers, footers,
sidebars, notices, adverts, forms and reader comments are left out by their
elements and whole class names. Blocks of an article or main element are its
text. On other pages the first pass decides blocks by link density, sentences,
length and the density of stop words; other blocks stay open. The second pass
gives each open block the label of its nearest decided neighbours.

Odd rows: a NULL, blank or text-free page gives an empty text. Elements without
an end tag end where HTML ends them, at the latest with their parent; stray
tags are tolerated. Repeated rows are read each on its own.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Quotes delimit a value only after an equals sign; a lost end tag of a title does not take the page along.
TOKEN = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(script|style|noscript|template|textarea|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                   r"|<title\b[^>]*>.*?(?:</title\s*>|(?=</head|<(?:body|meta|link|script|style|div|p|h1)\b)|\Z)"
                   r"|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)>", re.S | re.I)
ATTRIBUTES = re.compile(r"(?<![^\s=/\"'])([^\s=/\"']++)\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|(\S+))")
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table "
                   "tbody td tfoot th thead tr ul".split())
FURNITURE = frozenset("nav header footer aside menu button dialog head select svg".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer header menu nav navbar navigation newsletter notice notices popup promo promoted related search "
    "share sharing sidebar signup social sponsored subscribe toolbar widget "
    "ad-container comment-list commentlist comment-respond cookie-banner cookie-notice main-navigation nav-menu related-posts "
    "share-buttons site-footer site-header site-navigation social-links".split())
COMMENTS = frozenset("comment comments comment-list commentlist comment-respond".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ANCHORS = HEADINGS | frozenset("section p li dt dd span a".split())  # their ids are link targets named after their content
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
STOP_WORDS = frozenset(
    "a an and are as at be by for from has he in is it of on or that the this to was were will with "
    "au avec ce dans de des du elle en est et il la le les ne pas pour par plus que qui se sur un une "
    "als auf aus das dem den der die ein eine er für im ist mit nicht sich sie und von werden zu "
    "al como con del el esta las lo los más no para por su y".split())
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
SENTENCE_END = re.compile(r"[.!?\u2026][\"'\u00bb\u201d\u2019)\]]*(?:\s|$)|[\u3002\uff01\uff1f\u0964\u061f\u06d4\u1362\u0589]")

# Which open elements a start tag ends, and the elements that shield those around them.
_TABLE = frozenset(["table"])
_SCOPE = frozenset("table td th caption button foreignobject article main".split())
_SECTIONS = frozenset("thead tbody tfoot".split())
_ENDED_BY = {
    "li": (frozenset(["li"]), BLOCKS - {"li", "address", "div", "p"}),
    "tr": (frozenset(["tr"]), _TABLE),
    **dict.fromkeys(("dt", "dd"), (frozenset(["dt", "dd"]), BLOCKS - {"dt", "dd", "address", "div", "p"})),
    **dict.fromkeys(("td", "th"), (frozenset(["td", "th"]), _TABLE | {"tr"})),
    **dict.fromkeys(_SECTIONS, (_SECTIONS, _TABLE)),
    **dict.fromkeys(HEADINGS, (HEADINGS, BLOCKS - HEADINGS)),
    "a": (frozenset(["a"]), BLOCKS),
}
_P = frozenset(["p"])
_INLINE_ONLY = frozenset(["head", "select", "svg"])  # a block-level tag cannot be inside them, so it ends them


@dataclass
class TextBlock:
    """``main`` is 2 in an article, 1 in a main element; ``held`` is 1 for an article in furniture, 2 in reader comments."""

    text: str
    linked: int
    main: int
    held: int = 0
    good: bool | None = None


@dataclass
class Element:
    name: str
    skipped: bool = False
    main: int = 0
    held: int = 0
    link: bool = False


def _names(name: str, attributes: str) -> set[str]:
    """The furniture names among the element's classes, id and role."""
    found: set[str] = set()
    for key, *values in ATTRIBUTES.findall(attributes):
        key = key.lower()
        if key in ("class", "role", "id"):
            words = FURNITURE_NAMES.intersection("".join(values).lower().split())
            found |= words & COMMENTS if key == "id" and name in ANCHORS else words
    return found


def _inside(parent: Element, name: str, attributes: str) -> Element:
    """The element that a start tag opens in ``parent``."""
    new = Element(name, parent.skipped, parent.main, parent.held, parent.link)
    if name == "main":
        new.skipped, new.main, new.held = False, max(1, parent.main), 0
    elif name == "article":
        new.skipped, new.main = False, 2
    elif name == "a":
        new.link = "href" in attributes.lower()
    names = _names(name, attributes) if attributes and name not in ("main", "article") else ()
    if names or name in FURNITURE or (name == "form" and parent.main):  # elsewhere a form can hold the whole page
        new.skipped = True
        new.held = max(parent.held, 1 if COMMENTS.isdisjoint(names) else 2)
    return new


def blocks_of(page: str) -> list[TextBlock]:
    """The page's blocks in order, without those inside furniture unless an article or main element holds them."""
    out: list[TextBlock] = []
    parts: list[str] = []
    stack, opened, linked, at = [Element("body")], Counter(), 0, 0
    around = stack[0]

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(TextBlock(text, linked, around.main, around.held))
        parts.clear()
        linked = 0

    def end(names: frozenset[str], shields: frozenset[str]) -> None:
        """End the nearest open element of ``names`` and all inside it, unless one of ``shields`` is nearer."""
        if not any(opened[n] for n in names):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].name in names:
                opened.subtract(e.name for e in stack[i:])
                del stack[i:]
                return
            if stack[i].name in shields:
                return

    def read(text: str) -> None:
        nonlocal linked, around
        if stack[-1].name == "head" and text.strip():
            end(frozenset(["head"]), BLOCKS)
        if not stack[-1].skipped:
            parts.append(text)
            around = stack[-1]
            linked += len(text) * stack[-1].link

    for token in TOKEN.finditer(page + ">"):  # a last tag without its end is still a tag; so no search for an end fails
        if token.start() > at:
            read(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            close()
        if token[2]:
            if name in HEADINGS:
                end(HEADINGS, _SCOPE)
            elif name in ("table", "article", "main"):
                end(frozenset([name]), frozenset())
            elif name in ("td", "th", "tr", "thead", "tbody", "tfoot", "caption"):
                end(frozenset([name]), _TABLE)
            else:
                end(frozenset([name]), _SCOPE if name in BLOCKS or name == "a" else BLOCKS)
            continue
        if name in BLOCKS:
            end(_INLINE_ONLY, _SCOPE)
            if name not in ("td", "th", "tr", "thead", "tbody", "tfoot", "caption"):
                end(_P, _SCOPE)
        if name in _ENDED_BY:
            end(*_ENDED_BY[name])
        if name == "br" and not stack[-1].skipped:
            parts.append(" ")
        if name in EMPTY_TAGS or name in ("html", "body") or (name == "svg" and token[4].endswith("/")):
            continue
        new = _inside(stack[-1], name, token[4])
        if name in BLOCKS or name == "a" or new.skipped:
            stack.append(new)
            opened[name] += 1
    read(page[at:])
    close()
    return out


def _is_prose(text: str, stop_density: float, language: str) -> bool:
    """Whether a long text has sentences or enough stop words, or is in a language without a list of them."""
    if SENTENCE_END.search(text) or (language and language not in STOP_WORD_LANGUAGES):
        return True
    if 2 * sum(c > "\u024f" for c in text) > len(text):  # not in Latin letters
        return True
    words = text.lower().split()
    return sum(w.strip(",;:") in STOP_WORDS for w in words) >= stop_density * len(words)


def decide(blocks: list[TextBlock], language: str = "", long_chars: int = 100, stop_density: float = 0.2,
           link_density: float = 0.5) -> None:
    """Both passes; sets ``good`` of every block."""
    for block in blocks:
        if block.main:
            block.good = True
        elif block.linked > link_density * len(block.text):
            block.good = False
        elif len(block.text) >= long_chars:
            block.good = _is_prose(block.text, stop_density, language)
        elif SENTENCE_END.search(block.text):
            block.good = True
    some = any(b.good for b in blocks)
    before, after, last = [], [], None
    for block in blocks:
        last = last if block.good is None else block.good
        before.append(last)
    last = None
    for block in reversed(blocks):
        last = last if block.good is None else block.good
        after.append(last)
    for block, left, right in zip(blocks, before, reversed(after), strict=True):
        if block.good is None:
            block.good = bool(left or right) or not some


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in order, joined by line ends.

    An article inside furniture is a teaser or a comment if the page has another
    one; otherwise the furniture was only named like one, and the article counts.
    """
    page = page or ""
    found = blocks_of(page)
    blocks = [b for b in found if not b.held]
    if not any(b.main == 2 for b in blocks):
        blocks = [b for b in found if b.held < 2] or found
    if any(b.main and not b.held for b in blocks):
        blocks = [b for b in blocks if b.main]
    language = re.search(r"<html\b[^<>]*?\slang\s*=\s*[\"']?([a-z]+)", page, re.I)
    decide(blocks, language[1].lower() if language else "")
    return "\n".join(b.text for b in blocks if b.good)


def extract(page: Column) -> Column:
    """The main text of each page."""
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype="object")

    return texts(page)
