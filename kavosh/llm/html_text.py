"""Extract the main text of web pages by tag-path ratios.

Every block of text on a page belongs to a path of tag names from the root.  Per
path, the length of its text (links aside) and its punctuation are summed and
divided by its number of blocks, and the product of both is smoothed with those of
the neighbouring blocks.  Running prose scores high, menus and captions low.
Paths above a part of the best score are prose.

Prose shows which elements hold the content: the outermost ``article`` or ``main``
around it, or else the smallest element around all of it, widened as long as that
adds more text than links.  Everything inside stays, however short, and so does
prose elsewhere.  A heading outside shares the fate of the text that follows.
If only the body encloses all prose, blocks of links inside it are left out.

Elements that are never part of an article, by name or by class, score nothing and
are left out, unless they enclose the article itself.

A null or empty page, or one without text, has an empty text.  White space in a
block becomes one space and blocks are joined by one space, in page order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from kavosh.functions.markup import split_open_end, tags

KEEP = 0.25    # part of the best path's score that prose must reach
SMOOTH = 0.15  # weight of the neighbouring blocks in a path's score

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark math q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
# Parts of a formula.  A space keeps neighbours apart.
FORMULA = frozenset("mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom menclose mfenced msub "
                    "msup msubsup munder mover munderover mmultiscripts mprescripts mtable mtr mtd semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
NEVER = frozenset("head title nav footer aside form button select option dialog menu object canvas audio video map".split())
# Class and id names of page parts outside the article.  The whole name must say so:
# "cookie-notice" and "site-footer" do, "has-sidebar" and "side-by-side" do not.
_PART = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|comments?|"
         r"disqus|replies|sidebar|side|widget|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|related|recommended|"
         r"share|sharing|social|subscribe|newsletter|signup|login|search|pagination|skip|copyright)")
_PLAIN = (r"(?:area|articles?|bar|block|body|bottom|box|buttons?|container|content|feed|form|frame|global|holder|icons?|inner|item|"
          r"label|left|links?|list|main|media|page|panel|posts?|primary|readers?|right|secondary|section|site|slot|space|stories|"
          r"thread|to|top|unit|users?|wrap|wrapper|zone|\d+)")
OUTSIDE = re.compile(rf"(?:^|\s)(?:{_PLAIN}[_-]+)*{_PART}(?:[_-]+(?:{_PART}|{_PLAIN}))*(?:$|\s)", re.I)
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")  # "commentList" reads as "comment-List"
# A section of an article may have an id that tells its subject.
SUBJECT = re.compile(r"(?:search|notice|alert|login|signup|social|sharing|share|copyright|related|consent|cookies?|banner|promo\w*|"
                     r"advert\w*|sponsor\w*|navigation|menu|media|newsletter|gdpr|widget|replies)", re.I)
ID = re.compile(r"""(?:^|\s)id\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
MAIN_ROLE = re.compile(r"""\brole\s*=\s*["']?\s*(?:main|article)\b""", re.I)
HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|textarea|annotation(?:-xml)?)\b(?:[^>]*>).*?"
                    r"(?:</\1\s*>|$)|<[!?][^>]*>", re.I | re.S)
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？؟،؛]")
# An element that starts while one of these is innermost ends it.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}}


class Element(NamedTuple):
    parent: int
    name: str
    path: int      # number of its path of tag names
    article: bool  # an article or main element
    outside: bool  # never part of an article, by its own name or class


def _read(html: str) -> tuple[list[Element], list[tuple[int, str, int]]]:
    """The page's elements in order of their start, and its blocks.

    A block has its element's number, its text and the length of its links.
    """
    elements, blocks = [Element(-1, "", 0, False, False)], []
    paths: dict[tuple[int, str], int] = {}
    stack, text, links, in_link, at, after_part = [0], [], 0, False, 0, False
    open_names, still_open = [""], Counter()
    articles = 0  # open ones

    def end_block() -> None:
        nonlocal text, links
        if joined := " ".join(unescape("".join(text)).split()):
            blocks.append((stack[-1], joined, links))
        text, links = [], 0

    def close() -> str:
        nonlocal articles
        articles -= elements[stack.pop()].article
        still_open[open_names[-1]] -= 1
        return open_names.pop()

    html, unfinished = split_open_end(html)
    html = HIDDEN.sub("", html)
    for tag in tags(html):
        if tag.start() > at:
            piece = html[at:tag.start()]
            text.append(piece)
            links += len(piece) if in_link else 0
        at = tag.end()
        closing, name = tag[1], tag[2].lower()
        if name in FORMULA:
            if after_part and not closing:
                text.append(" ")
            after_part = bool(closing)
            continue
        after_part = False
        if name in INLINE:
            in_link = not closing if name == "a" else in_link
            continue
        if name == "br":
            text.append("\n")
            continue
        if text:
            end_block()
        if name in VOID:
            continue
        if closing:
            if still_open[name]:
                while close() != name:
                    pass
            continue
        if open_names[-1] == "p" or name in ENDED_BY.get(open_names[-1], ()):
            close()
        attributes = tag[3]
        if articles and name == "section" and (subject := ID.search(attributes)) and SUBJECT.fullmatch(subject[1].strip("\"'")):
            attributes = attributes[:subject.start()] + attributes[subject.end():]
        marks = HUMP.sub("-", " ".join(m[1].strip("\"'") for m in NAMED.finditer(attributes))) if attributes else ""
        article = name in ("article", "main") or bool(marks) and bool(MAIN_ROLE.search(tag[3]))
        outside = (name in NEVER or name == "header" and not articles
                   or bool(marks) and name not in ("html", "body", "main") and bool(OUTSIDE.search(marks)))
        path = paths.setdefault((elements[stack[-1]].path, name), len(paths) + 1)
        stack.append(len(elements))
        elements.append(Element(stack[-2], name, path, article, outside))
        open_names.append(name)
        still_open[name] += 1
        articles += article
    text += [html[at:], unfinished.partition("<!--")[0]]
    end_block()
    return elements, blocks


def _left_out(elements: list[Element], blocks: list[tuple[int, str, int]]) -> list[bool]:
    """Whether each element lies outside any article."""
    def spread(enclosing: set[int]) -> list[bool]:
        out = [False]
        for i, e in enumerate(elements[1:], 1):
            # A class like "promo" on an article tells its kind.
            out.append(out[e.parent] or e.outside and not e.article and i not in enclosing)
        return out

    out = spread(set())
    # An article in there that outweighs all other text is the page's own.
    size = [0] * len(elements)
    for element, text, links in blocks:
        size[element] += max(0, len(text) - links)
    rest = sum(n for n, o in zip(size, out) if not o)
    for i in range(len(elements) - 1, 0, -1):
        size[elements[i].parent] += size[i]
    hidden = [i for i, e in enumerate(elements) if e.article and not e.outside and out[i]]
    best = max(hidden, key=size.__getitem__, default=0)
    if not best or size[best] <= rest:
        return out
    enclosing = set()
    while best > 0:
        enclosing.add(best)
        best = elements[best].parent
    return spread(enclosing)


def _around(elements: list[Element], blocks: list[tuple[int, str, int]], prose: list[int]) -> int:
    """The element that holds all of ``prose``, widened while that adds more text than links."""
    low, high = min(prose), max(prose)  # elements are numbered from the outside in
    while low != high:
        low, high = sorted((low, elements[high].parent))
    plain, linked = [0] * len(elements), [0] * len(elements)
    for element, text, links in blocks:
        plain[element] += max(0, len(text) - links)
        linked[element] += links
    for i in range(len(elements) - 1, 0, -1):
        plain[elements[i].parent] += plain[i]
        linked[elements[i].parent] += linked[i]
    top = wider = low
    while (wider := elements[wider].parent) > 0 and elements[wider].name not in ("html", "body"):
        if plain[wider] - plain[top] < linked[wider] - linked[top]:
            break
        top = wider
    return top


def _smooth(ratio: list[float], paths: list[int], count: list[int]) -> list[float]:
    """Each path's ratio, moved towards those of the blocks next to its own."""
    around = [0.0] * len(ratio)
    for before, path, after in zip([paths[0], *paths], paths, [*paths[1:], paths[-1]]):
        around[path] += (ratio[before] + ratio[after]) / 2
    return [(1 - SMOOTH) * r + SMOOTH * a / c if c else 0.0 for r, a, c in zip(ratio, around, count)]


def main_text(html: str | None) -> str:
    """The text of a page's article."""
    if not html:
        return ""
    elements, blocks = _read(html)
    out = _left_out(elements, blocks)
    blocks = [b for b in blocks if not out[b[0]]]
    if not blocks:
        return ""
    length, marks, count = ([0] * len(elements) for _ in range(3))
    for element, text, links in blocks:
        path = elements[element].path
        length[path] += max(0, len(text) - links)
        marks[path] += len(PUNCTUATION.findall(text))
        count[path] += 1
    ratio = [n / c * (1 + m / c) if c else 0.0 for n, m, c in zip(length, marks, count)]
    score = _smooth(ratio, [elements[element].path for element, _, _ in blocks], count)
    limit = KEEP * max(score)
    prose = [element for element, _, _ in blocks if score[elements[element].path] >= limit]

    # The outermost article around each element, or 0.
    article = [0]
    for i, e in enumerate(elements[1:], 1):
        article.append(article[e.parent] or (i if e.article else 0))
    content = {article[e] for e in prose} - {0}
    whole_page = False
    if alone := [e for e in prose if not article[e]]:
        top = _around(elements, blocks, alone)
        whole_page = elements[top].name in ("", "html", "body")
        if not (whole_page and content):
            content.add(top)
    inside = [0 in content]
    for i, e in enumerate(elements[1:], 1):
        inside.append(inside[e.parent] or i in content)

    kept, following = [], False
    for element, text, links in reversed(blocks):
        stays = (score[elements[element].path] >= limit
                 or inside[element] and not (whole_page and not article[element] and 2 * links > len(text)))
        if elements[element].name not in HEADINGS or stays:
            following = stays
        if following:
            kept.append(text)
    return " ".join(reversed(kept))


def extract_text(html: Column) -> Column:
    """The main text of each page as a string column."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return extract(F.coalesce(html, F.lit("")))
