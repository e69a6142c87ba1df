"""Split markup into tags and text in one pass, however broken it is.

The time taken grows with the length of a page alone.  Where a quote inside a tag
hides every later '>', quotes stop counting for the rest of the page.  A tag that
never ends cuts the page off there, as in browsers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

# A tag: slash, name, attributes.  Quotes count only behind '='.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
TAG_START = re.compile("<(?=/?[a-zA-Z])")
MARK_START = re.compile("<(?=/?[a-zA-Z]|[!?])")
ATTRIBUTE = re.compile(r"""([^\s/=][^\s/=]*+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?+""")
RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in ("script", "style")}


def tags(html: str) -> Iterator[re.Match]:
    """Every tag from left to right.  An unfinished tag at the end gives no match."""
    pattern, at = TAG, 0
    while start := TAG_START.search(html, at):
        tag = pattern.match(html, start.start())
        if tag is None:
            pattern = PLAIN_TAG
            tag = pattern.match(html, start.start())
            if tag is None:
                return
        yield tag
        at = tag.end()


def split_open_end(html: str) -> tuple[str, str]:
    """A page up to the first tag or comment behind the last '>', and what follows."""
    start = MARK_START.search(html, html.rfind(">") + 1)
    return (html[:start.start()], html[start.start():]) if start else (html, "")


def attributes(text: str) -> dict[str, str]:
    """A tag's attributes by lower-case name; the first of a name counts."""
    found: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(text):
        if value[:1] in ("'", '"') and value[-1:] == value[:1] and len(value) > 1:
            value = value[1:-1]
        found.setdefault(name.lower(), unescape(value))
    return found


def walk(html: str) -> Iterator[tuple[str, str, str]]:
    """What a page consists of: ('text', text, ''), ('start', name, attributes), ('end', name, '') or ('comment', '', '').

    The content of scripts and styles is text as it stands.  Declarations are left out.
    """
    pattern, at, begin = TAG, 0, 0
    while start := MARK_START.search(html, at):
        i = start.start()
        if html[i + 1] in "!?":
            comment = html.startswith("<!--", i)
            end = html.find("-->" if comment else ">", i + (4 if comment else 2))
            if begin < i:
                yield "text", unescape(html[begin:i]), ""
            if comment:
                yield "comment", "", ""
            if end < 0:
                return
            at = begin = end + (3 if comment else 1)
            continue
        tag = pattern.match(html, i)
        if tag is None:
            pattern = PLAIN_TAG
            tag = pattern.match(html, i)
        if begin < i:
            yield "text", unescape(html[begin:i]), ""
        if tag is None:
            return
        name = tag[2].lower()
        yield ("end", name, "") if tag[1] else ("start", name, tag[3])
        at = begin = tag.end()
        if name in RAW and not tag[1]:
            close = RAW[name].search(html, at)
            at = begin = close.start() if close else len(html)
            if tag.end() < at:
                yield "text", html[tag.end():at], ""
    if begin < len(html):
        yield "text", unescape(html[begin:]), ""
