"""Read the fields of a rendered listing page.

A small lenient tree builder (void elements, implied ``</p>`` before a block,
stray end tags ignored, script and style text kept out of element text) and the
few selector tests the page fields need.  It runs inside a UDF, once per page,
returning all four fields together.  Broken markup takes no
longer than other pages of its length.
"""

from __future__ import annotations

import json
from collections import Counter

from kavosh.functions.markup import attributes as read_attributes
from kavosh.functions.markup import walk

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
# Start tags that close an open paragraph.
CLOSES_P = {"address", "article", "aside", "blockquote", "details", "dialog", "div", "dl",
            "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5",
            "h6", "header", "hgroup", "hr", "main", "menu", "nav", "ol", "p", "pre", "section",
            "table", "ul"}
# Elements whose text is not page text.
NOT_TEXT = {"script", "style", "template"}

TITLE_CLASS = "kt-page-title__title"
TITLE_SIZED = "kt-page-title__title--responsive-sized"
TITLE_BOX = "kt-page-title"
DESC_ROW = "kt-description-row"
DESC_TEXT = "kt-description-row__text"
DESC_PRIMARY = "kt-description-row__text--primary"
BASE_ROW = "kt-base-row"
BASE_ROW_LARGE = "kt-base-row--large"
CAROUSEL = "kt-carousel"
LD_JSON = "application/ld+json"
NO_TITLE = "N/A"


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def cls(self) -> str:
        return self.attrs.get("class") or ""

    def classes(self) -> set:
        return set(self.cls().split())

    def strings(self):
        """Text nodes below this element, page text only."""
        waiting = self.children[::-1]
        while waiting:
            child = waiting.pop()
            if isinstance(child, str):
                yield child
            elif child.tag not in NOT_TEXT:
                waiting += child.children[::-1]

    def text(self) -> str:
        return "".join(s.strip() for s in self.strings())

    def raw_text(self):
        """The element's single text child, or None (as a parser's ``.string``)."""
        if len(self.children) == 1 and isinstance(self.children[0], str):
            return self.children[0]
        return None


def parse(html: str):
    """All elements of a page in document order."""
    root = Node("#root", {}, None)
    stack, open_tags, elements, text = [root], Counter(), [], []

    def end_text():
        """Neighbouring pieces of text are one text node."""
        if text:
            stack[-1].children.append("".join(text))
            text.clear()

    def close_until(tag):
        if open_tags[tag]:
            end_text()
            while True:
                name = stack.pop().tag
                open_tags[name] -= 1
                if name == tag:
                    return

    for kind, what, attributes in walk(html):
        if kind == "text":
            text.append(what)
        elif kind == "end":
            close_until(what)
        elif kind == "comment":
            # A comment parts the text around it.
            end_text()
            stack[-1].children.append(Node("#comment", {}, stack[-1]))
        else:
            if what in CLOSES_P:
                close_until("p")
            end_text()
            node = Node(what, read_attributes(attributes), stack[-1])
            stack[-1].children.append(node)
            elements.append(node)
            if what not in VOID and not attributes.endswith("/"):
                stack.append(node)
                open_tags[what] += 1
    end_text()
    return elements


def _below(elements, test) -> set:
    """The elements with an ancestor that passes ``test``."""
    inside = set()
    for e in elements:
        if e.parent in inside or test(e.parent):
            inside.add(e)
    return inside


def title(elements) -> str:
    h1s = [e for e in elements if e.tag == "h1"]
    boxed = _below(elements, lambda a: a.tag == "div" and TITLE_BOX in a.classes())
    selectors = [
        lambda e: {TITLE_CLASS, TITLE_SIZED} <= e.classes(),
        lambda e: TITLE_CLASS in e.cls(),
        lambda e: e in boxed,
        lambda e: True,
    ]
    for sel in selectors:
        hit = next((e for e in h1s if sel(e)), None)
        if hit is not None:
            return hit.text() or NO_TITLE
    return NO_TITLE


def description(elements) -> str:
    ps = [e for e in elements if e.tag == "p"]

    def first(e):
        par = e.parent
        grand = par.parent if par is not None else None
        return (DESC_TEXT in e.cls() and par is not None and par.tag == "div"
                and grand is not None and grand.tag == "div" and DESC_ROW in grand.cls())

    need = {BASE_ROW, BASE_ROW_LARGE, DESC_ROW}
    in_row = _below(elements, lambda a: a.tag == "div" and need <= a.classes())
    for sel in (first, lambda e: DESC_PRIMARY in e.classes(), lambda e: e in in_row):
        texts = [t for t in (e.text() for e in ps if sel(e)) if t]
        if texts:
            return "\n".join(texts)
    return ""


def image_urls(elements, marker: str) -> list:
    in_carousel = _below(elements, lambda a: a.tag == "div" and CAROUSEL in a.cls())
    picture, out = {}, {}  # each element's innermost picture; the urls in order
    for e in elements:
        picture[e] = e.parent if e.parent.tag == "picture" else picture.get(e.parent)
        if e.tag != "img" or marker not in (e.attrs.get("src") or "") or picture[e] not in in_carousel:
            continue
        src = e.attrs.get("src")
        srcset = e.attrs.get("srcset")
        if srcset:
            src = [piece.strip().split(" ")[0] for piece in srcset.split(",")][-1]
        if src:
            out[src] = True
    return list(out)


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


# Where a Product block keeps the value read as the raw location.
LOCATION_PATH = ("offers", "price")


def jsonld_location(elements, path=LOCATION_PATH):
    """JSON text of the first Product block's truthy value at ``path``, or None.

    The default path is the offer price, the value listing pages have always
    carried in this field.
    """
    for e in elements:
        if e.tag != "script" or e.attrs.get("type") != LD_JSON:
            continue
        body = e.raw_text()
        if body is None:
            continue
        try:
            data = json.loads(body, parse_constant=_not_json)
        except (ValueError, RecursionError):
            continue
        if not isinstance(data, dict) or data.get("@type") != "Product":
            continue
        value = data
        for key in path:
            value = value.get(key, "") if isinstance(value, dict) else None
            if value is None:
                break
        if value:
            # Half a surrogate pair has no place in a table's text.
            return json.dumps(value, ensure_ascii=False).encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return None


def page_fields(html, marker: str, location_path=LOCATION_PATH):
    """(title, description, image_urls, location) of one page."""
    if html is None:
        return (NO_TITLE, "", [], None)
    elements = parse(html)
    return (title(elements), description(elements), image_urls(elements, marker),
            jsonld_location(elements, location_path))
