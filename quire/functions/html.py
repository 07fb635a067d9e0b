"""Small HTML helpers used inside Arrow-batched Spark tasks.

Pages are parsed with the standard library's event parser into a light
element tree. The rules are those of a forgiving reader of real pages:

* text inside ``script``, ``style`` and comments is not markup;
* entities are decoded in text and attribute values;
* an unclosed element ends where its parent ends (an end tag closes the
  nearest open element of its name and everything opened inside it; an end
  tag with no open element of that name is ignored);
* void elements (``img``, ``br``...) never hold children.

Only tag, class and descendant matching are needed, so that is all the
helpers offer. Each function takes one page and returns plain tuples; the
Spark side (:mod:`quire.sources.listing`, :mod:`quire.sources.pages`) runs
them per Arrow batch and does everything else with built-in expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

from quire.functions.text import WHITE_SPACE

# HTML void elements: they never have content or an end tag.
VOID_ELEMENTS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
])
# Elements whose content is raw text rather than markup.
RAW_TEXT_ELEMENTS = frozenset(["script", "style"])
# A plain tag, in lower case and with quoted attributes that need no decoding,
# and the text up to the next tag. Elements whose content has rules of its own
# are left out.
_PLAIN_TAG = re.compile(
    r'<(?:(?!(?:script|style|title|textarea|iframe|noembed|noframes|noscript|xmp|plaintext)[ >])'
    r'([a-z][a-z0-9]*)((?: [a-z-]+="[^"&]*")*)|/([a-z][a-z0-9]*))>([^<]*)(?=<)')
_PLAIN_ATTRIBUTE = re.compile(r' ([a-z-]+)="([^"]*)"')


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent

    def classes(self) -> list[str]:
        names = self.attrs.get("class")
        return names.split() if names else []

    def iter(self):
        """Descendant elements in document order (pre-order), self excluded."""
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:
            node = stack.pop()
            yield node
            if node.children:
                stack += [c for c in reversed(node.children) if isinstance(c, Element)]

    def own_text(self) -> str:
        """The element's direct text, without the text of child elements."""
        return "".join(c for c in self.children if isinstance(c, str))

    def text(self) -> str:
        """All text under the element, raw-text elements left out."""
        parts: list[str] = []
        stack: list[Element | str] = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag not in RAW_TEXT_ELEMENTS:
                stack.extend(reversed(node.children))
        return "".join(parts)


class _PageParser(HTMLParser):
    def parse_starttag(self, i):
        """Takes a run of plain tags and texts at once, which most of a page
        is; any other start tag is read by the standard rules."""
        tag = _PLAIN_TAG.match(self.rawdata, i)
        if tag is None:
            return super().parse_starttag(i)
        while tag is not None:
            name, attributes, closed, text = tag.groups()
            if closed:
                self.handle_endtag(closed)
            else:
                self.handle_starttag(name, _PLAIN_ATTRIBUTE.findall(attributes) if attributes else [])
            if text:
                self.handle_data(unescape(text) if "&" in text else text)
            i = tag.end()
            tag = _PLAIN_TAG.match(self.rawdata, i)
        return i

    def parse_html_declaration(self, i):
        """Sections of an unknown kind (``<![...``) end at the next ``>``."""
        try:
            return super().parse_html_declaration(i)
        except AssertionError:
            end = self.rawdata.find(">", i)
            return end + 1 if end >= 0 else len(self.rawdata)


class _TreeBuilder(_PageParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.open: list[Element] = [self.root]

    def handle_starttag(self, tag, attrs):
        parent = self.open[-1]
        node = Element(tag, _attr_dict(attrs), parent)
        parent.children.append(node)
        if tag not in VOID_ELEMENTS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        parent = self.open[-1]
        parent.children.append(Element(tag, _attr_dict(attrs), parent))

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def _attr_dict(attrs) -> dict[str, str | None]:
    out: dict[str, str | None] = {}
    for name, value in attrs:
        if name not in out:  # the first occurrence of an attribute wins
            out[name] = "" if value is None else value
    return out


def parse(html: str) -> Element:
    """Parse a page into an element tree rooted at a document node."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def product_cards(html: str) -> list[tuple[int, str | None, str | None, bool]]:
    """Product cards of a listing page, in document order.

    A card is an element whose class list holds ``product_pod``. Returns
    (pos, title, price_text, has_price_element): the ``title`` attribute of
    the first ``a`` inside the card's first ``h3`` and all text under the
    card's first element with class ``price_color``.
    """
    out = []
    pos = 0
    for node in parse(html).iter():
        if "product_pod" not in node.classes():
            continue
        pos += 1
        price_el = _first_with_class(node, "price_color")
        price_text = price_el.text() if price_el is not None else None
        out.append((pos, _card_title(node), price_text, price_el is not None))
    return out


def _card_title(card: Element) -> str | None:
    """The ``title`` attribute of the first ``a`` in the card's first ``h3``."""
    h3 = next((e for e in card.iter() if e.tag == "h3"), None)
    if h3 is None:
        return None
    link = next((e for e in h3.iter() if e.tag == "a"), None)
    return None if link is None else link.attrs.get("title")


def _first_with_class(node: Element, name: str) -> Element | None:
    return next((e for e in node.iter() if name in e.classes()), None)


def nav_links(html: str) -> list[tuple[int, str, str]]:
    """Links inside list items inside ``nav`` elements, in document order.

    Returns (pos, href, text) for every ``a`` with an ``href`` attribute that
    has an ``li`` ancestor which itself has a ``nav`` ancestor. ``text`` is
    the raw text under the link; white space is normalised by the caller.
    """
    out = []
    pos = 0
    for node in parse(html).iter():
        if node.tag != "a" or "href" not in node.attrs:
            continue
        seen_li = False
        inside = False
        anc = node.parent
        while anc is not None:
            if anc.tag == "li":
                seen_li = True
            elif anc.tag == "nav" and seen_li:
                inside = True
                break
            anc = anc.parent
        if inside:
            pos += 1
            out.append((pos, node.attrs["href"], node.text()))
    return out


# Star ratings as the listing pages spell them in the rating element's classes.
RATING_WORDS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}


def card_details(html: str) -> list[tuple[int, str | None, str | None, int | None, str | None]]:
    """Per product card, in document order: (pos, title, price_text, rating,
    availability). Title and price text as in :func:`product_cards`; rating
    comes from the first element with class ``star-rating`` (its other class
    spells One..Five; null otherwise); availability is the own text of the
    first element with class ``availability`` - its direct text, so an
    unclosed element does not take in the text of what follows it (raw;
    white space is normalised by the caller)."""
    out = []
    pos = 0
    for node in parse(html).iter():
        if "product_pod" not in node.classes():
            continue
        pos += 1
        price_el = _first_with_class(node, "price_color")
        rating = None
        star = _first_with_class(node, "star-rating")
        if star is not None:
            words = [RATING_WORDS[c] for c in star.classes() if c in RATING_WORDS]
            rating = words[0] if len(words) == 1 else None
        avail = _first_with_class(node, "availability")
        out.append((pos, _card_title(node), price_el.text() if price_el is not None else None,
                    rating, avail.own_text() if avail is not None else None))
    return out


# Elements that lay out a page, and so may hold one record each.
CONTAINERS = frozenset("div section article aside nav main ul ol li table tr td".split())
_NO_SPACE = dict.fromkeys(map(ord, WHITE_SPACE))


class _ContainerReader(_PageParser):
    """Collects the containers of a page as [path, start, end, chars]: the
    names of the open containers down to it, its range of text pieces, and the
    characters in them that aren't white space."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[list] = []
        self.open: list[tuple[str, list]] = []
        self.pieces: list[str] = []
        self.chars = 0
        self.raw = False

    def handle_starttag(self, tag, attrs):
        self.raw = tag in RAW_TEXT_ELEMENTS
        if tag in CONTAINERS:
            path = f"{self.open[-1][1][0]}/{tag}" if self.open else tag
            self.found.append([path, len(self.pieces), None, -self.chars])
            self.open.append((tag, self.found[-1]))

    def handle_endtag(self, tag):
        self.raw = False
        if tag in CONTAINERS:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    self.end_from(i)
                    return

    def handle_data(self, data):
        if not self.raw:
            self.pieces.append(data)
            self.chars += len(data.translate(_NO_SPACE))

    def end_from(self, i: int) -> None:
        for _, element in self.open[i:]:
            element[2] = len(self.pieces)
            element[3] += self.chars
        del self.open[i:]


def _containers(html: str) -> _ContainerReader:
    reader = _ContainerReader()
    reader.feed(html)
    reader.close()
    reader.end_from(0)
    return reader


def container_paths(html: str) -> list[tuple[str, int, int]]:
    """(path, elements, characters) for each path of containers in a page.
    White space doesn't count as characters."""
    paths: dict[str, list[int]] = {}
    for path, _, _, chars in _containers(html).found:
        total = paths.setdefault(path, [0, 0])
        total[0] += 1
        total[1] += chars
    return [(path, *total) for path, total in paths.items()]


def texts_at(html: str, path: str) -> Iterator[str]:
    """The raw text of each container with this path, in page order."""
    reader = _containers(html)
    for own, start, end, _ in reader.found:
        if own == path:
            yield "".join(reader.pieces[start:end])
