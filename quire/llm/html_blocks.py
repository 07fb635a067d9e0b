"""Blocks of text in HTML pages, with the tags around them.

A block is the text between two block-level tags; inline tags don't end it.
Markup may be broken: a paragraph ends where the next begins, end tags without
a start are passed over, and unclosed comments and scripts run to the end.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<svg\b[^>]*/>|<(?P<aside>select|button|svg)\b[^>]*>(?:(?!<(?P=aside)\b).)*?</(?P=aside)\s*>"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9-]*)"
    # Quoted values may hold any markup; where a quote doesn't close as it should, the tag ends before the next "<".
    r"(?P<attributes>(?:[^<>\"'=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')(?=[\s/>]|[\w:-]++\s*=)|=)*+(?=>)|(?:[^<>\"']++|\"[^\"<]*+\"|'[^'<]*+'|[\"'])*)>"
    r"|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr br img".split())
#: Their text isn't the page's. Where their end tag lacks, they end with the element around them.
_ASIDE = frozenset(("select", "button", "svg"))
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Names in a tag's attributes; markup in the values of others is passed over.
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]*)|=\s*(?:"[^"<]*+<[^"]*+"|'[^'<]*+<[^']*+')""", re.IGNORECASE)


@dataclass(slots=True)
class Block:
    path: tuple[str, ...]  # from the outermost tag: name, then its classes
    text: str
    link_chars: int


def blocks_of(page: str) -> list[Block]:
    """The blocks of a page that hold text, in order, with character
    references decoded and white space reduced to single spaces."""
    out: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    links = in_link = at = 0

    def close() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text and _ASIDE.isdisjoint(name for name, _ in stack):
            out.append(Block(tuple(label for _, label in stack), text, links))
        parts.clear()
        links = 0

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            parts.append(page[at:found.start()])
            links += in_link and found.start() - at
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag in _INLINE:
            in_link = int(not found["end"]) if tag == "a" else in_link
            if tag == "br":
                parts.append(" ")
            continue
        if not tag:
            continue
        close()
        in_link = 0
        if found["end"]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
        elif tag not in _EMPTY:
            if stack and stack[-1][0] == "p" and tag not in _ASIDE:
                stack.pop()
            if tag in ("li", "tr", "td", "dt", "dd") and stack and stack[-1][0] == tag:
                stack.pop()
            names = " ".join(_NAMES.findall(found["attributes"] or "")).lower().split()
            stack.append((tag, " ".join([tag, *names])))
    parts.append(page[at:])
    close()
    return out
