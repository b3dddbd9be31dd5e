"""Lenient single-pass parser that flattens HTML into text blocks in linear time on any input."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    r"(?P<text>(?:[^<]++|<(?![a-z/!?]))++)|<!--(?:-?>|.*?(?:-->|\Z))"
    rf"|<(?P<raw>script|style|title|textarea|noscript|template|svg|iframe|select)(?=[\s/>]){_ATTRIBUTES}"
    r"(?:(?<=/)>|>?(?P<content>.*?)(?:</(?P=raw)\b[^>]*+>?|\Z))"
    rf"|<(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?|<[^>]*+>?",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_NUMBER = re.compile(r"&#0*+([0-9]{8})[0-9]*+|&#0{8,}+")

# Tags that start a new text block, and tags that implicitly close an open sibling.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element that can contain text blocks."""

    name: str
    attributes: dict[str, str]
    parent: Element | None


@dataclass(slots=True)
class Block:
    """The text between two block tags, with its link word count and enclosing element."""

    text: str
    link_words: int
    element: Element


@dataclass
class Page:
    """A parsed page: blocks and elements in document order, the title, and raw attributes of links and meta tags."""

    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=lambda: [Element("", {}, None)])
    title: str | None = None
    links: list[str] = field(default_factory=list)
    metas: list[str] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML, skipping text in scripts, styles, comments and hidden elements. Tolerates missing or stray end tags."""
    page = Page()
    current, hidden_root, in_link = page.elements[0], None, False
    open_tag_counts: Counter[str] = Counter()
    text_parts: list[str] = []
    link_words = 0

    def flush_block() -> None:
        nonlocal link_words
        if text_parts and (text := " ".join("".join(text_parts).split())):
            page.blocks.append(Block(text, link_words, current))
        text_parts.clear()
        link_words = 0

    def close_element() -> str:
        nonlocal current, hidden_root
        closed, current = current, current.parent
        open_tag_counts[closed.name] -= 1
        hidden_root = None if closed is hidden_root else hidden_root
        return closed.name

    for text, raw_tag, content, closing, name, attributes in _TOKEN.findall(
        html.removeprefix("\ufeff")
    ):
        name = name.lower()
        if text and not hidden_root:
            text_parts.append(decode(text))
            link_words += len(text.split()) if in_link else 0
        elif raw_tag.lower() == "title" and page.title is None:
            page.title = " ".join(decode(content).split())
        elif name == "br":
            text_parts.append(" ")
        elif name == "meta":
            page.metas.append(attributes)
        elif name == "a":
            if in_link := not closing and "href" in attributes.lower():
                page.links.append(attributes)
        elif name in _BLOCK_TAGS:
            flush_block()
            if closing:
                in_link = False
                while open_tag_counts[name] and close_element() != name:
                    pass
            elif name != "hr":
                if current.name == "p" or (
                    current.name == name and name in _OPTIONAL_END_TAGS
                ):
                    close_element()
                current = Element(
                    name, parse_attributes(attributes) if attributes else {}, current
                )
                page.elements.append(current)
                open_tag_counts[name] += 1
                hidden_root = hidden_root or (
                    current if attributes and _is_hidden(current.attributes) else None
                )
    flush_block()
    return page


def parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name, keeping the first value for duplicate names."""
    return {
        name.lower(): decode("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


def decode(text: str) -> str:
    """Decode character references. Overlong numeric references are truncated first because `int` would reject them."""
    if "&#" in text:
        text = _OVERLONG_NUMBER.sub(lambda match: f"&#{match[1] or 0}", text)
    return unescape(text)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "").lower()
    )
