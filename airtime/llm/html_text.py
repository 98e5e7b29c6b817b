"""Extract the visible text, title and links from HTML. Malformed markup is parsed best-effort.

Tag and comment boundaries follow the HTML standard's tokenizer. Every pattern also accepts end of
input, which avoids backtracking after a long failed match and keeps parsing linear in time.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

_WHITESPACE = r"\t\n\f\r\x20"
_ATTRIBUTE_PATTERN = re.compile(
    rf"""[{_WHITESPACE}/]*([^{_WHITESPACE}/>][^{_WHITESPACE}/>=]*)"""
    rf"""(?:[{_WHITESPACE}]*=[{_WHITESPACE}]*(?:"([^"]*)"?|'([^']*)'?|([^{_WHITESPACE}>]*)))?"""
)
_MARKUP_PATTERN = re.compile(
    rf"<(?:(?P<name>/?[a-zA-Z][^{_WHITESPACE}/>]*)(?P<attributes>(?:{_ATTRIBUTE_PATTERN.pattern})*)"
    rf"(?P<end>[{_WHITESPACE}/]*>?)|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)",
    re.DOTALL,
)

# End-tag patterns for raw text elements. Only textarea and xmp content is visible.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[{_WHITESPACE}/>])", re.IGNORECASE | re.ASCII)
    for name in (
        "script",
        "style",
        "iframe",
        "noembed",
        "noframes",
        "title",
        "textarea",
        "xmp",
    )
}

# Elements that start a new line of text.
_BLOCK_ELEMENTS = (
    "p br div li ul ol dd dt h1 h2 h3 h4 h5 h6 hr tr td th table pre blockquote "
    "article section header footer nav aside main form body"
).split()
_BLOCK_TAGS = {*_BLOCK_ELEMENTS, *(f"/{name}" for name in _BLOCK_ELEMENTS)}
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")


class Page(NamedTuple):
    """The title, visible text and links extracted from a page."""

    title: str | None
    text: str
    links: list[str]


def parse_page(markup: str) -> Page:
    """Parse an HTML page. The text has one line per block, without scripts, styles or comments.

    Templates are also excluded. A tag ending in ``/>`` is self-closing, as in SVG and XHTML.
    """
    text_parts = []
    titles = []
    links = []
    unclosed = set()
    template_depth = 0
    pos = 0
    while tag := _MARKUP_PATTERN.search(markup, pos):
        if not template_depth:
            text_parts.append(_unescape(markup[pos : tag.start()]))
        name, pos = (tag["name"] or "").lower(), tag.end()
        if name in _BLOCK_TAGS:
            text_parts.append("" if template_depth else "\n")
        elif name == "a" and not template_depth:
            attributes = _ATTRIBUTE_PATTERN.findall(tag["attributes"])
            links += [
                "".join(value) for key, *value in attributes if key.lower() == "href"
            ][:1]
        elif name == "/template":
            template_depth = max(template_depth - 1, 0)
        elif name == "template":
            template_depth += not tag["end"].endswith("/>")
        elif name in _RAW_TEXT_END_PATTERNS and not tag["end"].endswith("/>"):
            end = (
                None
                if name in unclosed
                else _RAW_TEXT_END_PATTERNS[name].search(markup, pos)
            )
            if not end and name == "title":
                # An unclosed title would consume the rest of the page, so end it at the next tag.
                unclosed = {name}
                end = _MARKUP_PATTERN.search(markup, pos)
            content = markup[pos : end and end.start()]
            pos += len(content)
            if name == "title" and not template_depth:
                titles.append(content)
            elif name in ("textarea", "xmp") and not template_depth:
                text_parts.append(content if name == "xmp" else _unescape(content))
    text = "".join(text_parts) + ("" if template_depth else _unescape(markup[pos:]))
    lines = (_normalize_whitespace(line) for line in text.split("\n") if line)
    title = _normalize_whitespace(_unescape(titles[0])) if titles else None
    return Page(title, "\n".join(filter(None, lines)), list(map(_unescape, links)))


def _unescape(text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated to eight significant digits, which already exceeds the Unicode
    range.
    """
    if "&" not in text:
        return text
    return html.unescape(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def _normalize_whitespace(line: str) -> str:
    return " ".join(line.split()) if "  " in line or "\t" in line else line.strip()
