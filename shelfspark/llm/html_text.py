"""Extract visible text, title and links from HTML in a single pass, tolerating malformed markup."""

import html
import re
from typing import NamedTuple

# Elements that start a new line of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr li main nav ol option p pre section table td th tr ul".split()
)
# The URL attribute of each element that references another resource.
_LINK_ATTRIBUTES = {
    "a": "href",
    "link": "href",
    "iframe": "src",
    "img": "src",
    "script": "src",
}

# Unterminated markup matches to the end of the page, so no input is scanned twice.
_ATTRIBUTES = r"""((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title)(?=[\s/>]){_ATTRIBUTES}(.*?)(?:</\1[^>]*+>?|\Z)"
    rf"|(/?[a-z][^\s/>]*+){_ATTRIBUTES}"
    rf"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")


class ParsedPage(NamedTuple):
    """A page's title, visible text and links. Each link is a (tag name, unresolved URL) pair."""

    title: str
    text: str
    links: list[tuple[str, str]]


def parse_html(markup: str) -> ParsedPage:
    """Strip comments, scripts and styles, decode entities, and put each block on its own line."""
    title, links, lines = "", [], []
    leading_text, *tokens = _MARKUP.split(markup)
    line_parts = [leading_text]
    for i in range(0, len(tokens), 6):
        raw_tag, raw_attributes, content, tag, attributes, text = tokens[i : i + 6]
        tag = (raw_tag or tag or "").lower()
        if tag.lstrip("/") in _BLOCK_TAGS:
            lines.append("".join(line_parts))
            line_parts = []
        elif tag == "title":
            title = title or _clean_text(content)
        elif tag in _LINK_ATTRIBUTES:
            for key, *values in _ATTRIBUTE.findall(raw_attributes or attributes or ""):
                if key.lower() == _LINK_ATTRIBUTES[tag]:
                    links.append((tag, html.unescape("".join(values)).strip()))
        line_parts.append(text)
    lines.append("".join(line_parts))
    return ParsedPage(
        title,
        "\n".join(filter(None, [title, *map(_clean_text, filter(None, lines))])),
        links,
    )


def _clean_text(text: str) -> str:
    return " ".join(html.unescape(text).split())
