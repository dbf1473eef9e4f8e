"""Linear-time HTML tokenizer.

The standard library's parser takes quadratic time on unclosed tags and fails on some character references, both
of which occur in large crawls. As in browsers, unterminated markup extends to the end of the page.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Elements whose content is treated as text up to the matching end tag, even if it looks like markup.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
)
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<ends>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{32,};?")


class Tag(NamedTuple):
    """A start tag (``starts``), an end tag (``ends``) or a self-closing tag (both)."""

    name: str
    attributes: dict[str, str]
    starts: bool
    ends: bool


def tokenize(html: str) -> Iterator[Tag | str]:
    """Yield tags and the decoded text between them, skipping comments and declarations."""
    html = html.lstrip("\N{BYTE ORDER MARK}").replace("\r\n", "\n").replace("\0", "")
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            yield _decode_entities(html[position : match.start()])
        position = match.end()
        if match["name"]:
            yield (tag := _parse_tag(match))
            if tag.name in _RAW_TEXT_TAGS and not tag.ends:
                end_tag = re.compile(
                    rf"</{tag.name}[\s/>]", re.ASCII | re.IGNORECASE
                ).search(html, position)
                content = html[position : end_tag.start() if end_tag else None]
                yield _decode_entities(content) if tag.name == "textarea" else content
                position += len(content)
    yield _decode_entities(html[position:])


def _parse_tag(match: re.Match) -> Tag:
    attribute_matches = _ATTRIBUTE_PATTERN.findall(match["attributes"])
    attributes = {
        name.lower(): "".join(values) for name, *values in reversed(attribute_matches)
    }
    is_start_tag = not match["ends"]
    return Tag(
        match["name"].lower(),
        attributes,
        is_start_tag,
        not is_start_tag or match["attributes"].endswith("/"),
    )


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
