"""Parse HTML into a tree of visible elements, handling implied end tags."""

import re
from typing import NamedTuple

from grainsight.llm.html_tokens import tokenize

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
PREFORMATTED_TAGS = frozenset("listing plaintext pre textarea xmp".split())
PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr listing p plaintext pre table xmp".split())
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend "
    "li main nav search section summary".split()
)
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio canvas colgroup datalist defs desc iframe noembed noframes noscript rp script style template title "
    "video".split()
)
# Scope boundaries: a search of the open element stack stops at these tags.
_SCOPE_TAGS = CELL_TAGS | frozenset("button caption object table template".split())

# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select", "datalist"}),
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "table": ({"table"}, _SCOPE_TAGS),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, {"table", "template"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, {"table", "template"})
    ),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption", "colgroup"},
        (_TABLE_PART_TAGS, {"table", "template"}),
    ),
}
_DISPLAY_NONE_PATTERN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.IGNORECASE)
_VISIBILITY_PATTERN = re.compile(
    r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)\b", re.IGNORECASE
)
# Elements nested beyond this depth are flattened into siblings, as in browsers. Their text is preserved.
_MAX_DEPTH = 200


class Element(NamedTuple):
    """An HTML element. ``displayed=False`` hides the whole subtree, whereas descendants can override ``visible``."""

    tag: str
    attributes: dict[str, str]
    children: list["Element | str"]
    displayed: bool = True
    visible: bool = True


def parse_visible(html: str) -> Element:
    """Parse the page body, excluding content hidden by markup or inline styles. Malformed input is tolerated."""
    builder = _TreeBuilder()
    for token in tokenize(html):
        if isinstance(token, str):
            builder.add_text(token)
            continue
        if token.starts:
            builder.start_tag(token.name, token.attributes)
        if token.ends and not (token.starts and token.name in _VOID_TAGS):
            builder.end_tag(token.name)
    return builder.open[0]


class _TreeBuilder:
    """Build an element tree from tokens. ``open`` is the stack of open elements, outermost first."""

    def __init__(self):
        self.open = [Element("body", {}, [])]

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        # Safe to skip: <head> holds only non-rendered elements, and any other content implicitly starts the body.
        if tag in ("html", "head", "body"):
            return
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
        if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
            self.open.pop()
        if tag in _TABLE_PART_TAGS:
            self._return_to_table()
        if tag in CELL_TAGS and self.open[-1].tag in _TABLE_STRUCTURE_TAGS - {"tr"}:
            self._start("tr", {})
        self._start(tag, attributes)

    def end_tag(self, tag: str) -> None:
        if tag in _TABLE_PART_TAGS or tag == "table":
            self._close({tag}, {"table", "template"})
        elif tag in _NON_RENDERED_TAGS:
            self._close({tag}, ())
        elif tag == "br":
            self._start(tag, {})
        elif tag not in BLOCK_TAGS:
            self._close_inline(tag)
        elif tag == "p" and not self._find({tag}, _SCOPE_TAGS):
            self._start(tag, {})
            self.open.pop()
        else:
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS,
            )

    def add_text(self, text: str) -> None:
        parent = self.open[-1]
        if parent.displayed and parent.visible and not _is_collapsed_details(parent):
            parent.children.append(text)

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self.open[-1]
        style = attributes.get("style", "")
        hidden = (
            tag in _NON_RENDERED_TAGS
            or "hidden" in attributes
            or (tag == "dialog" and "open" not in attributes)
            or (tag != "summary" and _is_collapsed_details(parent))
            or _DISPLAY_NONE_PATTERN.search(style)
        )
        visibility_match = _VISIBILITY_PATTERN.search(style)
        visible = (
            visibility_match[1].lower() == "visible"
            if visibility_match
            else parent.visible
        )
        element = Element(tag, attributes, [], parent.displayed and not hidden, visible)
        if tag not in _VOID_TAGS:
            del self.open[_MAX_DEPTH:]
        if element.displayed:
            self.open[-1].children.append(element)
        if tag not in _VOID_TAGS:
            self.open.append(element)

    def _find(self, tags, boundary_tags) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is found before a boundary tag."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in boundary_tags:
                break
        return 0

    def _close(self, tags, boundary_tags) -> bool:
        if depth := self._find(tags, boundary_tags):
            del self.open[depth:]
        return depth > 0

    def _close_inline(self, tag: str) -> None:
        """Close an inline element. Block elements opened inside it stay open, as in ``<b><p>one</b> line</p>``."""
        if depth := self._find({tag}, _SCOPE_TAGS):
            self.open[depth:] = [
                element for element in self.open[depth:] if element.tag in BLOCK_TAGS
            ]

    def _return_to_table(self) -> None:
        """Close elements left open inside the nearest table, row group or row, such as a form wrapping the rows."""
        if depth := self._find(_TABLE_STRUCTURE_TAGS, {"template"}):
            del self.open[depth + 1 :]


def _is_collapsed_details(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes
