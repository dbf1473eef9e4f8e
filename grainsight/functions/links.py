"""Extract download links from publishers' HTML pages."""

import html
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    transform,
    try_reflect,
    when,
)

from grainsight.functions.names import ColumnOrName, column

# These are Java regular expressions. Possessive quantifiers prevent backtracking on long
# or malformed pages.
_HIDDEN_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style)[\s>].*?(?:</\1\s*>|\z)"
)
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_INNER_TAGS_PATTERN = rf"(?:<(?!/?[aA][\s>])/?[a-zA-Z]{_ATTRIBUTES_PATTERN}>)*+"
_NON_HREF_ATTRIBUTE_PATTERN = (
    r"""(?!href(?:[\s=]|\z))[^\s=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|\S*+))?+"""
)
_HREF_PATTERN = rf"""(?is)\A\s*+(?:{_NON_HREF_ATTRIBUTE_PATTERN}\s*+)*+href\s*+=\s*+(["']?+)((?<=["']).*?(?=\1)|\S*+)"""


def extract_link(page: ColumnOrName, label: str, base_url: str = "") -> Column:
    """Return ``base_url`` followed by the href of the first anchor whose text equals ``label``.

    Returns null if no anchor matches or the first match has no href. Anchors inside comments and
    scripts are ignored. The URL is built by string concatenation, not URL resolution.
    """
    label_pattern = "|".join(
        re.escape(variant)
        for variant in dict.fromkeys([label, html.escape(label, quote=False)])
    )
    anchor_pattern = rf"<[aA](?=[\s>])({_ATTRIBUTES_PATTERN})>{_INNER_TAGS_PATTERN}(?:{label_pattern}){_INNER_TAGS_PATTERN}</[aA]\s*>"
    attributes = regexp_extract(
        regexp_replace(column(page), _HIDDEN_CONTENT_PATTERN, ""), anchor_pattern, 1
    )

    def build_url(anchor_attributes: Column) -> Column:
        href = _decode_entities(regexp_extract(anchor_attributes, _HREF_PATTERN, 2))
        return when(anchor_attributes.rlike(_HREF_PATTERN), concat(lit(base_url), href))

    # Wrap the attributes in a single-element array so the page is searched only once.
    return transform(array(attributes), build_url)[0]


def _decode_entities(text: Column) -> Column:
    # Commons Text ships with Spark. It follows HTML 4, which does not define the &apos; entity.
    decoded = try_reflect(
        lit("org.apache.commons.text.StringEscapeUtils"),
        lit("unescapeHtml4"),
        replace(text, lit("&apos;"), lit("&#39;")),
    )
    return when(text.contains("&"), coalesce(decoded, text)).otherwise(text)
