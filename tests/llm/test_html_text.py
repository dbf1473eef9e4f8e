import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from grainsight.llm.html_text import extract_text, render
from grainsight.runtime import materialize
from tests.llm.corpus import documents, text
from tests.support import assert_rows_equal, get_physical_plan

LAYOUT_CASES = {
    "blocks": (
        "<h1>A</h1><div>b</div><div><div>c</div></div><p>d</p>e",
        "A\n\nb\nc\n\nd\n\ne",
    ),
    "inline": (
        "<p> a \n <b>b</b>c <i> d </i> e&nbsp;&nbsp;&amp;&#233; </p>",
        "a bc d e  &é",
    ),
    "breaks": ("<br>a<br>b<br><br>c<br/><p>d", "a\nb\n\nc\n\nd"),
    "implied paragraphs": ("<p hidden>a<p>b<div>c</div>d</p>e", "b\n\nc\nd\n\ne"),
    "misnested inline": ("<b><p>one</b> line</p>next", "one line\n\nnext"),
    "implied head": ("<head><title>t</title><meta charset=x>body<html>", "body"),
    "lists": (
        "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>f",
        "- a\n  9. b\n  10. c\n      d\n- e\n\nf",
    ),
    "numbers": (
        "<ol><li>a<li hidden>b<li><p>c<li value=7>d</ol>",
        "1. a\n\n2. c\n\n7. d",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<br>e</blockquote>",
        "a\n  b\nc\n\n  d\n  e",
    ),
    "preformatted": (
        "a<pre>\n if x:\n\n\t<b>y</b>  z</pre>b",
        "a\n\n if x:\n\n\ty  z\n\nb",
    ),
    "columns": (
        "<table><caption>c<tr><th>name<th>n<tr><td>x<td>100</table>",
        "c\nname  n\nx     100",
    ),
    "implied rows": (
        "<table><colgroup><col><thead><td>a<td>b<tbody><td><td>c</table>d",
        "a  b\n   c\n\nd",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<tr><td colspan=2>e<td>f",
        "a  b  c\n   d\ne     f",
    ),
    "wide and tall cells": (
        "<table><tr><td>日本<td>x<br>y<tr><td>abc<td>z",
        "日本  x\n      y\nabc   z",
    ),
    "nested tables": ("<table><td><table><td>a<td>b</table><td>c</table>", "a  b  c"),
    "loose table text": (
        "<table>a<form><tr><td>b</td>c</tr></form></table>",
        "a\nc\nb",
    ),
    "scripts": (
        'a<script>x="</p><p>"</script><style>p{}</style><!-- c --><![if x]><noscript><p>n</noscript>b',
        "ab",
    ),
    "styles": (
        '<p style="color:red; DISPLAY: none">a<b>b</b></p><p style="x-display:none">c',
        "c",
    ),
    "visibility": (
        '<div style="visibility:hidden">a<b style="visibility: visible">b</b>c</div>',
        "b",
    ),
    "closed parts": (
        "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>",
        "a\nc",
    ),
    "options": (
        "<select><option>a<option>b</select><template><td>c</template><svg><title>d</title></svg>",
        "a\nb",
    ),
    "attributes": (
        "<P title='a>b' HIDDEN>a</p><a href=/x/ id='hidden'>b</a><textarea><b>&lt;</textarea>",
        "b<b><",
    ),
    "references": (f"&#{'1' * 5000};&#xd800;&copy&nope;", "\ufffd\ufffd©&nope;"),
    "stray marks": ("1 < 2 </span></table> & 3 > 2", "1 < 2 & 3 > 2"),
}

TAGS = "p div b a ul ol li dl dd table tr td tbody caption pre h1 br select option form".split()
TAG_SOUP = st.lists(
    st.sampled_from(
        ["word", *(f"<{tag}>" for tag in TAGS), *(f"</{tag}>" for tag in TAGS)]
    ),
    max_size=60,
)


@pytest.mark.parametrize(("html", "expected"), LAYOUT_CASES.values(), ids=LAYOUT_CASES)
def test_layout(html, expected):
    assert render(html) == expected


@given(TAG_SOUP)
def test_tag_soup_renders_each_word_exactly_once(fragments):
    html = "".join(f"{fragment} w{index}x " for index, fragment in enumerate(fragments))
    assert sorted(map(int, re.findall(r"w(\d+)x", render(html)))) == list(
        range(len(fragments))
    )


@given(st.text("<>![]-/=&#;\"' ?ap\0\n"))
def test_render_returns_string_for_arbitrary_input(html):
    assert isinstance(render(html), str)


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<table><td>", "<ul><li>"])
def test_deeply_nested_html_preserves_text(opening):
    assert render(f"{opening}x " * 3000).count("x") == 3000


@pytest.mark.parametrize(
    "opening", ["<a ", '<a b="', "<!--", "</a ", "<? ", "<script></"]
)
def test_unterminated_markup_consumes_remaining_input(opening):
    assert render("before" + opening * 200_000) == "before"


def test_large_table_output_does_not_grow_quadratically():
    rendered = render("<table>" + "<td rowspan=9999>x" * 3000 + "<tr><td>y" * 3000)
    assert (
        rendered.count("x") == rendered.count("y") == 3000
        and len(rendered) < 200 * 6000
    )


def test_invalid_utf8_is_replaced(spark):
    # The 0xFF byte is intentionally invalid UTF-8.
    assert_rows_equal(
        extract_text(spark.sql("SELECT 1 AS page_id, string(X'61FF') AS html")),
        [(1, "a\ufffd")],
    )


def test_extracts_text_for_every_row_without_shuffle(spark):
    long_text = text(1, 200_000)
    rows = [
        (1, "<p>a", "a"),
        (1, "<p>a", "a"),
        (None, "b", "b"),
        (2, None, ""),
        (3, "", ""),
        (4, f"<p>{long_text}", long_text),
    ]
    pages = materialize(
        documents(spark, rows, "page_id bigint, html string, text string")
    )
    assert_rows_equal(
        extract_text(pages), [(page_id, expected) for page_id, _, expected in rows]
    )
    assert "Exchange" not in get_physical_plan(extract_text(pages))
    assert extract_text(pages.limit(0)).isEmpty()
