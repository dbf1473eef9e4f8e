"""Tests for secret scanning. All credentials in this module are fake."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from grainsight.llm import secret_scan
from grainsight.llm.secret_scan import (
    RULES,
    SecretRule,
    scan_secrets,
    build_trigram_index,
)
from grainsight.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query
from tests.llm.corpus import EDGE_CASE_ROWS, documents, text
from tests.support import assert_rows_equal, collect_rows

TEXT_FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "API_key",
        "apikey",
        "token",
        "secret",
        "=",
        ": ",
        " = ",
        '"',
        "'",
        " ",
        "\n",
    ),
    *(
        "AKIA",
        "akia",
        "MADEUPMADEUP",
        "short",
        "0123456789abcdef",
        "İ",
        "\N{GRINNING FACE}",
        "\N{KELVIN SIGN}",
    ),
    *(
        "-----BEGIN RSA PRIVATE KEY-----",
        " ghp_" + "x" * 36,
        " xoxb-0000000000",
        "db://user:madeup@host",
    ),
    " eyJmadeup00.eyJmadeup00.madeup00",
]

PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "cab", "[ab]", "[^a]", "[a-c]", ".", "é", r"\b", "(?!c)"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda alternatives: f"({'|'.join(alternatives)})"
        ),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "+", "*", "{2}", "{1,3}"])
        ),
    ),
    max_leaves=6,
)


def matches_prefilter(query: Query | str, value: str) -> bool:
    if isinstance(query, str):
        return query in value.lower()
    return (all if query.needs == "all" else any)(
        matches_prefilter(subquery, value) for subquery in query.parts
    )


def brute_force_secret_spans(value: str | None) -> list[tuple]:
    spans = (
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, value or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def scanned(docs, *rules, **options) -> list[tuple]:
    return [
        (doc_id, [*map(tuple, spans)])
        for doc_id, spans in collect_rows(scan_secrets(docs, *rules, **options))
    ]


@given(
    PATTERNS,
    st.lists(
        st.lists(st.sampled_from(["a", "B", "abc", "cab", "é", " "]), max_size=6),
        min_size=30,
    ),
)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    assert all(
        matches_prefilter(query, value)
        for value in map("".join, texts)
        if re.search(pattern, value)
    )


def test_trigram_queries_are_selective():
    assert build_trigram_query("AKIA[A-Z0-9]+") == Query("all", ("aki", "kia"))
    assert [
        rule.kind
        for rule in RULES
        if matches_prefilter(build_trigram_query(rule.pattern), "pass the keys")
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    ["ab", "abc|x", "(abc)*", r"\p{L}abc", "[a[bc]]def", "[a&&b]cde", r"abc\v"],
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_spans_match_brute_force(spark):
    rng = random.Random(6)
    rows = [
        (i, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30))))
        for i in range(600)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        rows[3],
        (None, rows[4][1]),
        (1000, f"{text(1, 100_000)} " + "token=made_up_é " * 3),
    ]
    rows += [
        (1001, "é token=made_up_1 " * 30_000),
        (1002, "\N{GRINNING FACE}x" * 20_000 + " token=made_up_1"),
    ]
    expected = [(doc_id, brute_force_secret_spans(value)) for doc_id, value in rows]
    assert {span[0] for _, spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }
    assert_rows_equal(scanned(documents(spark, rows)), expected)


def test_match_below_min_length_still_consumes_input(spark, no_broadcast):
    rows = [
        (1, "token=token: made_up_1"),
        (2, "\N{GRINNING FACE} token: made_up_1"),
        (3, "AKIA" + "X" * 11),
    ]
    assert_rows_equal(
        scanned(documents(spark, rows)), [(1, []), (2, [("assign", 2, 18)]), (3, [])]
    )


def test_indexes_trigrams_spanning_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "_PIECE_LENGTH", 4)
    value = "ab\ncdé\N{GRINNING FACE}fghij"
    postings = build_trigram_index(documents(spark, [(1, value.upper()), (2, "no")]))
    assert_rows_equal(
        postings.select("trigram"), [(value[i : i + 3],) for i in range(len(value) - 2)]
    )


def test_prebuilt_index_determines_candidate_documents(spark):
    docs = documents(spark, [(1, "made-up 12"), (2, "made-up 34")])
    rules = [SecretRule("indexed", r"made-up \d+"), SecretRule("scanned", r"\d+")]
    expected = [
        (1, [("indexed", 0, 10), ("scanned", 8, 10)]),
        (2, [("scanned", 8, 10)]),
    ]
    assert_rows_equal(
        scanned(docs, rules, postings=build_trigram_index(docs.filter("doc_id = 1"))),
        expected,
    )
    assert_rows_equal(
        scanned(docs, rules[1:]), [(1, [("scanned", 8, 10)]), (2, [("scanned", 8, 10)])]
    )
    assert scanned(documents(spark, [])) == []
