"""Finding credentials through an inverted index of trigrams.

Each rule's regular expression gives a Boolean query on trigrams. The postings answer it, and the expression
runs only on the texts that it admits. Everything runs on built-in functions.
"""

import operator
from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from grainsight.llm.text import text_or_empty
from grainsight.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query
from grainsight.operators.joins import lookup

# Trigrams are listed for this many characters at a time, so that no text is too long for it.
_PIECE_LENGTH = 8192


class SecretRule(NamedTuple):
    """Matches of the Java regular expression ``pattern`` whose ``group`` has ``min_length`` characters or more.

    The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented formats of keys and tokens.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----"),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s:/@]+:[^\s:/@]{3,}@"),
)

RULES = GENERIC_RULES + FORMAT_RULES


def build_trigram_index(
    docs: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """The index: a row for each lower-cased ``trigram`` and the ``text_hash`` of each text that holds it.

    An index of all trigrams can be stored and serves any rules. With ``only``, just those trigrams are posted.
    A posting may come more than once.
    """
    pieces = regexp_extract_all(
        lower(text_or_empty()),
        lit(f"(?s)(?=(.{{1,{_PIECE_LENGTH + 2}}})).{{1,{_PIECE_LENGTH}}}"),
        1,
    )
    trigrams = regexp_extract_all("piece", lit("(?s)(?=(...))."), 1)
    wanted = None if only is None else lit(sorted(only)).cast("array<string>")
    posted = (
        array_distinct(trigrams) if only is None else array_intersect(trigrams, wanted)
    )
    return (
        docs.select(_text_hash(), pieces.alias("pieces"))
        .select("text_hash", explode_outer("pieces").alias("piece"))
        .select(explode(posted).alias("trigram"), "text_hash")
    )


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    *,
    postings: DataFrame | None = None,
) -> DataFrame:
    """For each row: ``doc_id`` and the ``spans`` of its secrets, by start and then in the order of the rules.

    A span has ``kind``, ``start`` and ``end``, in code points from 0 with the end exclusive, and covers a whole
    match. Each rule takes its leftmost matches that don't overlap and then drops those that are too short. Rules
    without mandatory trigrams run on every text. ``postings`` may be stored :func:`trigram_postings` of ``docs``.

    Null and empty texts have no spans, and texts of any length are read whole. Repeated rows and null ids get
    results like any other, other columns are ignored, and no rows give no rows.
    """
    if not rules:
        raise ValueError("A scan needs at least one rule.")
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    wanted = sorted(set().union(*(query.trigrams() for query in queries)))
    if postings is None:
        postings = build_trigram_index(docs, wanted)

    # Postings meet by text and not by trigram, so a trigram that most texts hold is no hot key. Two texts with
    # the same hash only admit each other to the verification.
    admitted = array(
        *(
            lit(False) if query == MATCH_ALL else _evaluate_trigram_query(query)
            for query in queries
        )
    )
    candidates = (
        postings.filter(col("trigram").isin(wanted))
        .groupBy("text_hash")
        .agg(collect_set("trigram").alias("held"))
        .select("text_hash", admitted.alias("admitted"))
        .filter(array_contains("admitted", True))
    )
    found = [
        _find_match_spans(
            rule, number, lit(True) if query == MATCH_ALL else col("admitted")[number]
        )
        for number, (rule, query) in enumerate(zip(rules, queries))
    ]
    return (
        lookup(
            docs.select("doc_id", _text_hash(), text_or_empty().alias("text")),
            candidates,
            ["text_hash"],
        )
        .select(
            "doc_id", sort_array(flatten(array_compact(array(*found)))).alias("spans")
        )
        .selectExpr(
            "doc_id",
            "transform(spans, s -> struct(s.kind AS kind, s.start AS start, s.end AS end)) AS spans",
        )
    )


def _text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def _evaluate_trigram_query(query: Query | str) -> Column:
    """Whether the trigrams that a text has ``held`` satisfy the query."""
    if isinstance(query, str):
        return array_contains("held", query)
    return reduce(
        operator.and_ if query.needs == "all" else operator.or_,
        map(_evaluate_trigram_query, query.parts),
    )


def _find_match_spans(rule: SecretRule, number: int, is_candidate: Column) -> Column:
    """The spans of one rule in ``text``, or null if there are none.

    No built-in function lists the places of matches. They follow from the lengths of the matches and of the
    gaps between them.
    """

    def lengths(strings: Column) -> Column:
        return transform(strings, lambda string: length(string))

    matches = arrays_zip(
        lengths(split("text", rule.pattern)).alias("gap"),
        lengths(regexp_extract_all("text", lit(rule.pattern), 0)).alias("length"),
        lengths(regexp_extract_all("text", lit(rule.pattern), rule.group)).alias(
            "checked"
        ),
    )
    ends = _prefix_sums(
        transform(matches, lambda match: match["gap"] + match["length"])
    )
    placed = arrays_zip(matches.alias("match"), ends.alias("end"))
    spans = transform(
        F.filter(placed, lambda found: found["match"]["checked"] >= rule.min_length),
        lambda found: struct(
            (found["end"] - found["match"]["length"]).alias("start"),
            lit(number).alias("rule"),
            lit(rule.kind).alias("kind"),
            found["end"].alias("end"),
        ),
    )
    return when(is_candidate, when(col("text").rlike(rule.pattern), spans))


def _prefix_sums(values: Column) -> Column:
    """Running totals of an array by doubling strides. Appending them one by one would take quadratic time."""

    def add_earlier(totals: Column, stride: Column) -> Column:
        added = transform(
            totals, lambda total, i: total + coalesce(get(totals, i - stride), lit(0))
        )
        return when(stride < size(totals), added).otherwise(totals)

    return aggregate(
        expr("transform(sequence(0, 30), bit -> shiftleft(1, bit))"),
        values,
        add_earlier,
    )
