"""Derive the trigrams that a text must contain to match a regular expression, following Cox (2012).

Queries use lower-cased ASCII trigrams. Any part of a pattern that can't be expressed that way is treated as
matching anything, so a query may return false positives but never false negatives.
"""

import re
import warnings
from collections.abc import Iterable
from re import _parser as syntax
from typing import NamedTuple

# Maximum number of literal strings that a pattern segment expands to; larger segments are split.
_MAX_STRINGS = 16
_MAX_CLASS_SIZE = 6
# Syntax that Python and Java parse differently: nested and intersected classes, \v, octal codes, some flags.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*\[|&&|\\[v0-9]|\(\?[a-zA-Z]*[ux]")


class Query(NamedTuple):
    """A conjunction (``all``) or disjunction (``any``) of trigrams and subqueries."""

    needs: str
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams in the query and its subqueries."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )


MATCH_ALL = Query("all", ())


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a Java regular expression, or return ``MATCH_ALL`` if it has no required trigrams."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="ignore"):
            return _sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def _sequence_query(nodes: Iterable[tuple]) -> Query:
    """Build a query by greedily expanding nodes into literal segments. A match contains one literal per segment."""
    parts, segment = [], {""}
    for node in nodes:
        literals = _expand_literals(node)
        if extended := _concat_literals([segment, literals]):
            segment = extended
        else:
            parts += [
                _literals_query(segment),
                MATCH_ALL if literals else _inner_query(node),
            ]
            segment = literals or {""}
    return _and_query([*parts, _literals_query(segment)])


def _inner_query(node: tuple) -> Query:
    match node:
        case syntax.SUBPATTERN, (_, _, _, inner):
            return _sequence_query(inner)
        case syntax.BRANCH, (_, branches):
            return _or_query(map(_sequence_query, branches))
        case (
            (syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT),
            (min_count, _, inner),
        ) if min_count:
            return _sequence_query(inner)
    return MATCH_ALL


def _expand_literals(node: tuple) -> set[str] | None:
    """Return all lower-cased strings that a node matches, or ``None`` unless they form a small ASCII set."""
    match node:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.RANGE, (low, high) if high < 128:
            return {chr(code).lower() for code in range(low, high + 1)}
        case syntax.IN, members:
            return _union_literals(map(_expand_literals, members), _MAX_CLASS_SIZE)
        case ((syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT), _):
            return {""}
        case syntax.SUBPATTERN, (_, _, _, inner):
            return _concat_literals(map(_expand_literals, inner))
        case syntax.BRANCH, (_, branches):
            return _union_literals(
                _concat_literals(map(_expand_literals, branch)) for branch in branches
            )
        case (
            (syntax.MAX_REPEAT | syntax.MIN_REPEAT),
            (min_count, max_count, inner),
        ) if (
            max_count <= _MAX_STRINGS
        ):
            literals = _concat_literals(map(_expand_literals, inner))
            return _union_literals(
                _concat_literals([literals] * count)
                for count in range(min_count, max_count + 1)
            )
    return None


def _concat_literals(literal_sets: Iterable[set[str] | None]) -> set[str] | None:
    literals = {""}
    for suffixes in literal_sets:
        if suffixes is None or len(literals) * len(suffixes) > _MAX_STRINGS:
            return None
        literals = {prefix + suffix for prefix in literals for suffix in suffixes}
    return literals


def _union_literals(
    literal_sets: Iterable[set[str] | None], limit: int = _MAX_STRINGS
) -> set[str] | None:
    literal_sets = list(literal_sets)
    if None in literal_sets or len(literals := set().union(*literal_sets)) > limit:
        return None
    return literals


def _literals_query(literals: set[str]) -> Query:
    # A literal that contains another is redundant: any text it matches is also matched by the shorter one.
    minimal = sorted(
        text
        for text in literals
        if not any(other in text for other in literals - {text})
    )
    return _or_query(
        _and_query(text[start : start + 3] for start in range(len(text) - 2))
        for text in minimal
    )


def _and_query(parts: Iterable[Query | str]) -> Query:
    return _combine_queries("all", [part for part in parts if part != MATCH_ALL])


def _or_query(parts: Iterable[Query]) -> Query:
    parts = list(parts)
    return MATCH_ALL if MATCH_ALL in parts else _combine_queries("any", parts)


def _combine_queries(operator: str, parts: list[Query | str]) -> Query:
    parts = tuple(dict.fromkeys(parts))
    return (
        parts[0]
        if len(parts) == 1 and isinstance(parts[0], Query)
        else Query(operator, parts)
    )
