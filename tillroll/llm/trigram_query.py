"""Extract the trigrams that a text must contain to match a regular expression (Cox, 2012).

Queries use lowercase printable ASCII. They never produce false negatives: unsupported syntax
adds no constraints.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable
from re import _parser
from typing import NamedTuple

# Maximum number of exact matches to enumerate for an expression.
MAX_EXACT_STRINGS = 32

# Syntax that Java parses differently: nested or intersected classes, and Unicode case folding.
_JAVA_ONLY_SYNTAX = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*?(?:\[|&&)|\(\?[a-z]*u", re.DOTALL
)


class TrigramQuery(NamedTuple):
    """A boolean query over trigrams and subqueries: AND if ``needs_all``, otherwise OR."""

    needs_all: bool
    parts: tuple[str | TrigramQuery, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        nested = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*nested)


MATCH_ALL = TrigramQuery(True, ())

# An expression's exact match set (None if unknown or too large) and its trigram query.
RegexAnalysis = tuple[set[str] | None, TrigramQuery]


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies; ``MATCH_ALL`` if no trigram is required."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="ignore"):
            return _analyze_sequence(_parser.parse(pattern))[1]
    except re.error:
        return MATCH_ALL


def _all_of(parts: Iterable[str | TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = tuple(dict.fromkeys(parts))
    return MATCH_ALL if MATCH_ALL in parts else TrigramQuery(False, parts)


def _query_from_strings(strings: set[str]) -> TrigramQuery:
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in sorted(strings)
    )


def _analyze_sequence(items: Iterable[tuple]) -> RegexAnalysis:
    exact_set, clauses = {""}, []
    for operator, argument in items:
        node_strings, query = _analyze_node(str(operator), argument)
        if node_strings and len(exact_set) * len(node_strings) <= MAX_EXACT_STRINGS:
            exact_set = {
                prefix + suffix for prefix in exact_set for suffix in node_strings
            }
        else:
            clauses += [_query_from_strings(exact_set), query]
            exact_set = node_strings or {""}
    return None if clauses else exact_set, _all_of(
        [*clauses, _query_from_strings(exact_set)]
    )


def _analyze_node(operator: str, argument: object) -> RegexAnalysis:
    match operator, argument:
        case "LITERAL", code if 0x20 <= code < 0x7F:
            return {chr(code).lower()}, MATCH_ALL
        case "RANGE", (low, high) if high - low < 4:
            return _analyze_alternation(
                [[("LITERAL", code)] for code in range(low, high + 1)]
            )
        case "IN", members:
            return _analyze_alternation([[member] for member in members])
        case "BRANCH", (_, branches):
            return _analyze_alternation(branches)
        case ("SUBPATTERN", (*_, body)) | ("ATOMIC_GROUP", body):
            return _analyze_sequence(body)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (0, 1, body):
            return _analyze_alternation([body, []])
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            _,
            body,
        ) if min_count:
            return None, _analyze_sequence(list(body) * min(min_count, 3))[1]
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {""}, MATCH_ALL
    return None, MATCH_ALL


def _analyze_alternation(branches: list) -> RegexAnalysis:
    exact_sets, queries = zip(*map(_analyze_sequence, branches))
    return set().union(*exact_sets) if all(exact_sets) else None, _any_of(queries)
