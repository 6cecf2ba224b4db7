"""Derive the trigrams that a text must contain to match a regular expression.

The analysis follows Cox, "Regular expression matching with a trigram index" (2012). It allows false positives but no
false negatives: unsupported syntax is assumed to match anything. Trigrams are lowercase ASCII.
"""

import itertools
import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as regex_parser

_MAX_STRINGS = 16

# Spark's regex engine and Python's parser interpret Unicode case folding, nested classes and these escapes differently.
_UNSUPPORTED_SYNTAX = re.compile(r"\(\?[a-z]*[ux]|&&|\[[^\]]*\[|\\[v0]")


@dataclass(frozen=True)
class TrigramQuery:
    """Boolean AND (if `needs_all`) or OR over `terms`, each a trigram or a nested query."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by this query and its subqueries."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *(query.terms if query.needs_all else {query} for query in queries)
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        TrigramQuery(False, alternatives)
        if len(alternatives) > 1
        else next(iter(alternatives))
    )


# Analysis result for a subpattern: either the small set of strings it can match, or a query that its matches satisfy.
_RegexInfo = set[str] | TrigramQuery


def _as_query(known: _RegexInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _concatenate(parts: Iterable[_RegexInfo]) -> _RegexInfo:
    required, strings = [], {""}
    for part in parts:
        if isinstance(part, TrigramQuery):
            required += [_as_query(strings), part]
            strings = {""}
        elif len(strings) * len(part) > _MAX_STRINGS:
            required.append(_as_query(strings))
            strings = part
        else:
            strings = {
                prefix + suffix for prefix, suffix in itertools.product(strings, part)
            }
    return _all_of([*required, _as_query(strings)]) if required else strings


def _alternate(branches: list[_RegexInfo]) -> _RegexInfo:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(strings := set().union(*branches)) <= _MAX_STRINGS
    ):
        return strings
    return _any_of(map(_as_query, branches))


def _analyse_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    return _concatenate(
        _analyse_node(str(opcode), argument) for opcode, argument in nodes
    )


def _analyse_node(opcode: str, argument) -> _RegexInfo:
    match opcode, argument:
        case "LITERAL", code if code < 128:
            return {chr(code).lower()}
        case "RANGE", (low, high) if high < 128:
            return {chr(code).lower() for code in range(low, high + 1)}
        case "IN", members:
            return _alternate([_analyse_sequence([member]) for member in members])
        case "BRANCH", (_, branches):
            return _alternate([_analyse_sequence(branch) for branch in branches])
        case "SUBPATTERN", (_, _, _, nodes):
            return _analyse_sequence(nodes)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            nodes,
        ):
            if (min_count, max_count) == (0, 1):
                return _alternate([{""}, _analyse_sequence(nodes)])
            required_prefix = _concatenate(
                [_analyse_sequence(nodes)] * min(min_count, 3)
            )
            return (
                required_prefix
                if min_count == max_count <= 3
                else _as_query(required_prefix)
            )
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {""}
    return MATCH_ALL


def trigram_query(pattern: str) -> TrigramQuery:
    """Return a query satisfied by every text that matches `pattern`, or `MATCH_ALL` if no trigram is required."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyse_sequence(regex_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL
