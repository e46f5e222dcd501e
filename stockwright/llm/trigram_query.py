"""Derive the trigrams a text must contain to match a regular expression (based on Cox, 2012).

Patterns are parsed with Python's own regex parser. Unsupported constructs add no constraint, so a
query can give false positives but never false negatives. Trigrams are lowercase ASCII.
"""

from collections.abc import Iterable
from re import _parser
from typing import NamedTuple

# Exact strings are tracked for a subexpression only while it can match at most this many.
_MAX_EXACT_STRINGS = 32
_MAX_CLASS_CHARACTERS = 8

_REPEAT_OPCODES = (_parser.MAX_REPEAT, _parser.MIN_REPEAT, _parser.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPCODES = (_parser.AT, _parser.ASSERT, _parser.ASSERT_NOT)


class Query(NamedTuple):
    """A boolean query over trigrams and subqueries: AND if ``needs_all`` is true, otherwise OR."""

    needs_all: bool
    terms: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)


# The query for a pattern with no required trigrams.
MATCH_ALL = Query(True, frozenset())


def _and_query(terms: Iterable[Query | str]) -> Query:
    return Query(True, frozenset(terms) - {MATCH_ALL})


def _or_query(queries: Iterable[Query]) -> Query:
    alternatives = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in alternatives else Query(False, alternatives)


def _contains_any_query(strings: set[str]) -> Query:
    minimal_strings = [
        s for s in strings if not any(other in s for other in strings - {s})
    ]
    return _or_query(
        _and_query(s[i : i + 3] for i in range(len(s) - 2)) for s in minimal_strings
    )


def _expand_character_class(members: list) -> set[str] | None:
    """Return the lowercased characters of a small, ASCII-only character class, or else None."""
    code_points: set[int] = set()
    for opcode, value in members:
        if opcode not in (_parser.LITERAL, _parser.RANGE):
            return None
        low, high = value if opcode is _parser.RANGE else (value, value)
        if high > 127:
            return None
        code_points.update(range(low, high + 1))
    characters = {chr(code_point).lower() for code_point in code_points}
    return characters if len(characters) <= _MAX_CLASS_CHARACTERS else None


def _analyse_item(opcode: object, value: object) -> tuple[set[str] | None, Query]:
    """Return a regex node's exact strings (None if not enumerable) and a fallback trigram query."""
    if opcode is _parser.LITERAL or opcode is _parser.IN:
        return (
            _expand_character_class(
                value if opcode is _parser.IN else [(opcode, value)]
            ),
            MATCH_ALL,
        )
    if opcode in _ZERO_WIDTH_OPCODES:
        return {""}, MATCH_ALL
    if opcode is _parser.SUBPATTERN:
        return _analyse_sequence(value[-1])
    if opcode is _parser.BRANCH:
        exact_strings, queries = zip(*map(_analyse_sequence, value[-1]))
        return (
            None if None in exact_strings else set().union(*exact_strings)
        ), _or_query(queries)
    if opcode in _REPEAT_OPCODES:
        min_count, max_count, body = value
        exact_strings, query = _analyse_sequence(list(body) * min(max(min_count, 1), 3))
        if exact_strings and (max_count == 1 or 0 < min_count == max_count <= 3):
            return exact_strings if min_count else exact_strings | {""}, MATCH_ALL
        return None, query if min_count else MATCH_ALL
    return None, MATCH_ALL


def _analyse_sequence(sequence: Iterable) -> tuple[set[str] | None, Query]:
    """Return a sequence's exact strings (None if not enumerable) and its trigram query."""
    current_strings, required, is_exact = {""}, [], True
    for item in sequence:
        item_strings, query = _analyse_item(*item)
        if (
            item_strings is not None
            and len(current_strings) * len(item_strings) <= _MAX_EXACT_STRINGS
        ):
            current_strings = {
                prefix + suffix for prefix in current_strings for suffix in item_strings
            }
        else:
            required += [_contains_any_query(current_strings), query]
            current_strings, is_exact = item_strings or {""}, False
    return current_strings if is_exact else None, _and_query(
        [*required, _contains_any_query(current_strings)]
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query that every text containing a match of ``pattern`` satisfies.

    Raises ``ValueError`` if the pattern can match the empty string.
    """
    parsed = _parser.parse(pattern)
    if not parsed.getwidth()[0]:
        raise ValueError(f"the pattern {pattern!r} matches the empty string")
    return _analyse_sequence(parsed)[1]
