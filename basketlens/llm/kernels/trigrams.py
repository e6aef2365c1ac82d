"""Boolean trigram queries and an inverted index for prefiltering regular expression matches.

The analysis follows Cox, "Regular expression matching with a trigram index" (2012). Queries and the
index both use UTF-8 bytes with ASCII case folding, so one index serves both case-sensitive and
case-insensitive rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from re import _constants as syntax
from re import _parser as parser
from typing import NamedTuple

import numpy as np

from basketlens.llm.kernels.arrays import Ragged
from basketlens.llm.kernels.words import lower_ascii

# A subpattern with more alternatives than this is treated as matching anything.
_MAX_STRINGS = 32


class Query(NamedTuple):
    """An AND (if ``needs_all``) or OR of ``terms``, each a trigram or a nested query."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[bytes]:
        parts = (
            {term} if isinstance(term, bytes) else term.trigrams()
            for term in self.terms
        )
        return set().union(*parts)


MATCH_ALL = Query(True, frozenset())


class _RegexInfo(NamedTuple):
    """A subpattern's exact match set, if small enough, and the query that its matches satisfy."""

    strings: set[bytes] | None
    query: Query


_UNKNOWN = _RegexInfo(None, MATCH_ALL)


def trigram_query(pattern: str) -> Query:
    """Build the prefilter query for ``pattern`` in ASCII mode; ``MATCH_ALL`` if unconstrained."""
    return _analyze_sequence(parser.parse(pattern, re.ASCII)).query


def _all_of(terms: Iterable) -> Query:
    return Query(True, frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _analyze_literals(strings: set[bytes]) -> _RegexInfo:
    queries = (
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    )
    return _RegexInfo(
        strings if len(strings) <= _MAX_STRINGS else None, _any_of(queries)
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    required, literals = [], {b""}
    for info in map(_analyze_node, nodes):
        if (
            info.strings is not None
            and len(literals) * len(info.strings) <= _MAX_STRINGS
        ):
            literals = {
                prefix + suffix for prefix in literals for suffix in info.strings
            }
        else:
            required += [_analyze_literals(literals).query, info.query]
            literals = info.strings or {b""}
    return (
        _RegexInfo(None, _all_of([*required, _analyze_literals(literals).query]))
        if required
        else _analyze_literals(literals)
    )


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    if any(branch.strings is None for branch in branches):
        return _RegexInfo(None, _any_of(branch.query for branch in branches))
    return _analyze_literals(set().union(*(branch.strings for branch in branches)))


def _analyze_node(node: tuple) -> _RegexInfo:
    match node:
        case syntax.LITERAL, code:
            return _analyze_literals({chr(code).encode(errors="surrogatepass").lower()})
        case syntax.RANGE, (low, high) if high - low < _MAX_STRINGS:
            return _analyze_alternation(
                [_analyze_node((syntax.LITERAL, code)) for code in range(low, high + 1)]
            )
        case syntax.IN, members:
            return _analyze_alternation([*map(_analyze_node, members)])
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation([*map(_analyze_sequence, branches)])
        case syntax.SUBPATTERN, (_, flags, _, subpattern) if not flags & re.UNICODE:
            return _analyze_sequence(subpattern)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            subpattern,
        ):
            if max_count <= 3:
                return _analyze_alternation(
                    [
                        _analyze_sequence([*subpattern] * n)
                        for n in range(min_count, max_count + 1)
                    ]
                )
            return _RegexInfo(
                None, _analyze_sequence([*subpattern] * min(min_count, 3)).query
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return _analyze_literals({b""})
    return _UNKNOWN


class TrigramIndex:
    """Inverted index from each given trigram to the sorted ids of the texts in which it starts."""

    def __init__(self, texts: Ragged, trigrams: set[bytes]):
        self.everything = np.arange(len(texts.offsets) - 1)
        codes = {trigram: int.from_bytes(trigram, "little") for trigram in trigrams}
        padded = np.pad(lower_ascii(texts).values, (0, 4))
        text_codes = np.ndarray(len(texts.values), "<u4", padded, strides=1) & 0xFFFFFF
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[list(codes.values())] = True
        positions = np.flatnonzero(is_indexed[text_codes])
        text_ids = np.searchsorted(texts.offsets, positions, "right") - 1
        entries = np.unique(text_codes[positions].astype(np.int64) << 32 | text_ids)
        self.postings = {}
        for trigram, code in codes.items():
            start, end = entries.searchsorted([code << 32, code + 1 << 32])
            self.postings[trigram] = entries[start:end] & 0xFFFFFFFF

    def search(self, query: Query | bytes) -> np.ndarray:
        """Return the ids of the texts that satisfy ``query``."""
        if isinstance(query, bytes):
            return self.postings[query]
        if not query.needs_all:
            return reduce(np.union1d, map(self.search, query.terms))
        text_ids = self.everything
        for term in query.terms:
            if len(text_ids):
                text_ids = np.intersect1d(
                    text_ids, self.search(term), assume_unique=True
                )
        return text_ids
