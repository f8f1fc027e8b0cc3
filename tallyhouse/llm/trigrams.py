"""Boolean trigram queries for regular expressions, and an inverted index to evaluate them.

Based on Cox's "Regular Expression Matching with a Trigram Index" (2012). A query is a prefilter
for its pattern: it can produce false positives, but never false negatives.
Trigrams are computed over UTF-8 bytes after ASCII lowercasing.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.blocks import to_utf8_buffers

# A subpattern that expands to more literal strings than this is treated as matching anything.
_MAX_EXPANSIONS = 12


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of ``terms``, each a trigram or a nested query."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[bytes]:
        """Return all trigrams in the query, including those in nested queries."""
        term_trigrams = (
            term.trigrams() if isinstance(term, TrigramQuery) else {term}
            for term in self.terms
        )
        return set().union(*term_trigrams)


MATCH_ALL = TrigramQuery(True, frozenset())
"""The query for a pattern with no required trigrams, which forces a full scan."""


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the query that a text must satisfy to match ``pattern`` under ``re.ASCII``."""
    return _build_sequence_query(syntax.parse(pattern, re.ASCII))


class TrigramIndex:
    """An inverted index from query trigrams to the rows of a text block that contain them."""

    def __init__(self, queries: Iterable[TrigramQuery]):
        self._trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
        self._numbers = np.zeros(2**24, np.min_scalar_type(len(self._trigrams)))
        for trigram_id, trigram in enumerate(self._trigrams, 1):
            self._numbers[int.from_bytes(trigram)] = trigram_id
        self.load(pa.array([], pa.string()))

    def load(self, texts: pa.Array) -> None:
        """Rebuild the posting lists from ``texts``."""
        data, offsets = to_utf8_buffers(pc.ascii_lower(texts))
        codes = data.astype(np.uint32)
        trigram_ids = self._numbers[codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]]
        positions = np.flatnonzero(trigram_ids)
        rows = np.searchsorted(offsets, positions, "right") - 1
        within_row = positions + 3 <= offsets[rows + 1]
        entries = np.unique(
            trigram_ids[positions[within_row]].astype(np.int64) << 32 | rows[within_row]
        )
        posting_starts = np.searchsorted(
            entries >> 32, np.arange(2, len(self._trigrams) + 1)
        )
        self._postings = dict(
            zip(self._trigrams, np.split(entries & 0xFFFFFFFF, posting_starts))
        )
        self._rows = np.arange(len(texts))

    def candidates(self, query: TrigramQuery | bytes) -> np.ndarray:
        """Return the rows that satisfy a query, using intersections and unions of posting lists."""
        if not isinstance(query, TrigramQuery):
            return self._postings[query]
        postings = sorted(map(self.candidates, query.terms), key=len) or [self._rows]
        return reduce(np.intersect1d if query.needs_all else np.union1d, postings)


def _build_sequence_query(items: Sequence) -> TrigramQuery:
    """Build a query that requires one literal expansion from each run of expandable regex nodes."""
    clauses, run_expansions = [], {b""}
    for opcode, value in items:
        expansions = _expand_node(opcode, value)
        if extended := _concat_expansions(run_expansions, expansions):
            run_expansions = extended
            continue
        clauses.append(_expansions_to_query(run_expansions))
        run_expansions = expansions or {b""}
        if not expansions:
            clauses.append(_build_node_query(opcode, value))
    return _and_query([*clauses, _expansions_to_query(run_expansions)])


def _build_node_query(opcode: object, value) -> TrigramQuery:
    match opcode:
        case syntax.SUBPATTERN:
            return _build_sequence_query(value[-1])
        case syntax.BRANCH:
            return _or_query(map(_build_sequence_query, value[-1]))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT if value[0] > 0:
            return _build_sequence_query(value[-1])
    return MATCH_ALL


def _expand_node(opcode: object, value) -> set[bytes] | None:
    """Return all literals a regex node can match, or None if they are too many or unknown."""
    match opcode:
        case syntax.LITERAL:
            return {chr(value).encode(errors="surrogatepass").lower()}
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {b""}
        case syntax.RANGE:
            codes = range(value[0], value[1] + 1)
            return _union_expansions(
                _expand_node(syntax.LITERAL, code) for code in codes
            )
        case syntax.IN:
            return _union_expansions(_expand_node(*member) for member in value)
        case syntax.BRANCH:
            return _union_expansions(map(_expand_sequence, value[-1]))
        case syntax.SUBPATTERN:
            return _expand_sequence(value[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT if value[1] <= _MAX_EXPANSIONS:
            min_repeats, max_repeats, body = value
            return _union_expansions(
                _expand_sequence([*body] * n)
                for n in range(min_repeats, max_repeats + 1)
            )
    return None


def _expand_sequence(items: Sequence) -> set[bytes] | None:
    return reduce(_concat_expansions, (_expand_node(*item) for item in items), {b""})


def _concat_expansions(
    heads: set[bytes] | None, tails: set[bytes] | None
) -> set[bytes] | None:
    if not heads or not tails or len(heads) * len(tails) > _MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}


def _union_expansions(alternatives: Iterable[set[bytes] | None]) -> set[bytes] | None:
    merged: set[bytes] = set()
    for expansions in alternatives:
        if not expansions or len(merged := merged | expansions) > _MAX_EXPANSIONS:
            return None
    return merged


def _expansions_to_query(expansions: Iterable[bytes]) -> TrigramQuery:
    return _or_query(
        _and_query(text[i : i + 3] for i in range(len(text) - 2)) for text in expansions
    )


def _and_query(terms: Iterable[TrigramQuery | bytes]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(terms) - {MATCH_ALL})


def _or_query(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)
