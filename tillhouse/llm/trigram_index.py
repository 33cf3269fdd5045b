"""Trigram inverted index and translation of regular expressions into Boolean trigram queries.

A text can only match ``pass(word|wd)`` if it contains "pas" and "ass", and either "wor" and "ord"
or "swd". Intersections and unions of those trigrams' posting lists yield a small set of candidate
documents (Cox, "Regular Expression Matching with a Trigram Index", 2012).

The index and queries contain only lowercase ASCII trigrams, so one index supports both
case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.texts import text_or_empty
from tillhouse.operators.skew import shuffle_partitions

# Limits on expanding a character class or subpattern into literal strings. Above them the query
# is relaxed, which can add false positives but never false negatives.
_MAX_CHARACTERS, _MAX_SPELLINGS = 6, 16

# Syntax that Java and Python interpret differently: nested classes, some escapes, and flags other
# than ASCII case-insensitive, dotall and multiline.
_JAVA_ONLY_SYNTAX = re.compile(
    r"\[(?:\\.|[^]\\])*(?:\[|&&)|\\[v0-9]|\(\?[ims-]*[a-hj-ln-rt-zA-Z]"
)

# Minimum number of segments per shuffle partition needed to keep tasks balanced.
_SEGMENTS_PER_TASK = 64


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    parts: frozenset[TrigramQuery | str]

    def trigrams(self) -> set[str]:
        nested = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*nested)


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies, falling back to `MATCH_ALL`."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _all_of(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    flattened = (part.parts if part.needs_all else {part} for part in parts)
    return TrigramQuery(True, frozenset().union(*flattened))


def _any_of(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(parts)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        TrigramQuery(False, alternatives)
        if len(alternatives) > 1
        else next(iter(alternatives))
    )


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    """Convert a subpattern's set of exact matches to a query; return a query unchanged."""
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(
            True, frozenset(literal[i : i + 3] for i in range(len(literal) - 2))
        )
        for literal in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | TrigramQuery:
    return _concatenate_parts(part for node in nodes for part in _analyze_node(*node))


def _concatenate_parts(
    parts: Iterable[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    required, literals = [], {""}
    for part in parts:
        if isinstance(part, TrigramQuery):
            required, literals = [*required, literals, part], {""}
        elif len(literals) * len(part) > _MAX_SPELLINGS:
            required, literals = [*required, literals], part
        else:
            literals = {prefix + suffix for prefix in literals for suffix in part}
    return _all_of(map(_as_query, [*required, literals])) if required else literals


def _analyze_node(opcode: object, argument: object) -> list[set[str] | TrigramQuery]:
    """Return the exact matches or a query for each consecutive part of a parsed regex node."""
    match opcode:
        case syntax.LITERAL:
            return [_characters([(opcode, argument)])]
        case syntax.IN:
            return [_characters(argument)]
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return []
        case syntax.SUBPATTERN:
            return [_analyze_sequence(argument[-1])]
        case syntax.BRANCH:
            branches = [_analyze_sequence(branch) for branch in argument[1]]
            if all(isinstance(branch, set) for branch in branches):
                return [set().union(*branches)]
            return [_any_of(map(_as_query, branches))]
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            body_info = _analyze_sequence(body)
            if (min_repeats, max_repeats) == (0, 1) and isinstance(body_info, set):
                return [body_info | {""}]
            num_unrolled = min(min_repeats, 3)
            return [body_info] * num_unrolled + [MATCH_ALL] * (
                max_repeats > num_unrolled
            )
    return [MATCH_ALL]


def _characters(items: Iterable[tuple]) -> set[str] | TrigramQuery:
    chars = set()
    for opcode, argument in items:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        low, high = argument if opcode == syntax.RANGE else (argument, argument)
        if not chr(high).isascii():
            return MATCH_ALL
        chars |= {chr(code_point).lower() for code_point in range(low, high + 1)}
    return chars if len(chars) <= _MAX_CHARACTERS else MATCH_ALL


def doc_key(doc_id: Column | str = "doc_id") -> Column:
    """Hash a document id to its posting list key. Rows sharing a key are indexed as one."""
    return F.xxhash64(doc_id)


def build_index(
    docs: DataFrame, trigrams: Iterable[str] | None = None, segment_size: int = 1024
) -> DataFrame:
    """Build ``postings`` per ``trigram``: the sorted `doc_key` values of documents containing it.

    Documents are hashed into segments averaging at most `segment_size` documents. Posting lists are
    stored and intersected per ``segment``, so they stay short even for a trigram in every document.
    A full index can be stored and reused for any pattern; pass `trigrams` to index only those.
    """
    pattern = r"\p{ASCII}{3}" if trigrams is None else _build_trigram_pattern(trigrams)
    matches = F.regexp_extract_all(text_or_empty(), F.lit(f"(?i)(?=({pattern}))"))
    trigram = F.explode_outer(
        F.transform(F.array_distinct(matches), lambda x: F.lower(x))
    )
    min_segments = _SEGMENTS_PER_TASK * shuffle_partitions(docs)
    segment = F.pmod(
        "key", F.lit(max(min_segments, math.ceil(docs.count() / segment_size)))
    )
    return (
        docs.select(doc_key().alias("key"), trigram.alias("trigram"))
        .filter(F.isnotnull("trigram"))
        .groupBy("trigram", segment.alias("segment"))
        .agg(F.sort_array(F.collect_set("key")).alias("postings"))
    )


def _build_trigram_pattern(trigrams: Iterable[str]) -> str:
    """Build a regex matching any of the trigrams, testing each first character only once."""
    branches = (
        f"{re.escape(prefix)}(?:{'|'.join(re.escape(trigram[1:]) for trigram in group)})"
        for prefix, group in groupby(sorted(trigrams), key=lambda trigram: trigram[0])
    )
    return "|".join(branches) or "(?!)"


def search(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each matching ``doc_key`` with the names of the ``queries`` it satisfies.

    `queries` must be non-empty and must not contain `MATCH_ALL`.
    """
    empty_postings = F.array().cast("array<long>")

    def compile_query(query: TrigramQuery | str) -> Column:
        if isinstance(query, str):
            return F.coalesce(F.col("postings")[query], empty_postings)
        combine = F.array_intersect if query.needs_all else F.array_union
        return reduce(combine, map(compile_query, sorted(query.parts, key=str)))

    query_trigrams = set().union(*(query.trigrams() for query in queries.values()))
    results = (
        F.struct(F.lit(name).alias("query"), compile_query(query).alias("keys"))
        for name, query in queries.items()
    )
    return (
        index.filter(F.col("trigram").isin(sorted(query_trigrams)))
        .groupBy("segment")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "postings"))).alias(
                "postings"
            )
        )
        .select(F.inline(F.array(*results)))
        .select("query", F.explode("keys").alias("doc_key"))
        .groupBy("doc_key")
        .agg(F.sort_array(F.collect_list("query")).alias("queries"))
    )
