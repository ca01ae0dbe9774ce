"""Build a trigram index of texts and translate regexes into Boolean queries over it.

Every match of `api_?key` contains the trigrams of `apikey` or those of `api_key`, so a document
with neither set can be skipped (Cox, "Regular Expression Matching with a Trigram Index", 2012).
A query may return false positives but never false negatives. The index is case-insensitive.

Postings are bitmaps over blocks of 64 consecutive ids. This bounds the group size for even the
most frequent trigrams, and intersecting postings is a bitwise AND.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from re import _constants as syntax
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A character class or set of exact strings larger than this is treated as a wildcard.
MAX_EXACT_STRINGS = 8
# Texts are indexed in chunks to bound memory usage on very long texts.
CHUNK_BYTES = 1024
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


class TrigramQuery(NamedTuple):
    """A Boolean query over trigrams and subqueries: AND if `needs_all`, otherwise OR."""

    needs_all: bool
    parts: frozenset


MATCH_ALL = TrigramQuery(True, frozenset())


def regex_to_query(pattern: str) -> TrigramQuery:
    """Return a query that every matching text satisfies; `MATCH_ALL` if no trigram is required."""
    return _require_trigrams(*_analyze_sequence(parser.parse(pattern)))


def trigrams_in(query: TrigramQuery | str) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def build_index(docs: DataFrame, trigrams: Iterable[str] | None = None) -> DataFrame:
    """Build postings `trigram, block, docs` for the given byte trigrams, or for all by default.

    Bit i of `docs` represents document `64 * block + i`. A full index can be persisted and reused
    for later rules without rescanning the texts.
    """
    chunks_sql = f"""flatten(transform(array(CAST(lower(text) AS binary)), bytes -> transform(
        sequence(1, greatest(length(bytes), 1), {CHUNK_BYTES}),
        start -> substring(bytes, start, {CHUNK_BYTES + 2}))))"""
    doc_trigrams = (
        docs.select(
            F.col("doc_id").cast("long"), F.explode(F.expr(chunks_sql)).alias("chunk")
        )
        .filter("doc_id IS NOT NULL AND length(chunk) >= 3")
        .selectExpr(
            "doc_id", "chunk", "explode(sequence(1, length(chunk) - 2)) AS start"
        )
        .selectExpr("doc_id", "substring(chunk, start, 3) AS trigram")
    )
    if trigrams is not None:
        doc_trigrams = doc_trigrams.filter(
            F.col("trigram").cast("string").isin(sorted(trigrams))
        )
    bitmap = F.expr("bit_or(shiftleft(1L, CAST(doc_id & 63 AS int))) AS docs")
    return doc_trigrams.groupBy(
        "trigram", F.shiftright("doc_id", 6).alias("block")
    ).agg(bitmap)


def candidates(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return `doc_id, passed` for documents matching any query; bit i of `passed` is query i."""
    query_trigrams = sorted(set().union(*map(trigrams_in, queries)))
    entry = F.struct(F.col("trigram").cast("string"), "docs")
    blocks = (
        index.filter(
            F.col("trigram").isin([trigram.encode() for trigram in query_trigrams])
        )
        .groupBy("block")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("postings"))
        .select("block", F.array(*map(_query_bitmap, queries)).alias("bitmaps"))
    )
    bits = (
        f"shiftleft(CAST(getbit(bitmaps[{i}], bit) AS long), {i})"
        for i in range(len(queries))
    )
    return (
        blocks.selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .selectExpr("block * 64 + bit AS doc_id", f"{' | '.join(bits)} AS passed")
        .filter("passed != 0")
    )


def _query_bitmap(query: TrigramQuery | str) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.try_element_at("postings", F.lit(query)), F.lit(0))
    bitmaps = [
        _query_bitmap(part)
        for part in sorted(query.parts, key=lambda p: sorted(trigrams_in(p)))
    ]
    return reduce(
        lambda a, b: a.bitwiseAND(b) if query.needs_all else a.bitwiseOR(b), bitmaps
    )


def _analyze_sequence(nodes) -> tuple[set[str] | None, TrigramQuery]:
    """Return a node sequence's exact strings (None if too many) and a query its matches satisfy."""
    exact, is_exact, required = {""}, True, []
    for node in _unroll_repeats(nodes):
        node_exact, query = _analyze_node(*node)
        required.append(query)
        if node_exact is None or len(exact) * len(node_exact) > MAX_EXACT_STRINGS:
            required.append(_require_trigrams(exact, MATCH_ALL))
            is_exact = False
            suffixes = {s[-2:] for s in exact}
            can_extend = (
                node_exact is not None
                and len(suffixes) * len(node_exact) <= MAX_EXACT_STRINGS
            )
            exact = suffixes if can_extend else {""}
        exact = {prefix + suffix for prefix in exact for suffix in node_exact or {""}}
    if is_exact:
        return exact, _and_queries(required)
    return None, _require_trigrams(exact, _and_queries(required))


def _unroll_repeats(nodes) -> Iterator[tuple]:
    """Rewrite long repeats as leading copies, a wildcard and trailing copies, which may overlap."""
    for opcode, argument in nodes:
        if opcode in _REPEATS and argument[1] > 3:
            copies = list(argument[2]) * min(argument[0], 3)
            yield from [*copies, (syntax.ANY, None), *copies]
        else:
            yield opcode, argument


def _analyze_node(opcode, argument) -> tuple[set[str] | None, TrigramQuery]:
    match opcode:
        case syntax.LITERAL:
            return _expand_character_class([(opcode, argument)]), MATCH_ALL
        case syntax.IN:
            return _expand_character_class(argument), MATCH_ALL
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}, MATCH_ALL
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case _ if opcode in _REPEATS:
            min_count, max_count, body = argument
            return _analyze_alternation(
                [
                    _analyze_sequence(list(body) * n)
                    for n in range(min_count, max_count + 1)
                ]
            )
    return None, MATCH_ALL


def _expand_character_class(items) -> set[str] | None:
    """Return the lowercased members of a small ASCII character class, or None for other classes."""
    code_points = set()
    for opcode, argument in items:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return None
        low, high = argument if opcode is syntax.RANGE else (argument, argument)
        if high > 127:
            return None
        code_points.update(range(low, high + 1))
    characters = {chr(code_point).lower() for code_point in code_points}
    return characters if len(characters) <= MAX_EXACT_STRINGS else None


def _analyze_alternation(
    branches: list[tuple[set[str] | None, TrigramQuery]],
) -> tuple[set[str] | None, TrigramQuery]:
    if all(exact is not None for exact, _ in branches):
        exact_union = set().union(*(exact for exact, _ in branches))
        if len(exact_union) <= MAX_EXACT_STRINGS:
            return exact_union, MATCH_ALL
    return None, _or_queries(_require_trigrams(*branch) for branch in branches)


def _require_trigrams(exact: set[str] | None, query: TrigramQuery) -> TrigramQuery:
    """Extend `query` to also require all trigrams of at least one string in `exact`."""
    if exact is None:
        return query
    alternatives = (
        TrigramQuery(True, frozenset(s[i : i + 3] for i in range(len(s) - 2)))
        for s in exact
    )
    return _and_queries([query, _or_queries(alternatives)])


def _and_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True, frozenset().union(*(q.parts if q.needs_all else {q} for q in queries))
    )


def _or_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        TrigramQuery(False, alternatives)
        if len(alternatives) > 1
        else next(iter(alternatives))
    )
