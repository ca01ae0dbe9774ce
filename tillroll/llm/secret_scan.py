"""Find and redact credentials in text using only Spark's built-in functions.

A trigram index (see `trigrams`) prefilters the candidate documents for each rule's regex, so
additional rules are cheap. A rule with no required trigrams runs on every document.
"""

from __future__ import annotations

import codecs
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import column
from tillroll.llm.inputs import deduplicate_by_id, select_texts, unique_column_name
from tillroll.llm.trigrams import (
    MATCH_ALL,
    build_index,
    candidates,
    regex_to_query,
    trigrams_in,
)
from tillroll.operators.joins import broadcast_if_small
from tillroll.sources.scratch import stage_as_parquet

PLACEHOLDER = "[REDACTED]"
# Each document's candidate rules are stored as a bitmask in a single integer.
MAX_RULES = 63


class SecretRule(NamedTuple):
    """A detection regex that is valid in both Java and Python. It must not match the empty string.

    Matches are leftmost and non-overlapping. A match whose capture `group` is shorter than
    `min_length` is discarded, and the search resumes after it.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# Generic secret patterns: credential assignments, cloud access key ids and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Published formats of specific credential types.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\r\n]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+",
    ),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{24,}=*"),
    SecretRule("url_login", r"://[A-Za-z0-9._%+-]++:[A-Za-z0-9._%+!$&*=~-]++@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one `doc_id, kind, start, end` row per match.

    Offsets are zero-based code points and `end` is exclusive. Spans of different kinds may overlap
    or coincide. Null and empty texts have no matches, and long texts are scanned in full. Rows with
    null ids are dropped and the rest are deduplicated by id. `index` may be a stored `build_index`
    result for the same documents; otherwise the required postings are built.
    Empty input returns no rows. Extra columns are ignored regardless of their names.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"A scan takes 1 to {MAX_RULES} rules")
    texts = deduplicate_by_id(select_texts(docs), "doc_id", "text")
    queries = {
        rule: query
        for rule in rules
        if (query := regex_to_query(rule.pattern)) != MATCH_ALL
    }
    match_exprs = [_match_rule(rule) for rule in rules if rule not in queries]

    if queries:
        if index is None:
            index = build_index(texts, set().union(*map(trigrams_in, queries.values())))
        candidate_docs = stage_as_parquet(
            candidates(index, list(queries.values())), "candidates"
        )
        texts = texts.join(
            broadcast_if_small(candidate_docs, candidate_docs.count()), "doc_id", "left"
        )
        match_exprs += [
            F.when(F.getbit("passed", F.lit(bit)) == 1, _match_rule(rule))
            for bit, rule in enumerate(queries)
        ]

    # Spark does not return match offsets, so derive them from cumulative gap and match lengths.
    segments = texts.select(
        "doc_id", F.inline(F.array_compact(F.array(*match_exprs)))
    ).select("doc_id", "kind", F.posexplode("steps").alias("place", "step"))
    match_window = Window.partitionBy("doc_id", "kind").orderBy("place")
    return (
        segments.withColumn(
            "end", F.sum(F.col("step.gap") + F.col("step.size")).over(match_window)
        )
        .filter("step.accepted")
        .select(
            "doc_id", "kind", (F.col("end") - F.col("step.size")).alias("start"), "end"
        )
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace secrets with `placeholder`, merging overlapping or adjacent spans.

    All other text, including nulls, and all other columns are unchanged. Rows with null ids are
    dropped and the rest are deduplicated by id, so no unscanned text reaches the output.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    spans = stage_as_parquet(find_secrets(docs, rules), "secrets")
    ranges_col = unique_column_name(docs, "clean_parts")
    clean_ranges = _unredacted_ranges(spans).toDF("doc_id", ranges_col)
    joined = docs.join(
        broadcast_if_small(clean_ranges, 4 * spans.count()), "doc_id", "left"
    )

    # A fixed-width encoding allows slicing by byte offset without scanning earlier characters.
    def redact_text(utf32_text: Column) -> Column:
        def extract_range(bounds: Column) -> Column:
            n_bytes = F.coalesce(
                4 * (bounds["end"] - bounds["start"]), F.length(utf32_text)
            )
            byte_slice = F.substr(utf32_text, 4 * bounds["start"] + 1, n_bytes)
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")

        return F.array_join(F.transform(ranges_col, extract_range), placeholder)

    redacted = F.transform(F.array(F.encode("text", "UTF-32")), redact_text)[0]
    text = F.when(F.col(ranges_col).isNull(), F.col("text")).otherwise(redacted)
    return joined.withColumn("text", text).select(*map(column, docs.columns))


def _match_rule(rule: SecretRule) -> Column:
    """Return the rule's kind and each match's `gap, size, accepted`, or null if nothing matches."""
    pattern = F.lit(rule.pattern)

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    captures = F.regexp_extract_all("text", pattern, rule.group)
    segments = F.arrays_zip(
        get_lengths(F.split("text", pattern)).alias("gap"),
        get_lengths(F.regexp_extract_all("text", pattern, 0)).alias("size"),
        F.transform(captures, lambda group: F.length(group) >= rule.min_length).alias(
            "accepted"
        ),
    )
    matches = F.struct(F.lit(rule.kind).alias("kind"), segments.alias("steps"))
    return F.when(F.regexp_like("text", pattern), matches)


def _unredacted_ranges(spans: DataFrame) -> DataFrame:
    """Return the sorted non-secret ranges of each document in `spans`. The last has a null end."""
    span_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.when(
        F.col("reach").isNull() | (F.col("start") > F.col("reach")),
        F.struct(
            F.coalesce("reach", F.lit(0)).alias("start"), F.col("start").alias("end")
        ),
    )
    trailing_range = F.struct(
        F.max("end").alias("start"), F.lit(None).cast("long").alias("end")
    )
    ranges = F.array_append(F.sort_array(F.collect_list(gap)), trailing_range)
    return spans.withColumn("reach", prev_max_end).groupBy("doc_id").agg(ranges)
