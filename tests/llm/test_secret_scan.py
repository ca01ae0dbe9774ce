"""Compare secret scans with plain regex searches. All credentials are fake test data."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings, strategies

from tests.helpers import assert_rows, explain_plan, rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS_BY_ID,
    EDGE_CASE_DOCUMENTS,
    documents,
)
from tillroll.llm.secret_scan import (
    PLACEHOLDER,
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from tillroll.llm.trigrams import (
    MATCH_ALL,
    CHUNK_BYTES,
    build_index,
    candidates,
    regex_to_query,
)

HEX = "0123456789abcdef"
ACCESS_KEY = "AKIA" + "EXAMPLE" * 2
FRAGMENTS = [
    *(
        "token",
        "TOKEN",
        "Api_Key",
        "apikey",
        "passwd",
        "password",
        "ſecret",
        "toKen",
        "secret",
    ),
    *(
        "=",
        "=",
        ": ",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "🛒",
        "é",
        "İ",
        "made.up",
        "made-up-value",
    ),
    *(HEX, HEX[:15], "AKIA", ACCESS_KEY, ACCESS_KEY[:-1], "token=", "secret: "),
    *("ghp_" + "x" * 36, "xoxb-" + "0" * 10, "sk_live_" + "x" * 16, "AIza" + "x" * 35),
    *("eyJx.eyJx.x", "Bearer " + "x" * 24, "ftp://nobody:nothing@example.com"),
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
]
patterns = strategies.recursive(
    strategies.sampled_from(
        ["a", "b", "abc", "Cab", "[ab]", "[^a]", "[a-z]", ".", "é", r"\b", "(?=a)"]
    ),
    lambda subpatterns: strategies.builds(
        str.format,
        strategies.sampled_from(
            [
                "{}{}",
                "{}{}",
                "(?:{}|{})",
                "(?:{})?{}",
                "({})*{}",
                "{}({})+",
                "({}){{2,5}}{}",
                "(?i:{}){}",
            ]
        ),
        subpatterns,
        subpatterns,
    ),
    max_leaves=7,
)


def find_spans_by_regex(texts: dict[int, str | None], rules=RULES) -> list[tuple]:
    return [
        (doc_id, rule.kind, *match.span())
        for doc_id, text in texts.items()
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(part, text) for part in query.parts
    )


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(1500)
    ]
    boundary_texts = [
        "é" * 200 + " " * (CHUNK_BYTES - 400 - n) + ACCESS_KEY for n in range(5)
    ]
    long_texts = [
        f"{LONG_TEXT} token = '{HEX}'",
        f"🛒 {HEX}" * 20_000,
        f"\ufeff{HEX}\ufeff",
    ]
    return dict(
        enumerate(
            [
                *random_texts,
                *boundary_texts,
                *long_texts,
                "token=password: made-up-value",
            ],
            -2000,
        )
    )


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(pattern=patterns, seed=strategies.integers())
def test_trigram_query_has_no_false_negatives(pattern, seed):
    rng = random.Random(seed)
    query = regex_to_query(pattern)
    for _ in range(40):
        text = "".join(
            rng.choices(["a", "b", "abc", "Cab", "ABC", "é", " "], k=rng.randint(0, 5))
        )
        assert matches_query(query, text) or not re.search(pattern, text)


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if regex_to_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    query = regex_to_query("api_?key|tok+en")
    assert matches_query(query, "API_KEY") and not matches_query(query, "api key")


def test_candidates_returns_documents_matching_any_query(spark, texts):
    queries = [regex_to_query(rule.pattern) for rule in RULES[:2]]
    match_masks = {
        doc_id: sum(matches_query(q, text) << bit for bit, q in enumerate(queries))
        for doc_id, text in texts.items()
    }
    candidates_df = candidates(build_index(documents(spark, texts.items())), queries)
    assert_rows(candidates_df, [item for item in match_masks.items() if item[1]])


def test_spans_match_full_regex_scan(spark, texts):
    secrets_df = find_secrets(
        documents(
            spark, [*texts.items(), *EDGE_CASE_DOCUMENTS, *list(texts.items())[:99]]
        )
    )
    expected = find_spans_by_regex(texts)
    assert {kind for _, kind, *_ in expected} == {rule.kind for rule in RULES}
    assert_rows(secrets_df, expected)
    assert not re.search("Python|Arrow|Pandas", explain_plan(secrets_df))


def test_prebuilt_index_supports_new_rule(spark, texts):
    docs = documents(spark, texts.items())
    rules = [SecretRule("value", "made[.-]up")]
    assert_rows(
        find_secrets(docs, rules, build_index(docs)), find_spans_by_regex(texts, rules)
    )
    assert rows(find_secrets(docs, rules, build_index(docs.limit(0)))) == []


def test_redaction_replaces_only_matched_spans(spark, texts):
    masked_chars = {doc_id: list(text) for doc_id, text in texts.items()}
    for doc_id, _, start, end in find_spans_by_regex(texts):
        masked_chars[doc_id][start:end] = "\1" * (end - start)
    expected = {
        n: re.sub("\1+", PLACEHOLDER, "".join(chars))
        for n, chars in masked_chars.items()
    }
    docs = documents(spark, [*texts.items(), *EDGE_CASE_DOCUMENTS])
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert_rows(
        redacted_df.select("doc_id", "text"), (expected | EDGE_CASE_TEXTS_BY_ID).items()
    )


def test_scan_and_redaction_handle_empty_input(no_docs):
    assert rows(find_secrets(no_docs)) == rows(redact_secrets(no_docs)) == []
