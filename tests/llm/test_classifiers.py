"""Tests for the toxicity and quality classifiers on synthetic held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_rows, explain_plan, rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    table,
    words,
)
from tillroll.llm.inputs import text_or_empty
from tillroll.llm.label_model import fit_label_model
from tillroll.llm.linear import fit_logistic, sigmoid, to_sparse
from tillroll.llm.quality import (
    drop_low_quality,
    score_quality,
    text_statistics,
    train_quality,
)
from tillroll.llm.terms import term_counts
from tillroll.llm.toxicity import THRESHOLD, drop_toxic, score_toxicity, train_toxicity
from tillroll.llm.voters import Voters

SEEDED_INSULTS = ["idiot", "Moron,", "loser", "pathetic", "scum"]
INVENTED_INSULTS = ["zorkle", "quabbit", "wumpf", "yarnox", "jibbex", "xulpo"]


def labels(spark, label_col: str, label_rows):
    return table(spark, label_rows, doc_id=pa.int64(), **{label_col: pa.int32()})


def generate_text_with_insults(rng: random.Random, insults: list[str]) -> str:
    tokens = generate_text(rng, rng.randint(3, 12)).split(" ") + rng.sample(insults, 3)
    return " ".join(rng.sample(tokens, len(tokens)))


def generate_low_quality_text(rng: random.Random) -> str:
    tokens = words(rng, rng.randint(20, 90))
    return rng.choice(
        ["!! ".join(tokens).upper(), " | ".join(tokens), " ".join(tokens[:3] * 20)]
    )


def error_rate(scores, y_true: dict[int, int], threshold: float) -> float:
    return np.mean(
        [(score >= threshold) != y_true[n] for n, score in rows(scores) if n in y_true]
    )


def assert_edge_cases_scored(scores):
    assert_rows(
        scores.select("doc_id"), [(doc_id,) for doc_id, _ in EDGE_CASE_DOCUMENTS]
    )
    scores_by_id = dict(rows(scores))
    assert all(0 <= score <= 1 for score in scores_by_id.values())
    assert scores_by_id[1] == scores_by_id[2] and scores_by_id[4] == scores_by_id[5]


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((400, 12)) < 0.3
    counts = rng.integers(1, 4, 400)
    targets = sigmoid(3 * features[:, 0] - 2 * features[:, 1] - 1.0)
    intercept, weights = fit_logistic(to_sparse(features), targets, counts, l1=2.0)
    gradient = counts * (sigmoid(intercept + features @ weights) - targets) @ features
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        np.allclose(gradient[:2], [-2, 2], atol=0.01) and np.abs(gradient[2:]).max() < 2
    )
    assert (
        fit_logistic(to_sparse(features), targets, counts, l1=2.0, lowest=0)[1].min()
        == 0
    )


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    toxic = rng.random(200_000) < 0.1
    rates = np.where(
        toxic[:, None], [0.7, 0.6, 0.5, 0.6, 0.3], [0.01, 0.02, 0.01, 0.03, 0.1]
    )
    votes = rng.random(rates.shape) < rates
    correlated = votes[:, 4] ^ (rng.random(len(votes)) < 0.01)
    patterns, counts = np.unique(
        np.column_stack([votes, correlated]), axis=0, return_counts=True
    )
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert abs(model.prevalence - 0.1) < 0.01
    assert model.parents.tolist() == 2 * [[-1, -1, -1, -1, -1, 4]]
    assert np.allclose(model.recalls[:5], votes[toxic].mean(axis=0), atol=0.03)
    assert np.allclose(
        model.precisions[:5], [toxic[mask].mean() for mask in votes.T], atol=0.03
    )
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]], bool))[0] < 0.02


def test_terms_match_whole_words_and_stems_case_insensitively():
    texts = pa.array(["“IDIOT”, idiots! idiot", "École-école", "", "antiidiot idi"])
    counts = term_counts(texts, ["idiot", "idio*", "école"])
    entries = list(zip(counts.rows, counts.columns, counts.values))
    assert entries == [(0, 0, 1), (0, 1, 2), (1, 2, 1)]


def test_each_seed_voter_matches_only_its_category():
    texts = [
        "Morons!",
        "losers",
        "vermin",
        "bullshit",
        "You are a fool",
        "shut up",
        "I will hurt you",
    ]
    texts = pa.array([*texts, "we hate them", "f**k", "A fine day."])
    voters = Voters()
    hits = voters.hits(texts, term_counts(texts, voters.terms), voters.terms)
    assert ((hits > 0) == np.eye(10, 9, dtype=bool)).all()


def test_toxicity_model_learns_non_seed_terms_from_labels(spark, odd_docs):
    rng = random.Random(0)
    y_true = {n: int(n % 7 == 0) for n in range(1400)}
    texts = {
        n: (
            generate_text_with_insults(rng, INVENTED_INSULTS)
            if toxic
            else generate_text(rng, rng.randint(3, 12))
        )
        for n, toxic in y_true.items()
    }
    # Many near-duplicates of one toxic text must not cause its benign words to score as toxic.
    duplicates = {n: f"{texts[0]} teapot {n}" for n in range(2000, 2300)}
    train_labels = [
        *list(y_true.items())[:700],
        *((n, 1) for n in duplicates),
        (1, None),
        (None, 1),
        (7, 1),
    ]
    docs = documents(
        spark, [*texts.items(), *duplicates.items(), (5000, None), (None, "x")]
    )
    model = train_toxicity(docs, labels(spark, "toxic", train_labels))

    held_out = dict(list(y_true.items())[700:])
    assert error_rate(score_toxicity(docs, model), held_out, THRESHOLD) < 0.005
    benign_score, toxic_suffix_score = model.scores(
        pa.array(["teapot", f"{LONG_TEXT} zorkle wumpf xulpo"])
    )
    assert benign_score < THRESHOLD < toxic_suffix_score
    assert_edge_cases_scored(score_toxicity(odd_docs, model))
    mixed_df = odd_docs.union(documents(spark, [(99, texts[7])]))
    assert_rows(drop_toxic(mixed_df, model), odd_docs.collect())


def test_toxicity_model_learns_non_seed_terms_without_labels(spark):
    rng = random.Random(1)
    texts = [
        generate_text_with_insults(rng, [*SEEDED_INSULTS, "zorkle"]) for _ in range(150)
    ]
    texts += [generate_text(rng, 8) + " trash" * (n % 40 == 0) for n in range(1200)]
    docs = documents(spark, enumerate(texts))
    model = train_toxicity(docs)
    y_true = {n: int(n < 150) for n in range(len(texts))}
    assert error_rate(score_toxicity(docs, model), y_true, THRESHOLD) < 0.01
    assert "zorkle" in model.vocabulary


def test_text_statistics(spark):
    docs = documents(spark, [(1, "Go go go.\n\nÉ 12 $!\nGo go go."), (2, None)])
    text_stats, null_stats = (
        row[0].asDict()
        for row in docs.select(text_statistics(text_or_empty())).collect()
    )
    assert set(null_stats.values()) == {0}
    assert text_stats == pytest.approx(
        {
            "n_words": 9,
            "chars_per_word": 28 / 9,
            "words_per_line": 3,
            "word_repetition": np.log(10 / 7) / np.log(10),
            "repeated_line_share": 1 / 3,
            "stutter_share": 0,
            "capital_share": 3 / 28,
            "digit_share": 2 / 28,
            "symbol_share": 1 / 28,
            "stops_per_word": 2 / 9,
            "commas_per_word": 0,
            "exclamations_per_word": 1 / 9,
        }
    )


def test_quality_model_detects_low_quality_text_with_few_rules(spark, odd_docs):
    rng = random.Random(0)
    y_true = {n: int(n % 5 > 0) for n in range(1500)}
    texts = {
        n: (
            generate_text(rng, rng.randint(2, 12))
            if label
            else generate_low_quality_text(rng)
        )
        for n, label in y_true.items()
    }
    docs = documents(spark, [*texts.items(), (3, texts[3]), (2000, None), (None, "x")])
    train_labels = [
        *list(y_true.items())[:700],
        (2000, 0),
        (1, None),
        (None, 1),
        (3, 1),
    ]
    model = train_quality(
        docs, labels(spark, "quality", train_labels), max_training_rows=600
    )

    scores = score_quality(docs, model)
    assert error_rate(scores, dict(list(y_true.items())[700:]), 0.5) < 0.01
    assert 0 < len(model.weights) <= 15 and " if " in str(model)
    assert "Python" not in explain_plan(scores) and "Exchange" not in explain_plan(
        scores
    )
    assert_edge_cases_scored(score_quality(odd_docs, model))
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id"), rows(scores.filter("score >= 0.5"), "doc_id")
    )


def test_single_class_labels_produce_no_rules(spark, odd_docs):
    model = train_quality(odd_docs, labels(spark, "quality", [(4, 1), (5, 1)]))
    assert not model.weights and drop_low_quality(odd_docs, model).count() == len(
        EDGE_CASE_DOCUMENTS
    )


@pytest.mark.parametrize(
    "name, train, score",
    [
        ("toxic", train_toxicity, score_toxicity),
        ("quality", train_quality, score_quality),
    ],
)
def test_empty_training_set_produces_neutral_scores(
    spark, no_docs, odd_docs, name, train, score
):
    model = train(no_docs, labels(spark, name, [(1, 1)]))
    assert rows(score(no_docs, model)) == []
    assert {value for _, value in rows(score(odd_docs, model))} == {0.5}
