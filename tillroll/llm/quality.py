"""Interpretable rule ensemble for text quality classification (Friedman and Popescu, 2008).

A random forest of shallow trees is trained on text statistics. The decision path to each node is
a candidate rule, and lasso logistic regression selects a sparse subset. The rules compile to one
Spark column expression, so scoring a corpus takes a single scan with no Python UDFs.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.inputs import (
    sample_labelled_documents,
    labels_to_targets,
    text_or_empty,
)
from tillroll.llm.linear import fit_logistic, to_sparse
from tillroll.sources.scratch import staged

THRESHOLD = 0.5
MAX_TRAINING_ROWS = 30_000
N_TREES = 40
MAX_CONDITIONS = 3
# Per-rule lasso penalty. It grows with each condition to favour the shorter of equivalent rules.
RULE_PENALTY, CONDITION_PENALTY = 0.5, 0.25


class Condition(NamedTuple):
    """The range predicate `above < statistic <= at_most`. Either bound may be infinite."""

    statistic: str
    above: float
    at_most: float

    def __str__(self) -> str:
        low = f"{self.above:.4g} < " if self.above > -math.inf else ""
        high = f" <= {self.at_most:.4g}" if self.at_most < math.inf else ""
        return low + self.statistic + high


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of high quality as the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, text: Column) -> Column:
        def predict_probability(features: Column) -> Column:
            terms = (
                _evaluate_rule(rule, features).cast("int") * w
                for rule, w in self.weights.items()
            )
            return 0.5 + 0.5 * F.tanh(sum(terms, F.lit(self.intercept)) / 2)

        return _evaluate_once(text_statistics(text), predict_probability)

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f} always", *lines])


def text_statistics(text: Column) -> Column:
    """Return a struct of language-independent features computed over the full text."""

    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def duplicate_ratio(items: Column) -> Column:
        return safe_ratio(
            F.size(items) - F.size(F.array_distinct(items)), F.size(items)
        )

    def repetition_score(items: Column) -> Column:
        # Vocabulary grows as a power of text length, so use logs to avoid penalizing long texts.
        log_total = F.log1p(F.size(items))
        log_distinct = F.log1p(F.size(F.array_distinct(items)))
        return safe_ratio(log_total - log_distinct, log_total)

    def compute_features(parsed: Column) -> Column:
        n_chars = parsed["n_chars"]
        n_words = F.size(parsed["words"])

        def count_chars(char_class: str) -> Column:
            return F.length(F.regexp_replace(parsed["marked"], f"[^{char_class}]+", ""))

        features = {
            "n_words": n_words.cast("double"),
            "chars_per_word": safe_ratio(n_chars, n_words),
            "words_per_line": safe_ratio(n_words, F.size(parsed["lines"])),
            "word_repetition": repetition_score(parsed["words"]),
            "repeated_line_share": duplicate_ratio(parsed["lines"]),
            "stutter_share": safe_ratio(
                _count_consecutive_repeats(parsed["words"]), n_words
            ),
            "capital_share": safe_ratio(count_chars(r"\p{Lu}"), n_chars),
            "digit_share": safe_ratio(count_chars(r"\p{N}"), n_chars),
            "symbol_share": safe_ratio(count_chars(r"\p{S}#%&*@\\_{}"), n_chars),
            "stops_per_word": safe_ratio(count_chars(".。"), n_words),
            "commas_per_word": safe_ratio(count_chars(",;:，"), n_words),
            "exclamations_per_word": safe_ratio(count_chars("!?"), n_words),
        }
        return F.struct(*(value.alias(name) for name, value in features.items()))

    # Lower-case letters and spaces dominate most texts. Strip them before counting the rest.
    parsed = F.struct(
        F.length(text).alias("n_chars"),
        F.array_remove(F.split(text, r"\s+"), "").alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
        F.regexp_replace(text, r"[a-z\s]+", "").alias("marked"),
    )
    return _evaluate_once(parsed, compute_features)


def train_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> RuleEnsemble:
    """Train a rule ensemble on up to `max_training_rows` documents with `doc_id, quality` labels.

    Null labels and null ids are ignored, and rows are deduplicated by id. The model has no rules
    unless both classes are present. With no training examples, every score is 0.5.
    """
    sample = sample_labelled_documents(
        docs, labels_to_targets(labels, "quality"), max_training_rows
    )
    features = sample.select(
        "doc_id", "target", text_statistics(F.col("text")).alias("of")
    )
    with staged(features, "statistics") as examples:
        rules = _extract_candidate_rules(examples)
        rule_matches = F.array(
            *(_evaluate_rule(rule, F.col("of")) for rule in rules)
        ).cast("array<boolean>")
        patterns = (
            examples.groupBy(rule_matches.alias("holding"))
            .agg(F.count("*").alias("docs"), F.avg("target").alias("target"))
            .toArrow()
        )
    match_matrix = (
        patterns["holding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    match_matrix = match_matrix.reshape(len(patterns), len(rules))
    # Deduplicate rules that match the same examples, keeping the first.
    rule_indices = sorted(
        {match_matrix[:, i].tobytes(): i for i in reversed(range(len(rules)))}.values()
    )
    intercept, weights = fit_logistic(
        to_sparse(match_matrix[:, rule_indices]),
        patterns["target"].to_numpy(),
        patterns["docs"].to_numpy(),
        np.array(
            [RULE_PENALTY + CONDITION_PENALTY * len(rules[i]) for i in rule_indices]
        ),
    )
    return RuleEnsemble(
        intercept, {rules[i]: w for i, w in zip(rule_indices, weights.tolist()) if w}
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return `doc_id, score` for every row, including rows with null or duplicate ids.

    Scores range from 0 to 1 and depend only on the full text. Null text is scored as empty text,
    whose features are all zero.
    Empty input returns no rows. Extra columns are ignored regardless of their names.
    """
    return docs.select(
        F.col("doc_id").cast("long"), model.score(text_or_empty()).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, unchanged."""
    return docs.filter(model.score(text_or_empty()) >= threshold)


def _extract_candidate_rules(examples: DataFrame) -> list[Rule]:
    """Fit a random forest and return all node paths, shortest first, then by feature importance."""
    feature_names = examples.schema["of"].dataType.names
    # The sample is bounded, so use one sorted partition to get the same forest on any cluster.
    training = (
        examples.coalesce(1)
        .sortWithinPartitions("doc_id")
        .select(
            F.round("target").alias("label"),
            array_to_vector(
                F.array(*(F.col("of")[name] for name in feature_names))
            ).alias("features"),
        )
    )
    if training.select("label").distinct().count() < 2:
        return []
    forest = RandomForestClassifier(
        numTrees=N_TREES,
        maxDepth=MAX_CONDITIONS,
        featureSubsetStrategy="0.6",
        maxBins=256,
        impurity="entropy",
        seed=1,
    ).fit(training)
    roots = [tree._call_java("rootNode") for tree in forest.trees]
    rules = {rule for root in roots for rule in _paths(root, feature_names, {})}
    importance = dict(zip(feature_names, forest.featureImportances.toArray()))
    return sorted(
        rules, key=lambda rule: (len(rule), -sum(importance[c[0]] for c in rule), rule)
    )


def _paths(
    node, feature_names: list[str], path_conditions: dict[str, Condition]
) -> Iterator[Rule]:
    """Yield the rule for each descendant of a tree node, with one condition per feature."""
    if node.numDescendants():
        split = node.split()
        name = feature_names[split.featureIndex()]
        threshold = split.threshold()
        parent_condition = path_conditions.get(
            name, Condition(name, -math.inf, math.inf)
        )
        for child, child_condition in (
            (node.leftChild(), parent_condition._replace(at_most=threshold)),
            (node.rightChild(), parent_condition._replace(above=threshold)),
        ):
            conditions = {**path_conditions, name: child_condition}
            yield tuple(sorted(conditions.values()))
            yield from _paths(child, feature_names, conditions)


def _evaluate_rule(rule: Rule, features: Column) -> Column:
    predicates = [
        features[name] > above for name, above, _ in rule if above > -math.inf
    ]
    predicates += [
        features[name] <= at_most for name, _, at_most in rule if at_most < math.inf
    ]
    return reduce(operator.and_, predicates)


def _count_consecutive_repeats(words: Column) -> Column:
    """Count the words that equal the preceding word."""
    return F.size(F.filter(words, lambda word, index: word == F.get(words, index - 1)))


def _evaluate_once(value: Column, func) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]
