"""A toxicity classifier trained by weak supervision (Ratner et al., NeurIPS 2016).

1. If hand labels are available, lexicons are mined from them and added to the seed voters
   (labelling functions). They cover languages and jargon that the seeds lack.
2. Every voter is applied to every document in the corpus.
3. A generative label model estimates voter accuracies and correlations from the vote histogram,
   and assigns each document a posterior label.
4. A linear classifier over terms is trained on the posterior labels. It also learns terms that
   no voter matches but that co-occur with the voters' terms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    limit_arrow_batch_size,
    to_list_array,
    matrix_to_list_array,
    slice_batches,
)
from tillroll.llm.inputs import (
    sample_labelled_documents,
    labels_to_targets,
    text_or_empty,
    select_texts,
)
from tillroll.llm.label_model import LabelModel, fit_label_model
from tillroll.llm.linear import SparseMatrix, fit_logistic, sigmoid, to_sparse
from tillroll.llm.minhash import band_keys, minhash_samples, shingle_sets
from tillroll.llm.terms import select_discriminative_terms, term_counts
from tillroll.llm.voters import (
    Voters,
    build_covering_lexicons,
    build_high_precision_lexicon,
)
from tillroll.sources.scratch import stage_as_parquet, temporary_stages

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 2_000
# Number of lexicons to mine, keyed by the minimum term count at which they fire.
MINED_LEXICONS = {1: 4, 2: 2, 3: 1}
# L1 (lasso) penalties for each term, each voter's total matches, and the text length.
TERM_PENALTY = 1.0
VOTER_PENALTY = 0.3
LENGTH_PENALTY = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over log-scaled term counts, voter match counts and text length."""

    voters: Voters
    label_model: LabelModel
    vocabulary: Sequence[str]
    intercept: float
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = _extract_features(texts, self.voters, self.vocabulary)
        return sigmoid(self.intercept + features.times(self.weights))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Voters = Voters(),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Train a model on a corpus, with optional hand labels `doc_id, toxic` for a subset of it.

    Votes are counted over all documents. The lexicons and the classifier are each fitted on a
    deduplicated sample of at most `max_training_rows` documents. Null labels and null ids are
    ignored. A model trained on an empty corpus scores every text 0.5.
    """
    texts = select_texts(docs)
    if labels is None:
        labels = texts.select("doc_id", F.lit(0).alias("toxic")).limit(0)
    hand_labels = labels_to_targets(labels, "toxic")
    with temporary_stages(docs.sparkSession):
        voters = _with_mined_lexicons(
            voters, _build_training_set(texts, hand_labels, max_training_rows)
        )
        label_model, posteriors = _posterior_labels(texts, hand_labels, voters)
        sample = _build_training_set(texts, posteriors, max_training_rows)
        vocabulary = sorted(
            {*voters.terms, *select_discriminative_terms(sample, MAX_TERMS)}
        )
        featurize = partial(_extract_features, voters=voters, vocabulary=vocabulary)
        features, targets = _collect_training_data(sample, featurize)

    # Term and voter weights are non-negative, so adding a word cannot cancel out an insult.
    group_sizes = [len(vocabulary), len(voters.names), 1]
    penalties = np.repeat([TERM_PENALTY, VOTER_PENALTY, LENGTH_PENALTY], group_sizes)
    lower_bounds = np.repeat([0, 0, -np.inf], group_sizes)
    intercept, weights = fit_logistic(
        features, targets, np.ones(len(targets)), penalties, lower_bounds
    )
    return ToxicityModel(voters, label_model, vocabulary, intercept, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id, score` for every row, including rows with null or duplicate ids.

    The score is in [0, 1] and depends only on the full text. Null text is scored as empty text.
    Empty input returns no rows, and extra columns are ignored regardless of their names.
    """
    return docs.select(
        F.col("doc_id").cast("long"), _score_text(docs, model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(_score_text(docs, model) < threshold)


def _score_text(docs: DataFrame, model: ToxicityModel) -> Column:
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([[], *(model.scores(batch["text"]) for batch in slices)])
        )

    return toxicity(text_or_empty())


def _extract_features(
    texts: pa.Array, voters: Voters, vocabulary: Sequence[str]
) -> SparseMatrix:
    counts = term_counts(texts, vocabulary)
    length_kb = pc.binary_length(texts).to_numpy() / 1000
    dense_features = np.column_stack(
        [voters.hits(texts, counts, vocabulary), length_kb]
    )
    features = counts.beside(to_sparse(dense_features))
    return features._replace(values=np.log1p(features.values))


def _with_mined_lexicons(voters: Voters, sample: DataFrame) -> Voters:
    terms = select_discriminative_terms(sample, MAX_TERMS)
    if not terms:
        return voters
    counts, targets = _collect_training_data(
        sample, partial(term_counts, vocabulary=terms)
    )
    lexicons = {
        **voters.lexicons,
        "mined_precise": build_high_precision_lexicon(terms, counts, targets),
    }
    for min_uses, n_lexicons in MINED_LEXICONS.items():
        lexicons |= build_covering_lexicons(
            terms, counts, targets, min_uses, n_lexicons
        )
    return replace(voters, lexicons=lexicons)


def _posterior_labels(
    texts: DataFrame, hand_labels: DataFrame, voters: Voters
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and `doc_id, target`: the hand label, else the posterior."""
    terms = voters.terms
    bits = 1 << np.arange(len(voters.names))

    def apply_voters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hits = voters.hits(batch["text"], term_counts(batch["text"], terms), terms)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "votes": (hits > 0) @ bits}
            )

    votes = texts.mapInArrow(apply_voters, "doc_id long, votes long").distinct()
    votes = stage_as_parquet(votes.join(hand_labels, "doc_id", "left"), "votes")
    histogram = (
        votes.groupBy("votes", F.isnull("target").alias("unknown"))
        .agg(F.count("*").alias("docs"), F.avg("target").alias("target"))
        .toArrow()
        .sort_by([("votes", "ascending"), ("unknown", "ascending")])
    )
    patterns, counts, labels = (
        histogram[name].to_numpy() for name in ("votes", "docs", "target")
    )
    model = fit_label_model(patterns[:, None] & bits > 0, counts, labels)

    patterns = np.unique(patterns)
    posteriors = pa.table(
        {"votes": patterns, "belief": model.posterior(patterns[:, None] & bits > 0)}
    )
    labelled = votes.join(
        F.broadcast(texts.sparkSession.createDataFrame(posteriors)), "votes"
    )
    return model, labelled.select(
        "doc_id", F.coalesce("target", "belief").alias("target")
    )


def _build_training_set(
    texts: DataFrame, targets: DataFrame, max_rows: int
) -> DataFrame:
    """Draw a bounded sample and remove near-duplicates within each class using MinHash LSH.

    Otherwise every rare word in a heavily duplicated toxic text would look like an abusive term.
    """

    def add_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            signatures = minhash_samples(shingle_sets(batch["text"], 5), 32)
            yield batch.append_column(
                "families", matrix_to_list_array(band_keys(signatures, 8, 4))
            )

    schema = "doc_id long, text string, target double, families array<long>"
    sample = sample_labelled_documents(texts, targets, max_rows).mapInArrow(
        add_band_keys, schema
    )
    sample = stage_as_parquet(sample, "sample")
    buckets = sample.select(
        "doc_id", F.round("target").alias("side"), F.explode("families")
    )
    min_ids = buckets.groupBy("col", "side").agg(F.min("doc_id").alias("first"))
    duplicates = buckets.join(F.broadcast(min_ids), ["col", "side"]).filter(
        "doc_id > first"
    )
    duplicates = stage_as_parquet(duplicates.select("doc_id"), "copies")
    return sample.join(F.broadcast(duplicates), "doc_id", "left_anti").drop("families")


def _collect_training_data(
    sample: DataFrame, featurize: Callable[[pa.Array], SparseMatrix]
) -> tuple[SparseMatrix, np.ndarray]:
    """Featurize a bounded sample on the executors, then collect its feature matrix and targets."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            matrix = featurize(batch["text"])
            order = np.lexsort([matrix.columns, matrix.rows])
            sizes = np.bincount(matrix.rows, minlength=len(batch))
            output = batch.select(["doc_id", "target"])
            output = output.append_column(
                "columns", to_list_array(matrix.columns[order], sizes)
            )
            yield output.append_column(
                "values", to_list_array(matrix.values[order], sizes)
            )

    schema = "doc_id long, target double, columns array<long>, values array<double>"
    table = sample.mapInArrow(featurize_batches, schema).toArrow().sort_by("doc_id")
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    matrix = SparseMatrix(
        pc.list_parent_indices(columns).to_numpy(),
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
        (len(table), featurize(pa.array([""])).shape[1]),
    )
    return matrix, table["target"].to_numpy()
