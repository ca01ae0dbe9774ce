"""A classifier that predicts loss-making order lines before their profit is known."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import column_as_date
from tillroll.operators.aggregates import summarize
from tillroll.sources.scratch import checkpoint
from tillroll.sources.tables import write_output

CATEGORICAL_COLUMNS = ("category", "sub_category", "segment", "region", "ship_mode")
NUM_HASHED_FEATURES = 2**12
PROBABILITY_DECIMALS = 6

_FEATURE_COLUMNS = (
    "discount_given",
    "discount_refunded",
    "discount_step",
    *CATEGORICAL_COLUMNS,
)


def train_loss_model(lines: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on order lines with a non-null profit.

    Lines with identical features and label are first aggregated into one weighted example. This
    gives the same fit, and the cost per iteration does not grow with the history. Categorical
    values are hashed, so null and unseen values need no special handling.
    """
    features = _with_features(lines.filter(F.col("profit").isNotNull()))
    labeled = features.withColumn("label", (F.col("profit") < 0).cast("double"))
    examples = summarize(labeled, [*_FEATURE_COLUMNS, "label"], weight=F.count("*"))
    # Add one featureless example per class so the fit is defined even if a class is missing.
    prior = lines.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("label"), F.lit(1).alias("weight")
    )
    examples = examples.unionByName(prior, allowMissingColumns=True).hint("rebalance")

    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-4, maxIter=30, tol=1e-4
    )
    return estimator.fit(_hash_features(checkpoint(examples)))


def score_lines(model: LogisticRegressionModel, lines: DataFrame) -> DataFrame:
    """Return each line's `loss_probability` and its `is_loss` label (null if profit is unknown)."""
    probability = F.round(
        vector_to_array(F.col("probability"))[1], PROBABILITY_DECIMALS
    )
    return model.transform(_hash_features(_with_features(lines))).select(
        "row_id",
        probability.alias("loss_probability"),
        (F.col("profit") < 0).alias("is_loss"),
    )


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and Brier score of the labeled lines.

    Probabilities are rounded, so the window holds at most 10**PROBABILITY_DECIMALS + 1 rows.
    """
    p = F.col("loss_probability")
    n_pos = F.col("losses")
    n_neg = F.col("others")
    counts_by_score = summarize(
        scores,
        ["loss_probability"],
        losses=F.count_if("is_loss").cast("double"),
        others=F.count_if(~F.col("is_loss")).cast("double"),
    ).withColumn("outranked", F.sum(n_neg).over(Window.orderBy(p)) - n_neg / 2)
    squared_errors = n_pos * (1 - p) ** 2 + n_neg * p**2
    return summarize(
        counts_by_score,
        [],
        n_lines=F.sum(n_pos + n_neg).cast("long"),
        n_losses=F.sum(n_pos).cast("long"),
        roc_area=F.try_divide(
            F.sum(n_pos * F.col("outranked")), F.sum(n_pos) * F.sum(n_neg)
        ),
        brier_score=F.try_divide(F.sum(squared_errors), F.sum(n_pos + n_neg)),
    )


def train_and_score(
    lines: DataFrame, output_dir: str, cutoff: datetime.date | str = "2017-01-01"
) -> DataFrame:
    """Train on lines ordered before `cutoff` and return scores for those on or after it.

    Writes `model`, `scores` and `quality` to `output_dir`, overwriting any previous run. The
    saved model is reloaded before scoring, so the results match later scoring jobs.
    """
    is_train = column_as_date(lines, "order_date") < F.lit(cutoff).cast("date")
    model_path = f"{output_dir}/model"
    train_loss_model(lines.filter(is_train)).write().overwrite().save(model_path)
    model = LogisticRegressionModel.load(model_path)
    scores = write_output(
        score_lines(model, lines.filter(~is_train)), output_dir, "scores"
    )
    write_output(evaluate_scores(scores), output_dir, "quality")
    return scores


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    return hasher.transform(df)


def _with_features(lines: DataFrame) -> DataFrame:
    """Add feature columns, encoding refunds separately because they reverse a sale's profit."""
    is_refund = F.coalesce(F.col("quantity") < 0, F.lit(False))
    line_type = F.when(is_refund, "refund").otherwise("sale")
    discount = F.least(F.greatest("discount", F.lit(0.0)), F.lit(1.0))
    discount_bucket = F.when(
        F.col("discount").isNotNull(), F.rint(discount * 20).cast("int")
    )
    return lines.withColumns(
        {
            "discount_given": F.when(~is_refund, discount),
            "discount_refunded": F.when(is_refund, discount),
            "discount_step": F.concat_ws(":", line_type, discount_bucket),
            **{name: F.concat_ws(":", line_type, name) for name in CATEGORICAL_COLUMNS},
        }
    )
