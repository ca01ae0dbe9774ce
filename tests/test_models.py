"""Tests for the ML models, using NumPy reference implementations and held-out order lines."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, assert_rows, connect_duckdb, rows
from tests.samples import create_dataframe, line
from tillroll.functions.dates import column_as_date
from tillroll.models import clusters, forecast, losses, recommendations
from tillroll.plans.star import build_order_lines, build_products
from tillroll.queries import estimates
from tillroll.sources.tables import store_lines


@pytest.fixture(params=["typical_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query",
    [
        estimates.customer_clusters,
        estimates.loss_line_classifier,
        estimates.monthly_sales_forecast,
        estimates.product_recommendations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == n].var(axis=0).sum() * (labels == n).sum() for n in set(labels)
    )


def best_kmeans_inertia(points: np.ndarray, k: int = 4, n_init: int = 60) -> float:
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(n_init):
        centroids = points[rng.choice(len(points), k, replace=False)]
        for _ in range(30):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in set(labels)]
            )
        best_inertia = min(best_inertia, compute_inertia(points, labels))
    return best_inertia


def test_cluster_inertia_is_close_to_reference_kmeans(spark, data_dir):
    result = estimates.customer_clusters(spark, data_dir)
    assert_matches_sql(
        result.drop("cluster_no"), estimates.BUYING_PROFILES_SQL, data_dir
    )
    profiles = result.toPandas()
    points = np.log1p(profiles[list(clusters.FEATURES)].clip(lower=0).to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert compute_inertia(
        points, profiles.cluster_no.to_numpy()
    ) <= 1.1 * best_kmeans_inertia(points)
    mean_sales = profiles.groupby("cluster_no").total_sales.mean()
    assert list(mean_sales.index) == [1, 2, 3, 4] and mean_sales.is_monotonic_increasing


@pytest.mark.parametrize("amounts", [[7.7], [7.7] * 9, [1.0, 1.0, 50.0, 50.0, 900.0]])
def test_customers_with_identical_features_share_a_cluster(spark, amounts):
    lines = create_dataframe(
        spark, [line(n, customer_id=f"C{n}", sales=a) for n, a in enumerate(amounts)]
    )
    actual = clusters.cluster_customers(build_order_lines(lines)).orderBy("total_sales")
    assert rows(actual, "cluster_no") == [
        (sorted(set(amounts)).index(a) + 1,) for a in amounts
    ]


def test_forecast_matches_least_squares(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        monthly_sales = connection.sql(estimates.CATEGORY_MONTHS_SQL).df()
    t = np.arange(monthly_sales.t.min(), monthly_sales.t.max() + 13)
    design = np.column_stack([t - t[0], t[:, None] % 12 == np.arange(12)])
    expected = []
    for category, group in monthly_sales.groupby("category"):
        history = group.set_index("t").y.reindex(t[:-12], fill_value=0).to_numpy()
        # Use iterative refinement: a single float64 solve loses precision with very large amounts.
        weights = np.zeros(13, np.longdouble)
        for _ in range(3):
            normal_residual = design[:-12].T @ (history - design[:-12] @ weights)
            weights += np.linalg.solve(
                design[:-12].T @ design[:-12], normal_residual.astype(float)
            )
        predictions = design[-12:] @ weights
        expected += [
            (category, n // 12, n % 12 + 1, float(y))
            for n, y in zip(t[-12:], predictions)
        ]
    assert_rows(
        estimates.monthly_sales_forecast(spark, data_dir), expected, tolerance=1e-9
    )


@pytest.mark.parametrize("last_day, n_rows", [("2015-11-30", 0), ("2015-12-01", 12)])
def test_forecast_requires_two_years_of_history(spark, last_day, n_rows):
    lines = create_dataframe(
        spark, [line(1, order_date="1/31/2014"), line(2, order_date=last_day)]
    )
    assert forecast.monthly_sales_forecast(lines).count() == n_rows


def roc_area(score: pd.Series, is_loss: pd.Series) -> float:
    n_positive = is_loss.sum()
    n_negative = (~is_loss).sum()
    return (score.rank()[is_loss].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_classifier_outperforms_discount_baseline_on_holdout(
    spark, typical_data, tmp_path
):
    lines = store_lines(spark, typical_data)
    scores = losses.train_and_score(lines, str(tmp_path))
    labeled = scores.join(lines, "row_id").dropna(subset="is_loss").toPandas()
    auc = roc_area(labeled.loss_probability, labeled.is_loss)
    assert auc > roc_area(labeled.discount.fillna(0), labeled.is_loss) + 0.03
    assert spark.read.parquet(f"{tmp_path}/quality").first().roc_area == pytest.approx(
        auc
    )

    saved_model = LogisticRegressionModel.load(f"{tmp_path}/model")
    holdout = lines.where(F.year(column_as_date(lines, "order_date")) >= 2017)
    assert_rows(losses.score_lines(saved_model, holdout), scores.collect())


def test_scores_use_only_allowed_features_without_target_leakage(
    spark, awkward_data, tmp_path
):
    lines = store_lines(spark, awkward_data)
    is_holdout = F.year(column_as_date(lines, "order_date")) >= 2017
    overrides = {
        "profit": F.when(is_holdout, -1.0).otherwise(F.col("profit")),
        "sales": F.lit(1.0),
    }
    scores = losses.train_and_score(lines, f"{tmp_path}/a").drop("is_loss")
    perturbed_scores = losses.train_and_score(
        lines.withColumns(overrides), f"{tmp_path}/b"
    ).drop("is_loss")
    assert_rows(perturbed_scores, scores.collect())
    assert (
        scores.where("loss_probability BETWEEN 0 AND 1").count()
        == lines.where(is_holdout).count()
    )


@pytest.mark.parametrize("earlier", [[], [line(1), line(2)], [line(1, profit=-1.0)]])
def test_classifier_handles_empty_or_single_class_training_data(
    spark, tmp_path, earlier
):
    null_fields = dict.fromkeys(["discount", "quantity", "region", "profit"])
    holdout_line = line(9, order_date="1/1/2017", category="New", **null_fields)
    (score,) = losses.train_and_score(
        create_dataframe(spark, [*earlier, holdout_line]), str(tmp_path)
    ).collect()
    assert 0 <= score.loss_probability <= 1 and score.is_loss is None


def get_products_by_customer(lines) -> dict[str, set[str]]:
    products_by_customer = defaultdict(set)
    for customer, product in rows(lines.select("customer_id", "product_id").dropna()):
        products_by_customer[customer].add(product)
    return products_by_customer


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    lines = store_lines(spark, data_dir)
    smoothing = 3.0
    products_by_customer = get_products_by_customer(lines)
    sub_categories = dict(rows(build_products(lines), "product_id", "sub_category"))
    buyer_counts = Counter(
        product for products in products_by_customer.values() for product in products
    )
    sub_category_totals = Counter(
        sub_categories[product] for product in buyer_counts.elements()
    )
    prior = smoothing / buyer_counts.total()

    expected = []
    for customer, products in products_by_customer.items():
        purchase_counts = Counter(sub_categories[product] for product in products)
        weights = {
            product: n
            * (
                purchase_counts[sub_categories[product]]
                / sub_category_totals[sub_categories[product]]
                + prior
            )
            for product, n in buyer_counts.items()
            if product not in products
        }
        top_products = sorted(
            weights, key=lambda product: (-weights[product], product)
        )[:5]
        scale = len(products) + smoothing
        expected += [
            (customer, n, p, weights[p] / scale) for n, p in enumerate(top_products, 1)
        ]
    assert_rows(
        recommendations.recommend_products(lines, smoothing=smoothing), expected
    )


def test_recommendations_outperform_popularity_baseline_on_holdout(spark, data_root):
    lines = store_lines(spark, str(data_root / "sf0.1"))
    is_train = F.year(column_as_date(lines, "order_date")) < 2017
    train = get_products_by_customer(lines.where(is_train))
    holdout = get_products_by_customer(lines.where(~is_train))
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = [product for product, _ in buyer_counts.most_common(500)]
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [p for p in best_sellers if p not in products][:5]
            )
        )
        for customer, products in train.items()
    )
    recommended = get_products_by_customer(
        recommendations.recommend_products(lines.where(is_train))
    )
    hits = sum(
        len(holdout[customer] & products) for customer, products in recommended.items()
    )
    assert hits > baseline_hits
