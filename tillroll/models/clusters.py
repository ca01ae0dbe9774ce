"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY, exact_sum, sum_money
from tillroll.operators.aggregates import summarize
from tillroll.session import run_concurrently
from tillroll.sources.scratch import checkpoint

FEATURES = ("recency_days", "total_orders", "total_sales")


def build_rfm_features(orders: DataFrame) -> DataFrame:
    """Compute days since the last order, distinct order count and total sales per customer.

    Lines without a customer or order date are ignored. Recency is relative to the latest order
    in the dataset, so the result does not depend on the run date.
    """
    order_totals = summarize(
        orders.dropna(subset=["customer_id", "order_date"]),
        ["customer_id", "order_id"],
        last_order=F.max("order_date"),
        total=exact_sum("sales"),
    )
    customers = checkpoint(
        summarize(
            order_totals,
            ["customer_id"],
            last_order=F.max("last_order"),
            total_orders=F.count("order_id"),
            total_sales=F.coalesce(sum_money("total"), F.lit(0).cast(MONEY)),
        )
    )
    as_of_date = F.lit(customers.agg(F.max("last_order")).first()[0]).cast("date")
    return customers.withColumn(
        "recency_days", F.datediff(as_of_date, "last_order")
    ).select("customer_id", *FEATURES)


def cluster_customers(orders: DataFrame, k: int = 4, restarts: int = 3) -> DataFrame:
    """Return RFM features with a k-means `cluster_no`, numbered from 1 by ascending mean sales.

    The features are long-tailed, so they are log-transformed and standardised. K-means can
    converge to a poor local optimum, so the lowest-cost model of several seeded runs is used.
    """
    rfm = build_rfm_features(orders)
    log_cols = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in FEATURES
    ]
    stats = rfm.agg(*[F.array(F.avg(x), F.stddev_pop(x)) for x in log_cols]).first()
    if stats[0][0] is None:
        return rfm.withColumn("cluster_no", F.lit(1))
    scaled_cols = [
        (x - mean) / (stddev or 1.0) for x, (mean, stddev) in zip(log_cols, stats)
    ]

    centroids = _fit_centroids(rfm, scaled_cols, k, restarts)
    clustered = rfm.withColumn("centre", _nearest_centroid(scaled_cols, centroids))
    mean_sales = (
        clustered.groupBy("centre").agg(F.avg("total_sales").alias("mean")).collect()
    )
    sorted_ids = [
        row.centre for row in sorted(mean_sales, key=lambda row: (row.mean, row.centre))
    ]
    cluster_no = F.array_position(F.lit(sorted_ids), F.col("centre")).cast("int")
    return clustered.select(*rfm.columns, cluster_no.alias("cluster_no"))


def _fit_centroids(
    rfm: DataFrame, features: list[Column], k: int, restarts: int
) -> list[list[float]]:
    vectors = rfm.select(array_to_vector(F.array(features)).alias("features")).persist()
    # The block solver fails when there are fewer distinct points than clusters.
    runs = [
        KMeans(k=k, seed=seed, maxIter=30, tol=0.02, solver="row")
        for seed in range(restarts)
    ]
    try:
        models = run_concurrently(
            rfm.sparkSession, [partial(run.fit, vectors) for run in runs]
        )
    finally:
        vectors.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    distances = F.array(
        [
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        ]
    )
    return F.array_position(distances, F.array_min(distances))
