"""Monthly sales forecasting with trend and seasonality, fitted for all categories at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_index
from tillroll.operators.aggregates import monthly_trend, summarize
from tillroll.sources.scratch import checkpoint

SEASON = 12
MIN_HISTORY_MONTHS = 2 * SEASON


def monthly_sales_forecast(lines: DataFrame, by: str = "category") -> DataFrame:
    """Forecast each group's sales for the twelve months following the history.

    Fits a least-squares model with one slope and an intercept per calendar month. The slope is
    computed in closed form from each month's deviation from its calendar-month mean. Months
    without order lines count as 0, and less than two years of history returns no rows. Window
    partitions hold at most one row per month of history.
    """
    trend = monthly_trend(
        lines.dropna(subset=[by, "sales"]), "order_date", "sales", [by]
    ).dropna()
    t, y = F.col("t"), F.col("y")
    observed = checkpoint(
        trend.select(
            by, month_index(F.col("month")).alias("t"), F.col("total").alias("y")
        )
    )
    first_month, last_month = (
        month or 0 for month in observed.agg(F.min(t), F.max(t)).first()
    )

    date_spine = (
        observed.select(by)
        .filter(F.lit(last_month - first_month + 1 >= MIN_HISTORY_MONTHS))
        .distinct()
        .withColumn("t", F.explode(F.sequence(F.lit(first_month), F.lit(last_month))))
    )
    seasonal_stats = summarize(
        date_spine.join(observed, [by, "t"], "left").withColumns(
            {"y": F.coalesce(y.cast("double"), F.lit(0.0)), "season": t % SEASON}
        ),
        [by, "season"],
        mean_t=F.avg(t),
        mean_y=F.avg(y),
        covariation=F.regr_sxy(y, t),
        variation=F.regr_sxx(y, t),
        next_t=F.max(t) + SEASON,
    )
    group_window = Window.partitionBy(by)
    slope = F.sum("covariation").over(group_window) / F.sum("variation").over(
        group_window
    )
    return seasonal_stats.select(
        by,
        F.floor(F.col("next_t") / SEASON).cast("int").alias("forecast_year"),
        (F.col("season") + 1).alias("forecast_month"),
        (F.col("mean_y") + slope * (F.col("next_t") - F.col("mean_t"))).alias(
            "forecast_sales"
        ),
    )
