"""Grouped aggregations, and filters that compare rows with group aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillroll.functions.dates import column_as_date
from tillroll.functions.money import exact_sum, exceeds_mean, sum_money
from tillroll.operators.joins import lookup_join


def summarize(
    df: DataFrame, keys: Sequence[str], having: Column | None = None, **measures: Column
) -> DataFrame:
    """Group by `keys` and compute the named measures, optionally filtering groups by `having`."""
    groups = df.groupBy(*keys).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    return groups if having is None else groups.filter(having)


def monthly_trend(
    df: DataFrame, date_col: str, col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows` and the exact `total` of `col` per `month` (first day of the month).

    Rows without a valid date are grouped under a null month. Pre-aggregating by the raw date
    avoids parsing the date string for every row.
    """
    daily = summarize(df, [*keys, date_col], n_rows=F.count("*"), total=exact_sum(col))
    with_month = daily.withColumn(
        "month", F.trunc(column_as_date(daily, date_col), "month")
    )
    return summarize(
        with_month, [*keys, "month"], n_rows=F.sum("n_rows"), total=sum_money("total")
    )


def pre_deduplicate(df: DataFrame) -> DataFrame:
    """Deduplicate rows as a cheap step before an expensive min or max aggregation.

    The optimizer would remove a plain `distinct` as redundant, but keeps a filtered count.
    """
    return summarize(df, df.columns, F.col("_copies") > 0, _copies=F.count("*")).drop(
        "_copies"
    )


def build_dimension(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Return one row per key, including null, with each attribute's maximum taken independently.

    Spark uses a sort-based aggregate for the maximum of a string, so rows are deduplicated first.
    """
    deduplicated = pre_deduplicate(df.select(key, *attributes))
    return summarize(deduplicated, [key], **{name: F.max(name) for name in attributes})


def latest_per_key(df: DataFrame, key: str, version_cols: Sequence[str]) -> DataFrame:
    """Return the row with the highest version for each key. Null versions sort as oldest."""
    value_cols = [name for name in df.columns if name != key]
    latest = summarize(
        df, [key], _row=F.max_by(F.struct(*value_cols), F.struct(*version_cols))
    )
    return latest.select(key, "_row.*").select(df.columns)


def above_average(df: DataFrame, col: str) -> DataFrame:
    """Return rows where `col` is strictly above the exact mean of its non-null values."""
    value = F.col(col)
    is_double = isinstance(df.schema[col].dataType, DoubleType)
    total = exact_sum(col) if is_double else sum_money(col)
    approx_mean = F.try_divide(total.cast("double"), F.count(col))
    stats_expr = F.struct(
        total.alias("total"), F.count(col).alias("n"), approx_mean.alias("mean")
    )
    stats = df.agg(stats_expr).scalar()
    is_above = exceeds_mean(value, stats["total"], stats["n"])
    if is_double:
        # Only amounts close to the mean need the slow decimal comparison.
        diff = value - stats["mean"]
        is_above = F.when(F.abs(diff) > 1e-3 + F.abs(value) * 1e-9, diff > 0).otherwise(
            is_above
        )
    return df.filter(is_above)


def rows_at_group_max(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Return all rows where `col` equals the group maximum, excluding null keys and values."""
    rows = df.dropna(subset=[*keys, col])
    return lookup_join(
        rows, summarize(rows, keys, **{col: F.max(col)}), [*keys, col], "left_semi"
    )
