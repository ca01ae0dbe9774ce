"""Top-k selection, ranking and row numbering."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillroll.functions.columns import column
from tillroll.operators.joins import lookup_join
from tillroll.operators.sliced_window import SlicedWindow, SortKey, desc


def top_k(
    df: DataFrame, col: str, k: int, tiebreak: str, ascending: bool = False
) -> DataFrame:
    """Return the top or bottom k rows in order. Nulls sort lowest; lower `tiebreak` wins ties."""
    return df.orderBy(F.asc(col) if ascending else F.desc(col), tiebreak).limit(k)


def first_rows(df: DataFrame, order_by: Sequence[SortKey], n: int) -> DataFrame:
    """Return the first n rows of a wide stored table without a full scan of every column.

    Scans the leading sort column to find the nth value, then filters on it. Predicate pushdown
    uses Parquet statistics to skip nearly all row groups when the full rows are read.
    """
    leading_key = order_by[0]
    value = column(leading_key.name)
    first_values = df.select(value).orderBy(leading_key.order()).limit(n)
    low, high, n_values = first_values.agg(
        F.min(value), F.max(value), F.count(value)
    ).first()
    if isinstance(df.schema[leading_key.name].dataType, NumericType) and not math.isnan(
        high or 0
    ):
        if not leading_key.descending:
            df = df.filter(value.isNull() | (value <= high))
        elif n_values == n:
            df = df.filter(value >= low)
    return df.orderBy([key.order() for key in order_by]).limit(n)


def rank_rows(
    df: DataFrame,
    col: str,
    unique_by: str,
    keys: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Rank rows by `col` descending, partitioned by `keys`, and return them in that order.

    Ties share a rank and leave a gap, and nulls share the last rank. `unique_by` does not affect
    ranks: it only allows a large group of ties to be split across tasks.
    """
    window = SlicedWindow(df, [desc(col)], [unique_by], keys)
    return window.select(*df.columns, window.rank().alias(name))


def number_rows(
    df: DataFrame,
    order_by: Sequence[SortKey],
    tiebreak: str,
    keys: Sequence[str] = (),
    name: str = "row_number",
) -> DataFrame:
    """Add 1-based row numbers, partitioned by `keys`, and return the rows in that order."""
    window = SlicedWindow(df, order_by, [tiebreak], keys)
    if not keys:
        return window.with_position(name)
    return window.select(*df.columns, window.row_number().alias(name))


def top_ranked(
    df: DataFrame, col: str, k: int, keys: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Return rows whose `rank_rows` rank is at most k. Ties can yield more than k per group.

    These ranks depend only on each group's top k values. Each task emits only its local top k,
    and a join then retrieves all rows with those values, including any number of ties.
    """
    if keys:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(col)))
        top_values = df.select(*keys, col, row_number.alias("place")).filter(
            F.col("place") <= k
        )
    else:
        sorted_values = F.sort_array(F.collect_list(F.struct(col)), asc=False).alias(
            "values"
        )
        array_df = df.select(col).orderBy(F.desc(col)).limit(k).agg(sorted_values)
        top_values = array_df.select(F.posexplode("values")).selectExpr(
            "col.*", "pos + 1 AS place"
        )
    ranks = top_values.groupBy(*keys, col).agg(F.min("place").cast("long").alias(name))
    return lookup_join(df, ranks if keys else F.broadcast(ranks), [*keys, col])
