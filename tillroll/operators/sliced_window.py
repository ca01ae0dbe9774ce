"""Window functions that stay parallel on global or heavily skewed window partitions.

Spark evaluates each window partition in a single task. That does not scale to ranking all
customers, or to numbering the lines of an account with a third of all sales. `SlicedWindow`
produces the same results by range partitioning the rows into evenly sized slices:

1. Slice boundaries are sampled from the sort keys. They may fall within a window partition, or
   even within a group of ties. They affect only how balanced the slices are, never the results.
2. The rows are shuffled once, slice i to task i, and a regular window runs within each slice.
3. Partial aggregates from the other slices are merged in. Only window partitions that contain a
   boundary need this, so the table of partial aggregates has at most two rows per slice.

A row's slice depends only on its values, so a retried task produces the same rows. The input
is read more than once: checkpoint it if it is expensive to compute or nondeterministic.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillroll.functions.columns import column, with_optimizer_barrier
from tillroll.operators.joins import lookup_join

ROWS_PER_SLICE = 1_000_000
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 100

_SLICE = "_slice"
_PIECE = "_piece"
# `monotonically_increasing_id` stores the row index within a task in its lower 33 bits.
_IDS_PER_TASK = 2**33
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class SortKey(NamedTuple):
    """A sort column and direction. Nulls sort first when ascending and last when descending."""

    name: str
    descending: bool = False

    def order(self) -> Column:
        return column(self.name).desc() if self.descending else column(self.name).asc()


def asc(name: str) -> SortKey:
    return SortKey(name)


def desc(name: str) -> SortKey:
    return SortKey(name, descending=True)


class _SliceAggregate(NamedTuple):
    """A per-slice partial aggregate and the function that merges it across slices."""

    name: str
    per_slice: Column
    combine: Callable[[str], Column]

    @property
    def earlier(self) -> Column:
        return F.col(f"{self.name}_earlier")

    @property
    def later(self) -> Column:
        return F.col(f"{self.name}_later")


class SlicedWindow:
    """A range-partitioned window over `df`. Its methods build expressions to pass to `select`.

    `tiebreak` orders rows that tie on `order_by` and must make the ordering unique. `rank` and
    `sum_through_ties` still treat those rows as tied.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[SortKey],
        tiebreak: Sequence[str],
        partition_by: Sequence[str] = (),
        slices: int | None = None,
    ):
        self._partition = tuple(partition_by)
        self._ties = self._partition + tuple(key.name for key in order_by)
        row_order = [*order_by, *map(asc, tiebreak)]
        self._keys = [*map(asc, partition_by), *row_order]
        self._cuts = _SliceBoundaries(df, self._keys, slices)
        self._df = df
        self._carries: dict[tuple[str, ...], list[_SliceAggregate]] = defaultdict(list)

        self._whole = Window.partitionBy(*partition_by, _SLICE)
        self._by_value = self._whole.orderBy([key.order() for key in order_by])
        self._by_row = self._whole.orderBy([key.order() for key in row_order])

    def row_number(self) -> Column:
        """Return the 1-based row number within the window partition."""
        agg = self._carry(self._partition, F.count("*"), F.sum)
        return _null_to_zero(agg.earlier) + F.row_number().over(self._by_row)

    def rank(self) -> Column:
        """Return 1 plus the number of rows that sort strictly before the current row."""
        agg = self._carry(self._partition, F.count("*"), F.sum)
        tie_agg = self._carry(self._ties, F.count("*"), F.sum)
        return (
            _null_to_zero(agg.earlier)
            - _null_to_zero(tie_agg.earlier)
            + F.rank().over(self._by_value)
        )

    def running_sum(self, value: Column) -> Column:
        """Return the cumulative sum through the current row."""
        running_window = self._by_row.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        agg = self._carry(self._partition, F.sum(value), F.sum)
        return _sum_non_null(agg.earlier, F.sum(value).over(running_window))

    def sum_through_ties(self, value: Column) -> Column:
        """Return the cumulative sum through the current row and all its ties (a RANGE frame)."""
        agg = self._carry(self._partition, F.sum(value), F.sum)
        tie_agg = self._carry(self._ties, F.sum(value), F.sum)
        return _sum_non_null(
            agg.earlier, F.sum(value).over(self._by_value), tie_agg.later
        )

    def partition_sum(self, value: Column) -> Column:
        """Return the sum over the entire window partition."""
        agg = self._carry(self._partition, F.sum(value), F.sum)
        return _sum_non_null(agg.earlier, F.sum(value).over(self._whole), agg.later)

    def partition_max(self, value: Column) -> Column:
        """Return the maximum over the entire window partition."""
        agg = self._carry(self._partition, F.max(value), F.max)
        return F.greatest(agg.earlier, F.max(value).over(self._whole), agg.later)

    def preceding_max(self, value: Column) -> Column:
        """Return the maximum over preceding rows; equals `lag` for an ascending leading key."""
        preceding_window = self._by_row.rowsBetween(Window.unboundedPreceding, -1)
        agg = self._carry(self._partition, F.max(value), F.max)
        return F.greatest(agg.earlier, F.max(value).over(preceding_window))

    def select(self, *columns: Column | str) -> DataFrame:
        """Select `columns`, with rows sorted by `partition_by`, `order_by` and `tiebreak`."""
        sort_cols = [key.order() for key in self._keys]
        sort_cols.insert(len(self._partition), F.col(_SLICE))
        return self._sliced_rows().sortWithinPartitions(sort_cols).select(*columns)

    def with_position(self, name: str) -> DataFrame:
        """Return all rows in sorted order with a 1-based global row number.

        Numbering the sorted output directly avoids a window and is about twice as fast.
        """
        agg = self._carry((), F.count("*"), F.sum)
        local_index = F.monotonically_increasing_id() % _IDS_PER_TASK
        sorted_df = self._sliced_rows().sortWithinPartitions(
            [key.order() for key in self._keys]
        )
        return sorted_df.select(
            *self._df.columns,
            (_null_to_zero(agg.earlier) + local_index + 1).alias(name),
        )

    def _sliced_rows(self) -> DataFrame:
        df = self._cuts.with_slice(self._df).repartitionById(
            len(self._cuts) + 1, _SLICE
        )
        for keys, aggs in self._carries.items():
            cross_slice_aggs = F.broadcast(self._other_slices(keys, aggs))
            df = df.withColumn(_PIECE, F.struct(_SLICE, *keys))
            df = df.join(cross_slice_aggs, _PIECE, "left")
        return df

    def _carry(
        self, keys: tuple[str, ...], per_slice: Column, combine: Callable[[str], Column]
    ) -> _SliceAggregate:
        agg = _SliceAggregate(
            f"_carry{sum(map(len, self._carries.values()))}", per_slice, combine
        )
        self._carries[keys].append(agg)
        return agg

    def _other_slices(
        self, keys: tuple[str, ...], aggs: list[_SliceAggregate]
    ) -> DataFrame:
        """For each slice of a group containing a boundary, aggregate earlier and later slices."""
        df = self._df
        if keys:
            df = lookup_join(
                df, F.broadcast(self._cuts.as_frame(keys)), keys, "left_semi"
            )
        agg_exprs = [agg.per_slice.alias(agg.name) for agg in aggs]
        partial_aggs = self._cuts.with_slice(df).groupBy(_SLICE, *keys).agg(*agg_exprs)

        # Each group has at most one row per slice. The always-true key only suppresses Spark's
        # warning about an unpartitioned window.
        group_window = Window.partitionBy(list(keys) or [F.col(_SLICE) >= 0])
        frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
        windows = {
            "earlier": frame.orderBy(_SLICE),
            "later": frame.orderBy(F.desc(_SLICE)),
        }
        return partial_aggs.select(
            F.struct(_SLICE, *keys).alias(_PIECE),
            *[
                agg.combine(agg.name).over(window).alias(f"{agg.name}_{direction}")
                for agg in aggs
                for direction, window in windows.items()
            ],
        )


class _SliceBoundaries:
    """Sorted range boundaries (fewer than MAX_SLICES), sampled for use as query plan literals.

    Values are stored as JSON so that an entire array can be added to the plan in one call.
    """

    def __init__(self, df: DataFrame, keys: Sequence[SortKey], slices: int | None):
        self._keys = keys
        self._df = df
        n_rows = max(df.count(), 1)
        if slices is None:
            cores = df.sparkSession.sparkContext.defaultParallelism
            slices = cores * math.ceil(n_rows / (cores * ROWS_PER_SLICE))
        slices = min(slices, MAX_SLICES)
        n_samples = min(slices * SAMPLES_PER_SLICE, n_rows)
        stride = math.ceil(n_samples / slices)
        # Sort the sample in one task; its size scales with the slice count, not the table size.
        self._points = (
            df.select([key.name for key in keys])
            .sample(n_samples / n_rows, seed=0)
            .repartition(1)
            .sortWithinPartitions([key.order() for key in keys])
            .filter(F.monotonically_increasing_id() % stride == stride - 1)
            .select(
                [
                    F.to_json(F.array(key.name), _JSON_OPTIONS).alias(key.name)
                    for key in keys
                ]
            )
            .take(slices - 1)
        )

    def __len__(self) -> int:
        return len(self._points)

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add each row's slice id: the number of boundaries that sort before it."""
        for step in self._search_steps:
            df = df.withColumn(_SLICE, step)
        # Stop the optimizer from inlining the steps into one huge expression via a join key.
        return df.withColumn(_SLICE, with_optimizer_barrier(F.col(_SLICE)))

    @cached_property
    def _search_steps(self) -> list[Column]:
        """Binary search steps, unrolled for codegen. Each resolves one bit of the slice id."""
        index, steps = F.col(_SLICE), [F.lit(0)]
        for bit in reversed(range(len(self).bit_length())):
            pivots = self._points[2**bit - 1 :: 2 ** (bit + 1)]
            left, right = [], []
            for name, descending in self._keys:
                value = column(name)
                boundary = F.get(self._array(pivots, name), index).alias(name)
                # Struct comparison is ascending, so swap the operands for a descending key.
                left.append(boundary if descending else value)
                right.append(value if descending else boundary)
            is_after_boundary = (index < len(pivots)) & (
                F.struct(left) > F.struct(right)
            )
            steps.append(index * 2 + is_after_boundary.cast("int"))
        return steps

    def as_frame(self, names: Sequence[str]) -> DataFrame:
        """Return the given key columns as a DataFrame with one row per boundary."""
        boundaries = F.arrays_zip(*[self._array(self._points, name) for name in names])
        return self._df.sparkSession.tvf.inline(boundaries).toDF(*names)

    def _array(self, boundaries: Sequence[Row], name: str) -> Column:
        values = "[" + ",".join(boundary[name][1:-1] for boundary in boundaries) + "]"
        return F.from_json(
            F.lit(values), ArrayType(self._df.schema[name].dataType), _JSON_OPTIONS
        )


def _null_to_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def _sum_non_null(*cols: Column) -> Column:
    """Add columns with SQL SUM semantics: ignore nulls, and return null if all are null."""
    return F.when(
        F.coalesce(*cols).isNotNull(),
        sum(map(_null_to_zero, cols[1:]), _null_to_zero(cols[0])),
    )
