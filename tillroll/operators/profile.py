"""Data profiling: previews, shape, schema, null counts and duplicates.

Profiling all columns takes a single scan, regardless of the number of columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillroll.functions.columns import column
from tillroll.functions.numerals import SCIENTIFIC, parse_number
from tillroll.operators.cleaning import nan_to_null
from tillroll.operators.ranking import first_rows
from tillroll.operators.sliced_window import asc, desc

_TYPES_BY_WIDTH = ("bigint", "double", "string")


def head(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first n rows. DataFrames are unordered, so `order_by` is required."""
    return first_rows(df, [asc(name) for name in order_by], n)


def tail(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the last n rows, in ascending order."""
    tail_df = first_rows(df, [desc(name) for name in order_by], n)
    return tail_df.orderBy([column(name) for name in order_by])


def head_and_tail(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first and last n rows, labeled by `side` and numbered by `preview_position`."""
    head_df = head(df, order_by, n).withColumn("side", F.lit("head"))
    tail_df = tail(df, order_by, n).withColumn("side", F.lit("tail"))
    window = Window.partitionBy("side").orderBy([column(name) for name in order_by])
    position = F.row_number().over(window).alias("preview_position")
    return head_df.unionByName(tail_df).select(
        "side", position, *map(column, df.columns)
    )


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias(name))


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with `n_rows` and `n_columns`."""
    return row_count(df).withColumn("n_columns", F.lit(len(df.columns)))


def describe_schema(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type and nullability without reading any data."""
    return _cross_join_schema(df.sparkSession.range(1).select(), df)


def table_overview(df: DataFrame) -> DataFrame:
    """Return the `describe_schema` output with the table's `shape` on every row."""
    return _cross_join_schema(shape(df), df)


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's type and `non_null_count`, plus `n_rows`. NaN is treated as null."""
    return _aggregate_columns(nan_to_null(df), non_null_count=F.count).select(
        "column_position", "column_name", "data_type", "non_null_count", "n_rows"
    )


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count the null and NaN values in each column as `n_missing`."""
    selected_df = df if cols is None else df.select([column(name) for name in cols])
    n_missing = F.col("n_rows") - F.col("non_null_count")
    return column_info(selected_df).select("column_name", n_missing.alias("n_missing"))


def infer_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits each string column."""

    def infer_column_type(value: Column) -> Column:
        type_index = (
            F.when(~value.rlike(SCIENTIFIC.fractional), _TYPES_BY_WIDTH.index("string"))
            .when(parse_number(value, LongType(), SCIENTIFIC).isNotNull(), 0)
            .when(value.isNotNull(), _TYPES_BY_WIDTH.index("double"))
        )
        return F.coalesce(
            F.get(F.lit(list(_TYPES_BY_WIDTH)), F.max(type_index)), F.lit("string")
        )

    return _aggregate_columns(
        df, data_type=infer_column_type, non_null_count=F.count
    ).select("column_position", "column_name", "data_type", "non_null_count")


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the type inferred by `infer_types`."""
    inferred_types = sorted(infer_types(df).collect())
    return df.select(
        [column(row.column_name).cast(row.data_type) for row in inferred_types]
    )


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Return a single row with `n_rows` and `duplicate_rows`, which excludes first occurrences."""
    counts = df.groupBy([column(name) for name in df.columns]).agg(
        F.count("*").alias("_copies")
    )
    n_rows = F.coalesce(F.sum("_copies"), F.lit(0))
    return counts.agg(
        n_rows.alias("n_rows"), (n_rows - F.count("*")).alias("duplicate_rows")
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], name: str = "n_rows"
) -> DataFrame:
    """Return duplicate keys with their row counts, including null keys."""
    return df.groupBy(*keys).agg(F.count("*").alias(name)).filter(F.col(name) > 1)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(column(col)).distinct()


def value_range(df: DataFrame, value: Column | str) -> DataFrame:
    """Return a single row with `minimum` and `maximum`; both are null if there are no values."""
    return df.agg(F.min(value).alias("minimum"), F.max(value).alias("maximum"))


def _cross_join_schema(summary_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Cross join the single-row `summary_df` with the metadata of each `source_df` column."""
    fields = source_df.schema.fields
    column_metadata = F.arrays_zip(
        F.sequence(F.lit(1), F.lit(len(fields))),
        F.lit([field.name for field in fields]),
        F.lit([field.dataType.simpleString() for field in fields]),
        F.lit([field.nullable for field in fields]),
    )
    names = ("column_position", "column_name", "data_type", "nullable")
    return summary_df.select(F.inline(column_metadata).alias(*names), "*")


def _aggregate_columns(
    df: DataFrame, **agg_funcs: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per column with `n_rows` and the result of each aggregate function."""
    columns = [column(name) for name in df.columns]
    summary_df = df.agg(
        F.count("*").alias("n_rows"),
        *[
            F.array(*map(func, columns)).alias(f"_{name}")
            for name, func in agg_funcs.items()
        ],
    )
    column_stats = {
        name: F.element_at(f"_{name}", F.col("column_position")) for name in agg_funcs
    }
    return _cross_join_schema(summary_df, df).withColumns(column_stats)
