"""Test helpers for comparing DataFrames with expected rows and DuckDB results."""

from __future__ import annotations

import contextlib
import io
import math
import re
from pathlib import Path

import duckdb
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def sort_rows(records) -> list[tuple]:
    def sort_key(row):
        return [
            (x is not None, round(x, 6) if isinstance(x, float) else x) for x in row
        ]

    return sorted(map(tuple, records), key=sort_key)


def assert_rows(
    df: DataFrame, expected, ordered: bool = False, tolerance: float = 0.0
) -> None:
    actual, expected = rows(df), [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sort_rows(actual), sort_rows(expected)

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def assert_matches_sql(
    df: DataFrame, statement: str, data_dir: str, tolerance: float = 0.0
) -> None:
    """Assert that schema and rows match DuckDB, checking order if the SQL ends in ORDER BY."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(statement)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types))
        is_sorted = re.search(r"ORDER BY[^()]*\Z", statement) is not None
        assert_rows(df, result.fetchall(), is_sorted, tolerance)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def with_read_counter(df: DataFrame, column: str) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator counting row reads. `column` can be any column."""
    counter = df.sparkSession.sparkContext.accumulator(0)
    count_udf = F.udf(lambda _: counter.add(1) is None, "boolean").asNondeterministic()
    return df.filter(count_udf(column)), counter


@contextlib.contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
