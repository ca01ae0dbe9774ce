"""Read Parquet tables from a data folder and write job outputs as Parquet.

Each input table is stored as `<name>.parquet`, either a single file or a folder of files.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.functions.text import with_collation
from tillroll.session import run_concurrently


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table with the given schema, or with its stored schema if none is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def store_lines(
    spark: SparkSession, data_dir: str, collation: str | None = None
) -> DataFrame:
    """Read the denormalized sales table.

    Strings are compared by code point by default. With a `collation` such as `UNICODE_CI_AI`,
    filtering and grouping ignore case and accents, at the cost of Parquet filter pushdown.
    """
    lines = read_table(spark, data_dir, "store_lines", schemas.SALES_LINES)
    return with_collation(lines, collation)


def line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all feed messages received so far, each containing a new or corrected order line."""
    return read_table(spark, data_dir, "line_feed", schemas.LINE_FEED)


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw product catalog."""
    return read_table(spark, data_dir, "listings", schemas.LISTINGS)


def line_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV export of order lines, one row per record."""
    return read_table(spark, data_dir, "line_csv", schemas.CSV_ARCHIVE)


def listing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV export of the product catalog, one row per record."""
    return read_table(spark, data_dir, "listing_csv", schemas.CSV_ARCHIVE)


def write_output(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the Parquet table `name` in `folder` and read it back.

    Other contents of the folder are left unchanged.
    """
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_outputs(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write several tables concurrently with `write_output`."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(write_output, df, folder, name) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_actions)))
