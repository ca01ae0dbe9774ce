"""Databases and tables in the Spark catalog.

Tables are Parquet directories under their database's location. They are declared as external
tables, so a session without a persistent metastore finds the same files again.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import column, sql_string_literal, quoted
from tillroll.operators.constraints import ConstraintError, constraint_violations
from tillroll.schemas import TableSpec
from tillroll.session import run_concurrently
from tillroll.sources import folders
from tillroll.sources.scratch import new_scratch_path, stage_as_parquet


def qualified_table_name(database: str, table: str) -> str:
    return f"{quoted(database)}.{quoted(table)}"


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, by default in the session's warehouse directory."""
    location_clause = f" LOCATION {sql_string_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)}{location_clause}")


def use_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if it does not exist and set it as the session's current database."""
    create_database(spark, name, location)
    spark.catalog.setCurrentDatabase(name)


def create_scratch_database(
    spark: SparkSession, prefix: str, location: str | None = None
) -> str:
    """Create a new database, by default in the shared scratch directory, and return its name."""
    name = f"{prefix}_{uuid.uuid4().hex}"
    create_database(spark, name, location or new_scratch_path(spark, prefix))
    return name


def create_table(
    spark: SparkSession, database: str, spec: TableSpec, folder: str | None = None
) -> None:
    """Create a table from `spec` if it does not exist.

    The table reads all files recursively from `folder` under the database location, which
    defaults to the table name. Spark does not enforce primary keys, so writers must validate them.
    """
    types = {field.name: field.dataType.simpleString() for field in spec.schema}
    types.update({name: f"VARCHAR({width})" for name, width in spec.widths.items()})
    columns_ddl = ", ".join(
        f"{quoted(name)} {sql_type}" for name, sql_type in types.items()
    )
    location = table_location(spark, database, folder or spec.name)
    folders.create_folder(spark, location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_table_name(database, spec.name)} ({columns_ddl}) "
        f"USING parquet OPTIONS (recursiveFileLookup true) LOCATION {sql_string_literal(location)}"
    )


def insert_into(df: DataFrame, database: str, spec: TableSpec) -> None:
    """Validate and append rows, matching columns by position.

    Raises ConstraintError and inserts nothing if any row violates the primary key or a length
    limit. Validation and append are not atomic, so a table must have one writer at a time.
    """
    if len(df.columns) != len(spec.columns):
        raise ValueError(
            f"{spec.name} has {len(spec.columns)} columns, not {len(df.columns)}"
        )
    table = qualified_table_name(database, spec.name)
    typed_columns = [column(field.name).cast(field.dataType) for field in spec.schema]
    staged_df = stage_as_parquet(
        df.toDF(*spec.columns).select(typed_columns), spec.name
    )
    violations = constraint_violations(staged_df, spec, df.sparkSession.table(table))
    errors = violations.select(
        F.format_string("%s in %s: %d", *violations.columns)
    ).collect()
    if errors:
        raise ConstraintError(
            f"Rows refused by {spec.name}: {sorted(row[0] for row in errors)}"
        )
    staged_df.write.insertInto(table)


def replace_rows(df: DataFrame, database: str, spec: TableSpec) -> None:
    """Overwrite the table defined by `spec` with rows that have already been validated."""
    create_table(df.sparkSession, database, spec)
    df.select(spec.columns).write.insertInto(
        qualified_table_name(database, spec.name), overwrite=True
    )


def replace_table(df: DataFrame, database: str, table: str) -> DataFrame:
    """Create or replace a table with the DataFrame's schema and data, and return the table."""
    spark = df.sparkSession
    name = qualified_table_name(database, table)
    path = table_location(spark, database, table)
    df.write.saveAsTable(name, format="parquet", mode="overwrite", path=path)
    return spark.table(name)


def replace_tables(
    database: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Run `replace_table` for several tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(replace_table, df, database, name) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def table_location(spark: SparkSession, database: str, folder: str) -> str:
    return (
        f"{unquote(spark.catalog.getDatabase(quoted(database)).locationUri)}/{folder}"
    )
