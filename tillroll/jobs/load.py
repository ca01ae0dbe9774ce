"""Load CSV exports into catalog tables. Every input record is either loaded or rejected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import snake_case, deduplicate_column_names
from tillroll.functions.text import with_collation
from tillroll.operators.profile import with_inferred_types
from tillroll.plans.loading import parse_sales, sorted_out
from tillroll.schemas import SALES_LINES
from tillroll.sources.csv_files import MISSING_TOKENS, split_records
from tillroll.sources.csv_records import CsvRecords, resolve_records
from tillroll.sources.warehouse import create_database, replace_tables

SALES_TABLE = "sales_lines"


def load_sales(
    spark: SparkSession,
    csv_folder: str | CsvRecords,
    database: str,
    date_formats: Sequence[str] | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Load a folder of CSV files as `<database>.sales_lines` and return that table.

    Headers such as `Sub-Category` become snake case and may come in any order. Records that
    cannot be loaded go to `sales_lines_rejected` with their raw text. Both tables are replaced,
    and only after the whole export has been read. With a `collation`, the stored text compares by
    that.
    """
    source = resolve_records(spark, csv_folder)
    parsed = parse_sales(
        source.records, [snake_case(name) for name in source.header], date_formats
    )
    with sorted_out(parsed, SALES_LINES.fieldNames()) as (lines, rejected):
        return _write_tables(
            with_collation(lines, collation), rejected, database, SALES_TABLE
        )


def load_csv(
    spark: SparkSession, csv_folder: str | CsvRecords, database: str, table: str
) -> DataFrame:
    """Load CSV files with an unknown schema as `<database>.<table>` and return that table.

    Each column is inferred as the narrowest of bigint, double and string that fits all its values.
    Empty or duplicate header names are made unique, and the original header is kept as the column
    comment. Malformed records go to `<table>_rejected`. Both tables are overwritten.
    """
    source = resolve_records(spark, csv_folder)
    fields = [f"field_{i}" for i in range(len(source.header))]
    parsed = split_records(source.records, fields, MISSING_TOKENS)
    with sorted_out(parsed, fields) as (valid, rejected):
        columns = [
            F.col(field).alias(name, metadata={"comment": header})
            for field, name, header in zip(
                fields, deduplicate_column_names(source.header), source.header
            )
        ]
        return _write_tables(
            with_inferred_types(valid).select(columns), rejected, database, table
        )


def _write_tables(
    valid: DataFrame, rejected: DataFrame, database: str, table: str
) -> DataFrame:
    create_database(valid.sparkSession, database)
    return replace_tables(database, {table: valid, f"{table}_rejected": rejected})[
        table
    ]
