"""Jobs that ingest the CSV files of the scraped product catalog."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import require_columns
from tillroll.plans import catalog as plans
from tillroll.plans.loading import parse_listings, sorted_out
from tillroll.session import run_concurrently
from tillroll.sources.csv_files import write_csv
from tillroll.sources.csv_records import CsvRecords, resolve_records
from tillroll.sources.tables import write_outputs


def convert_catalog(
    spark: SparkSession, csv_folder: str | CsvRecords, output_folder: str
) -> DataFrame:
    """Convert catalog CSV files to a typed Parquet table, without cleaning, and return it.

    Writes `listings` and `rejected` to the output folder, overwriting any previous run.
    """
    source = resolve_records(spark, csv_folder)
    parsed = parse_listings(source.records, source.header)
    with sorted_out(parsed, source.header) as (listings, rejected):
        return write_outputs(output_folder, listings=listings, rejected=rejected)[
            "listings"
        ]


def clean_catalog_files(
    spark: SparkSession,
    csv_folder: str | CsvRecords,
    output_folder: str,
    rules: plans.CleaningRules = plans.DEFAULT_RULES,
) -> DataFrame:
    """Profile and clean catalog CSV files, and return the export read back from storage.

    Writes to the output folder, overwriting any previous run:

    - `cleaned`: the cleaned catalog as CSV
    - `rejected`: the malformed records with their raw text
    - `missing_values`: missing values per column, before and after imputation
    - `duplicates`: the duplicate count, and the shape before and after deduplication
    """
    source = resolve_records(spark, csv_folder)
    require_columns(source.header, rules.needed_columns)
    parsed = parse_listings(source.records, source.header)
    with sorted_out(parsed, source.header) as (listings, rejected):
        write_export = partial(
            write_csv, plans.clean_catalog(listings, rules), output_folder, "cleaned"
        )
        write_reports = partial(
            write_outputs,
            output_folder,
            rejected=rejected,
            missing_values=plans.missing_before_after(listings, rules),
            duplicates=plans.duplicate_summary(listings, rules),
        )
        return run_concurrently(spark, [write_export, write_reports])[0]
