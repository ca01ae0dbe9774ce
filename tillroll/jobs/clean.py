"""The cleaning job for the flat sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators.cleaning import require_columns
from tillroll.operators.profile import column_info
from tillroll.plans.cleansing import split_duplicates, normalize_labels
from tillroll.plans.star import with_typed_dates
from tillroll.schemas import SALES_LINES
from tillroll.sources.scratch import staged
from tillroll.sources.tables import write_output, write_outputs


def clean_sales(lines: DataFrame, output_folder: str) -> DataFrame:
    """Normalize labels, parse dates, deduplicate, and return the cleaned lines.

    Writes to the output folder, overwriting any previous run:

    - `cleaned`: the deduplicated lines, each with its occurrence count in `n_copies`
    - `removed`: the dropped duplicates, each with the `kept_row_id` of the retained line
    - `profile`: row counts and missing value counts per column, before and after cleaning
    """
    require_columns(lines.columns, SALES_LINES.fieldNames())
    lines = lines.select(SALES_LINES.fieldNames())
    with staged(with_typed_dates(normalize_labels(lines)), "unified") as normalized:
        deduplicated, duplicates = split_duplicates(normalized)
        cleaned = write_outputs(
            output_folder, cleaned=deduplicated, removed=duplicates
        )["cleaned"]
    profile = _count_missing_values(lines, "before").join(
        _count_missing_values(cleaned, "after"), "column_name"
    )
    write_output(profile, output_folder, "profile")
    return cleaned


def _count_missing_values(lines: DataFrame, suffix: str) -> DataFrame:
    return column_info(lines).selectExpr(
        "column_name",
        f"n_rows AS rows_{suffix}",
        f"n_rows - non_null_count AS missing_{suffix}",
    )
