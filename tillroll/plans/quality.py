"""Data quality checks on order lines. Nulls count as missing; empty strings do not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import column_as_date
from tillroll.functions.text import fold_case_and_accents
from tillroll.operators.aggregates import summarize
from tillroll.operators.duplicates import find_duplicate_rows
from tillroll.operators.profile import find_duplicate_keys, row_count
from tillroll.schemas import DATE_COLUMNS

LABEL_COLUMNS = ("ship_mode", "segment", "state", "region", "category", "sub_category")


def line_flags() -> dict[str, Column]:
    """Return the row-level check predicates, keyed by metric name."""
    return {
        "missing_customer_name": F.col("customer_name").isNull(),
        "missing_product_name": F.col("product_name").isNull(),
        "loss_lines": F.col("profit") < 0,
        "invalid_sales_lines": F.col("sales") <= 0,
    }


def flag_counts(lines: DataFrame) -> DataFrame:
    """Return one row with `total_records` and the number of lines flagged by each check."""
    counts = {name: F.count_if(flag) for name, flag in line_flags().items()}
    return summarize(lines, [], total_records=F.count("*"), **counts)


def total_records(lines: DataFrame) -> DataFrame:
    return row_count(lines, "total_records")


def missing_customer_names(lines: DataFrame) -> DataFrame:
    return row_count(
        _filter_flagged(lines, "missing_customer_name"), "missing_customer_name"
    )


def missing_product_names(lines: DataFrame) -> DataFrame:
    return row_count(
        _filter_flagged(lines, "missing_product_name"), "missing_product_name"
    )


def loss_lines(lines: DataFrame) -> DataFrame:
    """Return lines with negative profit."""
    return _filter_flagged(lines, "loss_lines")


def invalid_sales_lines(lines: DataFrame) -> DataFrame:
    """Return lines with zero or negative sales."""
    return _filter_flagged(lines, "invalid_sales_lines")


def repeated_order_ids(lines: DataFrame) -> DataFrame:
    """Return order ids that appear on multiple lines. Most are valid multi-product orders."""
    return find_duplicate_keys(lines, ["order_id"], "number_of_records")


def double_entered_lines(lines: DataFrame) -> DataFrame:
    """Return lines that duplicate an earlier line in every column except `row_id`."""
    return find_duplicate_rows(lines, "row_id").select(
        "row_id",
        "order_id",
        "sales",
        F.col("first_key").alias("first_row_id"),
        "n_copies",
    )


def shared_order_ids(lines: DataFrame) -> DataFrame:
    """Return order ids used by multiple customers. Counting by id undercounts these orders."""
    valid_lines = lines.dropna(subset=["order_id", "customer_id"])
    return summarize(
        summarize(valid_lines, ["order_id", "customer_id"], n_lines=F.count("*")),
        ["order_id"],
        having=F.col("n_customers") > 1,
        n_customers=F.count("*"),
        n_lines=F.sum("n_lines"),
    )


def label_variants(lines: DataFrame, cols: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """Return labels that differ from a more frequent one only in case, accents or spaces.

    Each variant appears as a separate group in reports.
    """
    normalized_label = fold_case_and_accents(
        F.trim(F.regexp_replace("label", " +", " "))
    )
    return find_spelling_variants(lines, cols, normalized_label)


def find_spelling_variants(
    lines: DataFrame, cols: Sequence[str], normalized_label: Column
) -> DataFrame:
    """Return each `label` in `cols` that differs from its canonical spelling, `usual_label`.

    Among labels with the same normalized form, the most frequent (smallest on ties) is canonical.
    """
    unpivoted = lines.unpivot([], list(cols), "column_name", "label").dropna()
    label_counts = summarize(unpivoted, unpivoted.columns, n_lines=F.count("*"))
    # Window partitions stay small: one row per distinct spelling rather than per order line.
    window = Window.partitionBy("column_name", "folded").orderBy(
        F.desc("n_lines"), "label"
    )
    return (
        label_counts.withColumn("folded", normalized_label)
        .select(
            *label_counts.columns, F.first("label").over(window).alias("usual_label")
        )
        .filter(F.col("label") != F.col("usual_label"))
    )


def shipping_lead_times(lines: DataFrame) -> DataFrame:
    """Count lines with invalid dates and compute lead time statistics for the rest, per ship mode.

    Percentiles are exact and are computed from a frequency table of lead times in days.
    """
    dates = summarize(lines, ["ship_mode", *DATE_COLUMNS], n=F.count("*"))
    lead_time = F.datediff(
        column_as_date(dates, "ship_date"), column_as_date(dates, "order_date")
    )
    counts = summarize(
        dates.withColumn("days", lead_time), ["ship_mode", "days"], n=F.sum("n")
    )
    days, frequency = F.col("days"), F.col("n")
    valid_days = F.when(days >= 0, days)
    return summarize(
        counts,
        ["ship_mode"],
        n_lines=F.sum(frequency),
        undated_lines=F.sum(F.when(days.isNull(), frequency).otherwise(0)),
        shipped_before_ordered=F.sum(F.when(days < 0, frequency).otherwise(0)),
        median_days=F.percentile(valid_days, 0.5, frequency),
        p95_days=F.percentile(valid_days, 0.95, frequency),
        max_days=F.max(valid_days),
    )


def _filter_flagged(lines: DataFrame, check_name: str) -> DataFrame:
    return lines.filter(line_flags()[check_name])
