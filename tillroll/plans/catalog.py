"""Cleaning and reporting for the scraped product catalog.

Step order matters. Missing values are filled and unused columns dropped before deduplication,
so listings that differ only in a video link, or in a null versus zero discount, are treated as
duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import column
from tillroll.operators import profile
from tillroll.operators.aggregates import summarize
from tillroll.operators.cleaning import (
    drop_columns,
    fill_missing,
    nan_to_null,
    require_columns,
)

HIGH_RATING = 4.5

# Default values for missing text fields.
TEXT_FILLS = {
    "seller_name": "Unknown Seller",
    "seller_information": "No Seller Info Available",
    "variations": "No variations",
    "what_customers_said": "No customer feedback available",
}


@dataclass(frozen=True)
class CleaningRules:
    """Catalog cleaning configuration. Columns not listed in the rules pass through."""

    fills: Mapping[str, str | float] = field(default_factory=TEXT_FILLS.copy)
    fills_if_present: Mapping[str, str | float] = field(
        default_factory=lambda: {"discount": 0}
    )
    drop: tuple[str, ...] = ("videos",)
    quantity: int = 2

    @property
    def needed_columns(self) -> list[str]:
        return [*self.fills, *self.drop, "initial_price"]


DEFAULT_RULES = CleaningRules()


def repair_catalog(
    catalog: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Fill missing values and drop unused columns, keeping every row."""
    filled_df = fill_missing(
        nan_to_null(catalog), rules.fills_if_present, if_present=True
    )
    return drop_columns(fill_missing(filled_df, rules.fills), rules.drop)


def clean_catalog(
    catalog: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Repair and deduplicate the catalog, then add `quantity` and undiscounted `total_amount`."""
    require_columns(catalog.columns, rules.needed_columns)
    return (
        repair_catalog(catalog, rules)
        .dropDuplicates()
        .withColumn("quantity", F.lit(rules.quantity))
        .withColumn("total_amount", F.col("initial_price") * F.col("quantity"))
    )


def missing_before_after(
    catalog: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count missing values per column before and after repair (null after for dropped columns).

    Filled columns have no missing values left and the rest are unchanged, so one scan gives both.
    """
    require_columns(catalog.columns, rules.needed_columns)
    name = F.col("column_name")
    before = F.col("n_missing")
    after = (
        F.when(name.isin(*rules.drop), None)
        .when(name.isin(*rules.fills, *rules.fills_if_present), 0)
        .otherwise(before)
    )
    counts = profile.null_counts(catalog)
    return counts.select(
        name, before.alias("missing_before"), after.alias("missing_after")
    )


def duplicate_summary(
    catalog: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row with the raw shape, post-repair duplicate count and deduplicated shape."""
    counts = profile.duplicate_row_count(repair_catalog(catalog, rules))
    return build_duplicate_summary(counts, catalog, rules)


def build_duplicate_summary(
    counts: DataFrame, catalog: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Build a duplicate summary from precomputed `n_rows` and `duplicate_rows` counts."""
    return counts.select(
        F.col("n_rows").alias("rows_before"),
        F.lit(len(catalog.columns)).alias("columns_before"),
        "duplicate_rows",
        (F.col("n_rows") - F.col("duplicate_rows")).alias("rows_after"),
        F.lit(len(catalog.columns) - len(rules.drop)).alias("columns_after"),
    )


def high_rated_count(catalog: DataFrame, threshold: float = HIGH_RATING) -> DataFrame:
    """Return a single-row count of listings rated strictly above `threshold`, with duplicates."""
    high_rated_df = catalog.filter((F.col("rating") > threshold) & ~F.isnan("rating"))
    return profile.row_count(high_rated_df, "n_products")


def product_pricing(catalog: DataFrame) -> DataFrame:
    """Return the title, price and rating of every listing, including duplicates."""
    return nan_to_null(catalog.select("title", "initial_price", "rating"))


def seller_scorecard(
    cleaned_df: DataFrame, threshold: float = HIGH_RATING
) -> DataFrame:
    """Aggregate a cleaned catalog's listing counts, ratings, discounts and amounts by seller."""
    return summarize(
        cleaned_df,
        ["seller_name"],
        n_listings=F.count("*"),
        n_high_rated=F.count_if(F.col("rating") > threshold),
        average_rating=F.avg("rating"),
        average_discount=F.avg("discount"),
        total_amount=F.sum("total_amount"),
    )


def listing_conflicts(cleaned_df: DataFrame, key: str = "listing_id") -> DataFrame:
    """Return listing ids that are still duplicated after cleaning, with their conflicting columns.

    Columns are compared by 64-bit hash to avoid shuffling long strings again.
    """
    compare_cols = [
        name for name in cleaned_df.columns if name not in (key, "total_amount")
    ]
    hashes = {name: F.xxhash64(column(name)) for name in compare_cols}
    diff_cols = [
        F.when(F.min(hashed) != F.max(hashed), name) for name, hashed in hashes.items()
    ]
    return summarize(
        cleaned_df.filter(F.col(key).isNotNull()),
        [key],
        having=F.col("n_versions") > 1,
        n_versions=F.count("*"),
        differing_columns=F.concat_ws(", ", *diff_cols),
        lowest_price=F.min("initial_price"),
        highest_price=F.max("initial_price"),
    )
