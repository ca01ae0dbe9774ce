"""End-to-end pipeline from raw CSV to the customer leaderboard, accounting for every record."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import snake_case
from tillroll.functions.money import exact_sum, cast_decimals_to_double
from tillroll.jobs.load import SALES_TABLE
from tillroll.jobs.star import store_dimension, store_judged_lines
from tillroll.operators.aggregates import summarize
from tillroll.operators.constraints import NULL_KEY, TOO_LONG, reject_reason, row_checks
from tillroll.operators.joins import broadcast_if_small, lookup_join
from tillroll.operators.profile import find_duplicate_keys
from tillroll.plans.customers import customer_leaderboard
from tillroll.plans.loading import parse_sales_fields
from tillroll.plans.star import build_order_lines, with_typed_dates
from tillroll.schemas import CUSTOMERS, ORDER_LINES, PRODUCTS, SALES_LINES
from tillroll.session import run_concurrently
from tillroll.sources.csv_records import REJECT_REASON, CsvRecords, resolve_records
from tillroll.sources.scratch import checkpoint, staged
from tillroll.sources.warehouse import (
    create_database,
    qualified_table_name,
    replace_table,
)

QUARANTINE_TABLE = "records_set_aside"
_COLUMNS = SALES_LINES.fieldNames()


def build_warehouse(
    spark: SparkSession, csv_folder: str | CsvRecords, database: str
) -> DataFrame:
    """Write the flat table, star schema and leaderboard, and return record counts by outcome.

    The outcomes are `unreadable`, `null_key`, `copy` (exact duplicate), `key_conflict` (same key,
    different values), `too_long` (exceeds an order line length limit) and `stored` (loaded into
    the order lines). All but `stored` are quarantined in `records_set_aside` with their file name
    and raw text. `sales_lines` and both dimensions are built from all parseable records. Every
    table is fully overwritten, so the job is safe to rerun.
    """
    source = resolve_records(spark, csv_folder)
    parsed = parse_sales_fields(
        source.records, [snake_case(name) for name in source.header]
    )
    record_id = F.monotonically_increasing_id().alias("record")
    parsed_with_id = parsed.select(
        record_id, "file_name", "raw_text", REJECT_REASON, *_COLUMNS
    )
    create_database(spark, database)

    with staged(parsed_with_id, "parsed") as records:
        is_parseable = F.isnull(REJECT_REASON)
        validated = _with_outcomes(records)
        lines = records.filter(is_parseable).select(_COLUMNS)
        quarantined = validated.filter("outcome != 'stored'").select(
            "file_name",
            "raw_text",
            "outcome",
            F.when(is_parseable, F.col("sales")).alias("sales"),
        )
        facts = build_order_lines(
            validated.filter("outcome = 'stored'"), keep=[REJECT_REASON]
        )
        run_concurrently(
            spark,
            [
                partial(replace_table, with_typed_dates(lines), database, SALES_TABLE),
                partial(replace_table, quarantined, database, QUARANTINE_TABLE),
                partial(store_dimension, lines, database, CUSTOMERS),
                partial(store_dimension, lines, database, PRODUCTS),
                partial(store_judged_lines, facts, database),
            ],
        )

    orders, customers, quarantined = (
        spark.table(qualified_table_name(database, name))
        for name in (ORDER_LINES.name, CUSTOMERS.name, QUARANTINE_TABLE)
    )
    leaderboard = cast_decimals_to_double(customer_leaderboard(orders, customers))
    replace_table(leaderboard, database, "customer_leaderboard")
    outcomes = quarantined.select("outcome", "sales").union(
        orders.select(F.lit("stored"), "sales")
    )
    counts = summarize(
        outcomes, ["outcome"], n_records=F.count("*"), total_sales=exact_sum("sales")
    )
    return cast_decimals_to_double(counts)


def _with_outcomes(records: DataFrame) -> DataFrame:
    """Add each record's validation `outcome`.

    Only row ids are shuffled for all records. Those with a duplicate id are then compared in full.
    """
    keyed = records.filter(F.isnull(REJECT_REASON) & F.isnotnull("row_id"))
    duplicate_keys = checkpoint(find_duplicate_keys(keyed, ["row_id"]).select("row_id"))
    duplicates = keyed.join(
        broadcast_if_small(duplicate_keys, duplicate_keys.count()),
        "row_id",
        "left_semi",
    )
    variants = checkpoint(summarize(duplicates, _COLUMNS, first=F.min("record")))
    conflicts = find_duplicate_keys(variants, ["row_id"], "n_variants")
    variants = lookup_join(variants, conflicts, ["row_id"], "left")
    reason = F.when(F.expr("record > first"), "copy").when(
        F.col("n_variants") > 1, "key_conflict"
    )
    rejected = lookup_join(duplicates, variants, _COLUMNS).select(
        "record", reason.alias("lost_as")
    )
    rejected = checkpoint(rejected.dropna())

    outcome = (
        F.when(F.isnotnull(REJECT_REASON), "unreadable")
        .when(F.isnull("row_id"), NULL_KEY)
        .when(F.isnotnull("lost_as"), F.col("lost_as"))
        .when(reject_reason(row_checks(ORDER_LINES)).isNotNull(), TOO_LONG)
        .otherwise("stored")
    )
    flagged = records.join(
        broadcast_if_small(rejected, rejected.count()), "record", "left"
    )
    return flagged.withColumn("outcome", outcome)
