"""Parse raw CSV records into typed rows.

Parsers take records with `file_name` and `raw_text` and preserve every record: an invalid
record gets a `reject_reason` instead of being dropped.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillroll.functions.columns import column
from tillroll.functions.dates import parse_date
from tillroll.functions.money import exact_sum
from tillroll.functions.numerals import PLAIN, SCIENTIFIC, parse_number
from tillroll.operators.aggregates import summarize
from tillroll.operators.cleaning import require_columns
from tillroll.operators.profile import infer_types
from tillroll.schemas import DATE_COLUMNS, LISTINGS, SALES_LINES
from tillroll.sources.csv_files import MALFORMED, MISSING_TOKENS, split_records
from tillroll.sources.csv_records import REJECT_REASON
from tillroll.sources.scratch import staged

BAD_NUMBER = "bad_number"


def drop_header_records(archive: DataFrame) -> DataFrame:
    """Drop each file's header record from an archived export."""
    return archive.filter(F.col("record_no") > 0)


@contextmanager
def sorted_out(
    parsed: DataFrame, columns: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield valid rows and rejected raw records, staging the input so it is parsed only once."""
    is_rejected = F.col(REJECT_REASON).isNotNull()
    pruned = parsed.withColumn("raw_text", F.when(is_rejected, F.col("raw_text")))
    with staged(pruned, "parsed") as staged_records:
        yield (
            staged_records.filter(~is_rejected).select(
                [column(name) for name in columns]
            ),
            staged_records.filter(is_rejected).select(
                "file_name", "raw_text", REJECT_REASON
            ),
        )


def parse_sales_fields(
    records: DataFrame, header: Sequence[str] = tuple(SALES_LINES.fieldNames())
) -> DataFrame:
    """Parse records into the flat sales table's columns, leaving dates as strings.

    A record is rejected if a non-null numeric field is not in plain decimal notation, so that
    amounts are never silently lost.
    """
    require_columns(header, SALES_LINES.fieldNames())
    numeric_cols = {
        field.name: parse_number(F.col(field.name), field.dataType, PLAIN)
        for field in SALES_LINES
        if isinstance(field.dataType, NumericType)
    }
    parse_errors = [
        F.col(name).isNotNull() & value.isNull() for name, value in numeric_cols.items()
    ]
    reason = F.coalesce(
        REJECT_REASON, F.when(reduce(operator.or_, parse_errors), BAD_NUMBER)
    )
    return split_records(records, header).withColumns(
        {REJECT_REASON: reason, **numeric_cols}
    )


def parse_sales(
    records: DataFrame, header: Sequence[str], date_formats: Sequence[str] | None = None
) -> DataFrame:
    """Apply `parse_sales_fields` and parse dates. Invalid dates are set to null, not rejected."""
    date_cols = {name: parse_date(F.col(name), date_formats) for name in DATE_COLUMNS}
    return parse_sales_fields(records, header).withColumns(date_cols)


def parse_listings(
    records: DataFrame, header: Sequence[str] = tuple(LISTINGS.fieldNames())
) -> DataFrame:
    """Parse catalog records. Invalid numbers become null; unknown columns remain strings."""
    numeric_cols = {
        field.name: parse_number(F.col(field.name), field.dataType, SCIENTIFIC)
        for field in LISTINGS
        if field.name in header and isinstance(field.dataType, NumericType)
    }
    return split_records(records, header, MISSING_TOKENS).withColumns(numeric_cols)


def infer_listing_types(
    records: DataFrame, header: Sequence[str] = tuple(LISTINGS.fieldNames())
) -> DataFrame:
    """Infer each catalog column's data type from its values."""
    valid = split_records(records, header, MISSING_TOKENS).filter(
        F.col(REJECT_REASON).isNull()
    )
    return infer_types(valid.select([column(name) for name in header]))


def reconcile_sales(archive: DataFrame) -> DataFrame:
    """Return received, rejected and loaded record counts and loaded sales per archived file.

    Headers are kept in the input so that files with no data records still appear in the result.
    """
    status = F.when(F.col("record_no") > 0, F.coalesce(REJECT_REASON, F.lit("loaded")))
    return summarize(
        parse_sales_fields(archive).withColumn(
            "sales", F.when(status == "loaded", F.col("sales"))
        ),
        ["file_name"],
        n_records=F.count(status),
        n_malformed=F.count_if(status == MALFORMED),
        n_bad_number=F.count_if(status == BAD_NUMBER),
        n_loaded=F.count_if(status == "loaded"),
        loaded_sales=exact_sum("sales"),
    )
