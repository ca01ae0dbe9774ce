"""Date helpers, including parsing of mixed-format date strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The source system uses two date formats: yyyy-MM-dd and M/d/yyyy. Year 0 is invalid.
_YEAR_FIRST = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_FIRST = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column, formats: Sequence[str] | None = None) -> Column:
    """Parse a string column as a date, returning null for malformed or invalid dates.

    Accepts yyyy-MM-dd and M/d/yyyy by default. The format is detected by regex and the value is
    then cast, because a failed `try_to_date` costs a Java exception per row. Pass `formats` to
    try other Spark datetime patterns in order.
    """
    if formats:
        return F.coalesce(*[F.try_to_date(text, pattern) for pattern in formats])
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    reordered = F.concat(F.substring(text, -4, 4), F.lit("-"), month_and_day)
    normalized = F.when(text.rlike(_YEAR_FIRST), text).when(
        text.rlike(_MONTH_FIRST), reordered
    )
    return normalized.try_cast("date")


def column_as_date(df: DataFrame, col_name: str) -> Column:
    """Return a column as a date, parsing strings and casting other types."""
    if isinstance(df.schema[col_name].dataType, StringType):
        return parse_date(F.col(col_name).cast("string"))
    return F.col(col_name).cast("date")


def month_index(date_col: Column) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by 1."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def utc_day(timestamp_col: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )
