"""Strict parsing of numeric strings.

Spark's casts also accept surrounding whitespace, `NaN`, `1d` and similar values. In an export
these indicate corrupt data, so strings are validated against a regex before casting.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType


class NumberFormat(NamedTuple):
    """Regex patterns for valid integer and fractional numbers."""

    whole: str
    fractional: str


PLAIN = NumberFormat(whole=r"\A-?[0-9]+\z", fractional=r"\A-?[0-9]+(\.[0-9]+)?\z")
SCIENTIFIC = NumberFormat(
    whole=r"\A[+-]?[0-9]+\z",
    fractional=r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
)


def parse_number(
    text: Column, data_type: DataType, number_format: NumberFormat
) -> Column:
    """Parse a string column as `data_type`, returning null for malformed or out-of-range values."""
    number = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(number_format.whole), number)
    return F.when(
        text.rlike(number_format.fractional) & (F.abs(number) < float("inf")), number
    )
