"""Exact arithmetic on monetary amounts stored as doubles.

Floating-point sums depend on row order, which could make customer rankings nondeterministic.
Each amount is therefore rounded to four decimal places (half away from zero) and summed
exactly. Reports cast back to double as their final step.

Amounts and totals must stay below 9e18 currency units, or the sum fails regardless of ANSI mode.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.columns import quoted

MONEY = DecimalType(23, 4)

# Sized so that a count times a MONEY value fits Spark's maximum decimal precision of 38.
_COUNT = DecimalType(14, 0)

# The WHEN branch handles amounts with at most four decimals, detectable in doubles below 1e11.
_EXACT_SUM = """
    IF(greatest(abs(sum({x})), max(abs({x}))) >= 9e18,
        raise_error('Amounts overflow an exact sum'), sum(bigint({x})))
    + 0.0001BD * sum(
        CASE WHEN rint({x} * 1e4) / 1e4 = {x} AND abs({x}) < 1e11
            THEN bigint(rint({x} * 1e4)) - bigint({x}) * 10000
            ELSE bigint((CAST({x} AS {money}) - bigint({x})) * 10000)
        END)
"""


def exact_sum(col_name: str) -> Column:
    """Return the exact sum of a double column as MONEY, or null if it has no non-null values.

    Equivalent to summing `cast(MONEY)` but about three times as fast: whole units and
    ten-thousandths are summed as separate integers, and only amounts with more than four
    decimal places incur a decimal cast.
    """
    return F.expr(
        _EXACT_SUM.format(x=quoted(col_name), money=MONEY.simpleString())
    ).cast(MONEY)


def sum_money(col_name: str) -> Column:
    """Sum a column that already has the MONEY type."""
    return F.sum(col_name).cast(MONEY)


def round_to_cents(total: Column | str) -> Column:
    """Round an exact total to two decimal places, half away from zero."""
    return F.round(total, 2)


def mean_to_cents(total: Column, count: Column) -> Column:
    """Return `total / count` rounded once to two decimal places, or null if `count` is 0.

    Decimal division already rounds, which could push a mean just under half a cent up to it.
    To avoid double rounding, the total is first truncated to divide exactly at three decimals.
    """
    divisor = F.when(count > 0, count.cast(_COUNT))
    remainder = total % (divisor * F.lit(Decimal("0.001")))
    return round_to_cents((total - remainder) / divisor)


def exceeds_mean(amount: Column, total: Column, count: Column) -> Column:
    """Check whether an amount is strictly greater than `total / count`, without dividing."""
    return amount.cast(MONEY) * count.cast(_COUNT) > total


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double for final report output."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
