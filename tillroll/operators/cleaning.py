"""Column cleaning helpers that reject invalid arguments Spark would silently ignore."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tillroll.functions.columns import column


def require_columns(available: Sequence[str], required: Iterable[str]) -> None:
    """Raise ValueError if any required column is missing."""
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark treats NaN as non-null and greater than any other number."""
    floats = [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns(
        {name: F.when(~F.isnan(column(name)), column(name)) for name in floats}
    )


def fill_missing(
    df: DataFrame, values: Mapping[str, str | float], if_present: bool = False
) -> DataFrame:
    """Replace null and NaN in the given columns. Empty strings are preserved.

    Raises ValueError for a missing column unless `if_present` is set, and TypeError for a fill
    value that does not match the column type.
    """
    if not if_present:
        require_columns(df.columns, values)
    fill_exprs = {}
    for field in df.schema:
        if field.name not in values:
            continue
        fill_value = values[field.name]
        if not isinstance(
            field.dataType, StringType if isinstance(fill_value, str) else NumericType
        ):
            type_name = field.dataType.simpleString()
            raise TypeError(
                f"Cannot fill the {type_name} column {field.name} with {fill_value!r}"
            )
        fill_literal = F.lit(fill_value).cast(field.dataType)
        fill_exprs[field.name] = F.coalesce(column(field.name), fill_literal)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            fill_exprs[field.name] = F.nanvl(fill_exprs[field.name], fill_literal)
    return df.withColumns(fill_exprs)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the given columns, raising ValueError if any is missing."""
    require_columns(df.columns, cols)
    return df.drop(*cols)
