"""Case- and accent-insensitive comparison of names and labels."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.columns import column

# Ignores both case and accents, as many databases do by default.
CASE_INSENSITIVE_COLLATION = "UNICODE_CI_AI"
BINARY_COLLATION = "UTF8_BINARY"


def with_collation(df: DataFrame, collation: str | None) -> DataFrame:
    """Apply a collation to all string columns, or return `df` unchanged if `collation` is None."""
    if collation is None:
        return df
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: F.collate(column(name), collation) for name in string_cols}
    )


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase then uppercase text, apply NFD normalization and strip combining marks.

    Converting case twice makes ß match SS and ı match I. Unicode normalization runs in Arrow
    because Spark has none, and its accent-insensitive collations ignore more than just accents.
    """

    @F.arrow_udf("string")
    def normalize_nfd(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    # Concatenate an empty string so the optimizer does not eliminate the lower() call.
    case_folded = F.upper(F.concat(F.lower(text), F.lit("")))
    return F.regexp_replace(normalize_nfd(case_folded), r"\p{M}", "")
