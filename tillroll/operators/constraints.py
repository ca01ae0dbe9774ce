"""Checks for primary key and string length constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.aggregates import summarize
from tillroll.operators.joins import lookup_join, semi_join_batch_keys
from tillroll.schemas import TableSpec

NULL_KEY = "null_key"
DUPLICATE_KEY = "repeated_key"
EXISTING_KEY = "stored_key"
TOO_LONG = "too_long"


class ConstraintError(ValueError):
    """Raised when rows violate a table's primary key or length constraints."""


class Check(NamedTuple):
    """A violation type, the column it applies to, and a predicate that matches violating rows."""

    violation: str
    column_name: str
    broken: Column


def row_checks(spec: TableSpec) -> list[Check]:
    """Return the row-level checks. Lengths are measured in code points, including spaces."""
    length_checks = [
        Check(TOO_LONG, name, F.length(name) > limit)
        for name, limit in spec.widths.items()
    ]
    return [Check(NULL_KEY, spec.key, F.col(spec.key).isNull()), *length_checks]


def reject_reason(checks: Sequence[Check]) -> Column:
    """A row's violations as text, such as `null_key:row_id, too_long:order_id`; null if none."""
    labels = [
        F.when(check.broken, f"{check.violation}:{check.column_name}")
        for check in checks
    ]
    return F.nullif(F.concat_ws(", ", *labels), F.lit(""))


def filter_valid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return rows that have a non-null key and satisfy the length limits."""
    return df.filter(reject_reason(row_checks(spec)).isNull())


def constraint_violations(
    df: DataFrame,
    spec: TableSpec,
    existing: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows that violate constraints, grouped by the `by` columns, violation and column.

    `existing` holds the rows already in the target table. A row is counted once per violation.
    """
    key = spec.key
    keys = summarize(
        df.filter(F.col(key).isNotNull()), [key], _repeated=F.count("*") > 1
    )
    if existing is None:
        keys = keys.withColumn("_stored", F.lit(False))
    else:
        existing_keys = semi_join_batch_keys(existing.select(key), df, key).distinct()
        keys = keys.join(existing_keys.withColumn("_stored", F.lit(True)), key, "left")
    conflicting_keys = keys.filter(F.col("_repeated") | F.col("_stored"))

    checks = [
        *row_checks(spec),
        Check(DUPLICATE_KEY, key, F.col("_repeated")),
        Check(EXISTING_KEY, key, F.col("_stored")),
    ]
    results = [
        F.when(c.broken, F.struct(F.lit(c.violation), F.lit(c.column_name)))
        for c in checks
    ]
    violations = F.inline(F.array_compact(F.array(results))).alias(
        "violation", "column_name"
    )
    violation_rows = lookup_join(df, conflicting_keys, [key], "left").select(
        *by, violations
    )
    return summarize(violation_rows, violation_rows.columns, n_rows=F.count("*"))
