"""Helpers to quote and normalize column names and avoid re-evaluating expensive expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Return the column with this exact name; `F.col` would treat a dot as nested field access."""
    return F.col(quoted(name))


def snake_case(header: str) -> str:
    """A raw header as a column name: `Sub-Category` becomes `sub_category`."""
    return re.sub(r"[\W_]+", "_", header).strip("_").lower()


def deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Return unique column names, suffixing empty or duplicate names with their position."""
    names = []
    for position, name in enumerate(header, 1):
        while not name or name.lower() in map(str.lower, names):
            name = f"{name}_{position}"
        names.append(name)
    return names


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expression so the optimizer does not inline it into downstream filters and joins.

    The result is a single-row generator, so it must be selected as a top-level column.
    """
    return F.explode(F.array(expr))
