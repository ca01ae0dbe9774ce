"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from collections.abc import Sequence

from tillroll.schemas import DATE_COLUMNS, ORDER_LINES, TableSpec

CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
CSV_FIELDS_EXPR = f"""[
    CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
    FOR x IN regexp_extract_all(raw_text || ',', '({CSV_FIELD_PATTERN}),', 1)
]"""


def amount(expr: str) -> str:
    """Cast a double to a decimal with scale 4, via VARCHAR to avoid floating-point rounding errors."""
    return f"CAST(CAST({expr} AS VARCHAR) AS DECIMAL(23, 4))"


def total(expr: str) -> str:
    return f"SUM({amount(expr)})"


def double(decimal_expr: str) -> str:
    return f"CAST(CAST({decimal_expr} AS VARCHAR) AS DOUBLE)"


def cents(decimal_expr: str) -> str:
    return double(f"ROUND({decimal_expr}, 2)")


def mean_cents(expr: str) -> str:
    """Compute the exact mean rounded to two decimal places, using integer arithmetic."""
    scaled_sum = f"CAST({total(expr)} * 10000 AS HUGEINT)"
    count = f"NULLIF(COUNT({expr}), 0)"
    return f"(SIGN({scaled_sum}) * ((ABS({scaled_sum}) + 50 * {count}) // (100 * {count})) / 100)"


def parse_date(expr: str) -> str:
    """Parse a yyyy-MM-dd or M/d/yyyy string as a date. Invalid values become null."""
    return f"""CAST(CASE
        WHEN {expr} LIKE '0000%' OR {expr} LIKE '%0000' THEN NULL
        WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_strptime({expr}, '%Y-%m-%d')
        WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
            THEN try_strptime({expr}, '%m/%d/%Y')
        END AS DATE)"""


def folded(expr: str) -> str:
    """Uppercase a string and strip accents. DuckDB does not uppercase ß to SS by itself."""
    return f"strip_accents(upper(replace(lower({expr}), 'ß', 'ss')))"


def fact_columns() -> str:
    """Build the SELECT list for the order line fact table."""
    return ", ".join(
        f"{parse_date(c)} AS {c}" if c in DATE_COLUMNS else c
        for c in ORDER_LINES.columns
    )


def dimension(
    spec: TableSpec, source: str = "store_lines", keep_null: bool = False
) -> str:
    max_exprs = ", ".join(f"MAX({name}) AS {name}" for name in spec.attributes)
    where_clause = "" if keep_null else f"WHERE {spec.key} IS NOT NULL"
    return f"SELECT {spec.key}, {max_exprs} FROM {source} {where_clause} GROUP BY {spec.key}"


def violates_constraints(spec: TableSpec) -> str:
    """Build a predicate matching rows with a null key or a string that exceeds its column width."""
    too_long = " OR ".join(
        f"length({name}) > {width}" for name, width in spec.widths.items()
    )
    return f"COALESCE({spec.key} IS NULL OR {too_long}, FALSE)"


def csv_fields(
    archive_table: str, columns: Sequence[str], null_values: Sequence[str] = ()
) -> str:
    """Build a query that parses archived CSV records into string columns and a `well_formed` flag."""
    null_tokens = ", ".join(f"'{token}'" for token in ("", *null_values))
    fields = ", ".join(
        f"CASE WHEN f[{position}] NOT IN ({null_tokens}) THEN f[{position}] END AS {name}"
        for position, name in enumerate(columns, 1)
    )
    return f"""
        SELECT file_name, record_no, {fields},
            regexp_full_match(raw_text, '{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*') AND len(f) = {len(columns)}
                AS well_formed
        FROM (SELECT *, {CSV_FIELDS_EXPR} AS f FROM {archive_table})"""
