"""Data quality checks on the flat sales table and its CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import cast_decimals_to_double
from tillroll.jobs.clean import clean_sales
from tillroll.jobs.reports import audit_sales
from tillroll.plans import loading, quality
from tillroll.plans.cleansing import NORMALIZED_COLUMNS
from tillroll.queries import sql
from tillroll.schemas import DATE_COLUMNS, DOUBLE, SALES_LINES, STRING
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import line_csv, store_lines

_NON_KEY_COLUMNS = ", ".join(SALES_LINES.fieldNames()[1:])


def classified_records_sql() -> str:
    """Build SQL that returns each archived sales record's string fields and `outcome` (null for headers)."""
    numeric_fields_valid = " AND ".join(
        f"""({field.name} IS NULL OR COALESCE(
            regexp_full_match({field.name}, '-?[0-9]+{"([.][0-9]+)?" * (field.dataType == DOUBLE)}')
            AND isfinite(TRY_CAST({field.name} AS {field.dataType.simpleString()})), FALSE))"""
        for field in SALES_LINES
        if field.dataType != STRING
    )
    return f"""
        SELECT *, CASE WHEN record_no <= 0 THEN NULL WHEN NOT well_formed THEN 'malformed'
                       WHEN {numeric_fields_valid} THEN 'loaded' ELSE 'bad_number' END AS outcome
        FROM ({sql.csv_fields("line_csv", SALES_LINES.fieldNames())})"""


def total_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all order lines."""
    return quality.total_records(store_lines(spark, data_dir))


TOTAL_RECORDS_SQL = "SELECT COUNT(*) AS total_records FROM store_lines"


def missing_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines with a null customer name."""
    return quality.missing_customer_names(store_lines(spark, data_dir))


MISSING_CUSTOMER_NAMES_SQL = """
SELECT COUNT(*) - COUNT(customer_name) AS missing_customer_name FROM store_lines
"""


def missing_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines with a null product name."""
    return quality.missing_product_names(store_lines(spark, data_dir))


MISSING_PRODUCT_NAMES_SQL = """
SELECT COUNT(*) - COUNT(product_name) AS missing_product_name FROM store_lines
"""


def loss_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with negative profit."""
    return quality.loss_lines(store_lines(spark, data_dir))


LOSS_LINES_SQL = "SELECT * FROM store_lines WHERE profit < 0"


def invalid_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with zero or negative sales."""
    return quality.invalid_sales_lines(store_lines(spark, data_dir))


INVALID_SALES_LINES_SQL = "SELECT * FROM store_lines WHERE sales <= 0"


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order IDs that appear on multiple lines, with their line counts."""
    return quality.repeated_order_ids(store_lines(spark, data_dir))


REPEATED_ORDER_IDS_SQL = """
SELECT order_id, COUNT(*) AS number_of_records
FROM store_lines GROUP BY 1 HAVING number_of_records > 1
"""


def double_entered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines that duplicate an earlier line in every column except the row ID."""
    return quality.double_entered_lines(store_lines(spark, data_dir))


DOUBLE_ENTERED_LINES_SQL = f"""
SELECT row_id, order_id, sales,
    MIN(row_id) OVER copies AS first_row_id, COUNT(*) OVER copies AS n_copies
FROM store_lines
WINDOW copies AS (PARTITION BY {_NON_KEY_COLUMNS})
QUALIFY row_id > first_row_id
"""


def shared_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order IDs associated with multiple customers."""
    return quality.shared_order_ids(store_lines(spark, data_dir))


SHARED_ORDER_IDS_SQL = """
SELECT order_id, COUNT(DISTINCT customer_id) AS n_customers, COUNT(customer_id) AS n_lines
FROM store_lines WHERE order_id IS NOT NULL GROUP BY 1 HAVING n_customers > 1
"""


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spelling variants of regions, categories and other labels, with the most frequent spelling."""
    return quality.label_variants(store_lines(spark, data_dir))


LABEL_VARIANTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS label, COUNT(*) AS n_lines,
        FIRST_VALUE({name}) OVER (
            PARTITION BY trim(regexp_replace({sql.folded(name)}, ' +', ' ', 'g'), ' ')
            ORDER BY COUNT(*) DESC, {name}) AS usual_label
    FROM store_lines GROUP BY {name} QUALIFY label <> usual_label"""
    for name in quality.LABEL_COLUMNS
)


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order-to-ship lead times in days and counts of missing or invalid dates per ship mode."""
    return quality.shipping_lead_times(store_lines(spark, data_dir))


SHIPPING_LEAD_TIMES_SQL = f"""
SELECT ship_mode, COUNT(*) AS n_lines, COUNT(*) FILTER (waited IS NULL) AS undated_lines,
    COUNT(*) FILTER (waited < 0) AS shipped_before_ordered,
    quantile_cont(waited, 0.5) FILTER (waited >= 0) AS median_days,
    quantile_cont(waited, 0.95) FILTER (waited >= 0) AS p95_days,
    MAX(waited) FILTER (waited >= 0) AS max_days
FROM (SELECT *, CAST(ship_date - order_date AS INT) AS waited
      FROM (SELECT {sql.fact_columns()} FROM store_lines))
GROUP BY 1
"""


def sales_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job end to end: write the flagged lines and return one row of counts."""
    return audit_sales(store_lines(spark, data_dir), new_scratch_path(spark, "audit"))


SALES_QUALITY_AUDIT_SQL = f"""
SELECT ({TOTAL_RECORDS_SQL}) AS total_records,
    ({MISSING_CUSTOMER_NAMES_SQL}) AS missing_customer_name,
    ({MISSING_PRODUCT_NAMES_SQL}) AS missing_product_name,
    (SELECT COUNT(*) FROM ({REPEATED_ORDER_IDS_SQL})) AS repeated_order_ids,
    (SELECT COUNT(*) FROM ({LOSS_LINES_SQL})) AS loss_lines,
    (SELECT COUNT(*) FROM ({INVALID_SALES_LINES_SQL})) AS invalid_sales_lines
"""


def sales_clean_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job end to end: normalize labels, parse dates and deduplicate order lines."""
    return clean_sales(store_lines(spark, data_dir), new_scratch_path(spark, "cleaned"))


SALES_CLEAN_RUN_SQL = """
SELECT MIN(row_id) AS row_id, {content}, COUNT(*) AS n_copies
FROM (SELECT * REPLACE ({labels}, {dates}) FROM (SELECT *, {counts} FROM store_lines) AS l)
GROUP BY {content}
""".format(
    content=_NON_KEY_COLUMNS,
    counts=", ".join(
        f"COUNT(*) OVER (PARTITION BY {c}) AS n_{c}" for c in NORMALIZED_COLUMNS
    ),
    labels=", ".join(
        f"""FIRST_VALUE(l.{c}) OVER (
            PARTITION BY trim({sql.folded(f"l.{c}")}, ' ') ORDER BY n_{c} DESC, l.{c}) AS {c}"""
        for c in NORMALIZED_COLUMNS
    ),
    dates=", ".join(f"{sql.parse_date(c)} AS {c}" for c in DATE_COLUMNS),
)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return received, rejected and loaded record counts and loaded sales per export file."""
    return cast_decimals_to_double(loading.reconcile_sales(line_csv(spark, data_dir)))


LOAD_RECONCILIATION_SQL = f"""
SELECT file_name, COUNT(outcome) AS n_records,
    COUNT(*) FILTER (outcome = 'malformed') AS n_malformed,
    COUNT(*) FILTER (outcome = 'bad_number') AS n_bad_number,
    COUNT(*) FILTER (outcome = 'loaded') AS n_loaded,
    {sql.double(sql.total("CASE WHEN outcome = 'loaded' THEN TRY_CAST(sales AS DOUBLE) END"))}
        AS loaded_sales
FROM ({classified_records_sql()})
GROUP BY file_name
"""
