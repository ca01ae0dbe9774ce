"""Profiling and reporting queries for the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import profile
from tillroll.operators.cleaning import nan_to_null
from tillroll.plans import catalog, loading
from tillroll.queries import sql
from tillroll.schemas import LISTINGS, STRING
from tillroll.sources.csv_files import MISSING_TOKENS, write_csv
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import listing_csv, listings, read_table

_COLUMN_NAMES = LISTINGS.fieldNames()
_LISTINGS = """(
    SELECT * REPLACE (
        IF(isnan(rating), NULL, rating) AS rating,
        IF(isnan(initial_price), NULL, initial_price) AS initial_price,
        IF(isnan(discount), NULL, discount) AS discount)
    FROM listings)"""
_COLUMN_INFO_SQL = " UNION ALL ".join(
    f"""SELECT {position} AS column_position, '{field.name}' AS column_name,
        '{field.dataType.simpleString()}' AS data_type,
        COUNT({field.name}) AS non_null_count, COUNT(*) AS n_rows FROM {_LISTINGS}"""
    for position, field in enumerate(LISTINGS, 1)
)


def repaired_sql(source: str) -> str:
    fill_exprs = ", ".join(
        f"COALESCE({c}, '{value}') AS {c}" for c, value in catalog.TEXT_FILLS.items()
    )
    return f"""
        SELECT * EXCLUDE (videos) REPLACE (COALESCE(discount, 0) AS discount, {fill_exprs})
        FROM {source}"""


def cleaned_sql(source: str) -> str:
    return f"""
        SELECT DISTINCT *, 2 AS quantity, initial_price * 2 AS total_amount
        FROM ({repaired_sql(source)})"""


def _order_by_sql(direction: str) -> str:
    return ", ".join(f"{name} {direction}" for name in _COLUMN_NAMES)


def catalog_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five listings, ordered by id and then by the remaining columns."""
    return profile.head(nan_to_null(listings(spark, data_dir)), _COLUMN_NAMES)


CATALOG_HEAD_SQL = (
    f"SELECT * FROM {_LISTINGS} ORDER BY {_order_by_sql('NULLS FIRST')} LIMIT 5"
)


def catalog_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five listings, ordered by id and then by the remaining columns."""
    return profile.tail(nan_to_null(listings(spark, data_dir)), _COLUMN_NAMES)


CATALOG_TAIL_SQL = f"""
SELECT * FROM (SELECT * FROM {_LISTINGS} ORDER BY {_order_by_sql("DESC NULLS LAST")} LIMIT 5)
ORDER BY {_order_by_sql("NULLS FIRST")}
"""


def catalog_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five listings in a single preview."""
    return profile.head_and_tail(nan_to_null(listings(spark, data_dir)), _COLUMN_NAMES)


CATALOG_HEAD_TAIL_SQL = f"""
SELECT side,
    CAST(ROW_NUMBER() OVER (PARTITION BY side ORDER BY {_order_by_sql("NULLS FIRST")}) AS INT)
        AS preview_position,
    * EXCLUDE (side)
FROM (SELECT 'head' AS side, * FROM ({CATALOG_HEAD_SQL})
      UNION ALL SELECT 'tail', * FROM ({CATALOG_TAIL_SQL}))
"""


def catalog_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the raw catalog."""
    return profile.shape(read_table(spark, data_dir, "listings"))


CATALOG_SHAPE_SQL = (
    f"SELECT COUNT(*) AS n_rows, {len(_COLUMN_NAMES)} AS n_columns FROM listings"
)


def catalog_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's position, data type and non-null count."""
    return profile.column_info(read_table(spark, data_dir, "listings"))


CATALOG_INFO_SQL = _COLUMN_INFO_SQL


def catalog_missing_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column before and after filling nulls."""
    return catalog.missing_before_after(listings(spark, data_dir))


CATALOG_MISSING_BEFORE_AFTER_SQL = f"""
SELECT column_name, n_rows - non_null_count AS missing_before, missing_after
FROM ({_COLUMN_INFO_SQL})
LEFT JOIN (
    UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) FROM ({repaired_sql(_LISTINGS)}))
    ON COLUMNS(*) INTO NAME column_name VALUE missing_after
) USING (column_name)
"""


def catalog_duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired catalog's duplicate count and its shape before and after cleaning."""
    return catalog.duplicate_summary(listings(spark, data_dir))


CATALOG_DUPLICATE_SUMMARY_SQL = f"""
SELECT rows_before, 24 AS columns_before, rows_before - rows_after AS duplicate_rows,
    rows_after, 23 AS columns_after
FROM (SELECT (SELECT COUNT(*) FROM listings) AS rows_before,
             (SELECT COUNT(*) FROM ({cleaned_sql(_LISTINGS)})) AS rows_after)
"""


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing catalog values, deduplicate rows, and add `quantity` and `total_amount`."""
    return catalog.clean_catalog(listings(spark, data_dir))


CLEAN_CATALOG_SQL = cleaned_sql(_LISTINGS)


def high_rated_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings rated above 4.5."""
    return catalog.high_rated_count(listings(spark, data_dir))


HIGH_RATED_COUNT_SQL = (
    f"SELECT COUNT(*) AS n_products FROM {_LISTINGS} WHERE rating > 4.5"
)


def product_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, price and rating of every listing."""
    return catalog.product_pricing(listings(spark, data_dir))


PRODUCT_PRICING_SQL = f"SELECT title, initial_price, rating FROM {_LISTINGS}"


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listing counts, ratings, discounts and amounts by seller in the cleaned catalog."""
    return catalog.seller_scorecard(catalog.clean_catalog(listings(spark, data_dir)))


SELLER_SCORECARD_SQL = f"""
SELECT seller_name, COUNT(*) AS n_listings, COUNT(*) FILTER (rating > 4.5) AS n_high_rated,
    AVG(rating) AS average_rating, AVG(discount) AS average_discount,
    SUM(total_amount) AS total_amount
FROM ({CLEAN_CATALOG_SQL})
GROUP BY seller_name
"""


def listing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing ids that remain duplicated after cleaning, with their conflicting columns."""
    return catalog.listing_conflicts(catalog.clean_catalog(listings(spark, data_dir)))


_DIFFERING = ", ".join(
    f"IF(COUNT(DISTINCT [{c}]) > 1, '{c}', NULL)" for c in _COLUMN_NAMES[1:-1]
)

LISTING_CONFLICTS_SQL = f"""
SELECT listing_id, COUNT(*) AS n_versions, concat_ws(', ', {_DIFFERING}) AS differing_columns,
    MIN(initial_price) AS lowest_price, MAX(initial_price) AS highest_price
FROM ({CLEAN_CATALOG_SQL})
WHERE listing_id IS NOT NULL GROUP BY 1 HAVING n_versions > 1
"""


def catalog_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog to CSV and read it back."""
    return write_csv(
        listings(spark, data_dir), new_scratch_path(spark, "export"), "listings"
    )


CATALOG_CSV_ROUND_TRIP_SQL = "SELECT * REPLACE ({}) FROM {}".format(
    ", ".join(
        f"NULLIF({f.name}, '') AS {f.name}" for f in LISTINGS if f.dataType == STRING
    ),
    _LISTINGS,
)


def catalog_csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from all values in the archived catalog export."""
    return loading.infer_listing_types(
        loading.drop_header_records(listing_csv(spark, data_dir))
    )


CATALOG_CSV_INFER_TYPES_SQL = f"""
WITH fields AS MATERIALIZED (
    FROM ({sql.csv_fields("listing_csv", _COLUMN_NAMES, MISSING_TOKENS)})
    WHERE record_no > 0 AND well_formed
)
""" + " UNION ALL ".join(
    f"""SELECT {position} AS column_position, '{name}' AS column_name,
        CASE WHEN bool_and(regexp_full_match({name}, '[+-]?[0-9]+')
                           AND TRY_CAST({name} AS BIGINT) IS NOT NULL) THEN 'bigint'
             WHEN bool_and(regexp_full_match(
                 {name}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
             ELSE 'string' END AS data_type,
        COUNT(*) AS non_null_count
    FROM fields WHERE {name} IS NOT NULL"""
    for position, name in enumerate(_COLUMN_NAMES, 1)
)
