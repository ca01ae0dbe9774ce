"""Queries that build and incrementally update the star schema."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import cast_decimals_to_double
from tillroll.jobs import star as star_jobs
from tillroll.jobs.append import DeliveredOrderLines
from tillroll.jobs.merge import MergedCustomers, MergedOrderLines
from tillroll.operators import constraints
from tillroll.plans import star
from tillroll.plans.customers import CUSTOMER_RANKING_SQL, rank_by_sales
from tillroll.queries import sql
from tillroll.schemas import CUSTOMERS, ORDER_LINES, PRODUCTS, STAR_TABLES
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import line_feed, store_lines, write_output
from tillroll.sources.warehouse import (
    create_table,
    insert_into,
    create_scratch_database,
)

_ALL_LINES = "(FROM store_lines UNION ALL BY NAME FROM line_feed)"


def _build_valid_star_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Build customers, products and order lines, dropping rows that violate table constraints."""
    lines = store_lines(spark, data_dir)
    builders = (star.build_customers, star.build_products, star.build_order_lines)
    return [
        constraints.filter_valid_rows(build(lines), spec)
        for build, spec in zip(builders, STAR_TABLES)
    ]


def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension."""
    return star.build_customers(store_lines(spark, data_dir))


BUILD_CUSTOMERS_SQL = sql.dimension(CUSTOMERS)


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension."""
    return star.build_products(store_lines(spark, data_dir))


BUILD_PRODUCTS_SQL = sql.dimension(PRODUCTS)


def build_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order line fact table with parsed dates."""
    return star.build_order_lines(store_lines(spark, data_dir))


BUILD_ORDER_LINES_SQL = f"SELECT {sql.fact_columns()} FROM store_lines"


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the three star schema tables, and return written and rejected row counts."""
    database = create_scratch_database(spark, "star")
    return star_jobs.build_star_schema(store_lines(spark, data_dir), database)


STAR_SCHEMA_BUILD_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name,
        COUNT(*) FILTER (NOT {sql.violates_constraints(spec)}) AS n_rows,
        COUNT(*) FILTER ({sql.violates_constraints(spec)}) AS n_rejected
    FROM ({source_sql})"""
    for spec, source_sql in [
        (CUSTOMERS, sql.dimension(CUSTOMERS, keep_null=True)),
        (PRODUCTS, sql.dimension(PRODUCTS, keep_null=True)),
        (ORDER_LINES, "FROM store_lines"),
    ]
)


def star_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid rows into three new typed tables with constraint checks, and count the rows."""
    database = create_scratch_database(spark, "star")
    for spec, valid_df in zip(STAR_TABLES, _build_valid_star_tables(spark, data_dir)):
        create_table(spark, database, spec)
        insert_into(valid_df, database, spec)
    return star_jobs.star_row_counts(spark, database)


STAR_ROW_COUNTS_SQL = f"SELECT table_name, n_rows FROM ({STAR_SCHEMA_BUILD_SQL})"


def stored_star_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, register it in a new session and rank its customers using SQL."""
    warehouse = new_scratch_path(spark, "warehouse")
    database = f"shop_{uuid.uuid4().hex}"
    # Build under another name so the database is absent from the catalog, as in a new process.
    staging_database = create_scratch_database(
        spark, "star", f"{warehouse}/{database}.db"
    )
    star_jobs.build_star_schema(store_lines(spark, data_dir), staging_database)

    new_session = spark.newSession()
    new_session.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )
    star_jobs.register_star_schema(new_session, database, warehouse)
    ranked = cast_decimals_to_double(
        rank_by_sales(new_session.sql(CUSTOMER_RANKING_SQL))
    )
    columns = [
        "customer_id",
        "customer_name",
        "total_sales",
        "sales_rank",
        "above_average",
    ]
    write_output(ranked.select(columns), warehouse, "standing")
    return spark.read.parquet(f"{warehouse}/standing")


STORED_STAR_SESSION_SQL = f"""
WITH totals AS (
    SELECT customer_id, {sql.total("sales")} AS total
    FROM store_lines WHERE NOT {sql.violates_constraints(ORDER_LINES)} GROUP BY 1
)
SELECT customer_id, customer_name, {sql.double("total")} AS total_sales,
    RANK() OVER (ORDER BY total DESC NULLS LAST) AS sales_rank,
    COALESCE(total * n_totals > all_sales, FALSE) AS above_average
FROM totals JOIN ({BUILD_CUSTOMERS_SQL}) USING (customer_id),
    (SELECT COUNT(total)::INT AS n_totals, SUM(total) AS all_sales FROM totals)
WHERE NOT {sql.violates_constraints(CUSTOMERS)}
"""


def star_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lines and sales excluded from reports by a rejected customer or product."""
    customers, products, orders = _build_valid_star_tables(spark, data_dir)
    return cast_decimals_to_double(star.star_coverage(orders, customers, products))


STAR_COVERAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name,
        CASE WHEN {spec.key} IS NULL THEN 'missing' WHEN is_stored THEN 'matched' ELSE 'unknown'
            END AS status,
        COUNT(DISTINCT {spec.key}) AS n_ids, COUNT(*) AS n_lines,
        {sql.double(sql.total("sales"))} AS total_sales
    FROM store_lines LEFT JOIN (
        SELECT {spec.key}, NOT {sql.violates_constraints(spec)} AS is_stored FROM ({sql.dimension(spec)})
    ) USING ({spec.key})
    WHERE NOT {sql.violates_constraints(ORDER_LINES)} GROUP BY status"""
    for spec in (CUSTOMERS, PRODUCTS)
)


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicting attribute values per customer or product, and the value retained."""
    return star.dimension_conflicts(store_lines(spark, data_dir))


DIMENSION_CONFLICTS_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, {spec.key} AS entity_id, '{name}' AS attribute,
        COUNT(DISTINCT {name}) AS n_values, CAST(MAX({name}) AS VARCHAR) AS kept_value,
        COUNT(*) FILTER ({name} <> kept) AS n_other_lines
    FROM (SELECT *, MAX({name}) OVER (PARTITION BY {spec.key}) AS kept FROM store_lines)
    WHERE {spec.key} IS NOT NULL GROUP BY {spec.key} HAVING n_values > 1"""
    for spec in (CUSTOMERS, PRODUCTS)
    for name in spec.attributes
)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed messages that would violate the order lines' primary key or length limits."""
    feed = line_feed(spark, data_dir)
    existing_lines = store_lines(spark, data_dir)
    return constraints.constraint_violations(
        feed, ORDER_LINES, existing_lines, by=["message_id"]
    )


CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT message_id, '{violation}' AS violation, '{name}' AS column_name, COUNT(*) AS n_rows
    FROM line_feed WHERE {condition} GROUP BY message_id"""
    for violation, name, condition in [
        ("null_key", "row_id", "row_id IS NULL"),
        ("stored_key", "row_id", "row_id IN (SELECT row_id FROM store_lines)"),
        (
            "repeated_key",
            "row_id",
            "row_id IN (SELECT row_id FROM line_feed GROUP BY 1 HAVING COUNT(*) > 1)",
        ),
        *[
            ("too_long", c, f"length({c}) > {width}")
            for c, width in ORDER_LINES.widths.items()
        ],
    ]
)


def order_lines_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each delivery atomically and return the ledger of accepted and rejected deliveries."""
    table = DeliveredOrderLines(spark, new_scratch_path(spark, "deliveries"))
    table.initialize(store_lines(spark, data_dir))
    table.append(line_feed(spark, data_dir))
    return table.ledger()


ORDER_LINES_APPEND_SQL = f"""
WITH RECURSIVE feed AS MATERIALIZED (
    SELECT delivery_no, DENSE_RANK() OVER (ORDER BY delivery_no) AS turn,
        {sql.violates_constraints(ORDER_LINES)}
            OR COUNT(*) OVER (PARTITION BY row_id, delivery_no) > 1
            OR row_id IN (SELECT row_id FROM store_lines) AS flawed,
        list(DISTINCT delivery_no) OVER (PARTITION BY row_id) AS holders
    FROM line_feed
), ledger AS (
    SELECT 0::BIGINT AS turn, NULL::INT AS delivery_no, 0::BIGINT AS n_rows,
        0::BIGINT AS n_bad_rows, (SELECT COUNT(*) FROM store_lines) AS n_stored, []::INT[] AS taken
    UNION ALL
    SELECT turn, delivery_no, n_rows, n_bad_rows, n_stored + IF(n_bad_rows = 0, n_rows, 0),
        IF(n_bad_rows = 0, list_append(taken, delivery_no), taken)
    FROM (
        SELECT f.turn, f.delivery_no, l.n_stored, l.taken, COUNT(*) AS n_rows,
            COUNT(*) FILTER (f.flawed OR list_has_any(f.holders, l.taken)) AS n_bad_rows
        FROM ledger AS l JOIN feed AS f ON f.turn = l.turn + 1 GROUP BY ALL
    )
)
SELECT delivery_no, n_rows, n_bad_rows, n_bad_rows = 0 AS accepted, n_stored
FROM ledger WHERE turn > 0
"""


def order_lines_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored order lines and return the latest version of each line."""
    table = MergedOrderLines(spark, new_scratch_path(spark, "order-lines"))
    table.initialize(store_lines(spark, data_dir))
    table.merge(line_feed(spark, data_dir))
    return table.order_lines().drop("sent_at")


ORDER_LINES_UPSERT_SQL = f"""
SELECT {sql.fact_columns()}, message_id FROM {_ALL_LINES} WHERE row_id IS NOT NULL
QUALIFY 1 = ROW_NUMBER() OVER (
    PARTITION BY row_id ORDER BY sent_at DESC NULLS LAST, message_id DESC)
"""


def customers_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the customer dimension and return each row with its merge action."""
    table = MergedCustomers(spark, new_scratch_path(spark, "customers"))
    table.initialize(store_lines(spark, data_dir))
    table.merge(line_feed(spark, data_dir))
    return table.customers()


CUSTOMERS_MERGE_SQL = f"""
SELECT merged.*,
    CASE WHEN stored.customer_id IS NULL THEN 'inserted'
         WHEN merged IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM ({sql.dimension(CUSTOMERS, _ALL_LINES)}) AS merged
LEFT JOIN ({BUILD_CUSTOMERS_SQL}) AS stored ON merged.customer_id = stored.customer_id
"""
