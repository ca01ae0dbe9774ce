"""Write the star schema and run the customer queries against it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import sql_string_literal, quoted
from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators.aggregates import build_dimension
from tillroll.operators.cleaning import require_columns
from tillroll.operators.constraints import (
    DUPLICATE_KEY,
    Check,
    reject_reason,
    row_checks,
)
from tillroll.operators.joins import broadcast_if_small, lookup_join, union_all
from tillroll.operators.profile import find_duplicate_keys, row_count
from tillroll.plans import customers as questions
from tillroll.plans.star import build_customers, build_order_lines
from tillroll.schemas import (
    CUSTOMERS,
    ORDER_LINES,
    PRODUCTS,
    SALES_LINES,
    STAR_TABLES,
    STRING,
    TableSpec,
    build_schema,
)
from tillroll.session import run_concurrently
from tillroll.sources import folders
from tillroll.sources.scratch import checkpoint
from tillroll.sources.warehouse import (
    create_database,
    create_table,
    qualified_table_name,
    replace_rows,
    replace_table,
    table_location,
    use_database,
)

CUSTOMER_QUESTIONS = {
    "top_customers": questions.top_customers,
    "bottom_customers": questions.bottom_customers,
    "single_order": questions.single_order_customers,
    "above_average": questions.above_average_customer_names,
    "highest_order_value": questions.customer_max_sale,
}

_REJECTED_LINES = TableSpec(
    "order_lines_rejected",
    build_schema(ORDER_LINES.schema, reject_reason=STRING),
    ORDER_LINES.key,
)
# These two tables are written together, as sibling partitions of one folder in their database.
_LINES_FOLDER = "judged_lines"
_FOLDERS = {
    ORDER_LINES.name: f"{_LINES_FOLDER}/verdict=stored",
    _REJECTED_LINES.name: f"{_LINES_FOLDER}/verdict=rejected",
}


def build_star_schema(lines: DataFrame, database: str) -> DataFrame:
    """Write `customers`, `products` and `order_lines`, and return `n_rows` and `n_rejected`.

    Rows that violate a key or length constraint go to `<table>_rejected` with the reason.
    Tables are validated independently, so a line is kept even if its customer was rejected. Each
    table is fully overwritten, which makes the job idempotent.
    """
    spark = lines.sparkSession
    require_columns(lines.columns, SALES_LINES.fieldNames())
    create_database(spark, database)
    run_concurrently(
        spark,
        [
            partial(store_dimension, lines, database, CUSTOMERS),
            partial(store_dimension, lines, database, PRODUCTS),
            partial(_write_order_lines, lines, database),
        ],
    )

    def get_row_counts(table: str) -> DataFrame:
        rejected_count = row_count(
            spark.table(qualified_table_name(database, f"{table}_rejected"))
        )
        return _count_table_rows(spark, database, table).withColumn(
            "n_rejected", rejected_count.scalar()
        )

    return union_all([get_row_counts(spec.name) for spec in STAR_TABLES])


def store_dimension(lines: DataFrame, database: str, spec: TableSpec) -> None:
    """Build a dimension from the sales lines, and overwrite its table and its `_rejected` table."""
    dimension = checkpoint(build_dimension(lines, spec.key, spec.attributes))
    validated = dimension.withColumn("reject_reason", reject_reason(row_checks(spec)))
    is_valid = F.col("reject_reason").isNull()
    run_concurrently(
        dimension.sparkSession,
        [
            partial(replace_rows, validated.filter(is_valid), database, spec),
            partial(
                replace_table,
                validated.filter(~is_valid),
                database,
                f"{spec.name}_rejected",
            ),
        ],
    )


def store_judged_lines(judged: DataFrame, database: str) -> None:
    """Overwrite `order_lines` and its `_rejected` table, which gets lines with a `reject_reason`.

    Both are written in one pass without a shuffle. Files are partitioned by year and sorted by
    date, so Parquet statistics let a date filter skip whole files and most of the remaining data.
    """
    spark = judged.sparkSession
    status = F.when(F.isnull("reject_reason"), "stored").otherwise("rejected")
    partition_keys = {"verdict": status, "order_year": F.year("order_date")}
    df = judged.select(_REJECTED_LINES.columns).withColumns(partition_keys)
    writer = df.sortWithinPartitions(*partition_keys, "order_date").write.partitionBy(
        *partition_keys
    )
    location = table_location(spark, database, _LINES_FOLDER)
    writer.option("partitionOverwriteMode", "static").parquet(location, "overwrite")
    for spec in (ORDER_LINES, _REJECTED_LINES):
        create_table(spark, database, spec, _FOLDERS[spec.name])
        location_sql = sql_string_literal(
            table_location(spark, database, _FOLDERS[spec.name])
        )
        spark.sql(
            f"ALTER TABLE {qualified_table_name(database, spec.name)} SET LOCATION {location_sql}"
        )


def register_star_schema(
    spark: SparkSession, database: str, warehouse: str | None = None
) -> None:
    """Register a star schema written by an earlier session and make it the current database.

    No metastore is needed: the tables are declared over `<warehouse>/<database>.db`, by default in
    this session's warehouse folder. No data is written. Raises FileNotFoundError if the database
    or a table is missing, or if a table was only partially written.
    """
    if warehouse is None and spark.catalog.databaseExists(quoted(database)):
        location = table_location(spark, database, "")
    else:
        location = f"{warehouse or spark.conf.get('spark.sql.warehouse.dir')}/{database.lower()}.db"
    if not folders.exists(spark, location):
        raise FileNotFoundError(f"No database {database} is stored at {location}")
    for spec in STAR_TABLES:
        output_root = _FOLDERS.get(spec.name, spec.name).partition("/")[0]
        if not folders.exists(spark, f"{location}/{output_root}/_SUCCESS"):
            raise FileNotFoundError(
                f"The database at {location} has no table {spec.name}"
            )

    create_database(spark, database, location)
    if not folders.is_same_path(spark, location, table_location(spark, database, "")):
        raise ValueError(
            f"This session already knows another database named {database}"
        )
    for spec in STAR_TABLES:
        create_table(spark, database, spec, _FOLDERS.get(spec.name))
    use_database(spark, database)


def star_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """Return `n_rows` for each table of the star schema."""
    return union_all(
        [_count_table_rows(spark, database, spec.name) for spec in STAR_TABLES]
    )


def answer_customer_questions(lines: DataFrame, database: str) -> DataFrame:
    """Write customers and order lines, without length constraints, and query those tables.

    Each result is written to a table named after its query. Returns the union of all results as
    `question, customer_id, customer_name, answer`. A rerun overwrites every table.
    """
    spark = lines.sparkSession
    create_database(spark, database)
    orders, customers = run_concurrently(
        spark,
        [
            partial(
                replace_table, build_order_lines(lines), database, ORDER_LINES.name
            ),
            partial(replace_table, build_customers(lines), database, CUSTOMERS.name),
        ],
    )

    def run_query(query_name: str) -> DataFrame:
        result = cast_decimals_to_double(
            CUSTOMER_QUESTIONS[query_name](orders, customers)
        )
        stored = replace_table(result, database, query_name)
        metric = F.col(stored.columns[-1]).cast("double").alias("answer")
        return stored.select(
            F.lit(query_name).alias("question"), *stored.columns[:-1], metric
        )

    totals = questions.sales_per_customer(orders).persist()
    try:
        return union_all(
            run_concurrently(spark, [partial(run_query, q) for q in CUSTOMER_QUESTIONS])
        )
    finally:
        totals.unpersist()


def _count_table_rows(spark: SparkSession, database: str, table: str) -> DataFrame:
    count_df = row_count(spark.table(qualified_table_name(database, table)))
    return count_df.select(F.lit(table).alias("table_name"), "n_rows")


def _write_order_lines(lines: DataFrame, database: str) -> None:
    """Validate and write the order lines.

    Only keys are shuffled to find duplicates, and the join back is skipped if there are none.
    """
    key = ORDER_LINES.key
    df = build_order_lines(lines)
    checks = row_checks(ORDER_LINES)
    duplicates = find_duplicate_keys(
        df.filter(F.col(key).isNotNull()), [key], "n_copies"
    )
    if n_duplicates := duplicates.count():
        df = lookup_join(
            df, broadcast_if_small(checkpoint(duplicates), n_duplicates), [key], "left"
        )
        checks.append(Check(DUPLICATE_KEY, key, F.col("n_copies").isNotNull()))
    store_judged_lines(df.withColumn("reject_reason", reject_reason(checks)), database)
