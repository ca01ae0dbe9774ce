"""Run Tillroll's jobs and queries from the command line."""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.text import CASE_INSENSITIVE_COLLATION, with_collation
from tillroll.jobs import catalog, clean, history, load, reports, star
from tillroll.jobs.append import DeliveredOrderLines
from tillroll.jobs.merge import MergedCustomers, MergedOrderLines
from tillroll.jobs.warehouse import build_warehouse
from tillroll.models.losses import train_and_score
from tillroll.plans.views import create_views
from tillroll.queries import all_queries
from tillroll.schemas import STAR_TABLES
from tillroll.session import build_session
from tillroll.streaming.feed import FeedJob, read_feed
from tillroll.streaming.ingest import OrderLineIngest
from tillroll.streaming.monitor import QualityMonitor
from tillroll.streaming.totals import CustomerLeaderboard, MonthlySales

_TABLE_HELP = (
    "a Parquet path, which must contain a slash, or the name of a catalog table"
)
_HELP = {
    "collation": f"compare text by this collation; {CASE_INSENSITIVE_COLLATION} ignores case and accents",
    "csv_folder": "folder of CSV files, each with a header",
    "customers": f"the customer dimension: {_TABLE_HELP}",
    "data_dir": "folder that holds store_lines.parquet and the other tables",
    "database": "catalog database; a job that writes creates it if it is absent",
    "every": "keep running at this interval, such as '5 minutes', instead of catching up once",
    "feed": f"messages with new and corrected lines: {_TABLE_HELP}",
    "feed_folder": "folder in which Parquet files of messages arrive",
    "name": "a name from list-queries",
    "output": "folder that receives the job's outputs",
    "sales": f"the flat sales table: {_TABLE_HELP}",
    "save_to": "write the whole result as Parquet to this new path",
    "source": f"a database that build-star stored, or the flat sales table: {_TABLE_HELP}",
    "statement": "may name customers, products and order_lines and, over the flat table, also "
    "sales_lines and sales_export",
    "store": "folder that holds the job's tables; give the same one to resume",
    "table": "name of the table that receives the rows",
    "warehouse": "folder that holds <database>.db, if not the session's warehouse folder",
}


def clean_catalog(spark: SparkSession, csv_folder: str, output: str) -> DataFrame:
    """Profile and clean catalog CSV files, and export them as CSV."""
    return catalog.clean_catalog_files(spark, csv_folder, output)


def convert_catalog(spark: SparkSession, csv_folder: str, output: str) -> DataFrame:
    """Convert catalog CSV files to a typed Parquet table."""
    return catalog.convert_catalog(spark, csv_folder, output)


def load_sales(
    spark: SparkSession, csv_folder: str, database: str, collation=None
) -> DataFrame:
    """Load the CSV export of order lines into the flat sales table."""
    return load.load_sales(spark, csv_folder, database, collation=collation)


def load_csv(
    spark: SparkSession, csv_folder: str, database: str, table: str
) -> DataFrame:
    """Load arbitrary CSV files into a table, inferring the schema from all values."""
    return load.load_csv(spark, csv_folder, database, table)


def csv_to_star(spark: SparkSession, csv_folder: str, database: str) -> DataFrame:
    """Build the star schema and leaderboard from the CSV export, reconciling every record."""
    return build_warehouse(spark, csv_folder, database)


def clean_sales(spark: SparkSession, sales: str, output: str) -> DataFrame:
    """Normalize labels, parse dates and deduplicate order lines."""
    return clean.clean_sales(_read(spark, sales), output)


def audit(spark: SparkSession, sales: str, output: str) -> DataFrame:
    """Run data quality checks on the flat sales table and write the flagged lines."""
    return reports.audit_sales(_read(spark, sales), output)


def report(spark: SparkSession, sales: str, output: str, collation=None) -> DataFrame:
    """Write all sales reports."""
    return reports.write_sales_reports(
        with_collation(_read(spark, sales), collation), output
    )


def case_blind_report(spark: SparkSession, sales: str, output: str) -> DataFrame:
    """Write case- and accent-insensitive extracts and aggregate reports."""
    return reports.write_case_insensitive_reports(_read(spark, sales), output)


def build_star(spark: SparkSession, sales: str, database: str) -> DataFrame:
    """Validate and write the customer, product and order line tables."""
    return star.build_star_schema(_read(spark, sales), database)


def customer_insights(spark: SparkSession, sales: str, database: str) -> DataFrame:
    """Write the customer and order line tables, and run the five customer queries."""
    return star.answer_customer_questions(_read(spark, sales), database)


def customer_history(spark: SparkSession, sales: str, output: str) -> DataFrame:
    """Write the SCD Type 2 customer dimension and the order lines that reference it."""
    return history.build_customer_history(_read(spark, sales), output)


def audit_restatements(
    spark: SparkSession, sales: str, feed: str, output: str
) -> DataFrame:
    """Report how each delivery restates the monthly totals, and write the changed lines."""
    return history.audit_restatements(_read(spark, sales), _read(spark, feed), output)


def append_deliveries(
    spark: SparkSession, sales: str, feed: str, store: str
) -> DataFrame:
    """Atomically append each new delivery to the order lines table."""
    table = DeliveredOrderLines(spark, store)
    table.initialize(_read(spark, sales))
    table.append(_read(spark, feed))
    return table.ledger().orderBy("delivery_no")


def merge_lines(spark: SparkSession, sales: str, feed: str, store: str) -> DataFrame:
    """Upsert new and corrected lines into the order lines table."""
    table = MergedOrderLines(spark, store)
    table.initialize(_read(spark, sales))
    table.merge(_read(spark, feed))
    return table.order_lines()


def merge_customers(
    spark: SparkSession, sales: str, feed: str, store: str
) -> DataFrame:
    """Refresh the customer dimension from new lines."""
    table = MergedCustomers(spark, store)
    table.initialize(_read(spark, sales))
    table.merge(_read(spark, feed))
    return table.customers()


def score_losses(spark: SparkSession, sales: str, output: str) -> DataFrame:
    """Train and save the loss classifier, and score the lines after the training period."""
    return train_and_score(_read(spark, sales), output)


def stream_ingest(
    spark: SparkSession, feed_folder: str, store: str, every=None
) -> DataFrame:
    """Validate, cast and ingest each incoming message exactly once."""
    return _run_stream(OrderLineIngest(spark, store), feed_folder, every)


def stream_quality(
    spark: SparkSession, feed_folder: str, store: str, every=None
) -> DataFrame:
    """Maintain daily counts of messages and their data quality issues."""
    return _run_stream(QualityMonitor(spark, store), feed_folder, every)


def stream_trend(
    spark: SparkSession, sales: str, feed_folder: str, store: str, every=None
) -> DataFrame:
    """Incrementally update the monthly sales trend."""
    return _run_stream(
        MonthlySales(spark, store, _read(spark, sales)), feed_folder, every
    )


def stream_leaderboard(
    spark: SparkSession, customers: str, feed_folder: str, store: str, every=None
) -> DataFrame:
    """Maintain a live leaderboard of the customers in the dimension table."""
    return _run_stream(
        CustomerLeaderboard(spark, store, _read(spark, customers)), feed_folder, every
    )


def query(spark: SparkSession, name: str, data_dir: str, save_to=None) -> DataFrame:
    """Run a predefined query against a data directory."""
    result_df = all_queries()[name](spark, data_dir)
    if save_to is None:
        return result_df
    result_df.write.parquet(save_to)
    return spark.read.parquet(save_to)


def sql(
    spark: SparkSession, source: str, statement: str, warehouse=None, collation=None
) -> DataFrame:
    """Run a Spark SQL statement against a stored star schema or the flat sales table."""
    if "/" in source or spark.catalog.tableExists(source):
        create_views(with_collation(_read(spark, source), collation))
    else:
        star.register_star_schema(spark, source, warehouse)
        for spec in STAR_TABLES:
            spark.catalog.dropTempView(spec.name)
            if collation:
                with_collation(spark.table(spec.name), collation).createTempView(
                    spec.name
                )
    return spark.sql(statement)


COMMANDS = (
    clean_catalog,
    convert_catalog,
    load_sales,
    load_csv,
    csv_to_star,
    clean_sales,
    audit,
    report,
    case_blind_report,
    build_star,
    customer_insights,
    customer_history,
    audit_restatements,
    append_deliveries,
    merge_lines,
    merge_customers,
    score_losses,
    stream_ingest,
    stream_quality,
    stream_trend,
    stream_leaderboard,
    query,
    sql,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in COMMANDS, based on its signature."""
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser(
        "list-queries", help="List the ready-made queries."
    ).set_defaults(run=None)
    for handler in COMMANDS:
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            is_optional = parameter.default is None
            arg_name = (
                "--" + parameter.name.replace("_", "-")
                if is_optional
                else parameter.name
            )
            subparser.add_argument(arg_name, help=_HELP[parameter.name])
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    handler = args.pop("run")
    if handler is None:
        for name, query_fn in sorted(all_queries().items()):
            print(f"{name:36}{query_fn.__doc__}")
        return
    if handler is query and args["name"] not in all_queries():
        parser.error(f"unknown query {args['name']!r}; see list-queries")
    n_rows = args.pop("show")
    spark_conf = dict(args.pop("conf") or [])
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    master = None if is_spark_submit else spark_conf.get("spark.master", "local[*]")
    spark = SparkSession.getActiveSession() or build_session(master, spark_conf)
    handler(spark, **args).show(n_rows, truncate=40)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _read(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table) if "/" in table else spark.table(table)


def _run_stream(job: FeedJob, feed_folder: str, every: str | None) -> DataFrame:
    job.start(read_feed(job.journal.spark, feed_folder), every).awaitTermination()
    return job.result()
