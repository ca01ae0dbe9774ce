"""Tests for jobs that write catalog tables: the sales load, star schema and validated inserts."""

from __future__ import annotations

import uuid
from datetime import date
from pathlib import Path

import pytest

from tests.helpers import assert_rows, with_read_counter, rows
from tests.samples import create_dataframe, line, record, write_csv_files
from tillroll.jobs import star as star_jobs
from tillroll.jobs.load import load_csv, load_sales
from tillroll.jobs.star import (
    CUSTOMER_QUESTIONS,
    answer_customer_questions,
    build_star_schema,
)
from tillroll.jobs.warehouse import build_warehouse
from tillroll.operators.constraints import ConstraintError
from tillroll.plans.extracts import lines_in_period
from tillroll.schemas import CUSTOMERS, SALES_HEADER
from tillroll.sources.warehouse import (
    create_database,
    create_table,
    insert_into,
    use_database,
)


@pytest.fixture
def database() -> str:
    return f"shop_{uuid.uuid4().hex}"


def make_customer(customer_id: str | None, name: str = "Ann") -> tuple:
    return (customer_id, name, "Household", "Elbonia", "Reno", "Texas", "00501", "West")


def create_string_dataframe(spark, *customers: tuple):
    return spark.createDataFrame(
        list(customers), ", ".join(f"c{n} string" for n in range(8))
    )


def test_use_database_is_idempotent(spark, database):
    try:
        use_database(spark, database)
        use_database(spark, database)
        assert spark.catalog.currentDatabase() == database
    finally:
        spark.catalog.setCurrentDatabase("default")


@pytest.mark.parametrize(
    "bad, violation",
    [
        (make_customer(None), "null_key"),
        (make_customer("C2"), "repeated_key"),
        (make_customer("é" * 20), "stored_key"),
        (make_customer("C" * 21), "too_long in customer_id"),
        (make_customer("C3", name="A" * 100 + " "), "too_long in customer_name"),
    ],
)
def test_constraint_violation_rejects_entire_insert(
    spark, database, tmp_path, bad, violation
):
    create_database(spark, database, str(tmp_path / "the shop's tables"))
    create_table(spark, database, CUSTOMERS)
    insert_into(
        create_string_dataframe(spark, make_customer("é" * 20)), database, CUSTOMERS
    )
    with pytest.raises(ConstraintError, match=violation):
        insert_into(
            create_string_dataframe(spark, make_customer("C2"), bad),
            database,
            CUSTOMERS,
        )
    stored_df = spark.table(f"{database}.customers")
    assert rows(stored_df, "customer_id", "postal_code") == [("é" * 20, 501)]
    assert (tmp_path / "the shop's tables" / "customers").is_dir()


def test_load_sales_casts_types_rejects_invalid_rows_and_is_idempotent(
    spark, database, tmp_path
):
    valid_records = [
        record(line(1, postal_code="00501")),
        record(line(None, order_date="2015-02-29")),
    ]
    bad_number = record(line(2, sales="1,050"))
    truncated = "3,O3"
    input_dir = write_csv_files(
        tmp_path / "in",
        SALES_HEADER,
        valid_records,
        [bad_number, truncated, valid_records[0]],
    )
    load_sales(spark, input_dir, database)
    loaded_df = load_sales(spark, input_dir, database)
    assert_rows(
        loaded_df.select("row_id", "order_date", "postal_code"),
        [(1, date(2016, 3, 1), 501), (1, date(2016, 3, 1), 501), (None, None, 100)],
    )
    assert_rows(
        spark.table(f"{database}.sales_lines_rejected").select(
            "raw_text", "reject_reason"
        ),
        [(bad_number, "bad_number"), (truncated, "malformed")],
    )

    assert ("order_lines", 0, 3) in rows(build_star_schema(loaded_df, database))
    assert_rows(
        spark.table(f"{database}.order_lines_rejected").select("reject_reason"),
        [("repeated_key:row_id",), ("repeated_key:row_id",), ("null_key:row_id",)],
    )


def test_load_sales_maps_columns_by_header(spark, database, tmp_path):
    header = ",".join(reversed(SALES_HEADER.split(",")))
    reversed_record = record(dict(reversed(line(1, order_date="9.2.2016").items())))
    loaded_df = load_sales(
        spark,
        write_csv_files(tmp_path / "in", header, [reversed_record]),
        database,
        ["d.M.yyyy"],
    )
    assert rows(loaded_df, "row_id", "order_date", "profit") == [
        (1, date(2016, 2, 9), 1.0)
    ]

    with pytest.raises(ValueError, match="order_date"):
        load_sales(
            spark,
            write_csv_files(tmp_path / "bad", "Row ID,Order ID", ["1,O1"]),
            database,
        )
    assert spark.table(f"{database}.sales_lines").count() == 1


def test_load_csv_accepts_any_header_and_removes_staging_files(
    spark, database, tmp_path
):
    records = ['1,1,"two\nlines",,x', "+2,1e3,NA,null,007", "3,too few"]
    input_dir = write_csv_files(
        tmp_path / "in", 'Row ID,"a,b",raw_text,,RAW_TEXT', records
    )
    load_csv(spark, input_dir, database, "anything")
    loaded_df = load_csv(spark, input_dir, database, "anything")
    assert_rows(
        loaded_df, [(1, 1.0, "two\nlines", None, "x"), (2, 1000.0, None, None, "007")]
    )
    assert loaded_df.columns == ["Row ID", "a,b", "raw_text", "_4", "RAW_TEXT_5"]
    assert loaded_df.schema["RAW_TEXT_5"].metadata["comment"] == "RAW_TEXT"
    assert rows(spark.table(f"{database}.anything_rejected"), "raw_text") == [
        ("3,too few",)
    ]
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("parsed-*"))


def test_build_warehouse_assigns_each_record_the_first_matching_outcome(
    spark, database, tmp_path
):
    too_long = {"order_id": "O" * 31}
    lines = [
        *2 * [line(1), line(None), line(2, **too_long)],
        line(1, postal_code="0100"),
        line(2, order_date="3/1/2016", **too_long),
        line(3, customer_name="Zed", **too_long),
        line(4, quantity="many"),
    ]
    input_dir = write_csv_files(
        tmp_path / "in", SALES_HEADER, [*map(record, lines), "5,O5"]
    )
    counts = {"stored": 1, "copy": 3, "null_key": 2, "key_conflict": 2, "too_long": 1}
    expected = [
        *((outcome, n, 10.0 * n) for outcome, n in counts.items()),
        ("unreadable", 2, None),
    ]
    for _ in range(2):
        assert_rows(build_warehouse(spark, input_dir, database), expected)
    assert spark.table(f"{database}.sales_lines").count() == 9
    assert rows(spark.table(f"{database}.customer_leaderboard")) == [
        ("C1", "Zed", 10.0, 1)
    ]
    rejected_df = spark.table(f"{database}.records_set_aside").filter(
        "file_name LIKE '%0.csv'"
    )
    assert rows(rejected_df.filter("outcome = 'too_long'"), "raw_text") == [
        (record(lines[-2]),)
    ]


def test_order_lines_are_written_in_one_pass_and_support_data_skipping_by_date(
    spark, database
):
    lines = [line(n, order_date=f"{2014 + n % 4}-03-01") for n in range(400)]
    lines = create_dataframe(spark, [*lines, line(400, order_id="O" * 31)])
    instrumented_df, read_counter = with_read_counter(lines, "row_id")
    assert ("order_lines", 400, 1) in rows(build_star_schema(instrumented_df, database))
    # One scan per dimension, one for the row IDs, and one for both valid and rejected lines.
    assert read_counter.value == 4 * 401

    lines_2015_df = lines_in_period(
        spark.table(f"{database}.order_lines"), "2015-01-01", "2015-12-31"
    )
    assert len(lines_2015_df.collect()) == 100
    scan = lines_2015_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 100


def test_register_star_schema_raises_on_missing_database_or_table(
    spark, database, tmp_path
):
    with pytest.raises(FileNotFoundError, match="No database"):
        star_jobs.register_star_schema(spark, database, str(tmp_path))
    spark.range(1).write.parquet(f"{tmp_path}/{database}.db/customers")
    with pytest.raises(FileNotFoundError, match="no table products"):
        star_jobs.register_star_schema(spark, database, str(tmp_path))
    assert not spark.catalog.databaseExists(database)


def test_build_star_schema_recovers_after_interruption(spark, database, monkeypatch):
    lines = create_dataframe(
        spark, [line(1), line(2, customer_id="C" * 21), line(3, product_id=None)]
    )
    expected = [("customers", 1, 1), ("products", 1, 1), ("order_lines", 3, 0)]

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(star_jobs, "replace_table", raise_interrupted)
        build_star_schema(lines, database)
    assert_rows(build_star_schema(lines, database), expected)

    # Simulate a new session without a metastore: the files exist but the tables are unregistered.
    for table in spark.catalog.listTables(database):
        spark.sql(f"DROP TABLE {database}.{table.name}")
    assert_rows(build_star_schema(lines, database), expected)
    assert rows(spark.table(f"{database}.customers_rejected"), "reject_reason") == [
        ("too_long:customer_id",)
    ]
    column_types = rows(
        spark.sql(f"DESCRIBE {database}.customers"), "col_name", "data_type"
    )
    assert ("customer_id", "varchar(20)") in column_types


def test_customer_questions_write_one_table_each_and_overwrite_on_rerun(
    spark, database
):
    answer_customer_questions(
        create_dataframe(spark, [line(1, customer_id="C0")]), database
    )
    long_id = "C" * 40
    lines = create_dataframe(
        spark, [line(1), line(2), line(3, customer_id=long_id, sales=5.0)]
    )
    answers_df = answer_customer_questions(lines, database)
    tables = {table.name for table in spark.catalog.listTables(database)}
    assert tables == {"customers", "order_lines", *CUSTOMER_QUESTIONS}
    assert rows(spark.table(f"{database}.single_order")) == [(long_id, "Ann", 1)]
    assert rows(answers_df.filter("question = 'above_average'")) == [
        ("above_average", "C1", "Ann", 20)
    ]
