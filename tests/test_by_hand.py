"""Test queries and jobs on small tables against hand-computed expected results."""

from __future__ import annotations

import random
from datetime import date

import pytest

from tests.helpers import assert_rows, rows
from tests.samples import (
    make_csv_archive,
    create_dataframe,
    line,
    make_listing,
    make_message,
    record,
    write_tables,
)
from tillroll.jobs.clean import clean_sales
from tillroll.jobs.history import audit_restatements, build_customer_history
from tillroll.jobs.reports import write_case_insensitive_reports
from tillroll.queries import all_queries
from tillroll.schemas import LINE_FEED, SALES_HEADER


@pytest.fixture
def ask(spark, tmp_path):
    return lambda name, **tables: all_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: spark.read.parquet(f"{tmp_path}/{name}")


def lines(columns: str, *values: tuple) -> list[dict]:
    return [
        line(row_id, **dict(zip(columns.split(), row)))
        for row_id, row in enumerate(values, 1)
    ]


def test_spend_tiers(ask):
    # The means are 30, 65 and 100.
    totals = ("A", 0.0), ("B", 5.0), ("C", 15.0), ("D", 30.0), ("E", 31.0), ("F", 99.0)
    table = lines("customer_id sales", *totals, ("G", None), (None, 900.0))
    expected = [(*total, tier) for total, tier in zip(totals, (0, 0, 0, 0, 1, 2))]
    assert_rows(ask("customer_spend_tiers", store_lines=table), expected)


def test_cohort_retention(ask):
    table = lines(
        "customer_id order_date",
        *(
            ("A", "2015-12-31"),
            ("A", "2/1/2016"),
            ("A", "2016-02-29"),
            ("B", "12/1/2015"),
        ),
        *(("C", "2016-02-02"), ("C", "2015-02-29"), (None, "2015-12-05")),
    )
    december = date(2015, 12, 1)
    february = date(2016, 2, 1)
    expected = [
        (december, 0, 2, 2, 20.0),
        (december, 2, 2, 1, 20.0),
        (february, 0, 1, 1, 10.0),
    ]
    assert_rows(ask("customer_cohort_retention", store_lines=table), expected)


def test_yearly_rank_changes(ask):
    table = lines(
        "customer_id order_date sales",
        *(("A", "1/1/2014", 5.0), ("B", "1/1/2014", 5.0), ("C", "1/1/2014", 1.0)),
        *(("A", "1/1/2015", 1.0), ("B", "1/1/2015", None), ("C", "1/1/2015", 2.0)),
        ("B", "1/1/2016", 3.0),
    )
    assert_rows(
        ask("yearly_customer_rank_moves", store_lines=table),
        [
            *((2014, "A", 5.0, 1, None, None), (2014, "B", 5.0, 1, None, None)),
            *((2014, "C", 1.0, 3, None, None), (2016, "B", 3.0, 1, None, None)),
            *((2015, "A", 1.0, 2, 1, -1), (2015, "C", 2.0, 1, 3, 2)),
        ],
    )


def test_discount_losses(ask):
    table = lines(
        "category discount sales profit",
        *(("A", 0.2, 6.0, -3.0), ("A", 0.20004, 2.0, 1.0), ("A", None, 0.0, 0.0)),
        (None, 0.0, 12.0, None),
    )
    assert_rows(
        ask("discount_loss_report", store_lines=table),
        [
            ("detail", "A", 0.2, 2, 1, 8.0, -2.0, -0.25),
            ("detail", "A", None, 1, 0, 0.0, 0.0, None),
            ("detail", None, 0.0, 1, 0, 12.0, None, None),
            ("category", "A", None, 3, 1, 8.0, -2.0, -0.25),
            ("category", None, None, 1, 0, 12.0, None, None),
            ("all", None, None, 4, 1, 20.0, -2.0, -0.1),
        ],
    )


def test_dimension_conflicts(ask):
    table = lines(
        "postal_code city category",
        (99, "Reno", "a"),
        (99, None, "B"),
        (100, None, "a"),
    )
    assert_rows(
        ask("dimension_conflicts", store_lines=table),
        [
            ("customers", "C1", "postal_code", 2, "100", 2),
            ("products", "P1", "category", 2, "a", 1),
        ],
    )


def test_load_reconciliation(ask):
    # The malformed records are synthetic test data.
    well_formed_rows = [
        line(1),
        line(2, product_name="cut\uffffoff"),
        line(3, sales=None),
    ]
    records = [
        *map(record, well_formed_rows),
        record(line(4, quantity="1.0")),
        '5,"O5',
        "",
    ]
    table = make_csv_archive(SALES_HEADER, {"full": records, "bare": []})
    expected = [("full", 6, 2, 1, 3, 20.0), ("bare", 0, 0, 0, 0, None)]
    assert_rows(ask("load_reconciliation", line_csv=table), expected)


def test_label_variants(ask):
    table = lines(
        "region", ("West",), ("West",), (" WÉST",), ("east",), ("East",), (None,)
    )
    expected = [("region", " WÉST", 1, "West"), ("region", "east", 1, "East")]
    assert_rows(ask("label_variants", store_lines=table), expected)


def test_totals_by_normalized_customer_name(ask):
    table = lines(
        "customer_name",
        ("Groß",),
        ("GROSS",),
        ("Işık",),
        ("ISIK",),
        ("ISIK ",),
        (None,),
    )
    expected = [
        ("GROSS", 2, 2, 20.0),
        ("ISIK", 2, 2, 20.0),
        ("ISIK ", 1, 1, 10.0),
        (None, 0, 1, 10.0),
    ]
    assert_rows(ask("customer_name_totals_folded", store_lines=table), expected)


def test_star_schema_coverage(ask):
    table = lines(
        "customer_id product_id",
        ("A", "P"),
        ("A" * 21, "P"),
        (None, None),
        ("A" * 31, "P"),
    )
    assert_rows(
        ask("star_coverage", store_lines=table),
        [
            *(
                ("customers", "matched", 1, 1, 10.0),
                ("customers", "unknown", 1, 1, 10.0),
            ),
            *(
                ("customers", "missing", 0, 1, 10.0),
                ("products", "missing", 0, 1, 10.0),
            ),
            ("products", "matched", 1, 2, 20.0),
        ],
    )


def test_shipping_lead_times(ask):
    table = lines(
        "ship_date",
        ("3/1/2016",),
        ("3/3/2016",),
        ("3/13/2016",),
        ("2/1/2016",),
        ("soon",),
    )
    expected = [("Ground", 5, 1, 1, 2.0, 11.0, 12)]
    assert_rows(
        ask("shipping_lead_times", store_lines=table), expected, tolerance=1e-12
    )


def test_listing_conflicts(ask):
    table = [
        make_listing(1),
        make_listing(1, initial_price=25.0, color=None),
        make_listing(2),
        make_listing(2, videos="x"),
    ]
    assert_rows(
        ask("listing_conflicts", listings=table),
        [(1, 2, "initial_price, color", 20.0, 25.0)],
    )


def test_product_groups_handle_long_chain_and_skewed_name(ask):
    chain = [f"P{number:04}" for number in random.Random(0).sample(range(1500), 1500)]
    id_name_pairs = [
        (product_id, f"Name {n + offset}")
        for n, product_id in enumerate(chain)
        for offset in (0, 1)
    ]
    id_name_pairs += [(f"Q{number}", "Gift card") for number in range(3000)]
    table = lines(
        "product_id product_name",
        *id_name_pairs,
        ("R", ""),
        ("S", ""),
        (None, "Gift card"),
    )
    groups_df = (
        ask("product_identity_groups", store_lines=table).drop("product_id").distinct()
    )
    expected = [
        ("P0000", 1500, 30_000.0),
        ("Q0", 3000, 30_000.0),
        ("R", 1, 10.0),
        ("S", 1, 10.0),
    ]
    assert_rows(groups_df, expected)


def test_sales_are_deduplicated_after_normalization(spark, tmp_path, written):
    table = lines(
        "order_id order_date region customer_name",
        *(("O", "3/1/2016", " wést", "Ann"), ("O", "2016-03-01", "West", "Ann")),
        *(("O", "2016-03-01", "West", "ANN"), ("O", "never", "We st", "Ann")),
    )
    for _ in range(2):
        cleaned_df = clean_sales(create_dataframe(spark, table), str(tmp_path))
    expected = [(1, "West", 2), (3, "West", 1), (4, "We st", 1)]
    assert_rows(cleaned_df.select("row_id", "region", "n_copies"), expected)
    assert rows(written("removed"), "row_id", "kept_row_id") == [(2, 1)]
    assert ("order_date", 4, 0, 3, 1) in rows(written("profile"))


def test_case_insensitive_reports_preserve_original_spelling(spark, tmp_path, written):
    table = lines(
        "region sales", ("wést", 1.0), ("WEST", 2.0), ("West ", 4.0), (None, None)
    )
    summary_df = write_case_insensitive_reports(
        create_dataframe(spark, table), str(tmp_path)
    )
    assert rows(written("region"), "label", "total_sales") == [
        ("West ", 4.0),
        ("WEST", 3.0),
        (None, None),
    ]
    assert_rows(written("west"), [row.values() for row in table[:2]])
    assert {("west", None, 2, 3.0, 2.0), ("technology", None, 0, None, None)} <= set(
        rows(summary_df)
    )


def test_customer_history_creates_one_version_per_change(spark, tmp_path, written):
    table = lines(
        "order_date city",
        *(("1/1/2016", "Bend"), ("2016-01-01", "Reno"), ("1/2/2016", "Reno")),
        *(("1/9/2016", "Reno"), ("1/5/2016", None), (None, "Waco")),
    )
    versions_df = build_customer_history(create_dataframe(spark, table), str(tmp_path))
    jan_1, jan_5, jan_9 = (date(2016, 1, day) for day in (1, 5, 9))
    assert_rows(
        versions_df.select("version_no", "valid_from", "valid_to", "city", "n_lines"),
        [
            (1, jan_1, jan_5, "Reno", 3),
            (2, jan_5, jan_9, None, 1),
            (3, jan_9, None, "Reno", 1),
        ],
    )
    line_versions_df = written("order_lines").select("row_id", "version_no")
    assert_rows(line_versions_df, enumerate([1, 1, 1, 3, 2, None], 1))


def test_correction_restates_both_months_and_stale_update_is_ignored(
    spark, tmp_path, written
):
    feed = [
        make_message(1, 1, hour=5, delivery=1, order_date="4/1/2016", sales=7.0),
        make_message(2, 1, hour=4, delivery=2, sales=99.0),
        make_message(3, 2, delivery=2, order_date="3/2/2016"),
        make_message(4, 3, delivery=3, order_date=None, sales=None),
        make_message(5, None, delivery=3),
    ]
    history_df = create_dataframe(spark, [line(1), line(2)])
    assert_rows(
        audit_restatements(
            history_df, create_dataframe(spark, feed * 2, LINE_FEED), str(tmp_path)
        ),
        [
            (1, 2016, 3, 2, 1, 20.0, 10.0),
            (1, 2016, 4, 0, 1, 0.0, 7.0),
            (3, None, None, 0, 1, 0.0, 0.0),
        ],
    )
    assert_rows(
        written("changed_lines").select(
            "delivery_no", "row_id", "is_new", "old_sales", "new_sales"
        ),
        [(1, 1, False, 10.0, 7.0), (2, 2, False, 10.0, 10.0), (3, 3, True, None, None)],
    )
    assert rows(written("set_aside"), "message_id") == [(5,), (5,)]
