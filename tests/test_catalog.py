"""Test catalog profiling and cleaning with DataFrame and CSV inputs."""

from __future__ import annotations

import pytest

from tests.helpers import assert_rows, rows
from tests.samples import (
    LISTING_HEADER,
    NAN,
    create_dataframe,
    make_listing,
    record,
    write_csv_files,
)
from tillroll.jobs.catalog import clean_catalog_files, convert_catalog
from tillroll.operators import profile
from tillroll.operators.cleaning import drop_columns, fill_missing
from tillroll.plans import catalog
from tillroll.schemas import LISTINGS


def test_deduplicates_after_filling_nulls_and_dropping_columns(spark):
    duplicate_rows = [
        make_listing(1, discount=0.0, seller_name="Unknown Seller"),
        make_listing(1, discount=None, seller_name=None),
        make_listing(1, discount=NAN, seller_name=None, videos="another clip"),
    ]
    unique_rows = [
        make_listing(1, discount=0.0, seller_name=""),
        make_listing(2, initial_price=NAN),
    ]
    raw_df = create_dataframe(spark, duplicate_rows + unique_rows, LISTINGS)
    assert_rows(
        catalog.clean_catalog(raw_df).select(
            "listing_id", "seller_name", "quantity", "total_amount"
        ),
        [(1, "Unknown Seller", 2, 40.0), (1, "", 2, 40.0), (2, "seller_name", 2, None)],
    )
    assert rows(catalog.duplicate_summary(raw_df)) == [(5, 24, 2, 3, 23)]


def test_cleaning_is_idempotent(spark, awkward_data):
    cleaned_df = catalog.clean_catalog(
        spark.read.parquet(f"{awkward_data}/listings.parquet")
    )
    assert_rows(
        catalog.clean_catalog(cleaned_df, catalog.CleaningRules(drop=())),
        cleaned_df.collect(),
    )


def test_counts_only_ratings_strictly_above_threshold(spark):
    raw_df = create_dataframe(
        spark, [make_listing(1, rating=r) for r in (4.5, 4.6, 4.6, None, NAN)], LISTINGS
    )
    assert rows(catalog.high_rated_count(raw_df)) == [(2,)]


def test_invalid_cleaning_rules_raise(spark):
    df = spark.createDataFrame([(None,)], "price double")
    with pytest.raises(ValueError, match="seller"):
        fill_missing(df, {"seller": "unknown"})
    with pytest.raises(ValueError, match="videos"):
        drop_columns(df, ["videos"])
    with pytest.raises(TypeError, match="price"):
        fill_missing(df, {"price": "free"})
    assert rows(
        fill_missing(df, {"seller": "unknown", "price": 0}, if_present=True)
    ) == [(0.0,)]


def test_profiling_handles_special_characters_in_column_names(spark):
    df = spark.createDataFrame(
        [(2, NAN), (1, 1.5), (3, None)], "`a.b` int not null, `c d` double"
    )
    schema_df = profile.describe_schema(df)
    assert rows(schema_df) == [(1, "a.b", "int", False), (2, "c d", "double", True)]
    assert rows(profile.null_counts(df)) == [("a.b", 0), ("c d", 2)]
    assert rows(profile.null_counts(df, ["c d"])) == [("c d", 2)]
    assert rows(profile.shape(df)) == [(3, 2)]
    assert rows(profile.head(df, ["a.b"], 2), "`a.b`") == [(1,), (2,)]
    assert rows(profile.tail(df, ["a.b"], 2), "`a.b`") == [(2,), (3,)]


def test_cleaning_job_writes_reports_and_overwrites_on_rerun(spark, tmp_path):
    null_seller_record = record(
        make_listing(1, seller_name="N/A", description="two\nlines")
    )
    first_input = write_csv_files(
        tmp_path / "first",
        LISTING_HEADER,
        [null_seller_record, "too,few"],
        [null_seller_record],
    )
    output_dir = tmp_path / "out"

    def read_output(name):
        return spark.read.parquet(str(output_dir / name))

    cleaned_df = clean_catalog_files(spark, first_input, str(output_dir))
    assert rows(cleaned_df, "seller_name", "description") == [
        ("Unknown Seller", "two\nlines")
    ]
    assert rows(read_output("rejected"), "raw_text", "reject_reason") == [
        ("too,few", "malformed")
    ]
    assert rows(read_output("duplicates")) == [(2, 24, 1, 1, 23)]
    assert {("seller_name", 2, 0), ("videos", 0, None)} < set(
        rows(read_output("missing_values"))
    )

    (output_dir / "notes.txt").write_text("not ours")
    second_input = write_csv_files(
        tmp_path / "second", LISTING_HEADER, [record(make_listing(2))]
    )
    assert rows(
        clean_catalog_files(spark, second_input, str(output_dir)), "listing_id"
    ) == [(2,)]
    assert read_output("rejected").isEmpty()
    assert (output_dir / "notes.txt").exists()


def test_discount_is_optional_and_unknown_columns_pass_through(spark, tmp_path):
    row = {**make_listing(1), "shop.code": "007"}
    del row["discount"]
    csv_dir = write_csv_files(tmp_path / "in", ",".join(row), [record(row)])
    cleaned_df = clean_catalog_files(spark, csv_dir, str(tmp_path / "out"))
    assert "discount" not in cleaned_df.columns
    assert rows(cleaned_df, "`shop.code`", "total_amount") == [("007", 40.0)]


@pytest.mark.parametrize("absent", ["videos", "seller_name", "initial_price"])
def test_missing_required_column_fails_before_writing(spark, tmp_path, absent):
    row = {name: value for name, value in make_listing(1).items() if name != absent}
    csv_dir = write_csv_files(tmp_path / "in", ",".join(row), [record(row)])
    with pytest.raises(ValueError, match=absent):
        clean_catalog_files(spark, csv_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_conversion_keeps_duplicates_and_records_with_unparseable_numbers(
    spark, tmp_path
):
    dirty_record = record(
        make_listing(1, ratings_count="1.2k", initial_price="1,050", title=" NA ")
    )
    csv_dir = write_csv_files(
        tmp_path / "in",
        LISTING_HEADER,
        [dirty_record, dirty_record, dirty_record + ",extra"],
    )
    typed_df = convert_catalog(spark, csv_dir, str(tmp_path / "out"))
    assert typed_df.schema == LISTINGS
    assert rows(typed_df, "title", "ratings_count", "initial_price") == 2 * [
        (" NA ", None, None)
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/out/rejected"), "raw_text") == [
        (dirty_record + ",extra",)
    ]
