"""Tests for the money, date, number and text functions, compared with plain Python results."""

from __future__ import annotations

import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from tests.helpers import rows, settings
from tests.samples import EDGE_CASE_AMOUNTS
from tillroll.functions.columns import snake_case
from tillroll.functions.dates import column_as_date, parse_date, utc_day
from tillroll.functions.money import (
    MONEY,
    exact_sum,
    exceeds_mean,
    mean_to_cents,
    round_to_cents,
)
from tillroll.functions.numerals import PLAIN, SCIENTIFIC, parse_number
from tillroll.functions.text import fold_case_and_accents


@pytest.fixture
def x(spark):
    return F.col("x")


def assert_expression_results(spark, dtype: str, expression, expected: dict) -> None:
    inputs = spark.createDataFrame([(value,) for value in expected], f"x {dtype}")
    results = [row[0] for row in inputs.select(expression).collect()]
    assert dict(zip(expected, results)) == expected


def four_decimals(amount: float) -> Decimal:
    return Decimal(repr(amount)).quantize(Decimal("0.0001"), ROUND_HALF_UP)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_exact_sum_rounds_each_amount_to_four_decimals(spark, ansi):
    rng = random.Random(1)
    amounts = [amount for amount in EDGE_CASE_AMOUNTS if amount is not None] + [
        1e15,
        -4e17,
        1e-300,
    ]
    amounts += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(-3, 10), rng.randint(0, 7))
        for _ in range(5000)
    ]
    df = spark.createDataFrame(list(enumerate(amounts)), "id int, x double")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        sums_by_id = dict(rows(df.groupBy("id").agg(exact_sum("x"))))
        total = df.agg(exact_sum("x")).first()[0]
    assert sums_by_id == dict(enumerate(map(four_decimals, amounts)))
    assert total == sum(sums_by_id.values())


def test_exact_sum_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(
        [(1e15,), (0.1,), (-1e15,), (0.2,), (None,)] * 50, "x double"
    )
    totals = {df.repartition(n).agg(exact_sum("x")).first()[0] for n in (1, 3, 7)}
    assert totals == {Decimal(15)}


def test_exact_sum_returns_null_for_all_null_input(spark):
    assert (
        spark.createDataFrame([(None,)], "x double").agg(exact_sum("x")).first()[0]
        is None
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("amounts", [(6e18, 6e18), (1e19, -5e18)])
def test_exact_sum_raises_on_overflow(spark, ansi, amounts):
    df = spark.createDataFrame([(amount,) for amount in amounts], "x double")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="(?i)overflow|out_of_range"):
            df.agg(exact_sum("x")).collect()


def test_round_to_cents_rounds_half_away_from_zero(spark, x):
    expected = {
        1.005: Decimal("1.01"),
        -1.005: Decimal("-1.01"),
        1.0049: Decimal("1.00"),
    }
    assert_expression_results(spark, "double", round_to_cents(x.cast(MONEY)), expected)


def test_mean_just_under_half_a_cent_rounds_to_zero(spark, x):
    total = F.lit(Decimal("4999999.9999")).cast(MONEY)
    expected = {10**9: Decimal("0.00"), 10**9 - 1: Decimal("0.01"), 0: None}
    assert_expression_results(spark, "bigint", mean_to_cents(total, x), expected)
    assert_expression_results(spark, "bigint", -mean_to_cents(-total, x), expected)


def test_exceeds_mean_compares_without_precision_loss(spark, x):
    total = F.lit(Decimal("999999999999.9999")).cast(MONEY)
    assert_expression_results(
        spark,
        "bigint",
        exceeds_mean(F.lit(1.0), total, x),
        {10**12: True, 10**12 - 1: False},
    )


def test_parse_date_accepts_only_iso_and_us_formats_by_default(spark, x):
    day = date(2016, 2, 9)
    valid = {
        "2016-02-09": day,
        "2/9/2016": day,
        "02/09/2016": day,
        "2/29/2016": date(2016, 2, 29),
    }
    invalid = [
        *(
            None,
            "",
            "42519",
            "2015-02-29",
            "31/12/2016",
            "0000-00-00",
            "0000-01-01",
            "1/1/0000",
        ),
        *(
            "2016-2-9",
            "2016-02",
            "2/9/16",
            " 2/9/2016",
            "2016-02-09\n",
            "2016-02-09T",
            "٢/٩/٢٠١٦",
        ),
    ]
    assert_expression_results(
        spark, "string", parse_date(x), {**valid, **dict.fromkeys(invalid)}
    )


def test_parse_date_accepts_custom_formats(spark, x):
    expected = {
        "9.2.2016": date(2016, 2, 9),
        "20160209": date(2016, 2, 9),
        "2/9/2016": None,
    }
    assert_expression_results(
        spark, "string", parse_date(x, ["d.M.yyyy", "yyyyMMdd"]), expected
    )


def test_typed_dates_pass_through(spark):
    df = spark.createDataFrame([(date(2016, 2, 9),)], "x date")
    assert rows(df.select(column_as_date(df, "x"))) == rows(df)


def test_utc_day_ignores_the_session_time_zone(spark, x):
    datetime_parts = [
        (2018, 1, 1, 23, 59, 59),
        (2018, 1, 2),
        (1969, 12, 31, 23, 59, 59, 500),
    ]
    timestamps = [datetime(*parts, tzinfo=timezone.utc) for parts in datetime_parts]
    assert_expression_results(
        spark, "timestamp", utc_day(x), {ts: ts.date() for ts in timestamps}
    )


def test_parse_number_plain_notation(spark, x):
    invalid = dict.fromkeys(
        ["+5", " 5", "5\n", "1e3", "5.", "1,050", "NaN", "9" * 400, "5d", ""]
    )
    assert_expression_results(
        spark,
        "string",
        parse_number(x, DoubleType(), PLAIN),
        {"-0.50": -0.5, **invalid},
    )
    integer_cases = {"00501": 501, "1.0": None, "2147483648": None}
    assert_expression_results(
        spark,
        "string",
        parse_number(x, IntegerType(), PLAIN),
        {**integer_cases, **invalid},
    )


def test_parse_number_scientific_notation(spark, x):
    expected = {"+5": 5.0, "1.5E-2": 0.015, ".5": 0.5, "1.2k": None, "Infinity": None}
    assert_expression_results(
        spark, "string", parse_number(x, DoubleType(), SCIENTIFIC), expected
    )


def test_folding_removes_case_and_accents_only(spark, x):
    expected = {
        "Zoë": "ZOE",
        "ZOË": "ZOE",
        "Zoe ": "ZOE ",
        "Søren": "SØREN",
        "ß": "SS",
        "ẞ": "SS",
    }
    expected |= {"İ": "I", "ı": "I", "": "", None: None}
    assert_expression_results(spark, "string", fold_case_and_accents(x), expected)


def test_snake_case():
    headers = ["Row ID", "Sub-Category", " Postal  Code "]
    assert [snake_case(name) for name in headers] == [
        "row_id",
        "sub_category",
        "postal_code",
    ]
