"""Tests for reading and writing CSV. All malformed records are synthetic."""

from __future__ import annotations

import csv
import gzip
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, sort_rows, explain_plan, rows, settings
from tests.samples import EDGE_CASE_STRINGS, record, write_csv_files
from tillroll.sources.csv_files import read_csv, split_records, write_csv
from tillroll.sources.csv_records import FIELD, read_records

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def make_edge_case_rows(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    tokens = [
        '"',
        '"',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\\",
        "a",
        "é",
        "#",
        "\t",
        "'",
        "\uffff",
    ]

    def random_field() -> str | None:
        return "".join(rng.choices(tokens, k=rng.randint(0, 5))) or None

    return [(random_field(), random_field(), random_field()) for _ in range(n)] + [
        (t or None,) * 3 for t in EDGE_CASE_STRINGS
    ]


def to_csv_records(values, quoting=csv.QUOTE_MINIMAL) -> list[str]:
    return [record(dict(enumerate(row)), quoting) for row in values]


def collect_raw_texts(files) -> list[str]:
    return sorted(row.raw_text for row in files.records.collect())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("blocks", [{}, SMALL_PARTITION_CONF])
def test_records_and_fields_are_read_exactly(
    spark, tmp_path, blocks, quoting, line_end
):
    values = make_edge_case_rows(1, 1500)
    texts = to_csv_records(values, quoting)
    folder = write_csv_files(
        tmp_path / "in", "a,b,c", texts[:9], texts[9:], [], line_end=line_end
    )
    with settings(spark, blocks):
        files = read_records(spark, folder)
        assert files.header == ["a", "b", "c"]
        assert collect_raw_texts(files) == sorted(texts)
        assert_rows(
            split_records(files.records, files.header).select("a", "b", "c"), values
        )


@pytest.mark.parametrize("field", ["two\nlines", "\nremark", ",\n", "\n"])
def test_file_with_multiline_fields_is_read_in_parallel(spark, tmp_path, field):
    texts = [f'{n},"{field}"' for n in range(2000)]
    folder = write_csv_files(tmp_path / "in", "a,b", texts)
    with settings(spark, SMALL_PARTITION_CONF):
        records_with_partition = rows(
            read_records(spark, folder).records.select(
                "raw_text", F.spark_partition_id()
            )
        )
    assert sorted(text for text, _ in records_with_partition) == sorted(texts)
    # A partition holds at most one block's records, or one record per block boundary.
    assert (
        max(
            Counter(partition_id for _, partition_id in records_with_partition).values()
        )
        <= 700 / 6
    )


def test_multiline_fields_have_no_line_limit(spark, tmp_path):
    texts = [
        "1,before",
        '2,"' + "line\n" * 60_000 + '"',
        '3,"stray',
        *["4,after"] * 60_000,
    ]
    folder = write_csv_files(tmp_path / "in", "a,b", texts)
    with settings(
        spark, {**SMALL_PARTITION_CONF, "spark.sql.files.maxPartitionBytes": "80000"}
    ):
        assert collect_raw_texts(read_records(spark, folder)) == texts


@pytest.mark.parametrize("block_bytes, batch_rows", [("150", "10000"), ("2000", "3")])
def test_parsing_malformed_file_does_not_depend_on_block_size(
    spark, tmp_path, block_bytes, batch_rows
):
    rng = random.Random(5)
    text = (
        "".join(rng.choices(['"', ",", "\n", "\r\n", "a"], [3, 2, 4, 1, 2], k=9000))
        + "\n"
    )
    expected = re.findall(rf"({FIELD}(?:,{FIELD})*+|[^\n]*?)\r?\n", text)
    folder = write_csv_files(tmp_path / "in", "a,b", [text[:-1]])
    size_conf = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    with settings(spark, SMALL_PARTITION_CONF | size_conf):
        assert collect_raw_texts(read_records(spark, folder)) == sorted(expected)


def test_rejects_records_merged_by_stray_quotes(spark, tmp_path):
    texts = ['1,"Pen,5', *(f"{n},Desk,5" for n in range(100)), '2,Monitor 24",5']
    folder = write_csv_files(
        tmp_path / "in", "a,b,c", [*texts, '3,"one\ntwo\nthree",5']
    )
    parsed = split_records(read_records(spark, folder).records, ["a", "b", "c"])
    rejected = parsed.filter("reject_reason IS NOT NULL")
    assert rows(rejected, "raw_text", "reject_reason") == [
        ("\n".join(texts), "stray_quotes")
    ]
    assert (
        rows(read_records(spark, folder, trust_quotes=True).records, "reject_reason")
        == [(None,)] * 2
    )


def test_field_can_span_multiple_blocks(spark, tmp_path):
    texts = ["1,before", '2,"' + "a long remark, with commas\n" * 200 + '"', "3,after"]
    folder = write_csv_files(tmp_path / "in", "a,b", texts)
    with settings(spark, SMALL_PARTITION_CONF):
        assert collect_raw_texts(read_records(spark, folder)) == texts


@pytest.mark.parametrize("blocks", [{}, SMALL_PARTITION_CONF])
def test_invalid_quoting_rejects_only_the_affected_record(spark, tmp_path, blocks):
    malformed = ['1,"never closed', '2,24" monitor', '3,"text" after']
    valid = [*[f"{n},plain" for n in range(300)], '4,"two\nlines"', '5,"quoted"']
    mixed = [
        text
        for bad_record in malformed
        for text in (bad_record, *valid, bad_record, *valid[-2:])
    ]
    folder = write_csv_files(tmp_path / "in", "a,b", mixed, valid[:5])
    with settings(spark, blocks):
        files = read_records(spark, folder)
        assert collect_raw_texts(files) == sorted(mixed + valid[:5])
        rejected = split_records(files.records, files.header).filter(
            "reject_reason = 'malformed'"
        )
        assert_rows(rejected.select("raw_text"), [(text,) for text in malformed * 2])


def test_files_without_multiline_fields_need_no_shuffle(spark, tmp_path):
    texts = ['1,"a, b"', "", '2, 24"']
    folder = write_csv_files(tmp_path / "in", "\ufeffa,b", texts, line_end="\r\n")
    (Path(folder) / "packed.csv.gz").write_bytes(gzip.compress(b'"a","b"\n3,d'))
    files = read_records(spark, folder)
    assert (files.header, collect_raw_texts(files)) == (
        ["a", "b"],
        ["", '1,"a, b"', '2, 24"', "3,d"],
    )
    assert "partitioning" not in explain_plan(files.records)


def test_only_the_first_line_is_a_header(spark, tmp_path):
    folder = write_csv_files(tmp_path / "in", "a,b", ["1,2", "a,b"], ["3,4"])
    assert collect_raw_texts(read_records(spark, folder)) == ["1,2", "3,4", "a,b"]


def test_empty_directory_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="No CSV header"):
        read_records(spark, str(tmp_path))


def test_mismatched_headers_raise(spark, tmp_path):
    folder = write_csv_files(tmp_path / "in", "a,b", ["1,2"])
    (Path(folder) / "swapped.csv").write_text("b,a\n2,1\n")
    with pytest.raises(ValueError, match="header"):
        read_records(spark, folder)


def test_split_records_validates_field_count_and_parses_null_tokens(spark):
    texts = ["", "1", "1,2,3", "1,2,", ",", '"NA",""', "NA , na"]
    records = spark.createDataFrame([(text,) for text in texts], "raw_text string")
    parsed = split_records(records, ["a", "b.c"], missing=["NA"]).drop("raw_text")
    assert rows(parsed) == [
        *4 * [("malformed", None, None)],
        *2 * [(None, None, None)],
        (None, "NA ", " na"),
    ]


@pytest.mark.parametrize("header", [["a", "A"], ["a", ""], ["raw_text"]])
def test_ambiguous_headers_raise(spark, header):
    with pytest.raises(ValueError, match="unique"):
        split_records(spark.createDataFrame([], "raw_text string"), header)


def test_export_round_trips_through_spark_and_stdlib_csv(spark, tmp_path):
    values = make_edge_case_rows(2, 3000)
    df = spark.createDataFrame(values, "a string, b string, c string")
    assert_rows(write_csv(df, str(tmp_path), "export"), values)

    stdlib_rows = []
    for path in (tmp_path / "export").glob("*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file, strict=True)
        assert header == ["a", "b", "c"]
        stdlib_rows += [[field or None for field in fields] for fields in records]
    assert sort_rows(stdlib_rows) == sort_rows(values)


def test_missing_values_are_written_as_empty_fields(spark, tmp_path):
    df = spark.createDataFrame(
        [("", None, float("nan"))], "a string, b string, c double"
    )
    write_csv(df.coalesce(1), str(tmp_path), "export")
    assert next((tmp_path / "export").glob("*.csv")).read_text() == "a,b,c\n,,\n"


def test_types_are_inferred_from_all_values(spark, tmp_path):
    texts = ["1,1,1,NA,1", "NA,2.5,1.2k,,9223372036854775808"]
    df = read_csv(spark, write_csv_files(tmp_path / "in", "a,b,c.d,e,f", texts))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "double",
    ]
    assert_rows(df, [(1, 1.0, "1", None, 1.0), (None, 2.5, "1.2k", None, 2.0**63)])


def test_read_csv_preserves_newlines_and_raises_on_malformed_record(spark, tmp_path):
    valid_folder = write_csv_files(
        tmp_path / "sound", "a,b", ['1,"fits well\n2,3 stars"']
    )
    assert rows(read_csv(spark, valid_folder)) == [(1, "fits well\n2,3 stars")]
    with pytest.raises(Exception, match="Malformed record"):
        read_csv(
            spark, write_csv_files(tmp_path / "broken", "a,b", ['1,"fits well'])
        ).collect()
