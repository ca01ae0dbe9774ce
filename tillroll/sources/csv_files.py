"""Read and write CSV in the spreadsheet and pandas dialect: commas, double quotes, no trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.columns import (
    column,
    with_optimizer_barrier,
    sql_string_literal,
    quoted,
)
from tillroll.operators.cleaning import nan_to_null
from tillroll.operators.profile import with_inferred_types
from tillroll.sources.csv_records import FIELD, REJECT_REASON, read_records

MALFORMED = "malformed"

# Null markers used by scrapers and spreadsheets, in addition to empty fields.
MISSING_TOKENS = ("NA", "N/A", "NaN", "NULL", "null")

# By default, Spark escapes quotes with a backslash and trims fields on write.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read well-formed CSV files with a header. Multiline fields are supported.

    Malformed records raise an error; the jobs in `jobs.load` quarantine them instead. With a
    `schema`, only empty fields are read as null. Without one, `MISSING_TOKENS` are also read as
    null, and types are inferred from all values.
    """
    source = read_records(spark, path, trust_quotes=True)
    if schema is not None and source.header != schema.fieldNames():
        raise ValueError(
            f"The header {source.header} does not name {schema.fieldNames()}"
        )
    parsed = split_records(
        source.records, source.header, MISSING_TOKENS if schema is None else ()
    )
    error_message = F.format_string(
        "Malformed record in %s: %.200s", "file_name", "raw_text"
    )
    validated = parsed.where(
        F.assert_true(F.isnull(REJECT_REASON), error_message).isNull()
    )
    if schema is None:
        return with_inferred_types(validated.select(*map(column, source.header)))
    return validated.select(
        [column(field.name).cast(field.dataType) for field in schema]
    )


def write_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the CSV export `name` in `folder` and read it back.

    Every file has a header. Nulls, NaNs and empty strings are all written as empty fields.
    """
    path = f"{folder}/{name}"
    writer = nan_to_null(df).write.mode("overwrite")
    writer.options(header=True, emptyValue="", lineSep="\n", **_DIALECT).csv(path)
    # Spark's built-in reader is sufficient: each file is well formed and was written by one task.
    reader = df.sparkSession.read.schema(df.schema).options(header=True, **_DIALECT)
    return reader.csv(path, multiLine=True, mode="FAILFAST")


def split_records(
    records: DataFrame, header: Sequence[str], missing: Sequence[str] = ()
) -> DataFrame:
    """Parse each record's `raw_text` into string columns and add a `reject_reason`.

    A record is malformed if its quoting is invalid or its field count differs from the header's.
    An existing reject reason is preserved. Fields that are empty or match a `missing` token
    become null, whether quoted or not.
    """
    if REJECT_REASON not in records.columns:
        records = records.withColumn(REJECT_REASON, F.lit(None).cast("string"))
    names = [name.lower() for name in (*header, *records.columns)]
    if len(set(names)) < len(names) or "" in names:
        raise ValueError(
            f"Header names must be unique and not empty or reserved: {header}"
        )

    # Avoid Spark's built-in CSV parser, which treats U+FFFF as end of input.
    raw = F.col("raw_text")
    regex_fields = F.regexp_extract_all(F.concat(raw, F.lit(",")), F.lit(f"({FIELD}),"))
    fields = F.when(raw.contains('"'), regex_fields).otherwise(F.split(raw, ","))
    is_well_formed = raw.rlike(rf"\A{FIELD}(?:,{FIELD}){{{len(header) - 1}}}+\z")
    null_tokens = ", ".join(
        sql_string_literal(variant)
        for token in ("", *missing)
        for variant in (token, f'"{token}"')
    )
    values = F.expr(f"""transform(_fields, field -> CASE
        WHEN array_contains(array({null_tokens}), field) THEN NULL
        WHEN startswith(field, '"') THEN replace(substr(field, 2, length(field) - 2), '""', '"')
        ELSE field END)""")
    return (
        records.withColumn("_fields", F.when(is_well_formed, fields))
        .withColumn("_fields", with_optimizer_barrier(values))
        .withColumn(
            REJECT_REASON,
            F.coalesce(REJECT_REASON, F.when(F.isnull("_fields"), MALFORMED)),
        )
        .selectExpr(
            *map(quoted, records.columns),
            *(
                f"_fields[{index}] AS {quoted(name)}"
                for index, name in enumerate(header)
            ),
        )
    )
