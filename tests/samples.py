"""Builders for small test tables. All names, addresses and malformed records are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll import schemas

NAN = float("nan")
NEW_YEAR = datetime(2018, 1, 1, tzinfo=timezone.utc)
TABLES = {
    "store_lines": schemas.SALES_LINES,
    "line_feed": schemas.LINE_FEED,
    "listings": schemas.LISTINGS,
    "line_csv": schemas.CSV_ARCHIVE,
    "listing_csv": schemas.CSV_ARCHIVE,
}
LISTING_HEADER = ",".join(schemas.LISTINGS.fieldNames())

EDGE_CASE_STRINGS = [
    *("", " ", " padded ", "NA", "null", "#1", "back\\slash", "ends in \\", "🛒", "～"),
    *(
        "a,b",
        'say "hi"',
        '"',
        '","',
        "two\nlines",
        "dos\r\nlines",
        "bare\rreturn",
        "\n",
    ),
    *("cut\uffffoff", "cut,\uffffoff"),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "unknown",
        "42519",
        "2015-02-29",
        "13/1/2016",
        "0000-01-01",
        "2016-1-5",
    ),
    *(
        " 2016-01-05",
        "2016-01-05\n",
        "2016-01-05 10:00",
        "1/5/16",
        "2/29/2016",
        "06/01/2017",
    ),
]
EDGE_CASE_AMOUNTS = [
    None,
    0.0,
    -0.0,
    -25.5,
    500.0,
    300.0,
    1.005,
    0.00005,
    -2.00015,
    123456789012.25,
]


def line(row_id: int | None, **changes) -> dict:
    """Build a valid row of the flat sales table, with `changes` overriding the defaults."""
    return {
        "row_id": row_id,
        "order_id": f"O{row_id}",
        "order_date": "2016-03-01",
        "ship_date": "3/4/2016",
        "ship_mode": "Ground",
        "customer_id": "C1",
        "customer_name": "Ann",
        "segment": "Household",
        "country": "Elbonia",
        "city": "Reno",
        "state": "Texas",
        "postal_code": 100,
        "region": "West",
        "product_id": "P1",
        "category": "Furniture",
        "sub_category": "Desks",
        "product_name": "Desk",
        "sales": 10.0,
        "quantity": 1,
        "discount": 0.0,
        "profit": 1.0,
        **changes,
    }


def make_message(
    message_id: int, row_id: int | None, hour: int = 0, delivery: int = 1, **changes
) -> dict:
    """Build a feed message sent `hour` hours after `NEW_YEAR`."""
    sent_at = NEW_YEAR + timedelta(hours=hour)
    envelope = {"message_id": message_id, "delivery_no": delivery, "sent_at": sent_at}
    return {**envelope, **line(row_id, **changes)}


def make_listing(listing_id: int | None, **changes) -> dict:
    """Build a valid listing whose string columns default to their column names."""
    numeric_defaults = {
        "rating": 4.0,
        "ratings_count": 3,
        "initial_price": 20.0,
        "discount": 10.0,
    }
    string_defaults = {name: name for name in schemas.LISTINGS.fieldNames()}
    return {**string_defaults, "listing_id": listing_id, **numeric_defaults, **changes}


def record(row: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Serialize a row as a CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(row.values())
    return buffer.getvalue().removesuffix("\r\n")


def make_csv_archive(header: str, files: dict[str, list[str]]) -> list[dict]:
    archive_rows = [
        {"file_name": name, "record_no": record_no, "raw_text": text}
        for name, records in files.items()
        for record_no, text in enumerate([header, *records])
    ]
    return [{"record_id": index, **row} for index, row in enumerate(archive_rows)]


def create_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType = schemas.SALES_LINES
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_parquet(path: Path, rows: list[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def write_csv_files(
    csv_dir: Path, header: str, *files: list[str], line_end: str = "\n"
) -> str:
    csv_dir.mkdir(parents=True)
    for index, records in enumerate(files):
        content = "".join(text + line_end for text in [header, *records])
        (csv_dir / f"export {index}.csv").write_bytes(content.encode())
    return str(csv_dir)


def make_edge_case_line(rng: random.Random, row_id: int | None) -> dict:
    """Sample a sales row from small value sets so ties, nulls and oversized strings are common."""
    year = rng.randint(2014, 2017)
    month = rng.randint(1, 12)
    day = rng.randint(1, 3)
    dates = [
        f"{year}-{month:02}-{day:02}",
        f"{month}/{day}/{year}",
        rng.choice(EDGE_CASE_DATES),
    ]
    product_no = rng.randint(1, 40)

    def sample_value(default, *edge_cases):
        return default if rng.random() < 0.8 else rng.choice([None, *edge_cases])

    return line(
        row_id,
        order_id=rng.choice(
            ["BULK", *2 * [sample_value(f"O{rng.randint(1, 50)}", "", "O" * 31)]]
        ),
        order_date=rng.choice(dates),
        ship_date=rng.choice(dates),
        ship_mode=sample_value("Ground", "é" * 50, "x" * 50 + " "),
        customer_id=rng.choice(
            ["TILL", *2 * [sample_value(f"C{rng.randint(1, 150)}", "", "C" * 21)]]
        ),
        customer_name=sample_value(
            rng.choice(["Zoë", "ZOE", "Zoe\u0308", "Zoe ", "Søren"]), *EDGE_CASE_STRINGS
        ),
        segment=sample_value("Household", "household", "s" * 51),
        city=sample_value("Reno", *EDGE_CASE_STRINGS),
        state=sample_value("Texas", "texas", "Ohio"),
        postal_code=sample_value(100, 99, 1000, -5),
        region=sample_value("West", "West ", "East", ""),
        product_id=sample_value(f"P{product_no}", "", "P" * 31),
        category=sample_value("Furniture", "Technology", "TECHNOLOGY"),
        sub_category=sample_value(f"Shelf {product_no % 4}", ""),
        product_name=sample_value(f"Thing {product_no + (rng.random() < 0.1)}", ""),
        sales=rng.choice([100.0, 2000.0, rng.choice(EDGE_CASE_AMOUNTS)]),
        quantity=sample_value(2, -1, 0),
        discount=sample_value(0.0, 0.2, 0.20004, 1.0),
        profit=rng.choice([-5.0, 400.0, rng.choice(EDGE_CASE_AMOUNTS)]),
    )


def make_edge_case_listing(rng: random.Random) -> dict:
    return make_listing(
        rng.choice([None, 1, 2]),
        title=rng.choice(["Mug", "Mug", None, rng.choice(EDGE_CASE_STRINGS)]),
        rating=rng.choice([4.5, 4.6, None, NAN]),
        initial_price=rng.choice([20.0, 20.0, 1e21, None, NAN]),
        discount=rng.choice([0.0, None, NAN]),
        seller_name=rng.choice([None, "Unknown Seller", "", "Acme"]),
        videos=rng.choice([None, *EDGE_CASE_STRINGS]),
    )


def make_edge_case_feed(rng: random.Random) -> list[dict]:
    """Build a feed with dirty data in deliveries 1 to 4 and clean data in the rest.

    Delivery 6 has a key conflict with 5, so it cannot block 7, with which it also shares a key.
    """
    dirty_messages = [
        {
            **make_message(
                message_id,
                None,
                hour=rng.randint(-3, 3) * 13,
                delivery=rng.randint(1, 4),
            ),
            **make_edge_case_line(
                rng, rng.choice([None, 7, *4 * [rng.randint(550, 680)]])
            ),
        }
        for message_id in range(200)
    ]
    clean_keys = [
        (1001, 5),
        (1002, 5),
        (1002, 6),
        (1003, 6),
        (1003, 7),
        (670, 7),
        (-(2**62), 9),
    ]
    return [
        *dirty_messages,
        *rng.choices(dirty_messages[:20], k=60),
        *[
            make_message(500 + n, row_id, n, delivery)
            for n, (row_id, delivery) in enumerate(clean_keys)
        ],
    ]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    lines = [make_edge_case_line(rng, row_id) for row_id in range(600)]
    lines += [
        {**rng.choice(lines[:10]), "row_id": row_id} for row_id in range(600, 630)
    ]
    rng.shuffle(lines)

    def make_malformed_records(valid_record: str) -> list[str]:
        rest = valid_record.partition(",")[2]
        bad_quoting_cases = [
            f'"1"x,{rest}',
            f'1"2,{rest}',
            f'"1,{rest}',
            valid_record,
            f'1",{rest}',
        ]
        return [
            valid_record + ",extra",
            rest,
            *bad_quoting_cases,
            f'"1\n{valid_record}\n"x',
            " ",
            "",
        ]

    numeric_strings = [
        "1e3",
        "+5",
        " 5",
        "5.",
        ".5",
        "1,050",
        "1.2k",
        "NaN",
        "007",
        "-0.50",
        "9" * 400,
    ]
    sales_files = {
        "plain.csv": [
            record(make_edge_case_line(rng, rng.choice([None, 1, 2])))
            for _ in range(80)
        ],
        "quoted.csv": [
            record(make_edge_case_line(rng, 3), csv.QUOTE_ALL) for _ in range(20)
        ],
        "numbers.csv": [
            record(line(4, **{column: text}))
            for column in ("sales", "quantity")
            for text in [*numeric_strings, "3000000000"]
        ],
        "damaged.csv": make_malformed_records(record(line(5))),
        "header_only.csv": [],
    }
    listing_files = {
        "plain.csv": [
            record(make_edge_case_listing(rng)).replace("nan", "NaN")
            for _ in range(150)
        ],
        "quoted.csv": [
            record(make_listing(3, brand=text), csv.QUOTE_ALL)
            for text in EDGE_CASE_STRINGS
        ],
        "numbers.csv": [
            record(make_listing(4, ratings_count=n, discount=n))
            for n in numeric_strings
        ],
        "damaged.csv": [
            *make_malformed_records(record(make_listing(5))),
            LISTING_HEADER,
        ],
    }
    return {
        "store_lines": lines,
        "line_feed": make_edge_case_feed(rng),
        "listings": [make_edge_case_listing(rng) for _ in range(400)],
        "line_csv": make_csv_archive(schemas.SALES_HEADER, sales_files),
        "listing_csv": make_csv_archive(LISTING_HEADER, listing_files),
    }
