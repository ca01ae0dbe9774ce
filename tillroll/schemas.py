"""Schemas for the input tables and the star schema tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the nullable `columns`."""
    base_fields = [column for schema in base_schemas for column in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


@dataclass(frozen=True)
class TableSpec:
    """A table definition: schema, primary key and maximum lengths of string columns."""

    name: str
    schema: StructType
    key: str
    widths: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.columns if name != self.key]


# Denormalized sales export from the shop system: one row per order line, dates as strings.
SALES_LINES = build_schema(
    row_id=BIGINT,
    order_id=STRING,
    order_date=STRING,
    ship_date=STRING,
    ship_mode=STRING,
    customer_id=STRING,
    customer_name=STRING,
    segment=STRING,
    country=STRING,
    city=STRING,
    state=STRING,
    postal_code=INT,
    region=STRING,
    product_id=STRING,
    category=STRING,
    sub_category=STRING,
    product_name=STRING,
    sales=DOUBLE,
    quantity=INT,
    discount=DOUBLE,
    profit=DOUBLE,
)
DATE_COLUMNS = ("order_date", "ship_date")
# Header line of the sales CSV export.
SALES_HEADER = (
    "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,"
    "City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,"
    "Discount,Profit"
)

# Change feed: each message contains the full row of a new or corrected order line.
LINE_FEED = build_schema(
    build_schema(message_id=BIGINT, delivery_no=INT, sent_at=TIMESTAMP), SALES_LINES
)
VERSION_COLUMNS = ("sent_at", "message_id")

# The scraped product catalog. It has no primary key.
LISTINGS = build_schema(
    listing_id=BIGINT,
    url=STRING,
    title=STRING,
    brand=STRING,
    product_group=STRING,
    description=STRING,
    rating=DOUBLE,
    ratings_count=BIGINT,
    initial_price=DOUBLE,
    discount=DOUBLE,
    currency=STRING,
    color=STRING,
    material=STRING,
    sizes=STRING,
    images=STRING,
    breadcrumbs=STRING,
    specifications=STRING,
    delivery_options=STRING,
    best_offer=STRING,
    seller_name=STRING,
    seller_information=STRING,
    variations=STRING,
    what_customers_said=STRING,
    videos=STRING,
)

# CSV files archived as one row per record; record 0 of a file is its header.
CSV_ARCHIVE = build_schema(
    record_id=BIGINT, file_name=STRING, record_no=BIGINT, raw_text=STRING
)

CUSTOMERS = TableSpec(
    name="customers",
    schema=select_fields(
        SALES_LINES,
        "customer_id",
        "customer_name",
        "segment",
        "country",
        "city",
        "state",
        "postal_code",
        "region",
    ),
    key="customer_id",
    widths={
        "customer_id": 20,
        "customer_name": 100,
        "segment": 50,
        "country": 50,
        "city": 50,
        "state": 50,
        "region": 50,
    },
)

PRODUCTS = TableSpec(
    name="products",
    schema=select_fields(
        SALES_LINES, "product_id", "product_name", "category", "sub_category"
    ),
    key="product_id",
    widths={"product_id": 30, "category": 50, "sub_category": 50},
)

ORDER_LINES = TableSpec(
    name="order_lines",
    schema=build_schema(
        row_id=BIGINT,
        order_id=STRING,
        order_date=DATE,
        ship_date=DATE,
        ship_mode=STRING,
        customer_id=STRING,
        product_id=STRING,
        sales=DOUBLE,
        quantity=INT,
        discount=DOUBLE,
        profit=DOUBLE,
    ),
    key="row_id",
    widths={"order_id": 30, "ship_mode": 50, "customer_id": 30, "product_id": 30},
)

STAR_TABLES = (CUSTOMERS, PRODUCTS, ORDER_LINES)
