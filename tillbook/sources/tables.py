"""The raw tables and their declared schemas."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CATALOG_PREFIX = "catalog:"

ID = LongType()
COUNT = LongType()
INT = IntegerType()
FLOAT = DoubleType()
BOOLEAN = BooleanType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(12, 2)
FRACTION = DecimalType(4, 3)


def build_schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from the given fields, followed by nullable columns with the given names and types."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# The columns of an order line, excluding its own ID. A correction overwrites all of them.
LINE_FIELDS = {
    "order_id": ID,
    "product_id": ID,
    "quantity": INT,
    "unit_price": PRICE,
    "discount": FRACTION,
}

SCHEMAS = {
    "order_items": build_schema(order_item_id=ID, **LINE_FIELDS, received_at=TIMESTAMP),
    "shop_orders": build_schema(
        order_id=ID,
        customer_id=ID,
        store_id=ID,
        order_date=DATE,
        payment_method=TEXT,
        received_at=TIMESTAMP,
    ),
    "shop_products": build_schema(
        product_id=ID, product_name=TEXT, category=TEXT, list_price=PRICE
    ),
    "shop_customers": build_schema(
        customer_id=ID, email=TEXT, city=TEXT, signup_date=DATE
    ),
    "shop_stores": build_schema(store_id=ID, store_name=TEXT, city=TEXT),
    "item_corrections": build_schema(
        correction_id=ID,
        change_type=TEXT,
        corrected_at=TIMESTAMP,
        order_item_id=ID,
        **LINE_FIELDS,
    ),
    "price_changes": build_schema(
        change_id=ID, product_id=ID, list_price=PRICE, valid_from=DATE
    ),
    "feed_files": build_schema(
        file_id=ID, feed=TEXT, file_name=TEXT, received_at=TIMESTAMP, body=TEXT
    ),
}

# Maps each CSV feed to the table that defines its columns.
FEED_TABLES = {
    "customers": "shop_customers",
    "products": "shop_products",
    "stores": "shop_stores",
    "orders": "shop_orders",
    "order_items": "order_items",
}


def feed_schema(feed: str) -> StructType:
    """Return a feed's schema: its table's columns without ``received_at``, which is added at ingestion."""
    return StructType(
        [field for field in SCHEMAS[FEED_TABLES[feed]] if field.name != "received_at"]
    )


def feed_header(feed: str) -> str:
    """Return the expected CSV header line for a feed."""
    return ",".join(feed_schema(feed).names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema.

    If ``data_dir`` has the form ``catalog:<database>``, read the table from that database instead.
    """
    if data_dir.startswith(CATALOG_PREFIX):
        return spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}").select(
            SCHEMAS[name].names
        )
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame``, this needs no Python on the executors."""
    structs = [struct(*map(lit, row)).cast(schema) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(array(*structs).cast(f"array<{schema.simpleString()}>"))
    )
