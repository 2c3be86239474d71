"""Exports for downstream consumers: the raw CSV feeds and the enriched sales table."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DecimalType, StructField

from tillbook.functions.dates import month_label
from tillbook.functions.money import zero_if_null
from tillbook.operators.bitmaps import bit_of, word_of
from tillbook.operators.joins import union_all
from tillbook.operators.sales import Sales
from tillbook.session import run_concurrently
from tillbook.sources.csv_feeds import read_exported, write_feed
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.tables import (
    DATE,
    FEED_TABLES,
    BOOLEAN,
    INT,
    TEXT,
    feed_schema,
    create_literal_df,
    read_table,
    build_schema,
)
from tillbook.sources.workspace import create_scratch_folder


def export_feeds(
    spark: SparkSession,
    data_dir: str,
    destination: str,
    prefix: str = "",
    feeds: Iterable[str] = tuple(FEED_TABLES),
    keep_empty_text: bool = False,
) -> str:
    """Overwrite the CSV feeds under ``<destination>/<prefix>`` with the raw tables and return that folder."""
    folder = f"{destination.rstrip('/')}/{prefix.strip('/')}".rstrip("/")

    def export_feed(feed: str) -> None:
        write_feed(
            read_table(spark, data_dir, FEED_TABLES[feed]),
            folder,
            feed,
            keep_empty_text,
        )

    run_concurrently(spark, export_feed, feeds)
    return folder


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, row count, null count, distinct count and, for strings, character count.

    Scans the input once. Numbers and dates are counted with bitmaps, so 64 consecutive ids share one shuffled row.
    """
    indexed_fields = list(enumerate(df.schema, start=1))
    cells = array(
        *[
            struct(lit(position).alias("position"), *_encode_value(field))
            for position, field in indexed_fields
        ]
    )
    bitmask = when(col("text").isNotNull(), 1).otherwise(bit_of("number"))
    by_value = df.select(inline(cells)).groupBy("position", word_of("number"), "text")
    metrics = {
        "n_rows": col("n"),
        "n_null": when(col("bits").isNull(), col("n")),
        "n_distinct": bit_count("bits"),
        "n_chars": length("text") * col("n"),
    }
    by_column = by_value.agg(
        count("*").alias("n"), bit_or(bitmask).alias("bits")
    ).groupBy("position")
    column_metadata = [
        (field.name, position, field.dataType == TEXT)
        for position, field in indexed_fields
    ]
    return (
        create_literal_df(
            df.sparkSession,
            column_metadata,
            build_schema(column_name=TEXT, position=INT, is_text=BOOLEAN),
        )
        .join(
            by_column.agg(*[F.sum(expr).alias(name) for name, expr in metrics.items()]),
            "position",
            "left",
        )
        .withColumns({name: zero_if_null(name) for name in metrics})
        .withColumn("n_chars", when(col("is_text"), col("n_chars")))
        .select("column_name", "position", *metrics)
    )


def _encode_value(field: StructField) -> tuple[Column, Column]:
    """Encode a column as either a bigint ``number`` or a string ``text``, keeping distinct values distinct."""
    number, text = col(field.name), lit(None)
    if field.dataType == TEXT:
        number, text = text, number
    elif field.dataType == DATE:
        number = unix_date(number)
    elif isinstance(field.dataType, DecimalType):
        number = number * 10**field.dataType.scale
    return number.cast("bigint").alias("number"), text.cast(TEXT).alias("text")


def raw_feed_export(
    spark: SparkSession, data_dir: str, output: str | None = None, prefix: str = "raw"
) -> DataFrame:
    """Export the five raw tables as CSV and profile the exported data to give consumers control totals.

    All rows and string values are preserved, except that empty strings are read back as null.
    """
    folder = export_feeds(
        spark, data_dir, output or create_scratch_folder(spark, "export"), prefix
    )

    def profile_feed(feed: str) -> DataFrame:
        return profile_columns(read_exported(spark, folder, feed)).select(
            lit(feed).alias("feed"), "*"
        )

    return union_all(run_concurrently(spark, profile_feed, FEED_TABLES))


def enrich_sales(sales: Sales) -> DataFrame:
    """Return every sale line with its order and product columns, amount (``importe_total``) and month (``mes``)."""
    columns = dict.fromkeys(
        name
        for feed in ("order_items", "orders", "products")
        for name in feed_schema(feed).names
    )
    amount = col("amount").cast("double")
    return sales.lines().select(
        *columns, amount.alias("importe_total"), month_label().alias("mes")
    )


def sales_enriched(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite ``<output>/sales_enriched`` and read it back. Partitions are monthly, plus one for undated lines."""
    df = enrich_sales(Sales.read(spark, data_dir))
    table = PartitionedTable(
        spark,
        f"{output or create_scratch_folder(spark, 'sales')}/sales_enriched",
        df.schema,
        ["mes"],
    )
    table.replace(df)
    return table.read()
