"""Batch loads from the landing area into a typed table, a quarantine table and a skipped-files table per feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.ingest.uploads import (
    accepted_lines,
    parse_uploads,
    rejected_lines,
    skipped_files,
)
from tillbook.sources.tables import feed_schema, read_table
from tillbook.sources.targets import FolderTarget, Target
from tillbook.sources.workspace import cached, create_scratch_folder


def load_feed(uploads_df: DataFrame, feed: str, target: Target) -> None:
    """Overwrite the tables ``<feed>``, ``<feed>_quarantine`` and ``<feed>_skipped_files``, parsing each line once."""
    with cached(parse_uploads(uploads_df, feed)) as parsed_df:
        tables = {
            feed: accepted_lines(parsed_df),
            f"{feed}_quarantine": rejected_lines(parsed_df),
            f"{feed}_skipped_files": skipped_files(uploads_df, feed),
        }
        target.replace_all(uploads_df.sparkSession, tables)


def read_load_log(spark: SparkSession, feed: str, target: Target) -> DataFrame:
    """Return every line of a loaded feed with its status, read from the typed and quarantine tables."""
    accepted_df = target.read(spark, feed).withColumn("status", lit("ok"))
    lines_df = accepted_df.unionByName(
        target.read(spark, f"{feed}_quarantine"), allowMissingColumns=True
    )
    return lines_df.select("file_id", "line_no", "status", *feed_schema(feed).names)


def _load(
    spark: SparkSession, data_dir: str, feed: str, output: str | None
) -> DataFrame:
    target = FolderTarget(output or create_scratch_folder(spark, "load"))
    load_feed(read_table(spark, data_dir, "feed_files"), feed, target)
    return read_load_log(spark, feed, target)


def load_orders_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the uploaded order headers. An order with an unparseable date is kept with a null date."""
    return _load(spark, data_dir, "orders", output)


def load_order_items_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the uploaded order lines. A line is quarantined if its price is malformed or would need rounding."""
    return _load(spark, data_dir, "order_items", output)


def load_products_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the uploaded product catalogue. Quoted names may contain commas and quotes."""
    return _load(spark, data_dir, "products", output)


def load_customers_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the uploaded customer accounts. An account with an unparseable signup date is kept with a null date."""
    return _load(spark, data_dir, "customers", output)


def load_stores_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the uploaded store lists."""
    return _load(spark, data_dir, "stores", output)
