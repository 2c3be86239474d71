"""Maintain a list price history (SCD Type 2) from price records that may be repeated or backdated."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lead, row_number, when

from tillbook.reports.pricing import get_latest_daily_prices
from tillbook.sources.deliveries import split_deliveries
from tillbook.sources.partitioned import (
    IdBuckets,
    PartitionedTable,
    collect_distinct_values,
)
from tillbook.sources.tables import DATE, INT, SCHEMAS, read_table, build_schema
from tillbook.sources.workspace import create_scratch_folder


class PriceHistory:
    """A table that stores the latest price record for each product and day.

    A record that changes the price starts a validity period and has a ``version``. A record that repeats the price
    has a null ``version`` but is retained, because a late-arriving backdated record may turn it into a change.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: IdBuckets = IdBuckets()
    ) -> None:
        self.bucket = buckets.of("product_id")
        schema = build_schema(
            *SCHEMAS["price_changes"], valid_to=DATE, version=INT, bucket=INT
        )
        self.table = PartitionedTable(
            spark, f"{folder}/price_history", schema, ["bucket"]
        )

    def merge(self, price_changes_df: DataFrame) -> None:
        """Merge a batch of price records and rebuild the validity periods in the affected buckets."""
        batch_df = price_changes_df.withColumn("bucket", self.bucket)
        self.table.rewrite(
            collect_distinct_values(batch_df, "bucket"),
            lambda df: _rebuild_validity_periods(df, batch_df),
        )

    def read(self) -> DataFrame:
        """Return the validity periods. ``valid_to`` is exclusive, and null for the current price."""
        periods_df = self.table.read().filter(col("version").isNotNull())
        return periods_df.select(
            "product_id", "valid_from", "valid_to", "list_price", "version"
        )


def _rebuild_validity_periods(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    prices_df = get_latest_daily_prices(
        existing_df.select(batch_df.columns).unionByName(batch_df)
    )
    previous_price = lag("list_price").over(
        Window.partitionBy("product_id").orderBy("valid_from")
    )
    change_window = Window.partitionBy("product_id", "is_change").orderBy("valid_from")
    is_change = col("is_change")
    return prices_df.withColumn(
        "is_change", ~col("list_price").eqNullSafe(previous_price)
    ).withColumns(
        {
            "valid_to": when(is_change, lead("valid_from").over(change_window)),
            "version": when(is_change, row_number().over(change_window)),
        }
    )


def product_price_history(
    spark: SparkSession, data_dir: str, output: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Merge all price records into the history table in ``change_id`` order and return the validity periods."""
    history = PriceHistory(spark, output or create_scratch_folder(spark, "prices"))
    for batch_df in split_deliveries(
        read_table(spark, data_dir, "price_changes"), "change_id", n_batches
    ):
        history.merge(batch_df)
    return history.read()
