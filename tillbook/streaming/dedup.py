"""Deduplicate an at-least-once stream of order lines into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.dates import month_label, received_date
from tillbook.sources.tables import SCHEMAS, TEXT, build_schema
from tillbook.streaming.job import StreamingJob
from tillbook.streaming.log import ArrivalSpan


class LineDeduplication(StreamingJob):
    """Appends lines that are not already in the ``order_lines`` table.

    Duplicates can be delivered arbitrarily far apart but are identical, including ``received_at``. Each batch is
    therefore compared only with stored lines in its own arrival time range. Replaying a batch appends nothing.
    """

    inputs = ("order_items",)

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        schema = build_schema(*SCHEMAS["order_items"], received_month=TEXT)
        self.lines = self._table(
            "order_lines", schema, "received_month", rebalanced=False
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        span = ArrivalSpan.of(batch_df, col("received_at"))
        existing_df = self.lines.read(span.months).filter(span.covers("received_at"))
        new_lines_df = batch_df.dropDuplicates(["order_item_id"]).join(
            existing_df, "order_item_id", "left_anti"
        )
        self.lines.append(
            new_lines_df.withColumn("received_month", month_label(received_date()))
        )

    def read(self) -> DataFrame:
        """Return the deduplicated order lines."""
        return self.lines.read().drop("received_month")


def stream_item_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the deduplication job from all order lines and return the deduplicated table."""
    return LineDeduplication(spark, output).backfill(data_dir)
