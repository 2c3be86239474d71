"""Hourly monitoring of the order feed for stores that send late or incorrectly dated orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, to_date, window

from tillbook.functions.dates import month_label, received_date
from tillbook.operators.changes import upsert
from tillbook.sources.partitioned import collect_distinct_values
from tillbook.sources.tables import COUNT, ID, INT, TIMESTAMP, TEXT, build_schema
from tillbook.sources.workspace import cached
from tillbook.streaming.job import StreamingJob

HOURLY_ARRIVALS_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    store_id=ID,
    n_orders=COUNT,
    n_late=COUNT,
    n_future=COUNT,
    n_undated=COUNT,
    max_lag_days=INT,
    month=TEXT,
)


class ArrivalMonitor(StreamingJob):
    """Maintains ``hourly_arrivals``: counts of late, future-dated and undated orders per hour and store.

    The counts are held in Spark's state store. No watermark is set because the job exists to monitor late
    orders. State grows by one row per store and hour, regardless of order volume.
    """

    inputs = ("shop_orders",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.hours = self._table("hourly_arrivals", HOURLY_ARRIVALS_SCHEMA, "month")

    def prepare(self, *streams: DataFrame) -> DataFrame:
        (orders_df,) = streams
        lag_days = datediff(received_date(), "order_date")
        hourly_df = orders_df.groupBy(window("received_at", "1 hour"), "store_id").agg(
            count("*").alias("n_orders"),
            count_if(lag_days > 0).alias("n_late"),
            count_if(lag_days < 0).alias("n_future"),
            count_if(lag_days.isNull()).alias("n_undated"),
            F.max(lag_days).alias("max_lag_days"),
        )
        start = col("window.start")
        return hourly_df.withColumns(
            {"window_start": start, "month": month_label(to_date(start))}
        ).drop("window")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            months = collect_distinct_values(updates_df, "month")
            self.hours.rewrite(
                months,
                lambda existing_df: upsert(
                    existing_df, updates_df, ["window_start", "store_id"]
                ),
            )

    def read(self) -> DataFrame:
        """Return the counts for each hour and store that has orders."""
        return self.hours.read().drop("month")


def stream_arrival_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the arrival monitor from all order headers and return the hourly counts."""
    return ArrivalMonitor(spark, output).backfill(data_dir)
