"""Ingest order files as they land and maintain daily order counts per store without double-counting resent files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from tillbook.functions.dates import month_label
from tillbook.ingest.uploads import (
    accepted_lines,
    parse_uploads,
    rejected_lines,
    skipped_files,
)
from tillbook.operators.changes import apply_increments_idempotently
from tillbook.session import run_concurrently
from tillbook.sources.partitioned import IdBuckets, collect_distinct_values
from tillbook.sources.tables import COUNT, DATE, ID, INT, TIMESTAMP, TEXT, build_schema
from tillbook.sources.workspace import cached
from tillbook.streaming.job import StreamingJob

# Field order matters: arrival time and file position come first, so the minimum struct is the earliest occurrence.
ORDER_OCCURRENCE_SCHEMA = build_schema(
    received_at=TIMESTAMP, file_id=ID, line_no=INT, store_id=ID, order_date=DATE
)
REJECTED_LINE_SCHEMA = build_schema(file_id=ID, line_no=INT, raw_text=TEXT, status=TEXT)
SKIPPED_FILE_SCHEMA = build_schema(
    file_id=ID, file_name=TEXT, received_at=TIMESTAMP, reason=TEXT
)


class OrderFileIntake(StreamingJob):
    """Maintains ``order_counts`` from each order's earliest occurrence and quarantines invalid input.

    ``first_sightings`` logs each line that was the earliest for its order when processed. If a later batch
    contains an earlier occurrence, the count is decremented for the old store and day and incremented for the new.
    """

    inputs = ("feed_files",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        buckets: IdBuckets = IdBuckets(),
    ) -> None:
        super().__init__(spark, folder)
        self.buckets = buckets
        log_schema = build_schema(
            order_id=ID,
            sighting=ORDER_OCCURRENCE_SCHEMA,
            displaced=ORDER_OCCURRENCE_SCHEMA,
            bucket=INT,
        )
        counts_schema = build_schema(
            store_id=ID, order_date=DATE, n_orders=COUNT, batch_id=COUNT, month=TEXT
        )
        self.first_sightings = self._log("first_sightings", log_schema, "bucket")
        self.order_counts = self._table("order_counts", counts_schema, "month")
        self.quarantine = self._log("quarantine", REJECTED_LINE_SCHEMA, "status")
        self.skipped = self._log("skipped_files", SKIPPED_FILE_SCHEMA, "reason")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_uploads(batch_df, "orders")) as parsed_df:
            entries_by_log = {
                self.first_sightings: self._winners(
                    accepted_lines(parsed_df), batch_id
                ),
                self.quarantine: rejected_lines(parsed_df),
                self.skipped: skipped_files(batch_df, "orders"),
            }
            run_concurrently(
                batch_df.sparkSession,
                lambda log: log.add(entries_by_log[log], batch_id),
                entries_by_log,
            )

        earliest_df = self.first_sightings.added_by(batch_id)
        deltas_df = earliest_df.select(
            inline(
                array_compact(
                    array(_count_delta("sighting", 1), _count_delta("displaced", -1))
                )
            )
        )
        deltas_df, keys = deltas_df.withColumn("month", month_label()), [
            "month",
            "store_id",
            "order_date",
        ]
        self.order_counts.rewrite(
            collect_distinct_values(deltas_df, "month"),
            lambda existing_df: apply_increments_idempotently(
                existing_df, deltas_df, keys, ["n_orders"], batch_id
            ),
        )

    def read(self) -> DataFrame:
        """Return the number of orders per store and day."""
        return (
            self.order_counts.read()
            .filter(col("n_orders") > 0)
            .select("store_id", "order_date", "n_orders")
        )

    def _winners(self, accepted_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's new earliest occurrence per order, along with the occurrence it supersedes, if any."""
        bucket = self.buckets.of("order_id")
        history_df = self.first_sightings.before(
            batch_id, collect_distinct_values(accepted_df, bucket)
        )
        earliest_df = (
            accepted_df.groupBy("order_id")
            .agg(F.min(struct(*ORDER_OCCURRENCE_SCHEMA.names)).alias("sighting"))
            .join(
                history_df.select("order_id", col("sighting").alias("rival")),
                "order_id",
                "left",
            )
            .groupBy("order_id", "sighting")
            .agg(F.min("rival").alias("displaced"))
            .filter(col("displaced").isNull() | (col("sighting") < col("displaced")))
        )
        return earliest_df.withColumn("bucket", bucket)


def _count_delta(occurrence_col: str, increment: int) -> Column:
    delta = struct(
        f"{occurrence_col}.store_id",
        f"{occurrence_col}.order_date",
        lit(increment).alias("n_orders"),
    )
    return when(col(occurrence_col).isNotNull(), delta)


def stream_csv_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the ingestion job from all uploaded files and return each store's daily order count."""
    return OrderFileIntake(spark, output).backfill(data_dir)
