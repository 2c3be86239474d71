"""Match streaming order lines to their order headers, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, to_date, when

from tillbook.functions.dates import month_label, received_date
from tillbook.functions.money import line_amount, money_sum
from tillbook.operators.copies import JoinSpec, join_lines
from tillbook.operators.joins import union_all
from tillbook.sources.tables import TIMESTAMP, SCHEMAS, TEXT, feed_schema, build_schema
from tillbook.sources.targets import FolderTarget
from tillbook.sources.workspace import materialize
from tillbook.streaming.job import StreamingJob
from tillbook.streaming.log import ArrivalSpan

MATCH_TOLERANCE = timedelta(hours=24)
LINE_SCHEMA = SCHEMAS["order_items"]
HEADER = build_schema(*feed_schema("orders"), header_received_at=TIMESTAMP)


class OrderLineMatching(StreamingJob):
    """Matches each order line to its header if the two were received within ``tolerance`` of each other.

    Every line is appended to the ``lines`` log on arrival, as ``matched`` or ``waiting``. A waiting line is
    appended again as ``matched_later`` when its header arrives. State never expires, so either stream may lag
    arbitrarily far behind the other; each micro-batch is joined only to records received within
    ``tolerance`` of its arrival time range.
    """

    inputs = ("order_items", "shop_orders")

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        tolerance: timedelta = MATCH_TOLERANCE,
    ) -> None:
        super().__init__(spark, folder)
        self.tolerance = tolerance
        headers_schema = build_schema(*HEADER, received_month=TEXT)
        lines_schema = build_schema(
            *LINE_SCHEMA, *HEADER[1:], received_month=TEXT, state=TEXT
        )
        self.headers = self._log(
            "headers", headers_schema, "received_month", rebalanced=False
        )
        self.lines = self._log(
            "lines", lines_schema, "received_month", "state", rebalanced=False
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        lines, headers = streams
        return union_all(
            [lines, headers.withColumnRenamed("received_at", "header_received_at")]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        span = ArrivalSpan.of(
            batch_df, coalesce("received_at", "header_received_at"), self.tolerance
        )
        is_line = col("order_item_id").isNotNull()
        self.headers.add(
            _with_received_month(batch_df.filter(~is_line), "header_received_at"),
            batch_id,
        )

        headers = self.headers.read(span.months).filter(
            span.covers("header_received_at")
        )
        waiting_lines = self.lines.before(batch_id, span.months).filter(
            col("state") == "waiting"
        )
        waiting_lines = waiting_lines.filter(span.covers("received_at")).select(
            *LINE_SCHEMA.names, "state"
        )
        lines = union_all(
            [batch_df.filter(is_line).select(LINE_SCHEMA.names), waiting_lines]
        )
        joined_lines = join_lines(lines, JoinSpec(headers, "order_id", "left"))

        received_at = col("received_at")
        in_tolerance = col("header_received_at").between(
            received_at - self.tolerance, received_at + self.tolerance
        )
        initial_state = when(
            col("state").isNull(), when(in_tolerance, "matched").otherwise("waiting")
        )
        new_state = initial_state.when(
            in_tolerance & (col("batch_id") == batch_id), "matched_later"
        )
        state_changes = joined_lines.withColumn("state", new_state).filter(
            col("state").isNotNull()
        )
        self.lines.add(_with_received_month(state_changes, "received_at"), batch_id)

    def matched(self) -> DataFrame:
        """Return the matched lines with their header columns."""
        return (
            self.lines.read()
            .filter(col("state") != "waiting")
            .drop("state", "received_month", "batch_id")
        )

    def unmatched(self) -> DataFrame:
        """Return the lines whose header arrived outside the tolerance or has not arrived yet."""
        lines, state = self.lines.read(), col("state")
        waiting_lines = lines.filter(state == "waiting")
        late_matches = lines.filter(state == "matched_later")
        matched_ids = materialize(late_matches.select("order_item_id").distinct())
        return join_lines(
            waiting_lines, JoinSpec(matched_ids, "order_item_id", "left_anti")
        ).select(LINE_SCHEMA.names)

    def read(self) -> DataFrame:
        """Return the daily count and total amount of matched and unmatched lines."""
        return _aggregate_daily_match_status(self.matched(), self.unmatched())


def _with_received_month(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.withColumn("received_month", month_label(to_date(timestamp_col)))


def _aggregate_daily_match_status(
    matched_lines: DataFrame, unmatched_lines: DataFrame
) -> DataFrame:
    lines_by_status = {"matched": matched_lines, "unmatched": unmatched_lines}
    return (
        union_all(
            lines.withColumn("status", lit(status))
            for status, lines in lines_by_status.items()
        )
        .groupBy(received_date().alias("received_date"), "status")
        .agg(count("*").alias("n_lines"), money_sum(line_amount()).alias("amount"))
    )


def stream_order_item_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the matching job and return the daily count and total amount of matched and unmatched lines.

    Lines still unmatched at the end are written to the ``unmatched_lines`` table for follow-up with the stores.
    """
    job = OrderLineMatching(spark, output_dir)
    job.backfill(data_dir)
    target = FolderTarget(job.folder)
    target.replace("unmatched_lines", job.unmatched())
    return _aggregate_daily_match_status(
        job.matched(), target.read(spark, "unmatched_lines")
    )
