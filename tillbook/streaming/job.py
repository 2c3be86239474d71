"""Base classes for streaming jobs that read from a landing zone and backfill historical data through it.

Rows can arrive months late and must not be dropped, so state cannot be expired with a watermark. Most
jobs therefore store state in partitioned logs that they update in ``foreachBatch``. Each batch reads
only the affected partitions, and its joins use adaptive query execution, which handles skewed keys
but is disabled in stateful streaming queries. Spark replays the last batch after a failure, so every
write is idempotent.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook.functions.money import line_amount
from tillbook.operators.copies import JoinSpec
from tillbook.operators.sales import JoinedSales, Sales
from tillbook.session import run_concurrently, sql_setting
from tillbook.sources import files
from tillbook.sources.deliveries import delivery_number
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.tables import SCHEMAS, read_table
from tillbook.sources.targets import TargetError
from tillbook.sources.workspace import create_scratch_folder
from tillbook.streaming.log import BatchLog

# By default, Spark silently skips files more than a week older than the newest one, which would drop delayed files.
MAX_FILE_AGE = "36500d"

# Line status: SOLD if matched to its order and product, EARLY if either has not arrived yet.
SOLD, EARLY = "sold", "early"


class StreamingJob(ABC):
    """Base class for jobs that stream ``<landing>/<table>/<delivery>/*.parquet`` into tables under ``folder``.

    The checkpoint is stored in the same directory because the tables record batch IDs, so both must be
    retained or deleted together. If ``folder`` is omitted, the job uses a scratch directory.
    """

    inputs: tuple[str, ...]
    arrival = "received_at"
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark, "stream")

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the stream whose micro-batches are passed to :meth:`apply`, given one stream per input."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result from its stored tables."""

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval`` if set; otherwise process available data and stop."""
        options = {"maxFileAge": MAX_FILE_AGE}
        if max_files_per_batch:
            options["maxFilesPerTrigger"] = max_files_per_batch
        streams = [
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(f"{landing_dir}/{name}/*")
            for name in self.inputs
        ]
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def backfill(self, data_dir: str, n_deliveries: int = 3) -> DataFrame:
        """Replay the source tables through the job in arrival order and return the result.

        The job stops after each delivery and resumes from its checkpoint for the next. The tables are split
        into deliveries only once, so an interrupted backfill resumes with the same deliveries. Raises
        :class:`TargetError` if the tables have changed since then; new rows must go through the landing zone.
        """
        landing_dir = f"{self.folder}/landing"
        pending_deliveries = self._waiting_deliveries(data_dir, n_deliveries)
        for delivery_id in range(max(pending_deliveries, default=0) + 1):
            for name, folder in pending_deliveries[delivery_id].items():
                files.move(
                    self.spark, folder, f"{landing_dir}/{name}/backfill-{delivery_id}"
                )
            self.start(landing_dir).awaitTermination()
        return self.read()

    def _waiting_deliveries(
        self, data_dir: str, n_deliveries: int
    ) -> defaultdict[int, dict[str, str]]:
        """Return pending directories by delivery and table, first splitting any table not yet in the backlog."""
        backlog_dir = f"{self.folder}/backlog"
        delivery_col = delivery_number(
            read_table(self.spark, data_dir, self.inputs[0]), self.arrival, n_deliveries
        )

        def stage_deliveries(name: str) -> list[str]:
            if not files.is_write_complete(self.spark, f"{backlog_dir}/{name}"):
                df = read_table(self.spark, data_dir, name).withColumn(
                    "delivery", delivery_col
                )
                self._table(
                    f"backlog/{name}", df.schema, "delivery", rebalanced=False
                ).replace(df)
            elif _checksum(read_table(self.spark, data_dir, name)) != _checksum(
                self._cut_rows(name)
            ):
                raise TargetError(
                    f"{name} has changed since it was fed into {self.folder}. "
                    f"Deliver the new rows to {self.folder}/landing and follow that, or choose a new folder."
                )
            return files.glob(self.spark, f"{backlog_dir}/{name}/delivery=*")

        pending_deliveries = defaultdict(dict)
        for name, folders in zip(
            self.inputs, run_concurrently(self.spark, stage_deliveries, self.inputs)
        ):
            for folder in folders:
                pending_deliveries[int(folder.rpartition("=")[2])][name] = folder
        return pending_deliveries

    def _cut_rows(self, name: str) -> DataFrame:
        """Read a table's backfill snapshot, including both pending and landed deliveries."""
        patterns = (
            f"{self.folder}/backlog/{name}/delivery=*",
            f"{self.folder}/landing/{name}/backfill-*",
        )
        folders = [
            folder for pattern in patterns for folder in files.glob(self.spark, pattern)
        ]
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            *folders, recursiveFileLookup=True
        )

    def _table(
        self, name: str, schema: StructType, *partition_by: str, rebalanced: bool = True
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, partition_by, rebalanced
        )

    def _log(
        self, name: str, schema: StructType, *partition_by: str, rebalanced: bool = True
    ) -> BatchLog:
        return BatchLog(
            self.spark, f"{self.folder}/{name}", schema, partition_by, rebalanced
        )


class SalesStreamingJob(StreamingJob):
    """Base class for jobs that join the order line stream to the order and product tables in ``data_dir``.

    Lines with no matching order or product are stored as pending. Each batch retries them against the orders it
    already reads, those in the range of its own lines. They are retried against all orders when the job starts, and
    then every ``batches_per_search`` batches. Even and odd batches write pending lines to separate tables, so a
    replayed batch starts from the same state.
    """

    inputs = ("order_items",)
    batches_per_search = 24

    def __init__(
        self, spark: SparkSession, data_dir: str, folder: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.data_dir = data_dir
        self._next_search = 0
        self.waiting = [
            self._table(f"waiting_{parity}", SCHEMAS["order_items"])
            for parity in ("even", "odd")
        ]
        # Spark only runs a batch for new files. An empty file in this table triggers one when no lines have arrived.
        self.reminders = self._table("reminders", SCHEMAS["order_items"])

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        self._next_search = 0
        files.make_folder(self.spark, self.reminders.path)
        commits = files.glob(self.spark, f"{self.folder}/checkpoint/commits/[0-9]*")
        if commits:
            pending_table = self.waiting[
                max(int(path.rpartition("/")[2]) for path in commits) % 2
            ]
            if not self._sales(pending_table.read()).lines().isEmpty():
                self.reminders.append(pending_table.read().limit(0))
        return super().start(landing_dir, interval, max_files_per_batch)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        trigger_stream = self.spark.readStream.schema(self.reminders.schema).parquet(
            self.reminders.path
        )
        return super().prepare(*streams).union(trigger_stream)

    def sales_of(
        self, batch_df: DataFrame, batch_id: int, order_columns: Sequence[str] = ()
    ) -> Sales:
        """Return the new and pending lines, along with the orders and products to join them to.

        Unmatched lines are saved for the next batch, so the caller must not count them. Identifying them requires
        joining every line to its order and product. If ``order_columns`` is given, that join is reused to return
        the matched lines with those columns plus product, quantity, price and amount.
        """
        previous_state = self.waiting[(batch_id - 1) % 2]
        next_state = self.waiting[batch_id % 2]
        lines_df = batch_df.union(previous_state.read())
        if is_full_lookup := batch_id >= self._next_search:
            self._next_search = batch_id + self.batches_per_search
        sales = replace(
            self._sales(lines_df).around(lines_df if is_full_lookup else batch_df),
            items=lines_df,
        )
        orders_df = sales.orders.select(
            "order_id", *order_columns, lit(True).alias("has_order")
        )
        products_df = sales.products.select(
            "product_id", lit(True).alias("has_product")
        )
        joined_df = (
            sales.joined(
                JoinSpec(orders_df, "order_id", "left"),
                JoinSpec(products_df, "product_id", "left"),
            )
            .dropna(subset=["order_id", "product_id"])
            .withColumn(
                "status",
                when(col("has_order") & col("has_product"), SOLD).otherwise(EARLY),
            )
        )
        if not order_columns:
            next_state.replace(joined_df.filter(col("status") == EARLY))
            return sales
        unmatched_df, matched_df = self._store_apart(
            joined_df, [*order_columns, "product_id", "quantity", "unit_price"]
        )
        next_state.replace(unmatched_df)
        return JoinedSales(
            matched_df.withColumn("amount", line_amount()), sales.orders, sales.products
        )

    def _store_apart(
        self, joined_df: DataFrame, required_cols: list[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split lines by status with a single partitioned write to ``last_batch``.

        Return the unmatched lines with all columns and the matched lines with only ``required_cols``.
        """
        is_early = col("status") == EARLY
        other_cols = [
            name for name in SCHEMAS["order_items"].names if name not in required_cols
        ]
        df = joined_df.select(
            *required_cols,
            *[when(is_early, col(name)).alias(name) for name in other_cols],
            "status",
        )
        table = self._table("last_batch", df.schema, "status", rebalanced=False)
        # Allow more concurrent file writers than there are statuses to avoid sorting by status in each task.
        with sql_setting(
            df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "3"
        ):
            table.replace(df)
        return table.read([EARLY]), table.read([SOLD]).select(required_cols)

    def _sales(self, lines_df: DataFrame) -> Sales:
        tables = (
            read_table(lines_df.sparkSession, self.data_dir, name)
            for name in ("shop_orders", "shop_products")
        )
        return Sales(lines_df, *tables)


def _checksum(df: DataFrame) -> Row:
    """Compute a checksum that is independent of row order."""
    return df.agg(
        count("*"), F.sum(xxhash64(*df.columns).cast("decimal(20,0)"))
    ).first()
