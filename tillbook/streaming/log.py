"""State storage for streaming jobs: logs that are written per micro-batch and read by partition."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, sequence, to_date
from pyspark.sql.types import StructType

from tillbook.functions.dates import month_label
from tillbook.sources.partitioned import PartitionedTable, collect_distinct_values
from tillbook.sources.tables import COUNT, INT, TIMESTAMP, build_schema
from tillbook.sources.workspace import cached


class BatchLog:
    """A partitioned table in which each row is tagged with the ``batch_id`` that wrote it.

    Each value of the first partition column has ``n_slots`` subpartitions, assigned to batches round-robin. A batch
    writes only to its own slot, compacting the older rows there with its own. This limits each rewrite to a small
    fraction of the log, prevents small files from accumulating, and lets a replayed batch overwrite its own rows.
    """

    n_slots = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
        rebalanced: bool = True,
    ) -> None:
        self.key, *subpartition_cols = partition_by
        log_schema = build_schema(*schema, batch_id=COUNT, slot=INT)
        self.table = PartitionedTable(
            spark, path, log_schema, [self.key, "slot", *subpartition_cols], rebalanced
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows to the log."""
        slot = batch_id % self.n_slots
        entries_df = df.withColumns({"batch_id": lit(batch_id), "slot": lit(slot)}).to(
            self.table.schema
        )
        if batch_id < self.n_slots:
            self.table.replace_partitions(entries_df)
            return
        is_retained = (col("slot") == slot) & (col("batch_id") < batch_id)
        with cached(entries_df):
            self.table.rewrite(
                collect_distinct_values(entries_df, self.key),
                lambda existing_df: existing_df.filter(is_retained).union(entries_df),
            )

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read rows from all batches, optionally limited to the given partitions."""
        return self.table.read(partitions).drop("slot")

    def added_by(self, batch_id: int) -> DataFrame:
        """Read the rows written by the given batch."""
        return (
            self.table.read(None, [batch_id % self.n_slots])
            .filter(col("batch_id") == batch_id)
            .drop("slot")
        )

    def before(self, batch_id: int, partitions: Sequence) -> DataFrame:
        """Read partitions as they were before ``batch_id``, ignoring rows from earlier attempts at that batch."""
        self.table.finish_rewrite()
        return self.read(partitions).filter(col("batch_id") < batch_id)


@dataclass(frozen=True)
class ArrivalSpan:
    """A batch's arrival time range: ``months`` for partition pruning, and ``start`` and ``end`` for row filtering."""

    months: list[str]
    start: str | None
    end: str | None

    @classmethod
    def of(
        cls, batch_df: DataFrame, arrival_col: Column, margin: timedelta = timedelta(0)
    ) -> "ArrivalSpan":
        """Compute the batch's arrival time range, padding each timestamp by ``margin`` on both sides."""
        daily_bounds_df = batch_df.groupBy(to_date(arrival_col)).agg(
            (F.min(arrival_col) - margin).alias("start"),
            (F.max(arrival_col) + margin).alias("end"),
        )
        days_df = daily_bounds_df.withColumn(
            "day", explode(sequence(to_date("start"), to_date("end")))
        )
        months = collect_set(month_label("day"))
        return cls(
            *days_df.agg(
                months, F.min("start").cast("string"), F.max("end").cast("string")
            ).first()
        )

    def covers(self, arrival_col: str) -> Column:
        """Return a predicate that is true when ``arrival_col`` is within the range, inclusive."""
        return col(arrival_col).between(
            lit(self.start).cast(TIMESTAMP), lit(self.end).cast(TIMESTAMP)
        )
