"""A partitioned Parquet table that supports incremental, partition-level updates."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, floor, greatest, lit, log1p
from pyspark.sql.types import StructType

from tillbook.sources import files

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class IdBuckets:
    """Range partitioning for IDs, with geometrically increasing bucket widths.

    Updates to recent rows touch only the last few buckets, each holding about a ``growth`` fraction of the
    table regardless of its size. Fewer than 600 buckets cover all 64-bit IDs. Changing these parameters
    requires a full reload of existing tables.
    """

    first_width: int = 1 << 18
    growth: float = 0.05

    def of(self, column: str) -> Column:
        """Return the bucket number of each ID in the column. Negative IDs map to the first bucket."""
        scaled_id = greatest(col(column), lit(0)) / self.first_width
        return floor(log1p(scaled_id * self.growth) / log1p(lit(self.growth))).cast(
            "int"
        )


def collect_distinct_values(df: DataFrame, column: Column | str) -> list:
    """Collect the distinct values of a low-cardinality column, such as days, months or buckets."""
    return [row[0] for row in df.select(column).distinct().collect()]


def isin_null_safe(column: Column, values: Sequence) -> Column:
    """Like ``isin``, but a None in ``values`` matches nulls."""
    matches_non_null = column.isin([value for value in values if value is not None])
    return matches_non_null | column.isNull() if None in values else matches_non_null


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table. Partition values must be numbers, months, dates or simple strings.

    Rows are rebalanced by partition before writing to reduce the file count. If most of each write goes
    to one or two partitions anyway, set ``rebalanced=False`` to skip that shuffle.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    rebalanced: bool = True

    def read(self, *partitions: Sequence | None) -> DataFrame:
        """Read the table, or selected partitions without listing the others. Empty before the first write.

        Each argument lists the values to read for the corresponding partition column, or is None for all.
        """
        pattern = "/".join(
            [self.path, *map(_partition_glob, self.partition_by, partitions)]
        )
        if not files.glob_exists(self.spark, pattern):
            null_cols = [
                lit(None).cast(column.dataType).alias(column.name)
                for column in self.schema
            ]
            return self.spark.range(1).select(null_cols).limit(0)
        return self._read(pattern, basePath=self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. Any pending rewrite is committed first, so it cannot undo this write later."""
        self.finish_rewrite()
        self._writer(self._clustered(df), "static").parquet(self.path, mode="overwrite")

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._writer(self._clustered(df), "static").parquet(self.path, mode="append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
        self._writer(self._clustered(df), "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def rewrite(
        self, partitions: Sequence, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the rows with the given values of the first partition column and write them back.

        Only partitions present in the result are overwritten, so it must stay within these values and cannot
        empty a partition. The result is staged first because it depends on the files it overwrites.
        """
        self.finish_rewrite()
        if not partitions:
            return
        updated_df = transform(self.read(partitions))
        if files.exists(self.spark, self.path):
            self._clustered(updated_df).write.parquet(self._staged, mode="overwrite")
            self.finish_rewrite()
        else:
            self.replace_partitions(updated_df)

    def finish_rewrite(self) -> None:
        """Commit any pending staged rewrite. This recovers the table if a job failed mid-commit."""
        applied_marker = f"{self._staged}/_APPLIED"
        if files.is_write_complete(self.spark, self._staged) and not files.exists(
            self.spark, applied_marker
        ):
            self._writer(self._read(self._staged), "dynamic").parquet(
                self.path, mode="overwrite"
            )
            files.touch(self.spark, applied_marker)

    @property
    def _staged(self) -> str:
        return f"{self.path}.staged"

    def _read(self, pattern: str, **options: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .options(**options)
            .parquet(pattern)
            .select(self.schema.names)
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Apply the schema and rebalance if enabled. Unlike repartitioning, this splits skewed partitions."""
        typed_df = df.to(self.schema)
        return (
            typed_df.hint("rebalance", *self.partition_by)
            if self.partition_by and self.rebalanced
            else typed_df
        )

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        writer = df.write.option("partitionOverwriteMode", overwrite_mode)
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer


def _partition_glob(column: str, values: Sequence | None) -> str:
    if values is None:
        return f"{column}=*"
    return (
        column
        + "={"
        + ",".join(NULL_PARTITION if value is None else str(value) for value in values)
        + "}"
    )
