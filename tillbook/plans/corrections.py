"""Maintain an order line table by merging corrections (upserts and deletes)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from tillbook.operators.changes import get_latest_per_key
from tillbook.operators.joins import MAX_BROADCAST_BYTES, MAX_FIELD_BYTES
from tillbook.sources import files
from tillbook.sources.deliveries import split_deliveries
from tillbook.sources.partitioned import (
    IdBuckets,
    PartitionedTable,
    collect_distinct_values,
)
from tillbook.sources.tables import (
    BOOLEAN,
    ID,
    INT,
    LINE_FIELDS,
    TIMESTAMP,
    SCHEMAS,
    TEXT,
    read_table,
    build_schema,
)
from tillbook.sources.workspace import cached, create_scratch_folder

# Sort columns that determine the latest correction for each line.
VERSION_COLUMNS = ["corrected_at", "correction_id"]
MAX_PENDING_FRACTION = 0.1


def is_valid_correction() -> Column:
    """Check whether ``change_type`` is exactly ``upsert`` or ``delete``."""
    return col("change_type").isin("upsert", "delete").eqNullSafe(True)


def get_latest_corrections(corrections_df: DataFrame) -> DataFrame:
    """Return the latest valid correction for each line, replacing ``change_type`` with a ``deleted`` flag."""
    latest_df = get_latest_per_key(
        corrections_df.filter(is_valid_correction()), ["order_item_id"], VERSION_COLUMNS
    )
    return latest_df.withColumn("deleted", col("change_type") == "delete").drop(
        "change_type"
    )


class CorrectedLines:
    """A merge-on-read table of order lines that applies corrections idempotently and in any order.

    Each row stores the version of the correction that wrote it, and deletes are stored as tombstones.
    A late-arriving older correction therefore cannot overwrite a newer one or restore a deleted line.

    Each batch only appends its own rows, flagged as ``pending``, which override older versions at read time. A bucket
    is compacted once 10% of its rows are pending. The amortized number of rows written per correction is therefore
    constant, regardless of table size.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: IdBuckets = IdBuckets()
    ) -> None:
        self.bucket = buckets.of("order_item_id")
        schema = build_schema(
            order_item_id=ID,
            **LINE_FIELDS,
            correction_id=ID,
            corrected_at=TIMESTAMP,
            deleted=BOOLEAN,
            pending=BOOLEAN,
        )
        self.table = PartitionedTable(
            spark,
            f"{folder}/order_lines",
            build_schema(*schema, bucket=INT),
            ["bucket"],
        )
        self.set_aside = PartitionedTable(
            spark,
            f"{folder}/set_aside",
            build_schema(*SCHEMAS["item_corrections"], delivery=TEXT),
            ["delivery"],
        )

    def load(self, items_df: DataFrame) -> None:
        """Overwrite the table with the deduplicated raw lines."""
        lines_df = items_df.select("order_item_id", *LINE_FIELDS).distinct()
        self.table.replace(
            lines_df.withColumns(
                {"deleted": lit(False), "pending": lit(False), "bucket": self.bucket}
            )
        )

    def is_loaded(self) -> bool:
        """Check whether :meth:`load` has completed."""
        return files.is_write_complete(self.table.spark, self.table.path)

    def merge(self, batch_df: DataFrame, batch_id: str) -> None:
        """Merge a batch of corrections, quarantining invalid ones under ``batch_id``."""
        self.set_aside.replace_partitions(
            batch_df.filter(~is_valid_correction()).withColumn(
                "delivery", lit(batch_id)
            )
        )
        self.table.finish_rewrite()
        metadata_cols = {"pending": lit(True), "bucket": self.bucket}
        with cached(
            get_latest_corrections(batch_df).withColumns(metadata_cols)
        ) as latest_df:
            self.table.append(latest_df)
            affected_df = self.table.read(collect_distinct_values(latest_df, "bucket"))
        fractions_df = affected_df.groupBy("bucket").agg(
            avg(col("pending").cast("int")).alias("share")
        )
        buckets_to_compact = collect_distinct_values(
            fractions_df.filter(col("share") >= MAX_PENDING_FRACTION), "bucket"
        )
        self.table.rewrite(
            buckets_to_compact,
            lambda df: _resolve_current_rows(df).withColumn("pending", lit(False)),
        )

    def read(self) -> DataFrame:
        """Return the current lines with the last applied ``correction_id``, which is null for uncorrected lines."""
        lines_df = _resolve_current_rows(self.table.read()).filter(~col("deleted"))
        return lines_df.select("order_item_id", *LINE_FIELDS, "correction_id")


def _resolve_current_rows(df: DataFrame) -> DataFrame:
    """Return each line's latest version. Broadcast the pending keys if they fit, to avoid shuffling the other lines."""
    keys_df = df.filter("pending").select("order_item_id")
    keys_df = keys_df.hint(
        "broadcast"
        if keys_df.count() * MAX_FIELD_BYTES <= MAX_BROADCAST_BYTES
        else "merge"
    )
    latest_df = get_latest_per_key(
        df.join(keys_df, "order_item_id", "left_semi"),
        ["order_item_id"],
        VERSION_COLUMNS,
    )
    return df.join(keys_df, "order_item_id", "left_anti").unionByName(latest_df)


def merge_item_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Rebuild the corrected order lines: load the raw lines, then merge the corrections in arrival order."""
    corrected_lines = CorrectedLines(
        spark, output or create_scratch_folder(spark, "corrections")
    )
    corrected_lines.load(read_table(spark, data_dir, "order_items"))
    corrections_df = read_table(spark, data_dir, "item_corrections")
    for batch_index, batch_df in enumerate(
        split_deliveries(corrections_df, "correction_id", n_batches)
    ):
        corrected_lines.merge(batch_df, f"backlog-{batch_index}")
    return corrected_lines.read()
