"""Apply a stream of corrections to the stored order lines."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.corrections import CorrectedLines
from tillbook.sources.tables import read_table
from tillbook.streaming.job import StreamingJob


class LiveCorrections(StreamingJob):
    """Idempotently merges each batch of corrections into :class:`CorrectedLines`."""

    inputs = ("item_corrections",)
    arrival = "correction_id"

    def __init__(
        self, spark: SparkSession, data_dir: str, folder: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.lines = CorrectedLines(spark, self.folder)
        if not self.lines.is_loaded():
            self.lines.load(read_table(spark, data_dir, "order_items"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lines.merge(batch_df, f"batch-{batch_id}")

    def read(self) -> DataFrame:
        """Return the order lines with all corrections so far applied."""
        return self.lines.read()


def stream_item_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill all corrections and return the corrected order lines."""
    return LiveCorrections(spark, data_dir, output).backfill(data_dir)
