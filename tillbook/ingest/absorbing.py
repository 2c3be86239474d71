"""Incremental ingestion: deduplicate uploaded rows and find those not yet in the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, count, count_if, lit, struct

from tillbook.functions.dates import month_label, received_date
from tillbook.ingest.uploads import accepted_lines, parse_uploads
from tillbook.operators.bitmaps import bit_of, word_of
from tillbook.operators.joins import union_all
from tillbook.session import run_concurrently
from tillbook.sizing import with_task_sizing
from tillbook.sources.tables import FEED_TABLES, SCHEMAS, feed_schema, read_table
from tillbook.sources.workspace import materialize, create_scratch_folder


def deduplicate_deliveries(
    uploads_df: DataFrame, feed: str, existing_df: DataFrame
) -> DataFrame:
    """Return the earliest record for each ID in a feed, with a ``copies`` count and an ``is_new`` flag.

    The existing table is far larger than the uploads, so only the uploaded ID range is read into a lookup bitmap.
    """
    key, *value_cols = feed_schema(feed).names
    accepted_df = accepted_lines(parse_uploads(uploads_df, feed))
    earliest_record = F.min(
        struct("received_at", "file_id", "line_no", *value_cols)
    ).alias("first")
    deduplicated_df = materialize(
        accepted_df.groupBy(key).agg(earliest_record, count("*").alias("copies"))
    )
    in_range = col(key).between(*deduplicated_df.agg(F.min(key), F.max(key)).first())
    bitmap_df = (
        existing_df.filter(in_range)
        .groupBy(word_of(key))
        .agg(bit_or(bit_of(key)).alias("bits"))
    )
    is_new = coalesce(col("bits").bitwiseAND(bit_of(key)) == 0, lit(True))
    joined_df = deduplicated_df.select("*", word_of(key)).join(
        bitmap_df, "word", "left"
    )
    return joined_df.select(key, "first.*", "copies", is_new.alias("is_new"))


@with_task_sizing("feed_files")
def absorb_uploaded_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage new uploaded orders and order lines for the raw tables, and return counts for all accepted lines.

    The new rows overwrite ``shop_orders.parquet`` and ``order_items.parquet`` in ``<output>/additions``, ready
    to be appended. Lines are counted as duplicate, already stored or added, per feed and month of first arrival.
    """
    additions_dir = f"{output or create_scratch_folder(spark, 'uploads')}/additions"
    uploads_df = read_table(spark, data_dir, "feed_files")

    def stage_new_rows(feed: str) -> DataFrame:
        table = FEED_TABLES[feed]
        df = materialize(
            deduplicate_deliveries(uploads_df, feed, read_table(spark, data_dir, table))
        )
        df.filter("is_new").select(SCHEMAS[table].names).write.parquet(
            f"{additions_dir}/{table}.parquet", mode="overwrite"
        )
        return df.groupBy(
            lit(feed).alias("feed"),
            month_label(received_date()).alias("received_month"),
        ).agg(
            F.sum("copies").alias("n_accepted"),
            F.sum(col("copies") - 1).alias("n_repeats"),
            count_if(~col("is_new")).alias("n_stored"),
            count_if("is_new").alias("n_added"),
        )

    return union_all(run_concurrently(spark, stage_new_rows, ["orders", "order_items"]))
