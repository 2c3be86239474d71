"""Bucket the raw tables to avoid a shuffle when joining lines to orders, the largest step in most jobs."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tillbook.sources.tables import CATALOG_PREFIX, SCHEMAS, read_table

BUCKETED_TABLES = ("order_items", "shop_orders")

# Maximum ratio of the largest bucket's row count to the average. Each bucket is read by a single task.
MAX_BUCKET_IMBALANCE = 4


def write_bucketed_tables(
    spark: SparkSession, data_dir: str, database: str, n_buckets: int
) -> str:
    """Overwrite the raw tables in a catalog database and return the ``data_dir`` that jobs use to read them.

    Lines and orders are bucketed identically by ``order_id``. Unlike a shuffle partition, a skewed bucket
    cannot be split by Spark, so a table that exceeds ``MAX_BUCKET_IMBALANCE`` is written unbucketed.
    """
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)", {"database": database}
    )
    for name in SCHEMAS:
        df = read_table(spark, data_dir, name)
        writer = df.write
        if name in BUCKETED_TABLES and _has_balanced_buckets(df, n_buckets):
            writer = (
                df.repartition(n_buckets, "order_id")
                .write.bucketBy(n_buckets, "order_id")
                .sortBy("order_id")
            )
        elif name in BUCKETED_TABLES:
            warnings.warn(
                f"{name} is stored without buckets: it is empty, or one order would overfill its bucket."
            )
        writer.saveAsTable(f"{database}.{name}", format="parquet", mode="overwrite")
    return CATALOG_PREFIX + database


def _has_balanced_buckets(df: DataFrame, n_buckets: int) -> bool:
    bucket_counts_df = df.groupBy(_bucket_id(n_buckets)).count()
    is_balanced = F.max("count") * n_buckets <= F.sum("count") * MAX_BUCKET_IMBALANCE
    return bool(bucket_counts_df.agg(is_balanced).first()[0])


def _bucket_id(n_buckets: int) -> Column:
    """Compute the bucket id that Spark assigns to a row."""
    return pmod(F.hash("order_id"), lit(n_buckets))
