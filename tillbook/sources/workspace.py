"""Scratch storage that is shared by all executors and survives executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import files

# Backing directory of each DataFrame returned by materialize(). Only these DataFrames can be released.
_FOLDERS: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without one uses its SQL warehouse."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory in shared storage that lasts for the lifetime of the application."""
    return _create_temp_folder(spark, label).path


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, using its own session by default.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer accurate
    size statistics, so the result is broadcast only if it is small, and it enables skew handling in a
    downstream join, which Spark applies only when both sides come directly from a shuffle.
    """
    spark = spark or rows.sparkSession
    folder = _create_temp_folder(spark, "step")
    rows.write.parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _FOLDERS[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`.

    Call this only once nothing will read them again. Other DataFrames are ignored.
    """
    for df in dfs:
        if folder := _FOLDERS.pop(df, None):
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_temp_folder(spark: SparkSession, label: str) -> files.TemporaryFolder:
    return files.TemporaryFolder(
        spark, f"{get_shared_root(spark)}/tillbook-{label}-{uuid.uuid4().hex}"
    )
