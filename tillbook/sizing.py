"""Task sizing that keeps per-task memory bounded as input tables grow.

Spark sizes tasks by compressed bytes and caps shuffles at a fixed number of partitions. Order lines consist of a few
small numbers, and expand to more than ten times their compressed size in a sort or hash table. Jobs on large tables
therefore use smaller tasks than Spark's defaults, with a partition count that scales with the input size.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import estimated_bytes, get_setting_bytes
from tillbook.sources.tables import read_table
from tillbook.sources.workspace import materialize

Job = Callable[..., DataFrame]

# Target compressed input size per task, for both file scans and shuffle reads.
TASK_BYTES = 16 * 1024 * 1024
# Maximum ratio of shuffle size to Parquet size for order lines.
SHUFFLE_GROWTH = 2
# Cap on shuffle partitions, unless the caller's session is configured with more.
MAX_PARTITIONS = 32_768


def compute_task_settings(spark: SparkSession, n_bytes: int) -> dict[str, int]:
    """Return config overrides for an input size, which may be unknown. Keep settings that already give smaller tasks."""
    if (
        not TASK_BYTES
        < n_bytes
        < get_setting_bytes(spark, "spark.sql.defaultSizeInBytes")
    ):
        return {}
    limits = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2 * TASK_BYTES,
    }
    settings = {
        key: limit
        for key, limit in limits.items()
        if get_setting_bytes(spark, key) > limit
    }
    n_partitions = min(n_bytes * SHUFFLE_GROWTH // TASK_BYTES, MAX_PARTITIONS)
    if int(spark.conf.get("spark.sql.shuffle.partitions")) < n_partitions:
        settings["spark.sql.shuffle.partitions"] = n_partitions
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if int(spark.conf.get(initial_partitions_key, None) or n_partitions) < n_partitions:
        settings[initial_partitions_key] = n_partitions
    return settings


def with_task_sizing(*other_tables: str) -> Callable[[Job], Job]:
    """Size a job's tasks from the total size of the orders, order lines and ``other_tables`` in its data directory.

    If overrides are needed, the job runs eagerly in a cloned session so that other jobs are not affected.
    Its result is materialized and returned in the caller's session.
    """

    def decorator(job: Job) -> Job:
        @wraps(job)
        def wrapper(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
            tables = [
                read_table(spark, data_dir, name)
                for name in ("order_items", "shop_orders", *other_tables)
            ]
            settings = compute_task_settings(spark, sum(map(estimated_bytes, tables)))
            if not settings:
                return job(spark, data_dir, *args, **kwargs)
            # Unlike a new session, a clone inherits the caller's settings and temp views.
            cloned_session = SparkSession(
                spark.sparkContext, spark._jsparkSession.cloneSession()
            )
            for key, value in settings.items():
                cloned_session.conf.set(key, str(value))
            return materialize(job(cloned_session, data_dir, *args, **kwargs), spark)

        return wrapper

    return decorator
