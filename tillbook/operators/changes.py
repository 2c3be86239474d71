"""Idempotent operations for merging a batch of changes into existing rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with nulls sorting first.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_columns)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(df.columns)


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``target`` with null-safe key matching. ``changes`` is evaluated only once."""
    combined = target.withColumn("_is_change", lit(False)).unionByName(
        changes.withColumn("_is_change", lit(True))
    )
    return get_latest_per_key(combined, keys, ["_is_change"]).drop("_is_change")


def apply_increments_idempotently(
    target: DataFrame,
    increments: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    batch_id: int,
) -> DataFrame:
    """Add a batch's increments to the sums in ``target``. A sum stays null until it receives a non-null value.

    Each row records its last applied batch in ``batch_id``, so a batch replayed after a restart is
    not applied twice.
    """
    existing = target.select(*keys, *measures, col("batch_id").alias("_taken"))
    combined = existing.unionByName(
        increments.select(*keys, *measures), allowMissingColumns=True
    )
    is_existing = col("_taken").isNotNull()
    is_replay = F.max("_taken") >= batch_id
    sums = [
        when(is_replay, F.sum(when(is_existing, col(m)))).otherwise(F.sum(m)).alias(m)
        for m in measures
    ]
    return combined.groupBy(*keys).agg(
        *sums, F.max(coalesce("_taken", lit(batch_id))).alias("batch_id")
    )
