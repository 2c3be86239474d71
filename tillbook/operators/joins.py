"""Join and union helpers that handle null and skewed keys."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StringType

from tillbook.functions.money import zero_if_null
from tillbook.sources.partitioned import IdBuckets
from tillbook.sources.workspace import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# Maximum in-memory size of a field, excluding string or binary content; wide decimals are the largest.
MAX_FIELD_BYTES = 24
# Buckets are fine enough to detect id gaps if the full id range is at least this many times the widest bucket.
MIN_SLICES = 256


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with null-safe equality, keeping one copy of each join key."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_summary(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    sums: Mapping[str, Column] | None = None,
    minimums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-group sums and minimums to each row, like a window aggregation but without shuffling a group to one task.

    Groups are salted by ``row_id``. Only the partial aggregates of a group's shards are combined in one
    task, and the results are joined back per shard. The keys must not be null.
    """
    measures = [(name, F.sum, value) for name, value in (sums or {}).items()]
    measures += [(name, F.min, value) for name, value in (minimums or {}).items()]
    salted = df.withColumn(
        "_shard", pmod(xxhash64(row_id), lit(4 * get_shuffle_partitions(df)))
    )
    partial_aggs = salted.groupBy(*keys, "_shard").agg(
        *[agg_func(value).alias(name) for name, agg_func, value in measures]
    )
    group_window = Window.partitionBy(*keys)
    summaries = partial_aggs.withColumns(
        {name: agg_func(name).over(group_window) for name, agg_func, _ in measures}
    )
    return salted.join(summaries, [*keys, "_shard"]).drop("_shard")


def explode_positions(
    df: DataFrame, max_position: Column, output_column: str, block: int = 1_000
) -> DataFrame:
    """Explode each row into positions 1 to ``max_position`` for use as an equi-join key.

    Long ranges are split into blocks and repartitioned first, so that no single task generates a whole range.
    """
    bounded = df.withColumn("_last", max_position.cast("bigint")).filter(
        col("_last") >= 1
    )
    blocks = bounded.withColumn(
        "_first", explode(sequence(lit(1), "_last", lit(block)))
    )
    positions = sequence("_first", least("_last", col("_first") + block - 1))
    repartitioned = blocks.repartition(get_shuffle_partitions(df), *blocks.columns)
    return repartitioned.select(*df.columns, explode(positions).alias(output_column))


def build_range_filter(
    df: DataFrame, key: str, max_ranges: int = 16, n_buckets: int = 4096
) -> Column:
    """Build a pushdown predicate that covers all non-null values of an id column with at most ``max_ranges`` ranges.

    The ids are bucketed, and their overall range is split at the widest gaps between buckets. A few outlier
    ids therefore get their own ranges instead of widening the main one.

    The first pass uses buckets that widen as ids grow, so it needs no prior scan for the id range. A second pass with
    ``n_buckets`` equal-width buckets runs only if those are too coarse, as with large, tightly clustered ids.
    """
    ids = df.select(key).dropna()

    def collect_bucket_ranges(bucket_id: Column) -> list[tuple[int, int]]:
        buckets = ids.groupBy(bucket_id).agg(F.min(key), F.max(key))
        return sorted((start, end) for _, start, end in buckets.collect())

    ranges = collect_bucket_ranges(
        IdBuckets(first_width=64, growth=1 / n_buckets).of(key)
    )
    if not ranges:
        return lit(False)
    min_id, max_id = ranges[0][0], ranges[-1][1]
    if max(end - start for start, end in ranges) * MIN_SLICES > max_id - min_id:
        ranges = collect_bucket_ranges(
            shiftright(key, ((max_id - min_id) // n_buckets).bit_length())
        )
    gaps = [(previous[1], current[0]) for previous, current in pairwise(ranges)]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    bounds = [min_id, *chain.from_iterable(widest_gaps), max_id]
    return reduce(operator.or_, map(col(key).between, bounds[::2], bounds[1::2]))


def with_join_hint(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Materialize a flat DataFrame and hint a broadcast join if its measured size allows, otherwise a sort-merge join.

    Intended for joins against exploded rows. Spark's size estimates ignore the growth from an explode, so
    without a hint it might broadcast the exploded side.
    """
    materialized = materialize(df)
    varlen_columns = [
        column.name
        for column in materialized.schema
        if isinstance(column.dataType, StringType | BinaryType)
    ]
    row_bytes = sum(
        (zero_if_null(octet_length(name)) for name in varlen_columns),
        lit(MAX_FIELD_BYTES * len(materialized.columns)),
    )
    n_bytes = materialized.agg(zero_if_null(F.sum(row_bytes))).first()[0]
    return materialized.hint("broadcast" if n_bytes <= max_bytes else "merge")
