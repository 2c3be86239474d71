"""Salted joins for order lines that may be duplicated often enough to cause skew.

Spark's skew join detects hot keys by the compressed size of their rows. Duplicates compress so well
that it can miss them, so they are detected from a sample of the ids and salted instead. Sampling
affects only partitioning, never the join result.
"""

import operator
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillbook.operators.joins import get_shuffle_partitions
from tillbook.session import exceeds_size_setting
from tillbook.sources.partitioned import isin_null_safe

SAMPLE_FRACTION = 0.02
# A line is skewed if its duplicate count reaches this fraction of the average rows per shuffle partition.
SKEW_PARTITION_FRACTION = 0.5
# Join keys for order lines.
JOIN_KEYS = ("order_item_id", "order_id", "product_id")
# Maximum number of items that Spark's approx_top_k sketch can track.
_MAX_TRACKED = 1_000_000


class JoinSpec(NamedTuple):
    """A table to join to order lines, with the shared join key and the join type."""

    table: DataFrame
    key: str
    how: str = "inner"


class SkewedLines:
    """Detects heavily duplicated order lines. Detection runs lazily on first use and the result is cached."""

    def __init__(self, lines: DataFrame, may_have_copies: bool = True) -> None:
        self.lines = lines
        self.may_have_copies = may_have_copies

    @cached_property
    def keys(self) -> list[Row]:
        """Join keys of the skewed lines, limited to two rows per shuffle partition for any partition count.

        Empty if the entire input is too small to exceed Spark's skewed partition threshold.
        """
        threshold_setting = (
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
        )
        if not self.may_have_copies or not exceeds_size_setting(
            self.lines, threshold_setting
        ):
            return []
        line_id = col("order_item_id")
        max_keys = int(get_shuffle_partitions(self.lines) / SKEW_PARTITION_FRACTION)
        sketch_limits = [
            lit(min(limit, _MAX_TRACKED))
            for limit in (max_keys, max(20 * max_keys, 10_000))
        ]
        sample = self.lines.select(line_id).dropna().sample(SAMPLE_FRACTION, seed=0)
        n_sampled, top_items = sample.agg(
            F.count("*"), call_function("approx_top_k", line_id, *sketch_limits)
        ).first()
        skewed_ids = [
            item_id
            for item_id, count in top_items or []
            if count > 1 and count * max_keys >= n_sampled
        ]
        keys = self.lines.select(
            [key for key in JOIN_KEYS if key in self.lines.columns]
        )
        return (
            keys.filter(line_id.isin(skewed_ids))
            .dropDuplicates(["order_item_id"])
            .collect()
            if skewed_ids
            else []
        )


def join_lines(
    lines: DataFrame, *joins: JoinSpec, heavy_lines: SkewedLines | None = None
) -> DataFrame:
    """Join order lines to each table in turn, salting skewed lines to spread their duplicates across partitions.

    The salt is derived from row position, the only difference between duplicates, so row order must be
    stable across task retries. Lines that may contain duplicates must come from files, not from a shuffle.
    """
    skewed_keys = (heavy_lines or SkewedLines(lines)).keys
    if not skewed_keys:
        for table, key, how in joins:
            lines = lines.join(table, key, how)
        return lines

    def is_skewed(key: str) -> Column:
        return isin_null_safe(col(key), [row[key] for row in skewed_keys])

    n_salts = get_shuffle_partitions(lines)
    # In a corrupt feed, rows with the same id may not be duplicates. Those with different join keys must not be salted.
    should_salt = reduce(
        operator.and_,
        [is_skewed(spec.key) for spec in joins],
        is_skewed("order_item_id"),
    )
    salt = pmod(xxhash64(monotonically_increasing_id()), lit(n_salts)).cast("int")
    lines = lines.withColumn("_salt", when(should_salt, salt).otherwise(0))
    for table, key, how in joins:
        max_salt = when(is_skewed(key), n_salts - 1).otherwise(0)
        lines = lines.join(
            table.withColumn("_salt", explode(sequence(lit(0), max_salt))),
            [key, "_salt"],
            how,
        )
    return lines.drop("_salt")
