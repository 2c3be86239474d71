"""Exact ranks and running totals for groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    rank,
    spark_partition_id,
    struct,
    when,
)

from tillbook.sources.workspace import materialize


def decimal_desc_order(amount_col: str) -> list[Column]:
    """Return sort keys for an exact descending sort of a high-precision decimal column, nulls last.

    Sorting deserializes these decimals for every comparison. Comparing them as doubles first avoids most of that.
    """
    return [col(amount_col).cast("double").desc(), desc(amount_col)]


def get_top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "ranking",
) -> DataFrame:
    """Return the rows ranked ``k`` or better in each group. Ties share a rank and leave gaps.

    Spark applies the limit within each task (for ``k`` below
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so only each task's top rows are shuffled.
    """
    return df.withColumn(
        rank_col, rank().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    ).filter(col(rank_col) <= k)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add each weight's sum over the group's preceding rows (``<name>_before``) and all its rows (``<name>_total``).

    ``order_by`` must be unique within a group; ``group_cols`` may be empty. Rows are range-partitioned evenly,
    so a skewed group spans many partitions. Each partition is summed by its own task, and only the subtotals
    are combined to compute the partition offsets. Range boundaries come from a sample, so the partitioned
    rows are materialized: both consumers, and any retried task, must see the same partitioning.
    """
    ranged_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    # Struct fields compare null-safely, so the join and the window can share one key and avoid a second shuffle.
    keyed_df = ranged_df.withColumn("_part", struct("_slice", *group_cols))
    subtotals_df = keyed_df.groupBy("_part").agg(
        *[F.sum(weight).alias(f"_{name}") for name, weight in weights.items()]
    )

    group_window = Window.partitionBy(*[col("_part")[column] for column in group_cols])
    offset_window = group_window.orderBy("_part._slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = subtotals_df.select(
        "_part",
        *[
            coalesce(F.sum(f"_{name}").over(offset_window), lit(0)).alias(
                f"{name}_before"
            )
            for name in weights
        ],
        *[
            F.sum(f"_{name}").over(group_window).alias(f"{name}_total")
            for name in weights
        ],
    )

    local_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {
        f"{name}_before": col(f"{name}_before")
        + coalesce(F.sum(weight).over(local_window), lit(0))
        for name, weight in weights.items()
    }
    return (
        keyed_df.join(offsets_df, "_part")
        .withColumns(running_totals)
        .drop("_part", "_slice")
    )


def rank_distinct_values_desc(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str = "ranking"
) -> DataFrame:
    """Build a rank lookup table with one row per group and distinct value, ranked descending with nulls last.

    Values are counted before sorting, so any number of tied rows collapses to a single row.
    """
    counts_df = df.groupBy(*group_cols, value_col).count()
    cumulative_df = with_running_totals(
        counts_df, group_cols, [desc(value_col)], {"rows": col("count")}
    )
    return cumulative_df.select(
        *group_cols, value_col, (col("rows_before") + 1).alias(rank_col)
    )


def compute_exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return each group's ``n_values`` and ``p<percent>``, the value at position ``ceil(percent% * n_values)``.

    Positions come from a distributed running count, so a group does not have to fit in one task.
    """
    cumulative_df = with_running_totals(
        df.groupBy(*group_cols, value_col).count(),
        group_cols,
        [value_col],
        {"rows": col("count")},
    )

    def percentile(percent: int) -> Column:
        reaches_rank = (col("rows_before") + col("count")) * 100 >= col(
            "rows_total"
        ) * percent
        return F.min(when(reaches_rank, col(value_col))).alias(f"p{percent}")

    return cumulative_df.groupBy(*group_cols).agg(
        F.max("rows_total").alias("n_values"), *map(percentile, percents)
    )


def with_row_number(df: DataFrame, key_col: str, output_col: str) -> DataFrame:
    """Add a 1-based row number in ascending order of a unique key. Strings are ordered by code point."""
    cumulative_df = with_running_totals(df, [], [key_col], {"rows": lit(1)})
    return cumulative_df.select(
        (col("rows_before") + 1).cast("int").alias(output_col), *df.columns
    )


def index_distinct_values(df: DataFrame, value_col: str, index_col: str) -> DataFrame:
    """Assign a 1-based index to a column's distinct non-null values, in ascending order."""
    return with_row_number(
        df.select(value_col).filter(col(value_col).isNotNull()).distinct(),
        value_col,
        index_col,
    )
