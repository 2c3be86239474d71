"""Approximate reports based on sketches: fixed-size summaries that are built per task and merged losslessly."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    forall,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from tillbook.functions.dates import month_label, month_start, received_date
from tillbook.functions.money import MONEY
from tillbook.operators.joins import with_join_hint, join_null_safe, explode_positions
from tillbook.operators.ranking import compute_exact_percentiles, with_row_number
from tillbook.operators.sales import Sales
from tillbook.session import sql_setting
from tillbook.sources.tables import read_table
from tillbook.sources.workspace import materialize, create_scratch_folder

# Distinct-count sketches use 2**14 slots, which gives a standard error of 0.8%.
SKETCH_BITS = 14

# A task may hold one sketch per month and category. Above the default threshold of 128, Spark would fall back to
# sort-based aggregation and sort all of the task's lines.
SKETCH_FALLBACK_SETTING = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold",
    "1024",
)

# A double has 15 significant digits, two of which are needed for cents.
MAX_SAFE_DOUBLE_AMOUNT = 10**13


def approx_unique_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate unique customers by month and category, by month, by category and overall.

    One HyperLogLog sketch per month and category is stored in ``<output>/customer_sketches``. All
    grouping levels are computed from that table alone; see :func:`roll_up_customer_sketches`.
    """
    path = f"{output or create_scratch_folder(spark, 'sketches')}/customer_sketches"
    lines = Sales.read(spark, data_dir).having("customer_id", "order_date").lines()
    sketches = lines.groupBy(month_start().alias("month"), "category").agg(
        count("*").alias("n_lines"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
    )
    with sql_setting(spark, *SKETCH_FALLBACK_SETTING):
        sketches.withColumn("month", month_label("month")).write.parquet(
            path, mode="overwrite"
        )
    return roll_up_customer_sketches(spark.read.parquet(path))


def roll_up_customer_sketches(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches, or any subset of them, at all four levels of the month/category cube."""
    levels = lit(["month_category", "month", "category", "all"])
    cube = sketches.cube("month", "category").agg(
        levels[grouping_id()].alias("level"),
        F.sum("n_lines").alias("n_lines"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
    )
    return cube.select("level", "month", "category", "n_lines", "customers_estimate")


def approx_line_amount_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p90 and p99 line amounts per month and category, for setting outlier thresholds.

    Each value is an observed amount with a rank error of at most about ``n_lines / accuracy``. The sketch
    stores doubles, so groups whose results are too large for cent precision fall back to exact percentiles.
    """
    percents = (50, 90, 99)
    keys = ["month", "category"]
    lines = (
        Sales.read(spark, data_dir)
        .priced()
        .having("order_date")
        .lines()
        .withColumn("month", month_start())
    )
    sketch = percentile_approx(
        "amount", [percent / 100 for percent in percents], accuracy
    )
    with sql_setting(spark, *SKETCH_FALLBACK_SETTING):
        estimates = materialize(
            lines.groupBy(*keys).agg(
                count("*").alias("n_lines"), sketch.alias("quantiles")
            )
        )
    has_cent_precision = forall(
        "quantiles", lambda amount: F.abs(amount) < MAX_SAFE_DOUBLE_AMOUNT
    )
    quantiles = [
        col("quantiles")[i].cast(MONEY).alias(f"p{percent}")
        for i, percent in enumerate(percents)
    ]
    result = estimates.filter(has_cent_precision).select(*keys, "n_lines", *quantiles)
    if not (imprecise := estimates.filter(~has_cent_precision).select(keys)).isEmpty():
        result = result.union(
            compute_exact_percentiles(
                join_null_safe(lines, imprecise, keys), keys, "amount", percents
            )
        )
    return result.withColumn("month", month_label("month"))


def approx_heavy_products(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.01,
    tolerance: float = 0.002,
) -> DataFrame:
    """Find products with at least ``min_share`` of a month's raw lines, which are hot keys for downstream jobs.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the rows. It is sized
    for half the tolerance, and the threshold is lowered by the same amount. As a result, no product at
    ``min_share`` is missed, and none a full ``tolerance`` below it is reported.
    """
    error = tolerance / 2
    max_results = math.ceil(1 / (min_share - tolerance))
    n_counters = math.ceil(3.5 / error)
    items = read_table(spark, data_dir, "order_items").filter(
        col("product_id").isNotNull()
    )
    months = items.groupBy(month_start(received_date()).alias("month")).agg(
        count("*").alias("month_lines"),
        call_function(
            "approx_top_k", col("product_id"), lit(max_results), lit(n_counters)
        ).alias("leaders"),
    )
    top_products = months.select(
        "month", "month_lines", inline("leaders").alias("product_id", "lines_estimate")
    )
    return top_products.filter(
        col("lines_estimate") >= col("month_lines") * (min_share - error)
    ).select(
        month_label("month").alias("received_month"),
        "product_id",
        "month_lines",
        "lines_estimate",
    )


def approx_store_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer overlap for each pair of stores, to identify stores that compete for the same customers.

    Each store's customers are summarised in one theta sketch, which avoids a self-join on customer.
    The output has one row per store pair; these rows are distributed across the cluster before being
    joined to the sketches.
    """
    orders = read_table(spark, data_dir, "shop_orders")
    store_sketches = (
        orders.filter(col("store_id").isNotNull() & col("customer_id").isNotNull())
        .groupBy("store_id")
        .agg(theta_sketch_agg("customer_id", SKETCH_BITS).alias("audience"))
    )
    stores = with_join_hint(with_row_number(store_sketches, "store_id", "place"))
    pairs = (
        explode_positions(
            stores.select(col("place").alias("place_b")), col("place_b") - 1, "place_a"
        )
        .join(stores.toDF("place_a", "store_a", "audience_a"), "place_a")
        .join(stores.toDF("place_b", "store_b", "audience_b"), "place_b")
    )
    n_union = theta_sketch_estimate(
        theta_union("audience_a", "audience_b", SKETCH_BITS)
    )
    n_intersection = theta_sketch_estimate(
        theta_intersection("audience_a", "audience_b")
    )
    return pairs.select(
        "store_a",
        "store_b",
        n_union.alias("either_estimate"),
        least(n_intersection, n_union).alias("both_estimate"),
    )
