"""Order-level reports: totals, order value percentiles and a sample for manual audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from tillbook.functions.dates import month_label, month_start
from tillbook.functions.money import MONEY, line_amount, zero_if_null
from tillbook.operators.joins import join_null_safe
from tillbook.operators.ranking import compute_exact_percentiles, get_top_k_per_group
from tillbook.operators.sales import Sales
from tillbook.sources.tables import read_table


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, total value and top product by revenue of each order, including orders with no lines."""
    sales = Sales.read(spark, data_dir).priced()
    order_products_df = sales.items.groupBy("order_id", "product_id").agg(
        count("*").alias("n_lines"),
        F.sum("quantity").alias("units"),
        F.sum(line_amount()).alias("amount"),
    )
    totals_df = (
        sales.in_catalogue(order_products_df)
        .groupBy("order_id")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count("*").alias("n_products"),
            F.sum("units").alias("units"),
            F.sum("amount").alias("total"),
            min_by("product_id", struct(-col("amount"), "product_id")).alias(
                "top_product_id"
            ),
        )
    )
    return sales.orders.join(totals_df, "order_id", "left").select(
        "order_id",
        "order_date",
        "store_id",
        "customer_id",
        *[
            zero_if_null(measure).alias(measure)
            for measure in ("n_lines", "n_products", "units", "total")
        ],
        "top_product_id",
    )


def ticket_percentiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute exact order value percentiles per month and store, since bulk orders skew the mean.

    Uses the nearest-rank method: the order value at position ``ceil(p * n_orders)``, without interpolation.
    """
    tickets_df = Sales.read(spark, data_dir).priced().having("order_date").tickets()
    amounts_df = tickets_df.select(
        month_start().alias("month"), "store_id", col("amount").cast(MONEY)
    )
    percentiles_df = compute_exact_percentiles(
        amounts_df, ["month", "store_id"], "amount", percentiles
    )
    return percentiles_df.withColumnRenamed("n_values", "n_orders").withColumn(
        "month", month_label("month")
    )


def order_audit_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 5, seed: int = 42
) -> DataFrame:
    """Draw a stratified random sample of up to ``per_stratum`` orders per store and month, with sampling weights.

    Selects the smallest seeded hashes of the order IDs, so the sample is independent of row order
    and partitioning.
    """
    stratum_keys = ["store_id", "month"]
    orders_df = read_table(spark, data_dir, "shop_orders").select(
        "store_id", month_start().alias("month"), "order_id"
    )
    sample_df = get_top_k_per_group(
        orders_df,
        stratum_keys,
        [xxhash64(lit(seed), "order_id"), "order_id"],
        per_stratum,
    )
    numbered_df = sample_df.withColumn(
        "draw", row_number().over(Window.partitionBy(*stratum_keys).orderBy("order_id"))
    )
    stratum_sizes_df = orders_df.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    return join_null_safe(numbered_df, stratum_sizes_df, stratum_keys).select(
        "store_id",
        month_label("month").alias("month"),
        "draw",
        "order_id",
        "stratum_size",
        (col("stratum_size") / least("stratum_size", lit(per_stratum))).alias("weight"),
    )
