"""Flag orders for store review: invalid dates, duplicate orders and returns without a matching purchase."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    last,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tillbook.functions.dates import received_date
from tillbook.functions.money import MONEY, line_amount, money_sum, zero_if_null
from tillbook.operators.joins import with_group_summary
from tillbook.operators.sales import Sales
from tillbook.sources.workspace import materialize


def misdated_orders(
    spark: SparkSession, data_dir: str, max_delay_days: int = 90
) -> DataFrame:
    """Return orders with an invalid date, along with the revenue that the reports attribute to the wrong day.

    The ``fault`` is ``undated``, ``future`` if the order was received before its order date, or ``too_old``
    if it was received more than ``max_delay_days`` after it. Most orders arrive the same day, so the
    received date is used as the ``likely_date``.
    """
    delay = datediff(received_date(), "order_date")
    fault = (
        when(delay.isNull(), "undated")
        .when(delay < 0, "future")
        .when(delay > max_delay_days, "too_old")
    )
    sales = Sales.read(spark, data_dir).where_orders(fault.isNotNull())
    order_revenue = (
        sales.lines().groupBy("order_id").agg(F.sum("amount").alias("revenue"))
    )
    return sales.orders.join(order_revenue, "order_id", "left").select(
        "order_id",
        "store_id",
        "order_date",
        received_date().alias("likely_date"),
        fault.alias("fault"),
        zero_if_null("revenue").cast(MONEY).alias("revenue"),
    )


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates: orders with the same customer, store, date and lines as an earlier order.

    Re-sent lines are deduplicated; lines with no price or an unknown product are included. The original
    is the order received first, with ties broken by the lowest id.

    To avoid pairwise comparisons, each order is fingerprinted by the sum of its line hashes, which is
    independent of line order and supports partial aggregation.
    """
    sales = (
        Sales.read(spark, data_dir)
        .having("customer_id", "store_id", "order_date")
        .without_copies()
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_columns = [col(name) for name in ("product_id", "quantity", "unit_price")]
    line_hash = xxhash64(
        *hash_columns, *[column.isNull() for column in hash_columns]
    ).cast("decimal(20,0)")
    fingerprints = sales.items.groupBy("order_id").agg(
        F.sum(line_hash).alias("fingerprint"),
        count("*").alias("n_lines"),
        money_sum(line_amount()).alias("total"),
    )
    visit_keys = ["customer_id", "store_id", "order_date"]
    orders_with_original = with_group_summary(
        materialize(fingerprints.join(sales.orders.drop("payment_method"), "order_id")),
        [*visit_keys, "fingerprint", "n_lines", "total"],
        "order_id",
        minimums={"original": struct("received_at", "order_id")},
    ).withColumn("duplicate_of", col("original.order_id"))
    duplicates = orders_with_original.filter(col("order_id") != col("duplicate_of"))
    return duplicates.select(
        "order_id", "duplicate_of", *visit_keys, "n_lines", "total"
    )


def return_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate daily returns per customer and product against the purchase history up to that day.

    The ``verdict`` is the first match among ``no_purchase``, ``more_than_bought`` (more units returned than still
    held), ``over_refund`` (a unit refunded above ``price_paid``) and ``ok``. ``price_paid`` is the highest price on
    the latest purchase day that has one; lines without a price still count towards quantities.

    Lines are pre-aggregated by day to limit skew: even the window partition for the walk-in account and the
    best-selling product has at most one row per date.
    """
    sales = (
        Sales.read(spark, data_dir).without_copies().having("customer_id", "order_date")
    )
    quantity = col("quantity").cast("bigint")
    price = col("unit_price")
    daily_totals = (
        sales.with_orders()
        .groupBy("customer_id", "product_id", "order_date")
        .agg(
            F.max(when(quantity > 0, price)).alias("price_paid"),
            F.max(when(quantity < 0, price)).alias("price_refunded"),
            F.max(quantity > 0).alias("has_purchase"),
            F.sum(quantity).alias("net_units"),
            F.sum(when(quantity < 0, -quantity)).alias("units_returned"),
            money_sum(when(quantity < 0, -col("amount"))).alias("refund"),
        )
    )
    window = Window.partitionBy("customer_id", "product_id").orderBy("order_date")
    histories = daily_totals.withColumns(
        {
            "last_purchase_date": F.max(
                when(col("has_purchase"), col("order_date"))
            ).over(window),
            "price_paid": last("price_paid", ignorenulls=True).over(window),
            "balance": F.sum("net_units").over(window),
        }
    )
    # Write off earlier excess returns so that they do not count against later returns.
    written_off = least(
        F.min("balance").over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    returns = histories.withColumn("units_held", col("balance") - written_off).dropna(
        subset="units_returned"
    )
    verdict = (
        when(col("last_purchase_date").isNull(), "no_purchase")
        .when(col("units_held") < 0, "more_than_bought")
        .when(col("price_refunded") > col("price_paid"), "over_refund")
        .otherwise("ok")
    )
    return sales.in_catalogue(returns).select(
        "customer_id",
        "product_id",
        "order_date",
        "units_returned",
        "refund",
        "last_purchase_date",
        "price_paid",
        verdict.alias("verdict"),
    )
