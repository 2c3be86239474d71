"""Order line checks: price validation, quarantine and revenue reconciliation."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    greatest,
    inline,
    lead,
    lit,
    struct,
    when,
)

from tillbook.business import MAX_DISCOUNT
from tillbook.functions.dates import month_label, month_start, received_date
from tillbook.functions.money import MONEY, line_amount, money_sum, ratio
from tillbook.operators.copies import JoinSpec
from tillbook.operators.sales import Sales
from tillbook.reports.pricing import get_latest_daily_prices
from tillbook.sources.tables import read_table
from tillbook.sources.workspace import materialize, create_scratch_folder

# Rounding tolerances: discounts are stored to three decimal places and prices to two.
DISCOUNT_TOLERANCE = Decimal("0.0005")
PRICE_TOLERANCE = Decimal("0.01")


def find_mispriced_lines(lines: DataFrame) -> DataFrame:
    """Return deduplicated lines whose price differs from the discounted ``list_price`` beyond rounding tolerance."""
    list_price = col("list_price")
    expected = F.round(list_price * (1 - col("discount")), 2).cast("decimal(15,2)")
    difference = (col("unit_price") - expected).cast("decimal(15,2)")
    mispriced = lines.filter(
        F.abs(difference) > list_price * DISCOUNT_TOLERANCE + PRICE_TOLERANCE
    )
    # Duplicates are identical, so deduplicate after filtering to shuffle fewer rows.
    return mispriced.select(
        "order_item_id",
        "product_id",
        "unit_price",
        expected.alias("expected_price"),
        difference.alias("difference"),
        (col("quantity") * difference).cast(MONEY).alias("overcharge"),
    ).dropDuplicates(["order_item_id"])


def net_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose price does not match the current list price less their discount."""
    return find_mispriced_lines(Sales.read(spark, data_dir).with_products())


def historic_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose price does not match the list price as of the order date less their discount.

    Comparing with the current catalogue flags every older line of a repriced product. A point-in-time
    join leaves only real overrides and data entry errors.
    """
    sales = Sales.read(spark, data_dir).having("order_date")
    valid_to = lead("valid_from").over(
        Window.partitionBy("product_id").orderBy("valid_from")
    )
    periods = materialize(
        get_latest_daily_prices(
            read_table(spark, data_dir, "price_changes")
        ).withColumn("valid_to", valid_to)
    )
    order_date = col("order_date")
    is_effective = (order_date >= col("valid_from")) & coalesce(
        order_date < col("valid_to"), lit(True)
    )
    return find_mispriced_lines(
        sales.joined(sales.order_link, JoinSpec(periods, "product_id")).filter(
            is_effective
        )
    )


def _with_foreign_key_flags(lines: DataFrame, sales: Sales) -> DataFrame:
    """Add ``order_date`` and the flags ``has_order`` and ``has_product``, which are true or null."""
    orders = sales.orders.select("order_id", "order_date", lit(True).alias("has_order"))
    products = sales.products.select("product_id", lit(True).alias("has_product"))
    return lines.join(products, "product_id", "left").join(orders, "order_id", "left")


def _deduplicate_with_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*lines.columns).agg(count("*").alias("copies"))


def validate_lines(sales: Sales) -> DataFrame:
    """Return deduplicated order lines with their number of ``copies`` and rejection ``reasons`` (empty if valid)."""
    rules = {
        "order": col("has_order"),
        "product": col("has_product"),
        "date": col("has_order").isNull() | col("order_date").isNotNull(),
        "quantity": col("quantity") >= 1,
        "price": col("unit_price") >= 0,
        "discount": col("discount").between(0, MAX_DISCOUNT),
    }
    reasons = concat_ws(
        ",",
        *[when(~condition.eqNullSafe(True), name) for name, condition in rules.items()],
    )
    lines = _with_foreign_key_flags(_deduplicate_with_counts(sales.items), sales)
    return lines.select(*sales.items.columns, reasons.alias("reasons"), "copies")


def order_items_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write order lines to clean and quarantine partitions, and return the quarantined lines with their reasons.

    The partitions are ``verdict=clean`` and ``verdict=quarantine`` in ``<output>/judged_lines``. A single
    write overwrites both, so every line ends up in exactly one.
    """
    path = f"{output or create_scratch_folder(spark, 'quarantine')}/judged_lines"
    verdict = when(col("reasons") == "", "clean").otherwise("quarantine")
    validated = validate_lines(Sales.read(spark, data_dir)).withColumn(
        "verdict", verdict
    )
    validated.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy="verdict"
    )
    quarantined = (
        spark.read.schema(validated.schema)
        .parquet(path)
        .filter(col("verdict") == "quarantine")
    )
    return quarantined.select(
        "order_item_id", "order_id", "product_id", "reasons", "copies"
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw line counts and amounts by month received, showing what joins drop and duplicates add.

    The buckets other than ``no_order`` and ``no_product`` sum to the revenue in the monthly reports.
    """
    sales = Sales.read(spark, data_dir)
    raw_lines = sales.items.withColumn("month", month_start(received_date())).drop(
        "discount", "received_at"
    )
    lines = _with_foreign_key_flags(
        _deduplicate_with_counts(raw_lines), sales
    ).withColumn("amount", line_amount())

    drop_reason = when(col("has_order").isNull(), "no_order").when(
        col("has_product").isNull(), "no_product"
    )
    null_reason = when(col("amount").isNull(), "no_amount").when(
        col("order_date").isNull(), "no_date"
    )

    def allocate(bucket: Column, n_rows: Column) -> Column:
        return struct(
            coalesce(drop_reason, bucket).alias("bucket"),
            n_rows.cast("bigint").alias("n_rows"),
        )

    buckets = array(
        allocate(null_reason.otherwise("clean"), lit(1)),
        allocate(lit("repeat"), col("copies") - 1),
    )
    return (
        lines.select("month", "amount", inline(buckets))
        .filter(col("n_rows") > 0)
        .groupBy("month", "bucket")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            money_sum(col("amount") * col("n_rows")).alias("amount"),
        )
        .select(
            month_label("month").alias("received_month"), "bucket", "n_rows", "amount"
        )
    )


def revenue_arrival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's cumulative revenue share by arrival lag in days, to show when a report is final.

    A line counts as received once both it and its order header have arrived. Incorrect point-of-sale
    clocks show up as negative or multi-year lags.
    """
    sales = Sales.read(spark, data_dir).priced().having("order_date")
    orders = sales.orders.withColumn("header_date", received_date())
    lag = datediff(greatest(received_date(), "header_date"), "order_date")
    revenue_by_lag = (
        Sales(sales.items, orders, sales.products)
        .lines()
        .groupBy(month_start().alias("month"), lag.alias("lag_days"))
        .agg(count("*").alias("n_lines"), money_sum().alias("revenue"))
    )
    month_window = Window.partitionBy("month")
    known_share = ratio(
        F.sum("revenue").over(month_window.orderBy("lag_days")),
        F.sum("revenue").over(month_window),
    )
    return revenue_by_lag.withColumn("known_share", known_share).withColumn(
        "month", month_label("month")
    )
