"""Reports on the revenue and volume impact of discounts and price changes."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, last, unix_date, when

from tillbook.business import MAX_DISCOUNT, REPORT_DAY, TRADING_START
from tillbook.functions.dates import month_label, month_start
from tillbook.functions.money import money_sum, zero_if_null, ratio
from tillbook.operators.changes import get_latest_per_key
from tillbook.operators.sales import Sales
from tillbook.sources.tables import read_table

# Inclusive upper bound of each discount band.
DISCOUNT_BANDS = {
    "none": Decimal("0"),
    "low": Decimal("0.10"),
    "medium": Decimal("0.20"),
    "high": MAX_DISCOUNT,
}


def discount_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and mean units per line by category and discount band."""
    discount = col("discount")
    band = when(discount.isNull(), "unknown").when(
        ~discount.between(0, MAX_DISCOUNT), "invalid"
    )
    for name, upper_bound in DISCOUNT_BANDS.items():
        band = band.when(discount <= upper_bound, name)
    lines_df = Sales.read(spark, data_dir).priced().lines()
    band_totals_df = lines_df.groupBy("category", band.alias("band")).agg(
        count("*").alias("n_lines"),
        F.sum("quantity").alias("units"),
        money_sum().alias("revenue"),
    )
    return band_totals_df.withColumns(
        {
            "units_per_line": col("units") / col("n_lines"),
            "line_share": col("n_lines")
            / F.sum("n_lines").over(Window.partitionBy("category")),
        }
    )


def get_latest_daily_prices(price_changes_df: DataFrame) -> DataFrame:
    """Return the latest price change per product and effective date, ignoring rows with a null date or price."""
    valid_df = price_changes_df.filter(
        col("valid_from").isNotNull() & col("list_price").isNotNull()
    )
    return get_latest_per_key(valid_df, ["product_id", "valid_from"], ["change_id"])


def with_historic_price(daily_df: DataFrame, price_changes_df: DataFrame) -> DataFrame:
    """Add the ``list_price`` in effect on ``order_date`` to each product-day row, or null if there was none yet.

    This as-of join unions sales and prices into one timeline per product and forward-fills the price.
    A range join would instead compare each of a product's days with each of its prices.
    """
    prices_df = get_latest_daily_prices(price_changes_df).select(
        "product_id", col("valid_from").alias("order_date"), "list_price"
    )
    timeline_df = daily_df.unionByName(prices_df, allowMissingColumns=True)
    fill_window = (
        Window.partitionBy("product_id")
        .orderBy("order_date", "is_sale")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline_df.withColumn("is_sale", col("list_price").isNull())
        .withColumn(
            "list_price", last("list_price", ignorenulls=True).over(fill_window)
        )
        .filter("is_sale")
        .drop("is_sale")
    )


def markdown_at_historic_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the markdown per month and category, relative to the list price in effect on each sale date.

    Lines that predate a product's first price are counted as unpriced and excluded from the amounts.
    """
    sales = Sales.read(spark, data_dir).priced().having("order_date")
    daily_df = (
        sales.with_orders()
        .groupBy("product_id", "order_date")
        .agg(
            count("*").alias("n_lines"),
            F.sum("quantity").alias("units"),
            F.sum("amount").alias("amount"),
        )
    )
    is_priced = col("list_price").isNotNull()
    monthly_df = (
        with_historic_price(daily_df, read_table(spark, data_dir, "price_changes"))
        .join(sales.products.select("product_id", "category"), "product_id")
        .groupBy(month_start().alias("month"), "category")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            zero_if_null(F.sum(when(~is_priced, col("n_lines")))).alias("n_unpriced"),
            money_sum(col("units") * col("list_price")).alias("list_value"),
            money_sum(when(is_priced, col("amount"))).alias("revenue"),
        )
    )
    return monthly_df.withColumns(
        {"month": month_label("month"), "markdown": col("list_value") - col("revenue")}
    )


def price_change_impact(
    spark: SparkSession,
    data_dir: str,
    window_days: int = 28,
    start_date: date = TRADING_START,
    end_date: date = REPORT_DAY,
) -> DataFrame:
    """Compare units sold in the ``window_days`` days before and after each list price change.

    ``elasticity`` is the arc elasticity: relative change in units over relative change in price (midpoint method).
    Excludes returns, and price changes too close to either end of the trading period to have full windows.
    """
    sales = (
        Sales.read(spark, data_dir)
        .where_items(col("quantity") > 0)
        .having("order_date")
    )
    old_price = lag("list_price").over(
        Window.partitionBy("product_id").orderBy("valid_from")
    )
    price_changes_df = (
        get_latest_daily_prices(read_table(spark, data_dir, "price_changes"))
        .select(
            "product_id",
            "valid_from",
            old_price.alias("old_price"),
            col("list_price").alias("new_price"),
        )
        .filter(col("old_price") != col("new_price"))
        .filter(
            col("valid_from").between(
                start_date + timedelta(window_days),
                end_date - timedelta(window_days - 1),
            )
        )
    )
    daily_df = (
        sales.with_orders()
        .groupBy("product_id", "order_date")
        .agg(F.sum("quantity").alias("units"))
    )
    timeline_df = daily_df.join(
        price_changes_df, "product_id", "left_semi"
    ).unionByName(price_changes_df, allowMissingColumns=True)
    date_window = Window.partitionBy("product_id").orderBy(
        unix_date(coalesce("valid_from", "order_date"))
    )
    comparison_df = timeline_df.withColumns(
        {
            "units_before": zero_if_null(
                F.sum("units").over(date_window.rangeBetween(-window_days, -1))
            ),
            "units_after": zero_if_null(
                F.sum("units").over(date_window.rangeBetween(0, window_days - 1))
            ),
        }
    )
    elasticity = ratio(
        _midpoint_change("units_before", "units_after"),
        _midpoint_change("old_price", "new_price"),
    )
    impacts_df = comparison_df.filter(col("valid_from").isNotNull()).drop(
        "order_date", "units"
    )
    return sales.in_catalogue(impacts_df).withColumn("elasticity", elasticity)


def _midpoint_change(old_col: str, new_col: str) -> Column:
    return ratio((col(new_col) - col(old_col)) * 2, col(new_col) + col(old_col))
