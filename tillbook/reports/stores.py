"""Store performance reports: scorecards, like-for-like growth, payment mix, sales gaps and assortment gaps."""

import string
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    lag,
    lead,
    lit,
    posexplode,
    rank,
    sequence,
    translate,
    trim,
    unix_date,
    weekday,
    when,
)

from tillbook.business import PAYMENT_METHODS, REPORT_DAY, TRADING_START
from tillbook.functions.dates import month_label, month_start
from tillbook.functions.money import money_sum, ratio
from tillbook.operators.joins import join_null_safe
from tillbook.operators.ranking import decimal_desc_order, get_top_k_per_group
from tillbook.operators.sales import Sales
from tillbook.sources.tables import read_table
from tillbook.sources.workspace import materialize

# 52 weeks, so the prior-year date falls on the same weekday.
RETAIL_YEAR_DAYS = 364


def store_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, order and customer counts, average ticket, chain share and rank for each store."""
    tickets = Sales.read(spark, data_dir).priced().having("order_date").tickets()
    monthly_sales = tickets.groupBy(month_start().alias("month"), "store_id").agg(
        money_sum().alias("revenue"),
        count("*").alias("n_orders"),
        count_distinct("customer_id").alias("n_customers"),
    )
    month_window = Window.partitionBy("month")
    return monthly_sales.join(
        read_table(spark, data_dir, "shop_stores"), "store_id", "left"
    ).select(
        month_label("month").alias("month"),
        "store_id",
        "store_name",
        "city",
        "revenue",
        "n_orders",
        "n_customers",
        ratio(col("revenue"), col("n_orders")).alias("avg_ticket"),
        ratio(col("revenue"), F.sum("revenue").over(month_window)).alias("chain_share"),
        rank().over(month_window.orderBy(desc("revenue"))).alias("ranking"),
    )


def like_for_like_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly year-over-year growth per store and chain-wide, excluding the effect of openings and closures.

    Only includes days on which the store also had sales 52 weeks earlier. Chain-wide rows have a null ``store_id``.
    """
    tickets = (
        Sales.read(spark, data_dir).priced().having("order_date", "store_id").tickets()
    )
    date_window = Window.partitionBy("store_id").orderBy(unix_date("order_date"))
    prev_year_window = date_window.rangeBetween(-RETAIL_YEAR_DAYS, -RETAIL_YEAR_DAYS)
    comparable_days = (
        tickets.groupBy("store_id", "order_date")
        .agg(F.sum("amount").alias("amount"))
        .withColumns(
            {"earlier": F.max("amount").over(prev_year_window), "month": month_label()}
        )
        .filter(col("earlier").isNotNull())
    )
    monthly_sales = comparable_days.groupingSets(
        [["month", "store_id"], ["month"]], "month", "store_id"
    ).agg(
        count("*").alias("n_days"),
        money_sum().alias("revenue"),
        money_sum("earlier").alias("prev_year_revenue"),
    )
    prev_year_revenue = col("prev_year_revenue")
    return monthly_sales.withColumn(
        "growth", ratio(col("revenue") - prev_year_revenue, F.abs(prev_year_revenue))
    )


def payment_mix_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily revenue by payment method, with a month-to-date total, for reconciliation.

    Payment methods are trimmed and lowercased. Unknown and null methods are grouped under ``other``.
    """
    tickets = Sales.read(spark, data_dir).priced().having("order_date").tickets()
    normalized = translate(
        trim("payment_method"), string.ascii_uppercase, string.ascii_lowercase
    )
    method_totals = [
        money_sum(when(col("method") == method, col("amount"))).alias(method)
        for method in (*PAYMENT_METHODS, "other")
    ]
    daily_totals = (
        tickets.withColumn(
            "method",
            when(normalized.isin(*PAYMENT_METHODS), normalized).otherwise("other"),
        )
        .groupBy("store_id", "order_date")
        .agg(*method_totals, money_sum().alias("total"))
    )
    month_to_date_window = Window.partitionBy("store_id", month_start()).orderBy(
        "order_date"
    )
    return daily_totals.withColumn(
        "month_to_date", F.sum("total").over(month_to_date_window)
    )


def store_sales_gaps(
    spark: SparkSession,
    data_dir: str,
    first_day: date = TRADING_START,
    last_day: date = REPORT_DAY,
) -> DataFrame:
    """Find ranges of consecutive days on which a store had no orders. The outlier reports omit these days.

    A gap is the range between two successive order dates. A sentinel date, the day after the period, is added
    for every store so that the same logic detects ongoing gaps and stores with no sales at all.
    """
    stores = read_table(spark, data_dir, "shop_stores").select("store_id")
    orders = read_table(spark, data_dir, "shop_orders").filter(
        col("order_date").between(first_day, last_day)
    )
    order_dates = (
        orders.select("store_id", "order_date")
        .distinct()
        .join(stores, "store_id", "left_semi")
    )
    boundaries = order_dates.unionByName(
        stores.withColumn("order_date", lit(last_day + timedelta(days=1)))
    )
    prev_date = lag("order_date").over(
        Window.partitionBy("store_id").orderBy("order_date")
    )
    gaps = boundaries.select(
        "store_id",
        coalesce(date_add(prev_date, 1), lit(first_day)).alias("first_date"),
        date_sub("order_date", 1).alias("last_date"),
    )
    return gaps.filter(col("first_date") <= col("last_date")).withColumns(
        {
            "n_days": datediff("last_date", "first_date") + 1,
            "ongoing": col("last_date") == last_day,
        }
    )


def store_assortment_gaps(
    spark: SparkSession,
    data_dir: str,
    report_day: date = REPORT_DAY,
    days: int = 120,
    k: int = 20,
) -> DataFrame:
    """Find the chain's top products that a store has not sold recently, despite having sales in the same category.

    ``expected_revenue`` is the product's chain-wide share of its category times the store's revenue in that
    category. Only the top ``k`` products per category are joined to the stores.
    """
    is_recent = col("order_date").between(report_day - timedelta(days - 1), report_day)
    sales = (
        Sales.read(spark, data_dir)
        .priced()
        .where_items(col("quantity") > 0)
        .where_orders(is_recent)
    )
    store_product_sales = materialize(
        sales.having("store_id")
        .with_orders()
        .groupBy("store_id", "product_id")
        .agg(F.sum("amount").alias("amount"))
        .join(sales.products.select("product_id", "category"), "product_id")
    )
    chain_sales = store_product_sales.groupBy("category", "product_id").agg(
        money_sum().alias("chain_revenue")
    )
    top_products = get_top_k_per_group(
        chain_sales,
        ["category"],
        [*decimal_desc_order("chain_revenue"), "product_id"],
        k,
        "chain_ranking",
    )
    category_sales = store_product_sales.groupBy("store_id", "category").agg(
        F.sum("amount").alias("takings")
    )
    category_sales = category_sales.withColumn(
        "chain_takings", F.sum("takings").over(Window.partitionBy("category"))
    )
    store_share = ratio(col("takings"), col("chain_takings"))
    return (
        join_null_safe(category_sales, top_products, ["category"])
        .join(store_product_sales, ["store_id", "product_id"], "left_anti")
        .select(
            "store_id",
            "product_id",
            "category",
            "chain_ranking",
            "chain_revenue",
            (col("chain_revenue") * store_share).alias("expected_revenue"),
        )
    )


def store_sales_seasonality(
    spark: SparkSession,
    data_dir: str,
    first_day: date = TRADING_START,
    last_day: date = REPORT_DAY,
) -> DataFrame:
    """Decompose each store's daily sales into trend and weekday seasonality, and compute seasonally adjusted sales.

    Each store has one row per day from its first sale to its last. ``trend`` is the centered 7-day moving average,
    or null if the window is incomplete. ``weekday_index`` is the store's sales on that weekday divided by their trend,
    or null unless that trend is positive. ``adjusted_sales`` is sales divided by the index, where it is positive.
    """
    sales = Sales.read(spark, data_dir).priced().having("store_id")
    tickets = sales.where_orders(
        col("order_date").between(first_day, last_day)
    ).tickets()
    date_window = Window.partitionBy("store_id").orderBy("order_date")
    # Fill date gaps by expanding each sales date to cover the zero-sales days that follow it.
    fill_end_date = coalesce(
        date_sub(lead("order_date").over(date_window), 1), "order_date"
    )
    daily_sales = tickets.groupBy("store_id", "order_date").agg(
        money_sum().alias("sales")
    )
    filled_sales = (
        daily_sales.withColumn("until", fill_end_date)
        .select(
            "store_id",
            posexplode(sequence("order_date", "until")).alias("step", "order_date"),
            "sales",
        )
        .withColumn("sales", when(col("step") == 0, col("sales")).otherwise(0))
    )
    week_window = date_window.rowsBetween(-3, 3)
    weekday_window = Window.partitionBy("store_id", weekday("order_date"))
    week_total = col("week_total")
    index = col("weekday_index")
    weekday_sum, week_total_sum = (
        F.sum(value).over(weekday_window)
        for value in (when(week_total.isNotNull(), col("sales")), week_total)
    )
    return (
        filled_sales.withColumn(
            "week_total",
            when(count("*").over(week_window) == 7, F.sum("sales").over(week_window)),
        )
        .withColumn(
            "weekday_index",
            when(week_total_sum > 0, 7 * ratio(weekday_sum, week_total_sum)),
        )
        .select(
            "store_id",
            "order_date",
            "sales",
            ratio(week_total, lit(7)).alias("trend"),
            index,
            when(index > 0, ratio(col("sales"), index)).alias("adjusted_sales"),
        )
    )
