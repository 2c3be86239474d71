"""Product reports: daily and per-store best sellers, top-k streaks, ABC classes, dormant products and stockouts."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    greatest,
    lag,
    least,
    lit,
    row_number,
    unix_date,
    when,
)

from tillbook.business import REPORT_DAY, TRADING_START
from tillbook.functions.dates import month_label, month_start
from tillbook.functions.money import MONEY, money_sum, zero_if_null, ratio
from tillbook.operators.joins import join_null_safe
from tillbook.operators.ranking import (
    rank_distinct_values_desc,
    decimal_desc_order,
    get_top_k_per_group,
    with_running_totals,
)
from tillbook.operators.sales import Sales
from tillbook.sizing import with_task_sizing
from tillbook.sources.workspace import materialize


def aggregate_product_days(lines_df: DataFrame) -> DataFrame:
    """Aggregate units (``unidades``) and exact revenue (``importe_total``) per day and product."""
    return lines_df.groupBy("order_date", "product_id").agg(
        F.sum("quantity").alias("unidades"), F.sum("amount").alias("importe_total")
    )


def get_daily_top_k(
    daily_df: DataFrame, k: int = 10, keep_ties: bool = True
) -> DataFrame:
    """Return each day's top ``k`` rows by revenue from :func:`aggregate_product_days`, with their ``ranking``."""
    order_by = decimal_desc_order("importe_total") + (
        [] if keep_ties else ["product_id"]
    )
    return get_top_k_per_group(daily_df, ["order_date"], order_by, k)


def with_product_names(daily_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add ``product_name`` after the date and product ID columns, dropping rows with no matching product."""
    keys = ["order_date", "product_id"]
    return daily_df.join(products_df, "product_id").select(
        *keys, "product_name", *daily_df.drop(*keys).columns
    )


def get_best_sellers(
    daily_df: DataFrame, products_df: DataFrame, k: int = 10, keep_ties: bool = True
) -> DataFrame:
    """Apply :func:`get_daily_top_k` to the products in the catalogue, including their names."""
    return get_daily_top_k(with_product_names(daily_df, products_df), k, keep_ties)


def with_float_total(df: DataFrame) -> DataFrame:
    """Cast ``importe_total`` to double for output. Apply after ranking, which needs the exact value."""
    return df.withColumn("importe_total", col("importe_total").cast("double"))


@with_task_sizing()
def top_products_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` products by revenue. Ties share a rank, so a day can have more than ``k`` rows.

    Revenue is net of returns. Undated lines are grouped under a null date.
    """
    sales = Sales.read(spark, data_dir)
    return with_float_total(
        get_best_sellers(aggregate_product_days(sales.with_orders()), sales.products, k)
    )


@with_task_sizing()
def top_products_daily_exact10(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return at most ``k`` best sellers per day, breaking ties by lowest product ID."""
    sales = Sales.read(spark, data_dir)
    return with_float_total(
        get_best_sellers(
            aggregate_product_days(sales.with_orders()),
            sales.products,
            k,
            keep_ties=False,
        )
    )


@with_task_sizing()
def daily_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units and revenue per product and selling day, for replenishment planning."""
    sales = Sales.read(spark, data_dir)
    return with_float_total(
        with_product_names(aggregate_product_days(sales.with_orders()), sales.products)
    )


@with_task_sizing()
def daily_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by daily revenue, so those outside the top ten can also be tracked."""
    sales = Sales.read(spark, data_dir)
    daily_df = materialize(
        with_product_names(aggregate_product_days(sales.with_orders()), sales.products)
    )
    ranks_df = rank_distinct_values_desc(daily_df, ["order_date"], "importe_total")
    return with_float_total(
        join_null_safe(daily_df, ranks_df, ["order_date", "importe_total"])
    )


def top_products_by_store_category(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products per store, month and category, with their chain-wide rank.

    A product that ranks high in a store but low chain-wide belongs in that store's local assortment.
    """
    sales = Sales.read(spark, data_dir).priced().having("order_date", "store_id")
    store_totals_df = materialize(
        sales.with_orders()
        .groupBy(month_start().alias("month"), "store_id", "product_id")
        .agg(money_sum().alias("revenue"))
        .join(sales.products.select("product_id", "category"), "product_id")
    )
    chain_totals_df = materialize(
        store_totals_df.groupBy("month", "category", "product_id").agg(
            F.sum("revenue").alias("chain_revenue")
        )
    )
    chain_ranks_df = rank_distinct_values_desc(
        chain_totals_df, ["month", "category"], "chain_revenue", "chain_ranking"
    )
    top_k_df = get_top_k_per_group(
        store_totals_df,
        ["month", "store_id", "category"],
        decimal_desc_order("revenue"),
        k,
        "store_ranking",
    )
    top_k_df = top_k_df.join(chain_totals_df.drop("category"), ["month", "product_id"])
    return join_null_safe(
        top_k_df, chain_ranks_df, ["month", "category", "chain_revenue"]
    ).select(
        month_label("month").alias("month"),
        "store_id",
        "product_id",
        "category",
        "revenue",
        "store_ranking",
        col("chain_ranking").cast("int"),
    )


def product_abc_classes(
    spark: SparkSession,
    data_dir: str,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Rank the whole catalogue by revenue and assign ABC classes by the cumulative share of preceding products.

    Only positive revenue counts towards the shares; products without any are class C.
    """
    sales = Sales.read(spark, data_dir)
    revenue_df = (
        sales.with_orders().groupBy("product_id").agg(F.sum("amount").alias("revenue"))
    )
    catalogue_df = sales.products.join(revenue_df, "product_id", "left").select(
        "product_id", zero_if_null("revenue").cast(MONEY).alias("revenue")
    )
    has_revenue = col("revenue") > 0
    measures = {"products": lit(1), "earned": greatest("revenue", lit(0))}
    running_totals_df = with_running_totals(
        catalogue_df, [], [desc("revenue"), "product_id"], measures
    )
    preceding_revenue = col("earned_before")
    total_revenue = col("earned_total")
    return running_totals_df.select(
        "product_id",
        "revenue",
        (col("products_before") + 1).alias("position"),
        when(
            has_revenue, ratio(preceding_revenue + col("revenue"), total_revenue)
        ).alias("cumulative_share"),
        when(has_revenue & (preceding_revenue < total_revenue * a_share), "A")
        .when(has_revenue & (preceding_revenue < total_revenue * b_share), "B")
        .otherwise("C")
        .alias("abc_class"),
    )


@with_task_sizing()
def top_product_streaks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find each product's streaks of consecutive calendar days in the daily top ``k``."""
    sales = Sales.read(spark, data_dir).priced().having("order_date")
    top_k_df = get_best_sellers(
        aggregate_product_days(sales.with_orders()), sales.products, k
    )
    # Gaps and islands: date minus row number is constant within a streak, so it serves as the streak ID.
    streak_id = unix_date("order_date") - row_number().over(
        Window.partitionBy("product_id").orderBy("order_date")
    )
    return (
        top_k_df.withColumn("run", streak_id)
        .groupBy("product_id", "run")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            count("*").cast("int").alias("n_days"),
            F.min("ranking").alias("best_ranking"),
            money_sum("importe_total").alias("revenue"),
        )
        .drop("run")
    )


def dormant_products(
    spark: SparkSession,
    data_dir: str,
    report_day: date = REPORT_DAY,
    max_idle_days: int = 120,
) -> DataFrame:
    """Find delisting candidates: products never sold, or last sold over ``max_idle_days`` days before ``report_day``.

    Returns and lines dated after the report day are excluded.
    """
    sales = Sales.read(spark, data_dir)
    sales = sales.where_items(col("quantity") > 0).where_orders(
        col("order_date") <= report_day
    )
    history_df = (
        sales.with_orders()
        .groupBy("product_id")
        .agg(
            F.max("order_date").alias("last_sale_date"),
            F.sum("quantity").alias("units"),
            count_distinct("store_id").alias("n_stores"),
        )
    )
    catalogue_df = sales.products.join(history_df, "product_id", "left").select(
        "product_id",
        "category",
        "last_sale_date",
        datediff(lit(report_day), "last_sale_date").alias("idle_days"),
        zero_if_null("units").alias("units"),
        zero_if_null("n_stores").alias("n_stores"),
    )
    return catalogue_df.filter(
        col("idle_days").isNull() | (col("idle_days") > max_idle_days)
    )


def suspected_stockouts(
    spark: SparkSession,
    data_dir: str,
    start_date: date = TRADING_START,
    end_date: date = REPORT_DAY,
    max_probability: float = 0.001,
) -> DataFrame:
    """Detect likely stockouts: gaps between a product's sales that are too long to be explained by chance.

    If a product otherwise sells on a fraction ``p`` of days, an ``n``-day gap has a probability (``chance``) of
    ``(1 - p) ** n``. The rate ``p`` is estimated between the first and last sale, excluding the gap itself, and
    smoothed with two extra zero-sales days so that a short history with no other gaps does not give ``p = 1``.

    All products are tested, however rarely they sold. Since small samples give unreliable rates, the gap must also
    meet the threshold assuming the selling days were randomly distributed between the first and last sale.
    """
    sales = Sales.read(spark, data_dir).where_items(col("quantity") > 0)
    lines_df = sales.where_orders(
        col("order_date").between(start_date, end_date)
    ).with_orders()
    daily_df = sales.in_catalogue(
        lines_df.groupBy("product_id", "order_date").agg(
            F.sum("quantity").alias("units")
        )
    )
    product_window = Window.partitionBy("product_id")
    gaps_df = daily_df.select(
        "product_id",
        date_add(lag("order_date").over(product_window.orderBy("order_date")), 1).alias(
            "first_date"
        ),
        date_sub("order_date", 1).alias("last_date"),
        (
            datediff(
                F.max("order_date").over(product_window),
                F.min("order_date").over(product_window),
            )
            + 1
        ).alias("span"),
        count("*").over(product_window).alias("selling_days"),
        F.sum("units").over(product_window).alias("units"),
    ).withColumn("n_days", datediff("last_date", "first_date") + 1)
    days_outside_gap = col("span") - col("n_days")
    interior_days = greatest(col("span") - 2, lit(1))
    interior_selling_days = col("selling_days") - 2
    # Two upper bounds on the probability that no selling day between the first and last falls in the gap.
    upper_bounds = F.pow(1 - interior_selling_days / interior_days, "n_days"), F.pow(
        1 - col("n_days") / interior_days, interior_selling_days
    )
    return (
        gaps_df.filter(least(*upper_bounds) < max_probability)
        .select(
            "product_id",
            "first_date",
            "last_date",
            "n_days",
            F.pow(1 - col("selling_days") / (days_outside_gap + 2), "n_days").alias(
                "chance"
            ),
            (col("units") / days_outside_gap * col("n_days")).alias("missed_units"),
        )
        .filter(col("chance") < max_probability)
    )
