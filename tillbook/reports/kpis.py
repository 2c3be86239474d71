"""Monthly KPIs by product and category, and the sales cube used by the dashboards."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collate,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    grouping_id,
    lit,
    row_number,
    trim,
    when,
)

from tillbook.business import CATEGORIES
from tillbook.functions.dates import month_label, month_index, month_start
from tillbook.functions.money import MONEY, mean_to_cents, money_sum, ratio
from tillbook.operators.bitmaps import count_ids, id_bitmaps
from tillbook.operators.sales import Sales
from tillbook.sizing import with_task_sizing
from tillbook.sources.tables import COUNT, read_table

# Output columns of line_measures and their storage types.
LINE_MEASURES = {"n_lines": COUNT, "n_amounts": COUNT, "amount": MONEY}


def line_measures() -> list[Column]:
    """Return additive aggregates over sale lines: line count, non-null amount count and total amount."""
    return [
        count("*").alias("n_lines"),
        count("amount").alias("n_amounts"),
        F.sum("amount").alias("amount"),
    ]


def kpi_columns() -> list[Column]:
    """Return the four published KPI columns, derived from :func:`line_measures` and ``n_customers``.

    Despite their names, ``num_pedidos`` counts lines and ``ticket_medio`` is the mean per line.
    """
    return [
        col("n_customers").alias("clientes_unicos"),
        col("n_lines").alias("num_pedidos"),
        ratio(col("amount"), col("n_amounts")).alias("ticket_medio"),
        col("amount").cast("double").alias("total_mensual"),
    ]


def compute_product_month_kpis(lines_df: DataFrame) -> DataFrame:
    """Compute the published KPIs per month (``mes``) and product. Undated lines are grouped under a null month."""
    return (
        lines_df.groupBy(month_start().alias("month"), "product_id")
        .agg(count_distinct("customer_id").alias("n_customers"), *line_measures())
        .select(month_label("month").alias("mes"), "product_id", *kpi_columns())
    )


def aggregate_category_months(sales: Sales, **distinct_cols: str) -> DataFrame:
    """Aggregate :func:`line_measures` and distinct counts per month (``mes``) and category.

    Each keyword argument maps an output column name to the ID column whose distinct values are counted.
    """
    keys = ["mes", "category"]
    bitmaps_df = id_bitmaps(
        sales.lines().withColumn("mes", month_start()),
        keys,
        list(distinct_cols.values()),
        line_measures(),
    )
    return count_ids(
        bitmaps_df, keys, list(distinct_cols), list(LINE_MEASURES)
    ).withColumn("mes", month_label("mes"))


@with_task_sizing()
def monthly_kpis_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unique customers, line count, mean line amount and revenue per product and month."""
    sales = Sales.read(spark, data_dir)
    return sales.in_catalogue(compute_product_month_kpis(sales.with_orders()))


@with_task_sizing()
def monthly_kpis_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs per category: line-level metrics, distinct order count and average order value.

    An order is counted in every category it has a line in. Category names are not normalized.
    """
    return _compute_category_kpis(Sales.read(spark, data_dir))


@with_task_sizing()
def monthly_kpis_by_official_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly category KPIs with normalized names, so spelling variants do not split a category.

    Matching ignores case, padding and accents. Names that match no official category are mapped to null.
    """
    sales = Sales.read(spark, data_dir)
    collated_category = collate(trim("category"), "UNICODE_CI_AI")
    official_category = coalesce(
        *[when(collated_category == name, name) for name in CATEGORIES]
    )
    return _compute_category_kpis(
        replace(
            sales, products=sales.products.withColumn("category", official_category)
        )
    )


def _compute_category_kpis(sales: Sales) -> DataFrame:
    amount = col("amount")
    return aggregate_category_months(
        sales, n_customers="customer_id", n_orders="order_id"
    ).select(
        "mes",
        "category",
        col("n_customers").alias("clientes_unicos"),
        col("n_lines").alias("num_lineas"),
        col("n_orders").alias("num_pedidos"),
        ratio(amount, col("n_amounts")).alias("importe_medio_linea"),
        ratio(amount, col("n_orders")).alias("ticket_medio"),
        amount.cast("double").alias("total_mensual"),
    )


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per category and calendar month."""
    lines_df = Sales.read(spark, data_dir).priced().having("order_date").lines()
    monthly_df = lines_df.groupBy(month_start().alias("month"), "category").agg(
        money_sum().alias("revenue")
    )
    month_window = Window.partitionBy("category").orderBy(month_index("month"))
    comparison_df = monthly_df.withColumns(
        {
            "prev_month_revenue": F.max("revenue").over(
                month_window.rangeBetween(-1, -1)
            ),
            "prev_year_revenue": F.max("revenue").over(
                month_window.rangeBetween(-12, -12)
            ),
        }
    )
    return comparison_df.withColumns(
        {
            "month": month_label("month"),
            "month_growth": _growth_since("prev_month_revenue"),
            "year_growth": _growth_since("prev_year_revenue"),
        }
    )


def _growth_since(baseline_col: str) -> Column:
    return ratio(col("revenue") - col(baseline_col), F.abs(baseline_col))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's monthly revenue change into price, volume, new-product and lost-product effects.

    For a product sold in both months, current units are valued at the previous month's mean price. That value minus
    the previous revenue is the ``volume_effect``; the remaining change is the ``price_effect``. The four effects sum
    to the change, to the cent. A category has a row if it had sales in either month, so a month's rows sum to
    the chain-wide change. The first trading month has no rows. Returns are excluded.
    """
    sales = (
        Sales.read(spark, data_dir)
        .priced()
        .where_items(col("quantity") > 0)
        .having("order_date")
    )
    monthly_df = (
        sales.with_orders()
        .groupBy("product_id", month_start().alias("month"))
        .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"))
        .join(sales.products.select("product_id", "category"), "product_id")
    )
    # Emit each product-month twice: as the current period and as the next month's previous period.
    exploded_df = monthly_df.select("*", explode(lit([0, 1])).alias("months_ago"))
    is_current = col("months_ago") == 0
    is_previous = col("months_ago") == 1
    comparison_df = exploded_df.groupBy(
        "product_id", "category", add_months("month", "months_ago").alias("month")
    ).agg(
        *[
            F.max(when(is_current, col(name))).alias(name)
            for name in ("units", "revenue")
        ],
        *[
            F.max(when(is_previous, col(name))).alias(f"prev_{name}")
            for name in ("units", "revenue")
        ],
    )
    revenue = col("revenue")
    prev_revenue = col("prev_revenue")
    revenue_at_prev_price = mean_to_cents(
        prev_revenue * col("units"), col("prev_units")
    )
    effects_df = (
        comparison_df.withColumn("at_prev_price", revenue_at_prev_price)
        .groupBy("month", "category")
        .agg(
            money_sum(prev_revenue).alias("prev_revenue"),
            money_sum(revenue - col("at_prev_price")).alias("price_effect"),
            money_sum(col("at_prev_price") - prev_revenue).alias("volume_effect"),
            money_sum(when(prev_revenue.isNull(), revenue)).alias("new_products"),
            money_sum(when(revenue.isNull(), -prev_revenue)).alias("lost_products"),
            money_sum(revenue).alias("revenue"),
        )
    )
    month = col("month")
    global_window = Window.partitionBy()
    flagged_df = effects_df.withColumn(
        "is_edge",
        month.isin(F.min(month).over(global_window), F.max(month).over(global_window)),
    )
    return (
        flagged_df.filter(~col("is_edge"))
        .drop("is_edge")
        .withColumn("month", month_label("month"))
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue, units and exact order counts over month, store city and category.

    ``level`` is the grouping ID, a bitmask of the rolled-up dimensions: 4 for month, 2 for city, 1 for category.
    An order has one month and one city, so order counts are additive over those dimensions. For category rollups,
    each order is also counted in its first category only. The cube can then expand aggregates instead of sale lines.
    """
    sales = Sales.read(spark, data_dir).priced().having("order_date")
    stores_df = read_table(spark, data_dir, "shop_stores").select("store_id", "city")
    order_categories_df = sales.per_order(
        F.sum("amount").alias("amount"),
        F.sum("quantity").alias("units"),
        by=["category"],
    )
    is_first_category = (
        row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    )
    aggregated_df = (
        order_categories_df.withColumn("is_first", is_first_category)
        .groupBy(month_start().alias("month"), "store_id", "category")
        .agg(
            F.sum("amount").alias("amount"),
            F.sum("units").alias("units"),
            count("*").alias("orders_touching"),
            count_if("is_first").alias("orders_once"),
        )
        .join(stores_df, "store_id", "left")
        .withColumn("month", month_label("month"))
    )
    n_orders = when(grouping("category") == 1, F.sum("orders_once")).otherwise(
        F.sum("orders_touching")
    )
    cube_df = aggregated_df.cube("month", "city", "category").agg(
        grouping_id().cast("int").alias("level"),
        money_sum().alias("revenue"),
        F.sum("units").alias("units"),
        n_orders.alias("n_orders"),
    )
    return cube_df.select(
        "level", "month", "city", "category", "revenue", "units", "n_orders"
    )
