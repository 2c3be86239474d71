"""Customer reports on segmentation, retention, purchase frequency and location.

The walk-in account can be a hot key with a large share of all orders. To limit skew, each report
pre-aggregates orders to one row per customer and day, month or store before sorting or joining by customer.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    lower,
    nullif,
    percentile,
    posexplode,
    row_number,
    sequence,
    trim,
    when,
)

from tillbook.business import REPORT_DAY
from tillbook.functions.dates import month_label, month_index, month_start
from tillbook.functions.money import MONEY, money_sum, zero_if_null, ratio
from tillbook.operators.ranking import with_running_totals
from tillbook.operators.sales import Sales
from tillbook.sources.tables import read_table
from tillbook.sources.workspace import materialize


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY, n_grades: int = 5
) -> DataFrame:
    """Score each purchasing customer from 1 to ``n_grades`` on recency, frequency and monetary value.

    Scores are based on the exact share of customers who rank strictly lower, so ties get the same score.
    Only each grade's lower bound is collected to the driver, at most ``3 * n_grades`` values.
    """
    sales = Sales.read(spark, data_dir).priced().having("customer_id")
    tickets = sales.where_orders(col("order_date") <= report_day).tickets()
    customers = materialize(
        tickets.groupBy("customer_id").agg(
            datediff(lit(report_day), F.max("order_date")).alias("recency_days"),
            count("*").alias("frequency"),
            money_sum().alias("monetary"),
        )
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    values = customers.select(
        [metric.cast(MONEY).alias(score) for score, metric in metrics.items()]
    )
    counts = (
        values.unpivot([], None, "score", "merit").groupBy("score", "merit").count()
    )
    cumulative_counts = with_running_totals(
        counts, ["score"], ["merit"], {"customers": col("count")}
    )
    grade = expr(f"1 + customers_before * {n_grades} div customers_total").alias(
        "grade"
    )
    thresholds = (
        cumulative_counts.groupBy("score", grade)
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def assign_grade(score: str) -> Column:
        grades = [
            when(metrics[score] >= row.lowest, row.grade)
            for row in thresholds
            if row.score == score
        ]
        return array_max(array(lit(1), *grades))

    return customers.withColumns({score: assign_grade(score) for score in metrics})


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative spend per customer by signup cohort and months since signup.

    Orders dated before the signup date are excluded.
    """
    accounts = read_table(spark, data_dir, "shop_customers").select(
        "customer_id", "signup_date"
    )
    accounts = accounts.filter(col("signup_date").isNotNull()).distinct()
    cohort = month_start("signup_date").alias("cohort")
    cohort_sizes = accounts.groupBy(cohort).agg(count("*").alias("cohort_size"))

    tickets = Sales.read(spark, data_dir).priced().having("order_date").tickets()
    activity = (
        tickets.groupBy("customer_id", "order_date")
        .agg(F.sum("amount").alias("amount"))
        .join(accounts, "customer_id")
        .filter(col("order_date") >= col("signup_date"))
        .groupBy(
            cohort,
            (month_index("order_date") - month_index("signup_date")).alias(
                "month_offset"
            ),
        )
        .agg(
            count_distinct("customer_id").alias("n_active"),
            money_sum().alias("revenue"),
        )
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort").orderBy("month_offset")
    )
    return activity.join(cohort_sizes, "cohort").select(
        month_label("cohort").alias("cohort"),
        "month_offset",
        "cohort_size",
        "n_active",
        ratio(col("n_active"), col("cohort_size")).alias("retention"),
        "revenue",
        ratio(cumulative_revenue, col("cohort_size")).alias("value_per_customer"),
    )


def monthly_customer_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month.

    Every month between the first and last order is included, even if it has no orders.
    """
    orders = read_table(spark, data_dir, "shop_orders")
    valid_orders = orders.filter(
        col("customer_id").isNotNull() & col("order_date").isNotNull()
    )
    visits = valid_orders.select("customer_id", month_start().alias("month")).distinct()
    active = (
        visits.withColumn(
            "previous",
            lag("month").over(Window.partitionBy("customer_id").orderBy("month")),
        )
        .groupBy("month")
        .agg(
            count("*").alias("n_active"),
            count_if(col("previous").isNull()).alias("n_new"),
            count_if(add_months("previous", 1) == col("month")).alias("n_retained"),
        )
    )
    active = materialize(active)
    month_range = active.agg(
        sequence(F.min("month"), F.max("month"), expr("INTERVAL 1 MONTH")).alias(
            "months"
        )
    )
    previous_active = active.select(
        add_months("month", 1).alias("month"), col("n_active").alias("n_before")
    )
    months = month_range.select(explode("months").alias("month")).join(
        active, "month", "left"
    )
    return (
        months.join(previous_active, "month", "left")
        .fillna(0)
        .select(
            month_label("month").alias("month"),
            "n_active",
            "n_new",
            "n_retained",
            (col("n_active") - col("n_new") - col("n_retained")).alias("n_returned"),
            (col("n_before") - col("n_retained")).alias("n_lapsed"),
        )
    )


def active_customers_30d(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Compute exact daily and rolling (30-day by default) distinct customer counts per store and trading day.

    A visit is active from its date until it leaves the window or the customer visits again. A running
    sum over these start and end events needs two rows per visit instead of one per day in the window.
    """
    orders = read_table(spark, data_dir, "shop_orders")
    valid_orders = orders.filter(
        col("store_id").isNotNull() & col("order_date").isNotNull()
    )
    visits = valid_orders.select("store_id", "customer_id", "order_date").distinct()
    next_visit = lead("order_date").over(
        Window.partitionBy("store_id", "customer_id").orderBy("order_date")
    )
    spans = visits.withColumn("until", least(next_visit, date_add("order_date", days)))
    events = spans.select(
        "store_id",
        "customer_id",
        posexplode(array("order_date", "until")).alias("edge", "day"),
    )
    is_start = col("edge") == 0
    has_customer = col("customer_id").isNotNull()
    deltas = events.groupBy("store_id", col("day").alias("order_date")).agg(
        bool_or(is_start).alias("has_orders"),
        count_if(is_start & has_customer).alias("customers_day"),
        count_if(~is_start & has_customer).alias("ended"),
    )
    active = F.sum(col("customers_day") - col("ended")).over(
        Window.partitionBy("store_id").orderBy("order_date")
    )
    return (
        deltas.withColumn("customers_30d", active)
        .filter("has_orders")
        .drop("has_orders", "ended")
    )


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat buyer counts and the mean and median days between purchases for each product.

    Same-day purchases count once. The exact median is memory-safe here: it keeps one count per distinct
    gap, and the number of distinct gaps is bounded by the date range.
    """
    sales = (
        Sales.read(spark, data_dir)
        .where_items(col("quantity") > 0)
        .having("customer_id", "order_date")
    )
    purchases = (
        sales.with_orders().select("customer_id", "product_id", "order_date").distinct()
    )
    window = Window.partitionBy("customer_id", "product_id").orderBy("order_date")
    gaps = purchases.withColumns(
        {
            "nth": row_number().over(window),
            "gap": datediff("order_date", lag("order_date").over(window)),
        }
    )
    gap, frequency = col("gap"), col("times")
    n_gaps = zero_if_null(F.sum(when(gap.isNotNull(), frequency)))
    product_stats = (
        gaps.groupBy("product_id", "gap")
        .agg(
            count("*").alias("times"),
            count_if(col("nth") == 2).alias("second_purchases"),
        )
        .groupBy("product_id")
        .agg(
            (F.sum(frequency) - n_gaps).alias("n_buyers"),
            F.sum("second_purchases").alias("n_repeat_buyers"),
            n_gaps.alias("n_gaps"),
            ratio(F.sum(gap * frequency), n_gaps).alias("mean_gap_days"),
            percentile(gap, 0.5, frequency).alias("median_gap_days"),
        )
    )
    return sales.in_catalogue(product_stats)


def customer_city_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers and revenue by customer city and store city.

    City names are trimmed and lowercased. Missing cities and unmatched ids are grouped under a null city.
    """
    customers = read_table(spark, data_dir, "shop_customers").select(
        "customer_id", _normalised_city().alias("customer_city")
    )
    stores = read_table(spark, data_dir, "shop_stores").select(
        "store_id", _normalised_city().alias("store_city")
    )
    flows = (
        Sales.read(spark, data_dir)
        .priced()
        .tickets()
        .groupBy("customer_id", "store_id")
        .agg(count("*").alias("n_orders"), F.sum("amount").alias("amount"))
        .join(stores, "store_id", "left")
        .join(customers.distinct(), "customer_id", "left")
        .groupBy("customer_city", "store_city")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            count_distinct("customer_id").alias("n_customers"),
            money_sum().alias("revenue"),
        )
    )
    city_revenue = F.sum("revenue").over(Window.partitionBy("customer_city"))
    return flows.withColumn("share", ratio(col("revenue"), city_revenue))


def _normalised_city() -> Column:
    return nullif(lower(trim("city")), lit(""))
