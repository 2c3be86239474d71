"""Outlier detection for daily store and product sales.

All windows run over daily totals, so each window partition holds at most one row per calendar
day, however skewed the sale lines are towards one store or product.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    ceil,
    col,
    collect_list,
    count,
    datediff,
    dayofweek,
    explode,
    get,
    lag,
    least,
    lit,
    pmod,
    rank,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    xxhash64,
)

from tillbook.functions.money import money_sum, zero_if_null, ratio
from tillbook.operators.moments import WindowFrame, is_high_outlier, with_moments
from tillbook.operators.sales import Sales

HISTORY_DAYS = 30
STDDEV_THRESHOLD = 2


def aggregate_store_days(df: DataFrame) -> DataFrame:
    """Aggregate sale lines or tickets into exact revenue (``ventas_dia``) per store and day."""
    return df.groupBy("store_id", "order_date").agg(F.sum("amount").alias("ventas_dia"))


def trailing_sales_days_frame(lookback_days: int = HISTORY_DAYS) -> WindowFrame:
    """Return a row frame over a store's previous ``lookback_days`` days with sales, regardless of date gaps."""
    return WindowFrame(
        Window.partitionBy("store_id").orderBy("order_date").rowsBetween,
        -lookback_days,
        -1,
    )


def trailing_calendar_days_frame(
    partition_key: str, lookback_days: int = HISTORY_DAYS
) -> WindowFrame:
    """Return a range frame over the previous ``lookback_days`` calendar days for the same store or product."""
    return WindowFrame(
        Window.partitionBy(partition_key).orderBy(unix_date("order_date")).rangeBetween,
        -lookback_days,
        -1,
    )


def flag_outlier_days(
    daily_df: DataFrame,
    frame: WindowFrame | None = None,
    stddev_threshold: float = STDDEV_THRESHOLD,
) -> DataFrame:
    """Add trailing ``moments`` and the ``is_high`` outlier flag to the output of :func:`aggregate_store_days`."""
    stats_df = with_moments(
        daily_df, "ventas_dia", frame or trailing_sales_days_frame()
    )
    return stats_df.withColumn(
        "is_high", is_high_outlier(col("ventas_dia"), col("moments"), stddev_threshold)
    )


def format_outlier_report(flagged_df: DataFrame) -> DataFrame:
    """Format the output of :func:`flag_outlier_days`: fill null metrics with 0 and map the flag to ``SI``/``NO``."""
    report_cols = {
        "ventas_dia": zero_if_null(col("ventas_dia").cast("double")),
        "media_30d": zero_if_null("moments.mean"),
        "desviacion_30d": zero_if_null("moments.sd"),
        "is_outlier": when(col("is_high"), "SI").otherwise("NO"),
    }
    return flagged_df.withColumns(report_cols).drop("moments", "is_high")


def _read_dated_store_sales(spark: SparkSession, data_dir: str) -> Sales:
    return Sales.read(spark, data_dir).priced().having("order_date", "store_id")


def daily_store_sales(
    spark: SparkSession, data_dir: str, lookback_days: int = HISTORY_DAYS
) -> DataFrame:
    """Compute daily revenue per store with its rolling mean and standard deviation, for charts.

    Unlike in the outlier report, nulls are preserved so that missing values are not plotted as a drop in sales.
    """
    daily_df = aggregate_store_days(Sales.read(spark, data_dir).tickets())
    return with_moments(
        daily_df, "ventas_dia", trailing_sales_days_frame(lookback_days)
    ).select(
        "store_id",
        "order_date",
        "ventas_dia",
        col("moments.n").alias("n_history"),
        col("moments.mean").alias("media_30d"),
        col("moments.sd").alias("desviacion_30d"),
    )


def outliers_daily_store(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = HISTORY_DAYS,
    stddev_threshold: float = STDDEV_THRESHOLD,
) -> DataFrame:
    """Flag days when a store's revenue is more than ``stddev_threshold`` standard deviations above its rolling mean.

    The window covers the previous ``lookback_days`` selling days and excludes the current day. A day needs two
    prior values to be flagged. Orders with a null store or date form their own groups; the null date sorts first.
    """
    daily_df = aggregate_store_days(Sales.read(spark, data_dir).tickets())
    return format_outlier_report(
        flag_outlier_days(
            daily_df, trailing_sales_days_frame(lookback_days), stddev_threshold
        )
    )


def outliers_calendar_30d(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = HISTORY_DAYS,
    stddev_threshold: float = STDDEV_THRESHOLD,
) -> DataFrame:
    """Build the outlier report over a trailing calendar-day window, so history from before a store closure expires."""
    daily_df = aggregate_store_days(
        Sales.read(spark, data_dir).having("order_date").tickets()
    )
    return format_outlier_report(
        flag_outlier_days(
            daily_df,
            trailing_calendar_days_frame("store_id", lookback_days),
            stddev_threshold,
        )
    )


def aggregate_synthetic_store_days(
    lines_df: DataFrame, n_stores: int, seed: int = 42
) -> DataFrame:
    """Spread lines uniformly over synthetic stores and aggregate like :func:`aggregate_store_days`, with ``n_lines``.

    Stores are assigned by hashing the line ID, which is deterministic across reruns, task retries and file
    layouts. Duplicate lines are counted and distributed round-robin starting at the hashed store, so any
    number of duplicates stays balanced. Each day's totals depend only on that day's lines.
    """
    n_copies = col("count")
    store_offset = col("turn")
    line_counts_df = lines_df.groupBy("order_item_id", "order_date", "amount").count()
    exploded_df = line_counts_df.withColumn(
        "turn", explode(sequence(lit(0), least(n_copies, lit(n_stores)) - 1))
    )
    store_id = (
        pmod(xxhash64(lit(seed), "order_item_id"), lit(n_stores)) + store_offset
    ) % n_stores + 1
    n_assigned = ceil((n_copies - store_offset) / n_stores)
    by_store_day = exploded_df.groupBy(store_id.alias("store_id"), "order_date")
    return by_store_day.agg(
        F.sum(n_assigned).alias("n_lines"),
        F.sum(col("amount") * n_assigned).alias("ventas_dia"),
    )


def outliers_simulated_store(
    spark: SparkSession, data_dir: str, n_stores: int = 5, seed: int = 42
) -> DataFrame:
    """Build the outlier report for ``n_stores`` synthetic stores, assigning sale lines uniformly by seeded hash."""
    return format_outlier_report(
        flag_outlier_days(
            aggregate_synthetic_store_days(
                Sales.read(spark, data_dir).lines(), n_stores, seed
            )
        )
    )


def outlier_day_drivers(
    spark: SparkSession, data_dir: str, lookback_days: int = HISTORY_DAYS
) -> DataFrame:
    """Break down each outlier store-day by how far each category's revenue deviates from its trailing baseline.

    A category's ``baseline`` is its revenue in the lookback window divided by all of the window's days, so
    ``excess`` summed over categories equals the day's deviation from its rolling mean.
    """
    daily_category_df = (
        _read_dated_store_sales(spark, data_dir)
        .lines()
        .groupBy("store_id", "order_date", "category")
        .agg(F.sum("amount").alias("amount"))
    )
    outliers_df = (
        flag_outlier_days(
            aggregate_store_days(daily_category_df),
            trailing_sales_days_frame(lookback_days),
        )
        .withColumn(
            "history",
            collect_list("order_date").over(
                trailing_sales_days_frame(lookback_days).window
            ),
        )
        .filter("is_high")
    )
    comparison_dates_df = outliers_df.select(
        "store_id",
        col("order_date").alias("flagged_date"),
        F.size("history").alias("n_history"),
        explode(array_append("history", col("order_date"))).alias("order_date"),
    )
    is_flagged_date = col("order_date") == col("flagged_date")
    comparison_df = (
        comparison_dates_df.join(daily_category_df, ["store_id", "order_date"])
        .groupBy("store_id", "flagged_date", "n_history", "category")
        .agg(
            money_sum(when(is_flagged_date, col("amount"))).alias("revenue"),
            money_sum(when(~is_flagged_date, col("amount"))).alias("earlier"),
        )
    )
    scaled_excess = col("revenue") * col("n_history") - col("earlier")
    rank_window = Window.partitionBy("store_id", "flagged_date").orderBy(
        scaled_excess.desc()
    )
    return comparison_df.select(
        "store_id",
        col("flagged_date").alias("order_date"),
        "category",
        "revenue",
        ratio(col("earlier"), col("n_history")).alias("baseline"),
        ratio(scaled_excess, col("n_history")).alias("excess"),
        rank().over(rank_window).alias("driver_rank"),
    )


def outliers_robust_weekday(
    spark: SparkSession,
    data_dir: str,
    lookback_weeks: int = 8,
    min_weeks: int = 4,
    mad_threshold: int = 3,
) -> DataFrame:
    """Flag high and low store-days against the median of the previous ``lookback_weeks`` values for that weekday.

    The threshold is a multiple of the median absolute deviation (``mad``). Unlike a rolling mean, this
    approach is robust to busy weekends and earlier spikes.
    """
    tickets_df = _read_dated_store_sales(spark, data_dir).tickets()
    daily_df = tickets_df.groupBy("store_id", "order_date").agg(
        money_sum().alias("revenue")
    )
    weekday_window = Window.partitionBy("store_id", dayofweek("order_date")).orderBy(
        "order_date"
    )
    revenue, history, median, mad = (
        col(name) for name in ("revenue", "history", "median", "mad")
    )
    stats_df = (
        daily_df.withColumn(
            "history",
            collect_list("revenue").over(
                weekday_window.rowsBetween(-lookback_weeks, -1)
            ),
        )
        .withColumn("median", when(F.size(history) >= min_weeks, _median(history)))
        .withColumn(
            "mad", _median(transform(history, lambda value: F.abs(value - median)))
        )
    )
    return stats_df.select(
        "store_id",
        "order_date",
        "revenue",
        F.size(history).alias("n_history"),
        median.cast("double").alias("median_revenue"),
        mad.cast("double"),
        when(revenue > median + mad * mad_threshold, "high")
        .when(revenue < median - mad * mad_threshold, "low")
        .otherwise("normal")
        .alias("flag"),
    )


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def store_baseline_clipped(
    spark: SparkSession, data_dir: str, stddev_threshold: float = 3
) -> DataFrame:
    """Compute each store's baseline daily revenue by sigma clipping high outliers until none remain.

    Clipping always removes the largest values, so each pass leaves a prefix of the days in ascending revenue
    order. The moments of every prefix come from running sums. A single fold in descending order then
    evaluates any number of passes without launching a Spark job for each.
    """
    daily_df = aggregate_store_days(_read_dated_store_sales(spark, data_dir).tickets())
    cumulative_frame = WindowFrame(
        Window.partitionBy("store_id").orderBy("ventas_dia").rowsBetween,
        Window.unboundedPreceding,
        0,
    )
    day_struct = struct(
        col("moments.n").alias("position"),
        "ventas_dia",
        "moments",
        is_high_outlier(col("ventas_dia"), col("moments"), stddev_threshold).alias(
            "opens_pass"
        ),
    )
    store_history_df = (
        with_moments(daily_df, "ventas_dia", cumulative_frame)
        .groupBy("store_id")
        .agg(
            count("*").alias("n_days"),
            sort_array(collect_list(day_struct), asc=False).alias("days"),
        )
    )

    def start_pass(max_day: Column, n_passes: Column) -> Column:
        return struct(
            max_day.alias("largest"),
            (n_passes + max_day["opens_pass"].cast("int")).alias("passes"),
        )

    def update_state(state: Column, next_day: Column) -> Column:
        max_day = state["largest"]
        is_pass_complete = max_day["opens_pass"] & ~is_high_outlier(
            next_day["ventas_dia"], max_day["moments"], stddev_threshold
        )
        return when(is_pass_complete, start_pass(next_day, state["passes"])).otherwise(
            state
        )

    clipped_df = store_history_df.withColumn(
        "end", aggregate("days", start_pass(col("days")[0], lit(0)), update_state)
    )
    clipped_moments = col("end.largest.moments")
    return clipped_df.select(
        "store_id",
        "n_days",
        (col("n_days") - clipped_moments["n"]).alias("n_removed"),
        col("end.passes").alias("n_rounds"),
        clipped_moments["mean"].alias("baseline_mean"),
        clipped_moments["sd"].alias("baseline_sd"),
    )


def product_demand_spikes(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = HISTORY_DAYS,
    stddev_threshold: float = STDDEV_THRESHOLD,
    min_selling_days: int = 10,
) -> DataFrame:
    """Detect spikes in daily units of regularly sold products against the previous ``lookback_days`` calendar days.

    Days without sales count as zero. They do not affect the sums, so no rows are generated for them.
    """
    sales = (
        Sales.read(spark, data_dir)
        .where_items(col("quantity").isNotNull())
        .having("order_date")
    )
    daily_df = (
        sales.with_orders()
        .groupBy("product_id", "order_date")
        .agg(F.sum("quantity").alias("units"))
    )
    product_window = Window.partitionBy("product_id")
    span_days = datediff(
        "order_date",
        lag("order_date", min_selling_days).over(product_window.orderBy("order_date")),
    )
    # Most products never reach min_selling_days within a window; filter them out before the expensive statistics.
    min_span_df = (
        sales.in_catalogue(daily_df)
        .withColumn("took", span_days)
        .withColumn("took", F.min("took").over(product_window))
    )
    stats_df = with_moments(
        min_span_df.filter(col("took") <= lookback_days),
        "units",
        trailing_calendar_days_frame("product_id", lookback_days),
        lookback_days,
    )
    moments = col("moments")
    is_spike = (moments["n_values"] >= min_selling_days) & is_high_outlier(
        col("units"), moments, stddev_threshold
    )
    return stats_df.filter(is_spike).select(
        "product_id",
        "order_date",
        "units",
        moments["n_values"].cast("int").alias("selling_days"),
        moments["mean"].alias("mean_units"),
        moments["sd"].alias("sd_units"),
    )
