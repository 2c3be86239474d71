"""Forecast daily sales per store as a recency-weighted level times a weekday profile, fitted with aggregations."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    median,
    percentile,
    pmod,
    sequence,
    when,
)

from tillbook.business import REPORT_DAY
from tillbook.functions.money import money_sum, zero_if_null, ratio
from tillbook.operators.sales import Sales
from tillbook.sources.workspace import materialize

HORIZON_DAYS = 28
FORECAST_ORIGIN = REPORT_DAY - timedelta(days=HORIZON_DAYS)

# Only stores with a sale within this many days up to the origin are forecast.
ACTIVE_DAYS = 28
# Training uses all history up to the origin, with weights that decay exponentially at these half-lives.
LEVEL_HALF_LIFE_DAYS = 42
PROFILE_HALF_LIFE_WEEKS = 104
# Daily revenue is capped at this per-store quantile so that a bulk order does not inflate the level.
PEAK_QUANTILE = 0.95
# Weight of the chain-wide weekday profile as a prior, in equivalent sales days of a single store.
CHAIN_PRIOR_DAYS = 21
# A gap in sales counts as a closure once it lasts both a week and this multiple of the store's median sales interval.
CLOSURE_INTERVALS = 5


def fit_weekday_forecast(daily_sales: DataFrame, origin: date) -> DataFrame:
    """Compute the ``forecast`` for each active store and ``weekday`` from daily ``revenue`` up to the origin.

    The level is the recency-weighted revenue per open day. Open days exclude closures and the period
    before a store opened, but include a low-volume store's normal zero-sales days. A store that is closed
    at the origin is assumed to remain closed.
    """
    store_window = Window.partitionBy("store_id")
    age_days = col("age")
    interval = col("interval")
    capped_revenue = col("takings")
    revenue_cap = percentile("revenue", PEAK_QUANTILE).over(store_window)
    history = (
        daily_sales.withColumn("age", datediff(lit(origin), "order_date"))
        .filter(age_days >= 0)
        .withColumn(
            "interval",
            coalesce(
                lead(age_days).over(store_window.orderBy(age_days)) - age_days, lit(1)
            ),
        )
        .withColumn(
            "closure",
            greatest(median(interval).over(store_window) * CLOSURE_INTERVALS, lit(7)),
        )
        .withColumn(
            "takings",
            greatest(least(col("revenue").cast("double"), revenue_cap), lit(0)),
        )
    )

    level_weight = F.pow(0.5, age_days / LEVEL_HALF_LIFE_DAYS)
    # Weight all days in a week equally to avoid biasing the profile towards the origin's weekday.
    profile_weight = F.pow(0.5, floor(age_days / 7) / PROFILE_HALF_LIFE_WEEKS)
    open_days = when(
        interval > col("closure"), col("closure") / CLOSURE_INTERVALS
    ).otherwise(interval)
    store_stats = history.groupBy("store_id").agg(
        when(
            F.min(age_days) < F.max("closure"),
            F.sum(level_weight * capped_revenue) / F.sum(level_weight * open_days),
        ).alias("level"),
        F.sum(profile_weight).alias("n_days"),
        F.min(age_days).alias("silent_days"),
    )

    weekday = F.weekday("order_date").alias("weekday")
    store_profiles = history.groupBy("store_id", weekday).agg(
        F.sum(profile_weight * capped_revenue).alias("own")
    )
    chain_profile = store_profiles.groupBy("weekday").agg(F.sum("own").alias("chain"))
    store_share, chain_share = (
        zero_if_null(ratio(col(name), F.sum(name).over(store_window)))
        for name in ("own", "chain")
    )
    smoothed_share = (store_share * col("n_days") + chain_share * CHAIN_PRIOR_DAYS) / (
        col("n_days") + CHAIN_PRIOR_DAYS
    )
    return (
        store_stats.filter(col("silent_days") < ACTIVE_DAYS)
        .withColumn("weekday", explode(sequence(lit(0), lit(6))))
        .join(store_profiles, ["store_id", "weekday"], "left")
        .join(chain_profile, "weekday", "left")
        .select(
            "store_id",
            "weekday",
            (zero_if_null("level") * 7 * smoothed_share).alias("forecast"),
        )
    )


def store_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    origin: date = FORECAST_ORIGIN,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast daily revenue per store for ``horizon_days``, training only on sales up to the origin.

    Each row includes the ``actual`` revenue and a seasonal naive ``baseline``: the revenue on the same
    weekday of the last training week.
    """
    tickets = (
        Sales.read(spark, data_dir).priced().having("order_date", "store_id").tickets()
    )
    in_date_range = col("order_date") <= origin + timedelta(horizon_days)
    daily_sales = materialize(
        tickets.filter(in_date_range)
        .groupBy("store_id", "order_date")
        .agg(money_sum().alias("revenue"))
    )
    forecast_dates = sequence(
        lit(origin + timedelta(1)), lit(origin + timedelta(horizon_days))
    )
    return (
        fit_weekday_forecast(daily_sales, origin)
        .withColumn("forecast_date", explode(forecast_dates))
        .filter(F.weekday("forecast_date") == col("weekday"))
        .withColumn(
            "baseline_date",
            date_sub(lit(origin), pmod(origin.weekday() - col("weekday"), 7)),
        )
        .join(
            daily_sales.toDF("store_id", "forecast_date", "actual"),
            ["store_id", "forecast_date"],
            "left",
        )
        .join(
            daily_sales.toDF("store_id", "baseline_date", "baseline"),
            ["store_id", "baseline_date"],
            "left",
        )
        .withColumns({name: zero_if_null(name) for name in ("actual", "baseline")})
        .select("store_id", "forecast_date", "actual", "baseline", "forecast")
    )
