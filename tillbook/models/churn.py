"""Predict the probability that a customer places no order in the next period, using logistic regression on order history."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    when,
)

from tillbook.business import REPORT_DAY
from tillbook.functions.money import zero_if_null
from tillbook.sources.tables import read_table
from tillbook.sources.workspace import materialize

HORIZON_DAYS = 90
CUTOFF_DATE = REPORT_DAY - timedelta(days=HORIZON_DAYS)

# Lookback windows: one year for order frequency, and shorter ones for the momentum features.
FREQUENCY_WINDOW_DAYS = 365
MOMENTUM_DAYS = (90, 180)
# Smoothing prior for the order rate: 0.5 orders per 60 days.
PRIOR_ORDERS, PRIOR_DAYS = 0.5, 60


def build_customer_snapshot(
    orders: DataFrame, snapshot_date: date, horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the ``churned`` label for customers who had ordered by ``snapshot_date``."""
    age_days = datediff(lit(snapshot_date), "order_date")
    customers = orders.groupBy("customer_id").agg(
        count_if(age_days >= 0).alias("n_orders"),
        F.min(when(age_days >= 0, age_days)).alias("recency_days"),
        (count_if(age_days.between(-horizon_days, -1)) == 0).alias("churned"),
        F.max(when(age_days.between(0, FREQUENCY_WINDOW_DAYS - 1), age_days)).alias(
            "first_order_days"
        ),
        *[
            count_if(age_days.between(0, days - 1)).alias(f"orders_{days}d")
            for days in (*MOMENTUM_DAYS, FREQUENCY_WINDOW_DAYS)
        ],
    )
    return customers.filter(col("n_orders") > 0)


def _feature_vector() -> Column:
    recency = col("recency_days")
    active_days = zero_if_null(col("first_order_days") - recency)
    order_rate = (col(f"orders_{FREQUENCY_WINDOW_DAYS}d") + PRIOR_ORDERS) / (
        active_days + PRIOR_DAYS
    )
    # Distinguishes a lapsed frequent buyer from a customer who has always ordered rarely.
    missed_orders = order_rate * recency
    momentum = [log1p(f"orders_{days}d") for days in MOMENTUM_DAYS]
    return array_to_vector(
        array(log1p(recency), log(order_rate), log1p(missed_orders), *momentum)
    )


def customer_churn_scores(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = CUTOFF_DATE,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each customer's churn probability and actual outcome for the ``horizon_days`` after the cut-off.

    The model is trained on a snapshot taken one horizon earlier, so all labels are known at the cut-off.
    If that snapshot does not contain both classes, every customer is scored with its smoothed churn rate.
    """
    orders = read_table(spark, data_dir, "shop_orders").filter(
        col("customer_id").isNotNull()
    )
    training_orders = orders.filter(col("order_date") <= cut_off)
    training_set = materialize(
        build_customer_snapshot(
            training_orders, cut_off - timedelta(days=horizon_days), horizon_days
        )
    )
    n_examples, n_churned = training_set.agg(count("*"), count_if("churned")).first()

    customers = build_customer_snapshot(orders, cut_off, horizon_days)
    if 0 < n_churned < n_examples:
        labelled = training_set.select(
            _feature_vector().alias("features"),
            col("churned").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=1e-3, maxIter=50).fit(labelled)
        customers = model.transform(customers.withColumn("features", _feature_vector()))
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit((n_churned + 1) / (n_examples + 2))
    output_columns = ["customer_id", "n_orders", "recency_days", "churned"]
    return customers.select(*output_columns, probability.alias("churn_probability"))
