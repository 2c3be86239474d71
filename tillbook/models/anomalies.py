"""Order anomaly detection using empirical tail probabilities (based on Li et al., ECOD, TKDE 2022).

The features are skewed counts and zero-inflated error signals, which a normal distribution does not fit.
The model therefore uses each feature's empirical distribution. It is unsupervised and every score is explainable.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    log10,
    log1p,
    struct,
)

from tillbook.functions.money import money_sum, zero_if_null
from tillbook.operators.ranking import rank_distinct_values_desc
from tillbook.operators.sales import Sales
from tillbook.sources.workspace import materialize

# Bins are log-spaced and about 3% wide. Covering all finite doubles would take fewer than 23,000.
BINS_PER_LOG_UNIT = 32


def order_feature_aggregates() -> dict[str, Column]:
    """Return feature aggregates over an order's lines. All are non-negative, and higher means more anomalous."""
    quantity = col("quantity").cast("bigint")
    price = col("unit_price")
    discount = col("discount")
    expected_price = col("list_price") * (1 - discount)
    return {
        "n_lines": count("*"),
        "max_quantity": F.max(F.abs(quantity)),
        "gross_amount": F.sum(F.abs("amount")).cast("double"),
        "price_gap": F.max(F.abs(log1p(F.abs(price)) - log1p(F.abs(expected_price)))),
        "max_discount": F.max(F.abs(discount)).cast("double"),
        "units_returned": F.sum(greatest(-quantity, lit(0))),
        "faulty_lines": count_if(
            ~((quantity != 0) & (price > 0) & (discount >= 0)).eqNullSafe(True)
        ),
    }


def _log_bin(value: Column | str) -> Column:
    return ceil(log1p(value) * BINS_PER_LOG_UNIT)


def with_tail_scores(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add ``anomaly_score`` and the feature that contributes most to it, ``main_reason``.

    Each feature contributes ``-log10`` of the fraction of rows with an equal or greater value: 3 means one
    row in a thousand. The bin count bounds the size of the histograms, so they are collected into
    lookup arrays, and scoring needs no join.
    """
    binned = df.select([_log_bin(name).alias(name) for name in feature_cols]).unpivot(
        [], None, "feature", "bin"
    )
    window = Window.partitionBy("feature")
    tail_score = log10(
        F.sum("count").over(window) / F.sum("count").over(window.orderBy(desc("bin")))
    )
    bin_scores = (
        binned.groupBy("feature", "bin")
        .count()
        .select("feature", "bin", tail_score.alias("surprise"))
        .collect()
    )

    def look_up_contribution(name: str) -> Column:
        score_by_bin = {
            row.bin: row.surprise for row in bin_scores if row.feature == name
        }
        literals = ", ".join(
            f"{score_by_bin.get(index, 0.0)!r}D"
            for index in range(max(score_by_bin, default=0) + 1)
        )
        return expr(f"array({literals})")[_log_bin(name)]

    contributions = {name: look_up_contribution(name) for name in feature_cols}
    reasons = [
        struct(value.alias("value"), lit(name).alias("name"))
        for name, value in contributions.items()
    ]
    return df.withColumns(
        {
            "anomaly_score": sum(contributions.values()),
            "main_reason": array_max(array(*reasons))["name"],
        }
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank every order with sale lines for till error or fraud review; rank 1 is the most anomalous."""
    features = order_feature_aggregates()
    aggregates = [zero_if_null(value).alias(name) for name, value in features.items()]
    orders = Sales.read(spark, data_dir).per_order(
        money_sum().alias("total"), *aggregates
    )
    order_features = materialize(
        orders.select(
            "order_id", "order_date", "store_id", "customer_id", "total", *features
        )
    )
    scored = with_tail_scores(order_features, list(features))
    ranks = rank_distinct_values_desc(scored, [], "anomaly_score", "review_rank")
    return scored.join(ranks, "anomaly_score").select(*scored.columns, "review_rank")
