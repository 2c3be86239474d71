"""Recommend products based on customer category affinity and product popularity within each category.

A product's score is the probability that it is the next new product the customer buys::

    P(category | customer) * P(product | category)

The first factor is the category's share of the customer's purchased products, smoothed towards the
chain-wide share for customers with little history. The second is the product's share of the category's buyers.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bool_or, col, count, desc, lit, when

from tillbook.functions.money import zero_if_null
from tillbook.operators.joins import with_join_hint, join_null_safe, explode_positions
from tillbook.operators.ranking import get_top_k_per_group, with_running_totals
from tillbook.operators.sales import Sales
from tillbook.sources.workspace import materialize

HOLDOUT_START_DATE = date(2025, 1, 1)

# Weight of the chain-wide category shares as a prior, in equivalent products bought by a single customer.
CHAIN_PRIOR_PRODUCTS = 3

# Keys that identify a ranking of products by buyer count, either within one category or overall.
RANKING_KEYS = ["is_overall", "category"]


def recommend(
    purchases: DataFrame, products: DataFrame, k: int = 10, n_staples: int = 20
) -> DataFrame:
    """Return each customer's top ``k`` unpurchased products, given distinct customer-product pairs.

    The ``n_staples`` most popular products are excluded: they need no recommendation and carry no preference signal.

    This avoids a cross join of customers and products. Product order is the same for all customers
    within a category, and also across the categories that a customer has never bought from. If a
    customer has bought ``n`` products in a ranking, their top ``k`` from it are among its first ``n + k``,
    and candidates in any ranking that score below the last of these can be pruned. The result is exact,
    and the cost scales with the number of purchases.
    """
    popularity = materialize(
        purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    )
    without_staples = popularity.join(
        popularity.orderBy(*_popularity_order()).limit(n_staples),
        "product_id",
        "left_anti",
    )
    eligible = materialize(
        without_staples.join(products.select("product_id", "category"), "product_id")
    )
    rankings = with_join_hint(_rank_by_popularity(eligible))

    affinity = when(col("is_overall"), 0).otherwise(
        col("n_on_shelf") * col("shelf_share")
    )
    score = (affinity + CHAIN_PRIOR_PRODUCTS * col("chain_share")) / (
        col("n_owned") + CHAIN_PRIOR_PRODUCTS
    )
    groups = _get_candidate_groups(purchases, eligible)
    max_rank = col("n_on_shelf") + k
    cutoffs = join_null_safe(
        groups.withColumn("place", max_rank), rankings, [*RANKING_KEYS, "place"], "left"
    )
    thresholds = cutoffs.select(
        *groups.columns,
        zero_if_null(F.max(score).over(Window.partitionBy("customer_id"))).alias(
            "floor"
        ),
    )
    candidates = (
        join_null_safe(
            explode_positions(thresholds, max_rank, "place"),
            rankings,
            [*RANKING_KEYS, "place"],
        )
        .filter(score >= col("floor"))
        .groupBy("customer_id", "product_id")
        .agg(F.max(score).alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    top_k = get_top_k_per_group(
        candidates, ["customer_id"], [desc("score"), "product_id"], k, "position"
    )
    return top_k.select("customer_id", "position", "product_id", "score")


def _popularity_order() -> list[Column]:
    return [desc("buyers"), asc("product_id")]


def _with_overall_ranking_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"is_overall": lit(True), "category": lit(None).cast("string")}
    )


def _rank_by_popularity(eligible: DataFrame) -> DataFrame:
    """Return each product's popularity rank (``place``) and buyer shares, within its category and overall."""
    entries = eligible.withColumn("is_overall", lit(False)).unionByName(
        _with_overall_ranking_keys(eligible)
    )
    return with_running_totals(
        entries,
        RANKING_KEYS,
        _popularity_order(),
        {"products": lit(1), "buyers": col("buyers")},
    ).select(
        *RANKING_KEYS,
        (col("products_before") + 1).alias("place"),
        "product_id",
        (col("buyers") / col("buyers_total")).alias("shelf_share"),
        (col("buyers") / eligible.agg(F.sum("buyers")).scalar()).alias("chain_share"),
    )


def _get_candidate_groups(purchases: DataFrame, eligible: DataFrame) -> DataFrame:
    """Return the rankings to search for each customer: their purchased categories and the overall ranking.

    Each row counts the eligible products they bought in that ranking (``n_on_shelf``) and in total (``n_owned``).
    """
    purchase_counts = materialize(
        purchases.join(eligible, "product_id", "left")
        .groupBy("customer_id", "category")
        .agg(count("buyers").alias("n_on_shelf"))
        .withColumn(
            "n_owned", F.sum("n_on_shelf").over(Window.partitionBy("customer_id"))
        )
    )
    category_groups = purchase_counts.filter(col("n_on_shelf") > 0).withColumn(
        "is_overall", lit(False)
    )
    overall_groups = (
        purchase_counts.select("customer_id", "n_owned")
        .distinct()
        .withColumn("n_on_shelf", col("n_owned"))
    )
    return category_groups.unionByName(_with_overall_ranking_keys(overall_groups))


def product_recommendations(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Recommend ten new products per customer from pre-holdout sales; ``bought_later`` flags hits in the holdout."""
    sales = Sales.read(spark, data_dir).having("customer_id", "order_date")
    is_holdout = col("order_date") >= held_out_from
    purchase_flags = (
        sales.with_orders()
        .groupBy("customer_id", "product_id")
        .agg(
            bool_or(~is_holdout).alias("bought_before"),
            bool_or(is_holdout).alias("bought_later"),
        )
    )
    purchases = materialize(sales.in_catalogue(purchase_flags))
    recommendations = recommend(
        purchases.filter("bought_before").select("customer_id", "product_id"),
        sales.products,
    )
    return recommendations.join(
        purchases.filter("bought_later"), ["customer_id", "product_id"], "left"
    ).select(
        *recommendations.columns, col("bought_later").isNotNull().alias("bought_later")
    )
