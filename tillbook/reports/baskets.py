"""Market basket analysis.

A basket is the set of distinct catalogue products in one known order, regardless of quantity.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, lit, size

from tillbook.operators.baskets import Baskets
from tillbook.operators.graph import symmetrise_edges, connected_components, page_rank
from tillbook.operators.joins import with_group_summary
from tillbook.operators.sales import Sales
from tillbook.sizing import with_task_sizing
from tillbook.sources.workspace import materialize


@with_task_sizing()
def basket_pair_rules(
    spark: SparkSession, data_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Compute support, confidence and lift for product pairs in at least ``min_baskets`` baskets, for cross-selling."""
    baskets = Baskets.of(Sales.read(spark, data_dir), min_baskets)
    n_ab = col("n_baskets")
    n_a = col("n_a")
    n_b = col("n_b")
    return baskets.with_product_counts(baskets.frequent_pairs()).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        "n_baskets",
        (n_ab / baskets.count).alias("support"),
        (n_ab / n_a).alias("confidence_a_b"),
        (n_ab / n_b).alias("confidence_b_a"),
        (n_ab.cast("double") * baskets.count / (n_a.cast("double") * n_b)).alias(
            "lift"
        ),
    )


@with_task_sizing()
def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_baskets: int = 20
) -> DataFrame:
    """Find itemsets of two or more products that occur in at least ``min_baskets`` baskets, as bundle candidates."""
    baskets = Baskets.of(Sales.read(spark, data_dir), min_baskets)
    return baskets.frequent_sets().select(
        array_join(col("products").cast("array<string>"), ",").alias("products"),
        size("products").alias("n_products"),
        "n_baskets",
        (col("n_baskets") / baskets.count).alias("support"),
    )


@with_task_sizing()
def product_affinity_groups(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 3,
    min_overlap: Decimal = Decimal("0.02"),
) -> DataFrame:
    """Group products by connected component of the co-purchase graph, for shelf planning.

    Two products share an edge if they co-occur in at least ``min_baskets`` baskets and their Jaccard
    similarity is at least ``min_overlap``. Each group is identified by its smallest product id.
    """
    baskets = Baskets.of(Sales.read(spark, data_dir), min_baskets)
    pairs = baskets.with_product_counts(baskets.frequent_pairs())
    union_size = col("n_a") + col("n_b") - col("n_baskets")
    edges = materialize(
        pairs.filter(col("n_baskets") >= union_size * min_overlap).select("a", "b")
    )
    degrees = symmetrise_edges(edges).groupBy("node").agg(count("*").alias("n_links"))
    nodes = materialize(connected_components(edges).join(degrees, "node"))
    groups = with_group_summary(
        nodes,
        ["component"],
        "node",
        sums={"group_size": lit(1)},
        minimums={"group_id": col("node")},
    )
    return groups.select(
        col("node").alias("product_id"), "group_id", "group_size", "n_links"
    )


@with_task_sizing()
def product_copurchase_rank(
    spark: SparkSession, data_dir: str, min_baskets: int = 2, steps: int = 20
) -> DataFrame:
    """Score product centrality with PageRank on the co-purchase graph, weighted by shared basket count."""
    baskets = Baskets.of(Sales.read(spark, data_dir), min_baskets)
    edges = materialize(
        baskets.frequent_pairs().withColumnRenamed("n_baskets", "weight")
    )
    return page_rank(edges, steps).withColumnRenamed("node", "product_id")
