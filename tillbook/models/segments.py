"""Segment customers with k-means on the share of their order lines in each category."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from tillbook.functions.money import zero_if_null
from tillbook.operators.joins import get_shuffle_partitions
from tillbook.operators.ranking import index_distinct_values
from tillbook.operators.sales import Sales
from tillbook.sources.workspace import materialize, create_scratch_folder

MAX_STARTS = 50


def build_category_profiles(line_counts: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each customer's ``n_lines`` and ``profile``, an array of category shares ordered by ``category_id``."""
    customers = (
        line_counts.join(categories, "category")
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("n_lines"),
            map_from_entries(collect_list(struct("category_id", "count"))).alias(
                "lines"
            ),
        )
    )
    category_ids = sequence(lit(1), lit(max(categories.count(), 1)))
    profile = transform(
        category_ids,
        lambda key: zero_if_null(try_element_at("lines", key)) / col("n_lines"),
    )
    return customers.select("customer_id", "n_lines", profile.alias("profile"))


def cluster_profiles(customers: DataFrame, k: int, seed: int) -> DataFrame:
    """Assign each customer a zero-based ``segment``. No segment is empty if there are at least ``k`` distinct profiles.

    Duplicate profiles are fitted as one weighted point. Points are partitioned and sorted by profile so
    that the seeded initialization does not depend on input row order.
    """
    points = materialize(customers.groupBy("profile").count())
    if points.count() <= k:
        indexed = customers.join(
            index_distinct_values(points, "profile", "segment"), "profile"
        )
        return indexed.withColumn("segment", col("segment") - 1)

    features = array_to_vector(col("profile"))
    points = points.repartition(
        get_shuffle_partitions(points), "profile"
    ).sortWithinPartitions("profile")
    k_means = KMeans(
        k=k, weightCol="count", predictionCol="segment", maxIter=100, tol=1e-3
    )
    # An initialization occasionally produces an empty cluster; retry with the next seed.
    for attempt in range(MAX_STARTS):
        model = k_means.setSeed(seed + attempt).fit(
            points.withColumn("features", features)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(customers.withColumn("features", features)).drop(
                "features"
            )
    raise RuntimeError(f"None of {MAX_STARTS} starts filled all {k} segments.")


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Assign each customer with purchases to one of ``k`` segments and compute their distance to its centroid.

    Each segment's size and mean share per category are written to ``<output>/segment_profiles``.
    """
    sales = Sales.read(spark, data_dir).having("customer_id")
    line_counts = materialize(
        sales.lines()
        .filter(col("category").isNotNull())
        .groupBy("customer_id", "category")
        .count()
    )
    categories = materialize(
        index_distinct_values(line_counts, "category", "category_id")
    )
    assignments = cluster_profiles(
        materialize(build_category_profiles(line_counts, categories)), k, seed
    )

    path = f"{output or create_scratch_folder(spark, 'segments')}/segment_profiles"
    (
        assignments.select("segment", posexplode("profile").alias("index", "share"))
        .groupBy("segment", (col("index") + 1).alias("category_id"))
        .agg(count("*").alias("n_customers"), avg("share").alias("mean_share"))
        .join(categories, "category_id")
        .select("segment", "n_customers", "category_id", "category", "mean_share")
        .write.parquet(path, mode="overwrite")
    )
    mean_profile = sort_array(collect_list(struct("category_id", "mean_share")))[
        "mean_share"
    ]
    centroids = (
        spark.read.parquet(path)
        .groupBy("segment")
        .agg(mean_profile.alias("mean_profile"))
    )
    squared_diffs = zip_with(
        "profile", "mean_profile", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Broadcast the k centroids: shuffling on so few join keys would put each segment in a single task.
    with_centroids = assignments.join(broadcast(centroids), "segment")
    return with_centroids.select(
        "customer_id", "n_lines", "segment", distance.alias("distance")
    )
