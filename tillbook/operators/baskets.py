"""Exact product co-occurrence counts for baskets of any size.

A basket is the set of distinct catalogue products in one known order. A self-join would be quadratic
in the size of the largest basket. Instead:

* infrequent products are pruned first, since no itemset containing them can be frequent;
* ordinary baskets have a bounded size, so enumerating their pairs has a bounded cost per line, and
  counts are partially aggregated before the shuffle;
* bulk baskets are never collected into one row, and use a prefix filter (Chaudhuri, Ganti and
  Kaushik, ICDE 2006). A pair ``a < b`` with minimum support ``s`` must occur outside the ``s - 1``
  largest baskets containing ``a``. Those baskets are skipped during enumeration and only probed for
  candidate pairs found elsewhere.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sort_array,
    when,
    xxhash64,
)

from tillbook.functions.money import zero_if_null
from tillbook.operators.copies import JoinSpec, join_lines
from tillbook.operators.joins import get_shuffle_partitions, explode_positions
from tillbook.operators.ranking import get_top_k_per_group
from tillbook.operators.sales import Sales
from tillbook.session import run_concurrently
from tillbook.sources.workspace import materialize, release

MAX_SMALL_BASKET_LINES = 512
PAIRS_PER_TASK = 1_000_000
PAIR_COLUMNS = ["a", "b"]


@dataclass(frozen=True)
class Baskets:
    """Baskets prepared for frequent itemset mining with a minimum support count of ``min_baskets``.

    ``ordinary`` has one row per order with its sorted ``products``. ``bulk`` has one row per order and
    ``product_id``, and is None if there are no bulk orders. ``count`` is the total number of baskets, and
    ``n_pairs`` is the number of pairs generated by the ordinary baskets.
    """

    ordinary: DataFrame
    bulk: DataFrame | None
    count: int
    min_baskets: int
    block_size: int
    n_pairs: int

    @classmethod
    def of(
        cls,
        sales: Sales,
        min_baskets: int,
        max_ordinary_lines: int = MAX_SMALL_BASKET_LINES,
    ) -> "Baskets":
        """Build and materialize the baskets, using raw line counts as cheap upper bounds on support and basket size."""
        line_counts = sales.in_catalogue(sales.items.groupBy("product_id").count())
        large_orders = (
            sales.items.groupBy("order_id")
            .count()
            .filter(col("count") > max_ordinary_lines)
            .dropna()
        )
        product_counts, bulk_orders = run_concurrently(
            sales.items.sparkSession,
            materialize,
            [line_counts, large_orders.drop("count")],
        )

        def build_basket_lines(*joins: JoinSpec) -> DataFrame:
            # Set infrequent products to null instead of dropping them, so their baskets are still counted.
            frequent_product_id = when(col("count") >= min_baskets, col("product_id"))
            return join_lines(
                sales.items, JoinSpec(product_counts, "product_id"), *joins
            ).withColumn("product_id", frequent_product_id)

        if bulk_orders.isEmpty():
            lines = build_basket_lines()
            bulk = None
            n_bulk = 0
        else:
            known_orders = sales.orders.select("order_id", lit(True).alias("is_known"))
            flags = materialize(
                bulk_orders.withColumn("is_bulk", lit(True)).join(
                    known_orders, "order_id", "left"
                )
            )
            flagged_lines = materialize(
                build_basket_lines(JoinSpec(flags, "order_id", "left")).select(
                    *flags.columns, "product_id"
                )
            )
            lines = flagged_lines.filter(col("is_bulk").isNull())
            bulk = materialize(
                flagged_lines.filter("is_known")
                .select("order_id", "product_id")
                .distinct()
            )
            bulk, n_bulk = (
                bulk.filter(col("product_id").isNotNull()),
                bulk.select("order_id").distinct().count(),
            )
        order_products = lines.groupBy("order_id").agg(
            sort_array(collect_set("product_id")).alias("products")
        )
        ordinary = materialize(
            order_products.join(sales.orders, "order_id", "left_semi")
        )
        size = F.size("products").cast("bigint")
        n_ordinary, n_ordered_pairs = ordinary.agg(
            F.count("*"), zero_if_null(F.sum(size * (size - 1)))
        ).first()
        return cls(
            ordinary,
            bulk,
            n_ordinary + n_bulk,
            min_baskets,
            max_ordinary_lines,
            n_ordered_pairs // 2,
        )

    def frequent_pairs(self) -> DataFrame:
        """Return ``a``, ``b`` and ``n_baskets`` for product pairs that meet the minimum support."""
        counts = (
            _count_baskets(self._ordinary_pairs(), PAIR_COLUMNS)
            if self.bulk is None
            else self._count_with_bulk()
        )
        return counts.filter(col("n_baskets") >= self.min_baskets)

    def with_product_counts(self, pairs: DataFrame) -> DataFrame:
        """Add ``n_a`` and ``n_b``, the number of baskets containing each product of a pair."""
        items = self.ordinary.select(explode("products").alias("product_id"))
        if self.bulk is not None:
            items = items.union(self.bulk.select("product_id"))
        counts = materialize(items.groupBy("product_id").count())
        return pairs.join(counts.toDF("a", "n_a"), "a").join(
            counts.toDF("b", "n_b"), "b"
        )

    def frequent_sets(self) -> DataFrame:
        """Return sorted ``products`` and ``n_baskets`` for all frequent itemsets of two or more products.

        Each itemset starts from its least frequent product and grows by one product per iteration, until
        no new itemsets are found. Candidates only use products that already extend the same prefix to a
        frequent itemset, so the cost scales with the result size rather than the basket size.
        """
        a_is_rarer = col("n_a") <= col("n_b")
        itemset_columns = {
            "prefix": array(when(a_is_rarer, col("a")).otherwise(col("b"))),
            "last": when(a_is_rarer, col("b")).otherwise(col("a")),
        }
        pairs = materialize(
            self.with_product_counts(self.frequent_pairs()).withColumns(itemset_columns)
        )
        itemsets = frontier = pairs.select("prefix", "last", "n_baskets")
        occurrences = self._sightings_of(pairs)
        previous_extensions = []
        while not frontier.isEmpty():
            extensions = occurrences.groupBy("order_id", "prefix").agg(
                sort_array(collect_list("last")).alias("products")
            )
            extensions = materialize(extensions.filter(F.size("products") > 1))
            release(*previous_extensions)
            previous_extensions = [extensions]
            candidates = _explode_pairs(extensions).select(
                "order_id",
                array_append("prefix", col("a")).alias("prefix"),
                col("b").alias("last"),
            )
            frontier = materialize(
                _count_baskets(candidates, ["prefix", "last"]).filter(
                    col("n_baskets") >= self.min_baskets
                )
            )
            occurrences = candidates.join(frontier, ["prefix", "last"], "left_semi")
            itemsets = itemsets.unionByName(frontier)
        return itemsets.select(
            sort_array(array_append("prefix", col("last"))).alias("products"),
            "n_baskets",
        )

    def _ordinary_pairs(self) -> DataFrame:
        """Explode ordinary baskets into pairs. Partitions are sized by pair count, which input bytes do not reflect."""
        n_tasks = self.n_pairs // PAIRS_PER_TASK + 1
        n_cores = self.ordinary.sparkSession.sparkContext.defaultParallelism
        return _explode_pairs(
            self.ordinary.repartition(max(n_tasks, n_cores), "order_id")
            if n_tasks > 1
            else self.ordinary
        )

    def _sightings_of(self, pairs: DataFrame) -> DataFrame:
        """Return one row for each given pair and each ``order_id`` that contains it."""
        occurrences = self._ordinary_pairs().join(pairs, PAIR_COLUMNS)
        if self.bulk is None:
            return occurrences
        candidates = self.bulk.toDF("order_id", "a").join(pairs, "a")
        return occurrences.unionByName(
            candidates.join(
                self.bulk.toDF("order_id", "b"), ["order_id", "b"], "left_semi"
            )
        )

    def _count_with_bulk(self) -> DataFrame:
        basket_sizes = materialize(
            self.bulk.groupBy("order_id").agg(F.count("*").alias("size"))
        )
        bulk_items = materialize(
            self.bulk.toDF("order_id", "a").join(basket_sizes, "order_id")
        )
        largest_baskets = get_top_k_per_group(
            bulk_items, ["a"], [desc("size"), "order_id"], self.min_baskets - 1
        )
        skipped = materialize(
            largest_baskets.groupBy("a").agg(collect_list("order_id").alias("skipped"))
        )
        prefix_items = bulk_items.join(
            skipped.withColumn("order_id", explode("skipped")),
            ["order_id", "a"],
            "left_anti",
        )

        partial_counts = _count_baskets(
            self._ordinary_pairs().unionByName(
                self._partners_in_bulk(prefix_items, bulk_items)
            ),
            PAIR_COLUMNS,
        )
        max_support = col("n_baskets") + coalesce(array_size("skipped"), lit(0))
        candidates = materialize(
            partial_counts.join(skipped, "a", "left").filter(
                max_support >= self.min_baskets
            )
        )
        skipped_matches = (
            candidates.withColumn("order_id", explode("skipped"))
            .join(self.bulk.toDF("order_id", "b"), ["order_id", "b"], "left_semi")
            .select(*PAIR_COLUMNS, lit(1).alias("n_baskets"))
        )
        return (
            candidates.drop("skipped")
            .unionByName(skipped_matches)
            .groupBy(*PAIR_COLUMNS)
            .agg(F.sum("n_baskets").alias("n_baskets"))
        )

    def _partners_in_bulk(
        self, prefix_items: DataFrame, bulk_items: DataFrame
    ) -> DataFrame:
        """Generate pairs for items that passed the prefix filter, splitting each basket into blocks across tasks."""
        n_blocks = ceil(col("size") / self.block_size)
        block = (pmod(xxhash64("a"), n_blocks) + 1).alias("block")
        blocks = bulk_items.groupBy("order_id", block).agg(
            collect_list("a").alias("partners")
        )
        return (
            explode_positions(prefix_items, n_blocks, "block")
            .repartition(get_shuffle_partitions(prefix_items), "order_id", "block")
            .join(blocks.hint("merge"), ["order_id", "block"])
            .select("order_id", "a", explode("partners").alias("b"))
            .filter(col("a") < col("b"))
        )


def _count_baskets(occurrences: DataFrame, keys: list[str]) -> DataFrame:
    return occurrences.groupBy(*keys).agg(F.count("*").alias("n_baskets"))


def _explode_pairs(rows: DataFrame) -> DataFrame:
    """Explode the bounded-size ``products`` array into all pairs ``(a, b)`` where ``a`` precedes ``b``."""
    exploded = rows.select("*", posexplode("products").alias("position", "a"))
    remaining_products = F.slice("products", col("position") + 2, F.size("products"))
    return exploded.withColumn("b", explode(remaining_products)).drop(
        "products", "position"
    )
