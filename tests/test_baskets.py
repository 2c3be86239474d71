import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.comparison import assert_same_rows
from tillbook import reports
from tillbook.operators.baskets import Baskets
from tillbook.operators.graph import connected_components, page_rank
from tillbook.operators.sales import Sales


def add_random_baskets(shop):
    rng = random.Random(5)
    baskets = [
        rng.choices(range(-2, 22), range(24, 0, -1), k=rng.choice([1, 2, 3, 3, 4, 14]))
        for _ in range(70)
    ]
    baskets += [[100], list(range(200, 209))] + [list(range(300, 306))] * 3
    for products in baskets:
        order_id = shop.basket(products)
        shop.line(order_id, product=rng.choice([None, 999]))
    for order_id in (None, 999):
        for product in range(8):
            shop.line(order_id, product)
    shop.line(shop.order(), product=999)
    return [sorted(set(products)) for products in baskets]


def count_frequent_itemsets(baskets, sizes, min_baskets):
    counts = Counter(
        itemset
        for basket in baskets
        for size in sizes
        for itemset in combinations(basket, size)
    )
    return {itemset: n for itemset, n in counts.items() if n >= min_baskets}


@pytest.mark.parametrize(
    "min_baskets, max_ordinary_lines", [(1, 4), (2, 4), (3, 1), (5, 6), (3, 100)]
)
def test_frequent_pairs_match_brute_force_for_any_bulk_threshold(
    spark, shop, min_baskets, max_ordinary_lines
):
    transactions = add_random_baskets(shop)
    baskets = Baskets.of(
        Sales.read(spark, shop.save()), min_baskets, max_ordinary_lines
    )
    item_counts = count_frequent_itemsets(transactions, [1], 1)
    expected = [
        (a, b, n, item_counts[a,], item_counts[b,])
        for (a, b), n in count_frequent_itemsets(transactions, [2], min_baskets).items()
    ]
    pairs_df = baskets.with_product_counts(baskets.frequent_pairs()).select(
        "a", "b", "n_baskets", "n_a", "n_b"
    )
    assert_same_rows(pairs_df.collect(), expected)
    assert baskets.count == len(transactions)


def test_frequent_itemsets_of_all_sizes_match_brute_force(spark, shop):
    transactions = add_random_baskets(shop)
    actual = (
        Baskets.of(Sales.read(spark, shop.save()), 3, max_ordinary_lines=5)
        .frequent_sets()
        .collect()
    )
    expected = count_frequent_itemsets(transactions, range(2, 15), 3)
    assert max(map(len, expected)) >= 6
    assert_same_rows([(tuple(products), n) for products, n in actual], expected.items())


def test_full_catalogue_order_is_counted_without_pair_explosion(spark, shop):
    shop.basket(range(100_000))
    for _ in range(4):
        shop.basket([7, 70_000])
    assert_same_rows(
        reports.basket_pair_rules(spark, shop.save()).collect(),
        [(7, 70_000, 5, 1.0, 1.0, 1.0, 1.0)],
    )


def test_orphaned_bulk_order_lines_are_excluded(spark, shop):
    shop.basket(range(3))
    for product in range(9):
        shop.line(order=999, product=product % 3)
    baskets = Baskets.of(Sales.read(spark, shop.save()), 1, max_ordinary_lines=4)
    assert baskets.bulk.isEmpty() and baskets.count == 1


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(-1, -2)]
    )
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {-1, -2},
        set(range(301)),
        set(range(1000, 1200)),
    ]


def brute_force_pagerank(weights, steps):
    edges = [
        (src, dst, weight)
        for (a, b), weight in weights.items()
        for src, dst in ((a, b), (b, a))
    ]
    weighted_degree = Counter()
    for node, _, weight in edges:
        weighted_degree[node] += weight
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(steps):
        previous_scores, scores = scores, dict.fromkeys(
            weighted_degree, 0.15 / len(weighted_degree)
        )
        for src, dst, weight in edges:
            scores[dst] += 0.85 * previous_scores[src] * weight / weighted_degree[src]
    return [(node, weighted_degree[node], score) for node, score in scores.items()]


def test_copurchase_rank_matches_brute_force(spark, shop):
    expected = brute_force_pagerank(
        count_frequent_itemsets(add_random_baskets(shop), [2], 2), steps=20
    )
    assert_same_rows(
        reports.product_copurchase_rank(spark, shop.save()).collect(), expected
    )


def test_sharding_high_degree_node_preserves_pagerank_scores(spark):
    weights = {(0, n): n for n in range(1, 40)} | {(1, 2): 3}
    edges_df = spark.createDataFrame(
        [(*pair, weight) for pair, weight in weights.items()],
        "a long, b long, weight long",
    )
    assert_same_rows(
        page_rank(edges_df, steps=3, edges_per_shard=4).collect(),
        brute_force_pagerank(weights, steps=3),
    )
