import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.samples import (
    create_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tillbook.llm.bag_minhash import Bags
from tillbook.llm.components import component_roots
from tillbook.llm.near_dedup import near_duplicates


def bag(text) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def jaccard(left: Counter, right: Counter) -> float:
    smaller, larger = sorted((left, right), key=len)
    intersection_size = (smaller & larger).total()
    return intersection_size and intersection_size / (
        left.total() + right.total() - intersection_size
    )


def find_connected_components(n_nodes: int, edges) -> list[set[int]]:
    components = [{node} for node in range(n_nodes)]
    for edge in edges:
        to_merge = [
            component for component in components if not component.isdisjoint(edge)
        ]
        components = [
            component for component in components if component.isdisjoint(edge)
        ] + [set().union(*to_merge)]
    return components


def brute_force_near_duplicates(rows) -> list[tuple]:
    bags, expected = [bag(row[1]) for row in rows], []
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if jaccard(bags[a], bags[b]) >= 0.8
    ]
    for component in find_connected_components(len(rows), edges):
        ids = sorted(
            (rows[index][0] for index in component),
            key=lambda doc_id: (doc_id is None, doc_id),
        )
        expected += [
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        ]
    return expected


PAIRS = [
    (generate_text(1, 200), replace_words(generate_text(1, 200), 20, 90, 150)),
    ("a b c d e " * 40, "a b c d e " * 13),
    ("a " * 1000, "a " * 700),
    ("a " * 7 + generate_text(2, 9), "a " * 11 + generate_text(2, 9)),
    ("one", "two"),
]


@pytest.mark.parametrize("texts", PAIRS, ids=range(len(PAIRS)))
def test_signatures_estimate_and_bitmaps_bound_weighted_jaccard(texts):
    left, right = map(bag, texts)
    bags = Bags.of(texts, 5)
    similarity = jaccard(left, right)
    estimated_similarity = np.equal(*bags.signatures(4000)).mean()
    assert estimated_similarity == pytest.approx(
        similarity, abs=4 * (similarity * (1 - similarity) / 4000) ** 0.5
    )
    assert (
        Bags.of(texts[:1], 5).overlaps(Bags.of(texts[1:], 5)) == (left & right).total()
    )
    assert (
        np.bitwise_count(np.bitwise_xor(*bags.bitmaps())).sum()
        <= (left - right).total() + (right - left).total()
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [text for pair in PAIRS for text in pair]
    assert np.array_equal(
        Bags.of(texts, 5).signatures(125),
        [Bags.of([text], 5).signatures(125)[0] for text in texts],
    )


def test_clusters_match_brute_force(spark):
    base_text = generate_text("base", 104)
    chain_text = generate_text("chain", 300)
    texts = [
        base_text,
        base_text.upper().replace(" ", " \n"),
        *(
            " ".join(generate_text(length, 104).split()[:n_words])
            for length in (83, 84)
            for n_words in (length, 104)
        ),
        *(replace_words(chain_text, *range(0, 40 * steps, 10)) for steps in range(7)),
        *("a b c d e " * count for count in (10, 40, 45)),
        "just four short words",
        "Just four  short words",
        "just four other words",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert_same_rows(
        near_duplicates(create_documents_df(spark, rows)).drop("row_key").collect(),
        brute_force_near_duplicates(rows),
    )


def test_finds_all_duplicates_when_shared_passage_skews_lsh_buckets(spark):
    rng = random.Random(0)
    passage = generate_text("passage", 100)
    suffixes = [generate_text(seed, 22) for seed in range(30)]
    texts = [
        f"{passage} {rng.choice(suffixes[:3] * 8 + suffixes)} {generate_text(-doc_id - 0.5, 3)}"
        for doc_id in range(120)
    ]
    expected = brute_force_near_duplicates(list(enumerate(texts)))
    assert 15 < sum(is_kept for *_, is_kept in expected) <= 30
    result_df = near_duplicates(
        create_documents_df(spark, enumerate(texts)), nodes_per_block=16
    )
    assert_same_rows(result_df.drop("row_key").collect(), expected)


def test_finds_connected_components_across_partitions(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((leaf, 99) for leaf in range(60, 99)), (100, 100)]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    expected = [
        (node, min(component))
        for component in find_connected_components(101, edges)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(component_roots(edges_df, links_per_task=34).collect(), expected)
