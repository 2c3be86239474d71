import math
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.samples import with_conflicting_columns
from tillbook.llm.top_k import SortedLists, quantize, top_k_inner_products


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    expected = []
    for query_id, query in queries.items():
        inner_products = {
            key: sum(map(math.prod, zip(query, vector)))
            for key, vector in candidates.items()
        }
        scores = {
            key: max(min(score, 2**63 - 1), -(2**63))
            for key, score in inner_products.items()
            if key != query_id
        }
        top_ids = sorted(scores, key=lambda key: (-scores[key], key))[:k]
        expected += [
            (query_id, rank, key, scores[key])
            for rank, key in enumerate(top_ids, start=1)
        ]
    return expected


def table(spark, rows, column="vector"):
    return with_conflicting_columns(
        spark.createDataFrame(
            pa.table(list(map(list, zip(*rows))), names=["vec_id", column])
        )
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.integers(-3, 3)] * 2), min_size=1, max_size=60),
    st.integers(1, 6),
)
def test_early_termination_preserves_ties(vectors, k):
    ids = np.arange(len(vectors))
    matrix = np.array(vectors, float)
    actual = SortedLists.of(ids, matrix).search(ids[:3], matrix[:3], k)
    expected = brute_force_top_k(
        dict(enumerate(vectors[:3])), dict(enumerate(vectors)), k
    )
    assert list(zip(actual.queries, actual.ids, actual.scores)) == [
        (query, *match) for query, _, *match in expected
    ]


def test_upper_bound_prunes_most_candidates_when_dimensions_are_correlated():
    rng = np.random.default_rng(0)
    vectors = (
        rng.integers(0, 1000, (5000, 1)) + rng.integers(0, 50, (5000, 8))
    ).astype(float)
    actual = SortedLists.of(np.arange(5000), vectors).search(
        np.array([-1]), np.ones((1, 8)), 5
    )
    assert list(actual.scores) == sorted(vectors.sum(axis=1), reverse=True)[:5]
    assert actual.n_scored < 250


def test_top_k_across_blocks_matches_brute_force(spark):
    rng = random.Random(0)
    vectors = {key: [rng.randint(-4, 4) for _ in range(5)] for key in range(-20, 200)}
    vectors |= {
        300: [],
        310: [0] * 5,
        301: [9],
        302: [1] * 7,
        320: [2**62, 2**62],
        303: [2**40 + 1, 1],
    }
    candidates_df = table(
        spark,
        [
            *vectors.items(),
            (5, vectors[5]),
            (301, [8]),
            (None, [9] * 5),
            (7, None),
            (8, [None]),
        ],
    )
    actual_df = top_k_inner_products(
        candidates_df.filter("vec_id % 10 = 0"), candidates_df, 5, 60, 10
    )
    queries = {key: vector for key, vector in vectors.items() if key % 10 == 0}
    assert_same_rows(actual_df.collect(), brute_force_top_k(queries, vectors, 5))


def test_quantize_rounds_down_and_drops_invalid_embeddings(spark):
    embeddings = [
        [0.999, -0.001],
        [],
        None,
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [1e30],
    ]
    actual = quantize(table(spark, enumerate(embeddings), "embedding")).collect()
    assert sorted(actual) == [(0, [255, -1]), (1, []), (6, [2**63 - 1])]
