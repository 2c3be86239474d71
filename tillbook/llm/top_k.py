"""Exact top-k search by inner product, with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates and queries are hash-partitioned into blocks of bounded size, and each pair of query and candidate blocks
is processed in one task. The task sorts the candidates along every dimension. Each query scans these lists from the
highest-scoring end and scores the candidates it finds. The values at the current depth give an upper bound on unseen
scores, and the scan stops once that bound cannot beat the k-th result. Only each block's top k are emitted.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
)

from tillbook.llm.arrays import run_starts
from tillbook.llm.batches import (
    arrow_schema,
    to_record_batch,
    flatten_lists,
    ship_library,
)
from tillbook.llm.corpus import checkpoint_rows

CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 16_384

_QUERIES_PER_BATCH = 128
_INT64_INFO = np.iinfo(np.int64)
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` holding ``floor(scale * x)`` for each ``embedding`` component.

    Embeddings that are null or contain null or non-finite components are dropped.
    """
    components = col("embedding").cast("array<double>")
    is_valid = forall(components, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vector = transform(components, lambda x: floor(x * scale))
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("bigint"), vector.alias("vector")
    )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Find each query's top ``k`` candidates by inner product, excluding the candidate with the query's own id.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Returns ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id. Rows with a null id, vector or component are dropped,
    and rows are deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded.
    Scores are clipped to the int64 range. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    ship_library(queries.sparkSession)
    queries, n_query_blocks = _assign_blocks(queries, queries_per_block, "query_block")
    candidates, n_candidate_blocks = _assign_blocks(
        candidates, candidates_per_block, "candidate_block"
    )
    replicated_queries = queries.withColumn(
        "candidate_block", explode(sequence(lit(0), lit(n_candidate_blocks - 1)))
    )
    replicated_candidates = candidates.withColumn(
        "query_block", explode(sequence(lit(0), lit(n_query_blocks - 1)))
    )
    schema = arrow_schema(_MATCHES_SCHEMA)

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        batches = []
        if len(query_block) and len(candidate_block):
            query_vectors, vectors = _to_padded_matrices(query_block, candidate_block)
            query_ids = query_block["vec_id"].to_numpy()
            index = SortedLists.of(candidate_block["vec_id"].to_numpy(), vectors)
            for start in range(0, len(query_block), _QUERIES_PER_BATCH):
                query_slice = slice(start, start + _QUERIES_PER_BATCH)
                top_k = index.search(
                    query_ids[query_slice], query_vectors[query_slice], k
                )
                batches.append(
                    to_record_batch(
                        [
                            query_ids[query_slice][top_k.queries],
                            top_k.ids,
                            top_k.scores,
                        ],
                        schema,
                    )
                )
        return pa.Table.from_batches(batches, schema)

    block_keys = ["query_block", "candidate_block"]
    matches = (
        replicated_queries.groupBy(*block_keys)
        .cogroup(replicated_candidates.groupBy(*block_keys))
        .applyInArrow(search_block, _MATCHES_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class TopKResult:
    """Matches ordered by query and descending score, with the number of scores computed during the search."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    n_scored: int


@dataclass(frozen=True)
class SortedLists:
    """Candidate vectors, with their row indices sorted by ascending value in each dimension."""

    ids: np.ndarray
    vectors: np.ndarray
    ascending: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "SortedLists":
        """Sort the candidates along every dimension."""
        return cls(ids, vectors, np.argsort(vectors, axis=0))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> TopKResult:
        """Run the threshold algorithm on a batch of queries, doubling the scan depth between upper bound checks."""
        n_rows, n_dimensions = self.vectors.shape
        query_indices, ids, scores = np.zeros((3, 0), np.int64)
        kth_scores = np.full(len(queries), _INT64_INFO.min)
        active = np.arange(len(queries))
        is_seen = np.zeros(n_rows, bool)
        depth = n_scored = 0
        while len(active) and not is_seen.all():
            weights = queries[active]
            next_depth = min(2 * depth + 1, n_rows)
            from_top = self.ascending[::-1][
                depth:next_depth, (weights >= 0).any(axis=0)
            ]
            from_bottom = self.ascending[depth:next_depth, (weights < 0).any(axis=0)]
            was_seen = is_seen.copy()
            is_seen[from_top] = is_seen[from_bottom] = True
            newly_seen = np.flatnonzero(is_seen & ~was_seen)
            depth = next_depth

            new_scores = _clip_to_int64(weights @ self.vectors[newly_seen].T)
            n_scored += new_scores.size
            rows, columns = _find_top_k_candidates(
                new_scores,
                query_ids[active, None] != self.ids[newly_seen],
                kth_scores[active],
                k,
            )
            query_indices = np.append(query_indices, active[rows])
            ids = np.append(ids, self.ids[newly_seen[columns]])
            scores = np.append(scores, new_scores[rows, columns])
            top_indices, ranks = _top_k_per_group(query_indices, ids, scores, k)
            query_indices = query_indices[top_indices]
            ids = ids[top_indices]
            scores = scores[top_indices]
            kth_scores[query_indices[ranks == k - 1]] = scores[ranks == k - 1]

            lowest, highest = self.vectors[
                self.ascending[[depth - 1, -depth]], np.arange(n_dimensions)
            ]
            upper_bounds = _clip_to_int64(
                (weights * np.where(weights >= 0, highest, lowest)).sum(axis=1)
            )
            # A candidate that equals the k-th score may still win the tie-break on id.
            active = active[upper_bounds >= kth_scores[active]]
        return TopKResult(query_indices, ids, scores, n_scored)


def _find_top_k_candidates(
    scores: np.ndarray, is_eligible: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the new scores that may be in their query's top ``k``."""
    if scores.shape[1] > k:
        thresholds = np.maximum(
            thresholds,
            np.partition(np.where(is_eligible, scores, _INT64_INFO.min), -k, axis=1)[
                :, -k
            ],
        )
    return np.nonzero(is_eligible & (scores >= thresholds[:, None]))


def _top_k_per_group(
    group_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each group's top ``k`` results, in order, and their 0-based ranks."""
    order = np.lexsort((ids, ~scores, group_ids))
    group_starts = run_starts(group_ids[order])
    ranks = np.arange(len(order)) - np.repeat(
        group_starts, np.diff(group_starts, append=len(order))
    )
    return order[ranks < k], ranks[ranks < k]


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        np.clip(scores, _INT64_INFO.min, _INT64_INFO.max)
        if scores.dtype == object
        else scores
    ).astype(np.int64)


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Zero-pad both tables' vectors to a common width, as float64 if all scores stay exact, else as Python ints."""
    flattened = [flatten_lists(table["vector"].combine_chunks()) for table in tables]
    width = max(int(np.diff(offsets).max(initial=1)) for _, offsets in flattened)
    score_bound = width * np.prod(
        [np.abs(values.astype(np.float64)).max(initial=1) for values, _ in flattened]
    )
    matrices = []
    for values, offsets in flattened:
        matrix = np.zeros((len(offsets) - 1, width), np.int64)
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
        matrices.append(matrix.astype(np.float64 if score_bound < 2.0**53 else object))
    return matrices


def _assign_blocks(
    vectors: DataFrame, rows_per_block: int, block_col: str
) -> tuple[DataFrame, int]:
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    max_vector = F.max(col("vector").cast("array<bigint>")).alias("vector")
    deduplicated = checkpoint_rows(
        valid_vectors.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
            max_vector
        )
    )
    n_blocks = max(-(-deduplicated.count() // rows_per_block), 1)
    return (
        deduplicated.withColumn(block_col, pmod(F.hash("vec_id"), lit(n_blocks))),
        n_blocks,
    )
