"""Connected components of graphs that are mostly small stars, as the links between near duplicates are."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tillbook.llm.batches import Columns, map_batches
from tillbook.llm.corpus import checkpoint_rows
from tillbook.sources.workspace import release

EDGES_PER_TASK = 500_000


def component_roots(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Each task contracts its partition of the edges to stars. Between iterations, pointer jumping redirects every edge to
    its root's parent, halving path lengths, and the edges are repartitioned by node. A task emits at most one edge per
    node, so even the hub of a very large star cannot overload a partition.
    """
    n_partitions = max(-(-edges.count() // links_per_task), 1)
    forest = _contract_to_stars(edges.toDF("node", "root").repartition(n_partitions))
    while n_partitions > 1:
        parents = checkpoint_rows(
            forest.groupBy("node").agg(
                F.min("root").alias("parent"), count("*").alias("n_links")
            )
        )
        with_parents = forest.join(
            parents.select(col("node").alias("root"), "parent"), "root", "left"
        )
        if (
            parents.filter(col("n_links") > 1).isEmpty()
            and with_parents.dropna().isEmpty()
        ):
            release(parents)
            break
        next_forest = _contract_to_stars(
            with_parents.select(
                "node", coalesce("parent", "root").alias("root")
            ).repartition(n_partitions, "node")
        )
        release(forest, parents)
        forest = next_forest
    return forest


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    return checkpoint_rows(
        map_batches(edges, _contract_partition_to_stars, "node bigint, root bigint")
    )


def _contract_partition_to_stars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    edge_arrays = [
        np.zeros((2, 0), np.int64),
        *([column.to_numpy() for column in batch.columns] for batch in batches),
    ]
    nodes, node_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    yield nodes[is_non_root], nodes[roots[is_non_root]]
